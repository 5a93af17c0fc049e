"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.store import stored


def local_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by one edge from each node to the least node of its component.

    A task calls this on the edges it has found, so it returns no more rows than it met nodes,
    however dense a group is.
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            break
        for side in (a, b):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        while (label[label] != label).any():
            label = label[label]
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of `edges` (columns a, b) but the least of each component, with that least node.

    Alternates two steps until each node points at its component's least node: a node's larger
    neighbours, then its smaller ones, are linked to the least node around it. The minimum is a
    grouped aggregate joined back, so a node with many neighbours is never gathered in one task.
    Returns (node, component); no edges give an empty table.
    """
    now = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        seen = now.groupBy("a").agg(F.count("*").alias("n"))
        open_ends = now.join(seen.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if seen.where("n > 1").select("a").unionAll(open_ends).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
