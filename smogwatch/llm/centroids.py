"""Clusters of vectors around centroids, in exact integer arithmetic.

Each round arranges the centroids in a vantage-point tree and broadcasts it. A node keeps one
centroid and splits the others into those near it and those far from it, so a vector's distance to
the node bounds its distance to everything below. Every vector walks the tree best bound first and
skips what can't hold a centroid as near as its best one. Bounds are rounded downwards and equal
ones are followed, so the result is the same as comparing all centroids: squared distances are
whole numbers, and the smaller centroid number wins a tie.

Only centroids and their sums, k times the number of components, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.store import stored

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: A component x counts as floor(SCALE * x).
SCALE = 1024
#: Squared distances of larger integers might not fit into 64 bits.
LARGEST = 1 << 27
LEAF_CENTROIDS = 3
#: Vectors times tree nodes that a task looks at together.
FRONTIER = 1 << 20
FARTHEST = np.iinfo(np.int64).max


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one centroid."""
    away = points - centroid
    return np.einsum("ij,ij->i", away, away)


@dataclass
class Node:
    """Centroids of one part of the tree: its own, then children with their distance ranges."""

    own: list[int]
    children: list[tuple[int, float, float]] = field(default_factory=list)


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """A vantage-point tree over all centroids; the root comes first."""
    nodes: list[Node] = []
    waiting = [(list(range(len(centroids))), None)]
    while waiting:
        members, parent = waiting.pop()
        if parent is not None:
            above = np.sqrt(squared(centroids[members], centroids[nodes[parent].own[0]]).astype(float))
            nodes[parent].children.append((len(nodes), above.min(), above.max()))
        if len(members) <= LEAF_CENTROIDS:
            nodes.append(Node(members))
            continue
        vantage, rest = members[0], np.array(members[1:])
        order = rest[np.argsort(squared(centroids[rest], centroids[vantage]), kind="stable")]
        half = len(order) // 2
        waiting += [(order[:half].tolist(), len(nodes)), (order[half:].tolist(), len(nodes))]
        nodes.append(Node([vantage]))
    return nodes


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and squared distance, by one best-first walk per vector.

    The walks of many vectors advance together: in each step every vector opens the node with its
    own least bound, until that bound lies beyond its best distance.
    """
    best = np.full(len(points), FARTHEST)
    chosen = np.zeros(len(points), np.int64)
    bounds = np.full((len(points), len(tree)), np.inf)
    bounds[:, 0] = 0
    while True:
        node = bounds.argmin(axis=1)
        active = np.flatnonzero(bounds[np.arange(len(points)), node] <= np.sqrt(best.astype(float)))
        if not len(active):
            return chosen, best
        order = active[np.argsort(node[active], kind="stable")]
        opened, first = np.unique(node[order], return_index=True)
        for at, rows in zip(opened.tolist(), np.split(order, first[1:])):
            near = bounds[rows, at]
            bounds[rows, at] = np.inf
            for centroid in tree[at].own:
                distance = squared(points[rows], centroids[centroid])
                better = (distance < best[rows]) | ((distance == best[rows]) & (centroid < chosen[rows]))
                best[rows[better]], chosen[rows[better]] = distance[better], centroid
            for child, least, most in tree[at].children:
                away = np.sqrt(distance.astype(float))
                # Roots are rounded; a little less than the bound never skips a tie.
                below = np.maximum(away - most, least - away) - 1e-12 * (away + most)
                bounds[rows, child] = np.maximum(near, np.maximum(below, 0))


def integer_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """vec_id and the vector's whole numbers as bytes, for vectors that can take part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(SCALE * batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float))
            data = pa.py_buffer(values.astype("<i4").tobytes())
            ends = pa.py_buffer((np.arange(len(batch) + 1) * 4 * components).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, data])],
                ["vec_id", "point"])

    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST // SCALE))
    usable = vectors.select("vec_id", "embedding").where(
        F.when(F.size("embedding") == components, whole).otherwise(False))
    return usable.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, point binary")


def walks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, tree: list[Node]) -> Iterator[tuple]:
    """Vectors of each batch in parts: (the part, its integer vectors, nearest centroids, distances)."""
    most = max(1, FRONTIER // len(tree))
    for batch in batches:
        for low in range(0, len(batch), most):
            part = batch.slice(low, most)
            points = np.frombuffer(b"".join(part.column("point").to_pylist()), "<i4").reshape(
                len(part), -1).astype(np.int64)
            yield part, points, *nearest_centroids(points, centroids, tree)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a centroid without vectors stays where it is."""
    shared = points.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tree = shared.value
        sums = np.zeros((len(known), known.shape[1] + 1), np.int64)  # the last place counts vectors
        for _, vectors, chosen, _ in walks(batches, known, tree):
            order = np.argsort(chosen, kind="stable")
            found, first = np.unique(chosen[order], return_index=True)
            sums[found, :-1] += np.add.reduceat(vectors[order], first)
            sums[found, -1] += np.diff(first, append=len(order))
        cluster = np.repeat(np.flatnonzero(sums[:, -1]), sums.shape[1])
        place = np.tile(np.arange(sums.shape[1]), len(cluster) // sums.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])],
                                         ["cluster", "place", "total"])

    totals = points.mapInArrow(run, "cluster long, place long, total long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(19,0)")).alias("total")).collect()
    sums = {(row.cluster, row.place): int(row.total) for row in totals}
    width = centroids.shape[1]
    moved = centroids.copy()
    for cluster in {c for c, _ in sums}:
        moved[cluster] = [sums[cluster, i] // sums[cluster, width] for i in range(width)]
    shared.unpersist()
    return moved


def assigned_vectors(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""
    shared = points.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, chosen, distance in walks(batches, *shared.value):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    components: int = COMPONENTS) -> DataFrame:
    """Cluster, squared distance, inertia and centroid digest of every vector that takes part.

    vectors: vec_id and embedding; other columns are ignored. A vector takes part if it has exactly
    `components` numbers, all of them finite and between -131072 and 131072, beyond which squares
    no longer fit into 64 bits. The vectors whose `<seed>:<vec_id>` has the smallest SHA-256 are the
    first centroids. Each of `rounds` rounds assigns all vectors and moves each centroid to the
    floor of its vectors' mean; a last pass assigns them once more.

    Returns vec_id, cluster, distance, cluster_inertia and inertia (distances summed over the
    cluster and over all; NULL if 64 bits can't hold them) and centroid_sha256. Repeated rows stay
    repeated and may start more than one centroid; vectors without an id are assigned but start
    none unless too few have one. Fewer vectors than `clusters` give fewer centroids, and none an
    empty table.
    """
    spark = vectors.sparkSession
    points = stored(integer_vectors(vectors, components), "integer-vectors")
    first = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
                           "point").limit(clusters).collect()
    schema = ("vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
              .format(vectors.schema["vec_id"].dataType.simpleString()))
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([np.frombuffer(row.point, "<i4") for row in first], np.int64)
    for _ in range(rounds):
        centroids, before = moved_centroids(points, centroids), centroids
        if np.array_equal(centroids, before):
            break  # so would all later rounds
    assigned = stored(assigned_vectors(points, centroids), "assigned-vectors")
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    held = {cluster: total if total <= FARTHEST else None for cluster, total in [*sums.items(), (None, sum(sums.values()))]}
    summary = spark.createDataFrame(
        [(cluster, held[cluster], held[None], hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
         for cluster in sums], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select([part.split()[0] for part in schema.split(", ")])
