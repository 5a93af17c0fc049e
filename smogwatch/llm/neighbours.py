"""Nearest vectors by inner product, found in a neighbour graph that is built by descent.

Every vector starts with a list of near ones from its surroundings along random directions. In each
round a vector's list is joined with the lists that hold it, and all vectors that meet there are
compared: a neighbour's neighbour is likely a neighbour. Each keeps the best it has met, until few
lists still change. Queries then walk the graph greedily: from their best candidates to those
candidates' neighbours, until the best stay the same.

The graph holds each different vector once, with the least ids of its rows, however many copies it has.

Near always means a large inner product, so long vectors are in many lists and connect the others.
Comparisons use vectors rounded to a byte for each component; only final scores use the originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.store import stored

NEAREST = 20
LIST = 48
#: Rounds end when at most this share of all links is new.
FEW_NEW = 0.01
DIRECTIONS = 2
BLOCK = 256
MEETING = 128
BEST_MET = 10
LINKS = "node long, neighbour long, score float"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows that take part, with `node`, which is the same for equal vectors."""
    return vectors.select("vec_id", "embedding").where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
        "AND abs(x) < float('inf')) AND exists(embedding, x -> x <> 0)").withColumn("node", F.xxhash64("embedding"))


def indexed_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """Different vectors with their byte code and their place along each random direction.

    `ids` are the least ids of a vector's rows, `most` at best.
    """
    usable = usable_rows(vectors)
    dimensions = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    directions = np.random.default_rng(5).normal(size=(dimensions, DIRECTIONS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = np.zeros((len(batch), dimensions))
            for i, vector in enumerate(batch.column("embedding")):
                full[i, :len(vector)] = vector.values.to_numpy()
            codes = np.rint(full * (127 / np.abs(full).max(axis=1, keepdims=True))).astype(np.int8)
            scales = np.abs(full).max(axis=1) / 127
            places = full @ directions
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), batch.column("ids"), batch.column("embedding"),
                pa.array([np.float32(s).tobytes() + c.tobytes() for s, c in zip(scales, codes)], pa.binary()),
                *(pa.array(places[:, d]) for d in range(DIRECTIONS))],
                ["node", "ids", "embedding", "code", *(f"place{d}" for d in range(DIRECTIONS))])

    least = Window.partitionBy("node").orderBy("vec_id")
    different = usable.distinct().withColumn("place", F.row_number().over(least)).where(F.col("place") <= most).groupBy(
        "node").agg(F.collect_list("vec_id").alias("ids"), F.first("embedding").alias("embedding"))
    return stored(different.select("node", "ids", "embedding").mapInArrow(
        run, "node long, ids array<long>, embedding array<float>, code binary, "
        + ", ".join(f"place{d} double" for d in range(DIRECTIONS))), "vectors")


def decoded(codes: pa.Array) -> np.ndarray:
    """Vectors of byte codes, a row each."""
    if not len(codes):
        return np.zeros((0, 1), np.float32)
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].copy().view(np.int8).astype(np.float32) * raw[:, :4].copy().view(np.float32)


def best_pairs(nodes: np.ndarray, vectors: np.ndarray, floor: np.ndarray, most: int) -> list[np.ndarray]:
    """For each vector, the others that are nearest, `most` at best, with a score above its floor."""
    scores = vectors @ vectors.T
    scores[nodes[:, None] == nodes] = -np.inf
    most = min(most, len(nodes))
    best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(scores, best, axis=1)
    good = found > floor[:, None]
    return [np.repeat(nodes, good.sum(axis=1)), nodes[best][good], found[good]]


def links(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    node, neighbour, score = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array(neighbour), pa.array(score.astype(np.float32))], ["node", "neighbour", "score"])


def nearest_links(found: DataFrame, most: int, *more: Column) -> DataFrame:
    """The best links of each node, each neighbour once; `more` are further aggregates of equal links."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    return found.groupBy("node", "neighbour").agg(F.max("score").alias("score"), *more).withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= most).drop("place")


def merged_links(known: DataFrame, found: DataFrame) -> DataFrame:
    """The best links of both, LIST for each node; `fresh` is 1 for those that weren't known."""
    every = known.select("node", "neighbour", "score", F.lit(0).alias("fresh")).unionAll(
        found.select("node", "neighbour", "score", F.lit(1).alias("fresh")))
    return nearest_links(every, LIST, F.min("fresh").alias("fresh"))


def first_links(points: DataFrame) -> DataFrame:
    """Compare vectors that lie side by side along each random direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            if batch is not None:
                rest.append(batch)
            table = pa.Table.from_batches(rest).combine_chunks() if rest else None
            while table is not None and len(table) and (batch is None or len(table) >= 2 * BLOCK):
                take = len(table) if len(table) < 2 * BLOCK else BLOCK
                nodes = table.column("node")[:take].to_numpy()
                vectors = decoded(table.column("code")[:take].combine_chunks())
                yield links([best_pairs(nodes, vectors, np.full(take, -np.inf), LIST // DIRECTIONS if take == BLOCK else LIST)])
                table = table.slice(take)
            rest = table.to_batches() if table is not None else []

    found = [points.select("node", "code", f"place{d}").repartitionByRange(f"place{d}").sortWithinPartitions(
        f"place{d}").select("node", "code").mapInArrow(run, LINKS) for d in range(DIRECTIONS)]
    both = found[0]
    for more in found[1:]:
        both = both.unionAll(more)
    return stored(nearest_links(both, LIST), "links")


def met_links(points: DataFrame, graph: DataFrame, turn: int) -> DataFrame:
    """One round: whoever shares a neighbour meets there, and the best that each meets return.

    A node that very many lists hold is met in several groups of bounded size, dealt anew in each
    round; nobody is left out.
    """
    sides = graph.select(F.col("node").alias("centre"), F.col("neighbour").alias("member")).unionAll(
        graph.select(F.col("neighbour").alias("centre"), F.col("node").alias("member"))).distinct()
    held = graph.groupBy("neighbour").agg(F.ceil((F.count("*") + LIST) / MEETING).alias("groups")).withColumnRenamed(
        "neighbour", "centre")
    floors = graph.groupBy("node").agg(F.min("score").alias("floor"), F.count("*").alias("n")).select(
        F.col("node").alias("member"), F.when(F.col("n") < LIST, -F.lit(float("inf"))).otherwise(F.col("floor")).alias("floor"))
    who = points.select(F.col("node").alias("member"), "code").join(floors, "member")
    group = F.pmod(F.xxhash64("member", F.lit(turn)), F.coalesce("groups", F.lit(1)))
    meeting = sides.join(held, "centre", "left").select("centre", group.alias("group"), "member").join(who, "member")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            if batch is not None:
                rest.append(batch)
            if not rest:
                return
            table = pa.Table.from_batches(rest).combine_chunks()
            centre, group = table.column("centre").to_numpy(), table.column("group").to_numpy()
            cuts = np.flatnonzero((np.diff(centre) != 0) | (np.diff(group) != 0)) + 1
            bounds = [0, *cuts.tolist()] + ([len(table)] if batch is None else [])
            nodes, floor = table.column("member").to_numpy(), table.column("floor").to_numpy()
            vectors = decoded(table.column("code").combine_chunks())
            parts = [best_pairs(nodes[a:b], vectors[a:b], floor[a:b], BEST_MET) for a, b in zip(bounds, bounds[1:])]
            if parts:
                yield links(parts)
            rest = table.slice(bounds[-1]).to_batches()

    return meeting.repartition("centre", "group").sortWithinPartitions("centre", "group").mapInArrow(run, LINKS)


def neighbour_graph(points: DataFrame) -> DataFrame:
    """(node, neighbour, score): near vectors of every vector, LIST of them at most.

    Lists only ever improve, so the rounds come to an end.
    """
    graph, turn = first_links(points), 0
    while True:
        graph = stored(merged_links(graph, met_links(points, graph, turn)), "links")
        new, every = graph.agg(F.sum("fresh"), F.count("*")).first()
        graph, turn = graph.drop("fresh"), turn + 1
        if (new or 0) <= FEW_NEW * every:
            return graph


def scored(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Add the score of (node, neighbour) pairs, from byte codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.einsum("ij,ij->i", decoded(batch.column("a")), decoded(batch.column("b")))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("neighbour"), pa.array(score)],
                                             ["node", "neighbour", "score"])

    return pairs.join(points.select("node", F.col("code").alias("a")), "node").join(
        points.select(F.col("node").alias("neighbour"), F.col("code").alias("b")), "neighbour").select(
        "node", "neighbour", "a", "b").mapInArrow(run, LINKS)


def walked(reached: DataFrame, graph: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Links of queries after walking the graph from `reached` until no query's best `count` change.

    Each link that comes among the best is followed once.
    """
    reached = reached.withColumn("fresh", F.lit(1))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    while True:
        frontier = stored(reached.withColumn("place", F.row_number().over(best)).where(
            (F.col("place") <= count) & (F.col("fresh") == 1)).select("node", F.col("neighbour").alias("via")), "frontier")
        if frontier.isEmpty():
            return reached.drop("fresh")
        beyond = frontier.join(graph.select(F.col("node").alias("via"), "neighbour"), "via").where(
            "node <> neighbour").select("node", "neighbour").distinct().join(reached, ["node", "neighbour"], "left_anti")
        reached = stored(merged_links(reached, scored(beyond, points)), "reached")


def nearest(vectors: DataFrame, every: int, count: int = NEAREST) -> DataFrame:
    """The `count` nearest vectors of each query: query_id, rank (from 1), vec_id and score.

    vectors: vec_id (long) and embedding (array of float); other columns are ignored. Queries are
    the rows whose id is divisible by `every`; all other rows are candidates. Nearest means the
    largest inner product in double precision, ties go to the lesser id. Rows without an id, and
    vectors that are null, empty, zero or hold a null or non-finite component, take no part. With
    fewer candidates than `count`, all that are found return. Rows that repeat an id with another
    vector are vectors of their own, but never neighbours of each other.
    """
    points = indexed_vectors(vectors, count + 1)  # one of them may be the query itself
    graph = neighbour_graph(points)
    queries = stored(usable_rows(vectors.where(F.col("vec_id") % every == 0)).select(
        "node", F.col("vec_id").alias("query_id")).distinct(), "queries")
    asked = queries.select("node").distinct()
    reached = walked(stored(graph.join(asked, "node", "left_semi"), "reached"), graph, points, count)
    pairs = reached.select("node", "neighbour").unionAll(asked.select("node", F.col("node").alias("neighbour")))
    rows = pairs.join(points.select("node", F.col("embedding").alias("a")), "node").join(
        points.select(F.col("node").alias("neighbour"), "ids", F.col("embedding").alias("b")), "neighbour").select(
        "node", F.explode("ids").alias("vec_id"), F.aggregate(F.zip_with(
            "a", "b", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x).alias("score"))
    ranked = rows.groupBy("node").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), "vec_id", "score"))).alias("ranked"))
    return queries.join(ranked, "node").select("query_id", F.posexplode(F.slice(F.filter(
        "ranked", lambda x: x["vec_id"] != F.col("query_id")), 1, count)).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")


def nearest_of_twentieth(vectors: DataFrame) -> DataFrame:
    """Search with every row whose id is divisible by 20."""
    return nearest(vectors, 20)
