"""Mix documents of several sources to target weights, in blocks of equal numbers of words.

Blocks go to the sources one after another, always to the source with the highest quotient of its
target and the next odd number (Sainte-Lague). That gives whole numbers of blocks whose shares
follow the targets without favouring large or small sources. Nearly all blocks are counted, not
dealt, so small blocks cost no more than large ones; a block is one word, and no source is too small
for its share.

Documents are dealt to shards of bounded size by a seeded hash. The words of a source's blocks are
split among its shards by size, with each shard's rounding made up for in the next, so they add up
to the source's quota. A source's documents of a shard, in seeded order, form a ring, and the
shard's quota is read off that ring, twice round at most.

Windows over documents are bounded by a shard, so a source of any size is spread over as many tasks
as it has shards; those over a whole source see one row for each shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1
SHARD_WORDS = 1 << 17
SEED = 20


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in ascending order, null last, get the weights in turn. Together they take `share` of
    all words, each at most MOST_REPEATS times its own; what a source can't give goes to the others
    by weight. With sources ordered by how soon they run out, each one's level is what a unit of
    weight gets if all before it have run out. The highest level is the one that holds.
    """
    every = Window.partitionBy()  # a row for each source
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "turn", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))))
    limits = named.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (
            (F.col("turn") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(MOST_REPEATS)).alias("most"), "turn")
    filling = every.orderBy(F.col("most") / F.col("weight"), "turn")
    spent = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", (F.sum("source_size").over(every) * share - spent) / left)
    return levels.select("source", "source_size", F.least(
        "most", F.col("weight") * F.max("level").over(every)).alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks for each source of each shard by highest quotients: adds `blocks`.

    targets: shard, source and target (words wanted). A shard has as many blocks as its targets
    fill. The j-th block of a source has quotient target / (2j - 1). A source's quota differs
    from plain rounding only by the last few blocks of the shard, so all blocks that are certain
    are counted at once and only the rest, fewer than two for each source, are compared.
    """
    shard = Window.partitionBy("shard")
    total, sources = F.sum("target").over(shard), F.count("*").over(shard)
    house = F.round(total / block_words)

    def seats(doubled: Column) -> Column:
        """Blocks with a quotient of at least 2 * total / doubled."""
        return F.floor((F.greatest(doubled, F.lit(0)) * F.col("target") / F.col("total") + 1) / 2)

    sure = targets.select("shard", "source", "target", total.alias("total"), house.alias("house"),
                          sources.alias("sources")).where("target > 0").withColumns({
        "certain": seats(2 * F.col("house") - F.col("sources")),
        "possible": seats(2 * F.col("house") + F.col("sources"))}).withColumn(
        "open", F.col("house") - F.sum("certain").over(shard))
    contest = sure.where("possible > certain").select(
        "shard", "source", "open", "target", F.explode(F.sequence(F.col("certain") + 1, F.col("possible"))).alias("j"))
    order = shard.orderBy((2 * F.col("j") - 1) / F.col("target"), F.asc_nulls_last("source"))
    won = contest.withColumn("place", F.row_number().over(order)).where("place <= open").select(
        "shard", "source", F.lit(1).cast("long").alias("blocks"))
    return sure.select("shard", "source", F.col("certain").alias("blocks")).unionAll(won).groupBy(
        "shard", "source").agg(F.sum("blocks").alias("blocks"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    documents: doc_id, source and size (its number of words, not null); all columns return, so
    other names must differ from those added. Adds source_size, target (both of its source) and
    taken, from 0 to twice the size: a multiple of the size, except for documents at the end of a
    quota. Null and empty sources are sources of their own. Reruns agree; of rows that are equal
    in doc_id, source and size, which one is taken first doesn't matter. Documents without words
    take part with nothing, and so does every document of a table without any word.
    """
    total = documents.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // SHARD_WORDS))
    rank = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = documents.withColumns({"rank": rank, "shard": F.pmod(F.xxhash64(rank), F.lit(shards))})
    goals = stored(source_targets(documents, weights, share), "mix-targets")
    quotas = block_quotas(goals.select(F.lit(0).alias("shard"), "source", "target"))
    goals = goals.alias("g").join(quotas.alias("q"), F.col("g.source").eqNullSafe(F.col("q.source")), "left").select(
        "g.source", "source_size", "target", F.least(F.coalesce("blocks", F.lit(0)) * BLOCK_WORDS, F.col(
            "source_size") * MOST_REPEATS).alias("source_quota"))
    parts = placed.groupBy("shard", "source").agg(F.sum("size").alias("part_size")).withColumn(
        "through", F.sum("part_size").over(Window.partitionBy("source").orderBy("shard")))

    def quota_of(words: str) -> Column:
        """The part of the source's quota that falls to its first `words` words; decimals hold the product."""
        return F.expr(f"cast(source_quota AS decimal(19, 0)) * cast({words} AS decimal(18, 0)) div greatest(source_size, 1)")

    parts = stored(parts.alias("p").join(goals.alias("g"), F.col("p.source").eqNullSafe(F.col("g.source"))).select(
        "shard", "p.source", "part_size", "source_size", F.col("target").alias("source_target"),
        (quota_of("through") - quota_of("(through - part_size)")).alias("quota")), "mix-quotas")
    ring = Window.partitionBy("d.shard", "d.source").orderBy("rank", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(ring), F.lit(0))
    rounds = F.expr("quota div greatest(part_size, 1)")
    rest = F.col("quota") - rounds * F.col("part_size")
    return placed.alias("d").join(parts.alias("p"), (F.col("d.shard") == F.col("p.shard")) & F.col(
        "d.source").eqNullSafe(F.col("p.source"))).select(
        *(F.col(f"d.`{c}`") for c in documents.columns), "source_size", F.col("source_target").alias("target"),
        (rounds * F.col("size") + F.greatest(F.least(rest - before, F.col("size")), F.lit(0))).cast("long").alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix of a whole table of documents: doc_id, size, source_size, target and taken.

    documents: doc_id, text and source; other columns are ignored. See `mix_sources`.
    """
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
