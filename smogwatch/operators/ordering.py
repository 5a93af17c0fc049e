"""Row numbers and neighbours in a given order, without sending a whole group to one task.

`Window.partitionBy(city).orderBy(...)` puts every row of a city into a single task, and one
city may hold a large share of all readings. Here the rows are range-partitioned on the full
order key instead, which splits a large group across many balanced tasks; each task numbers its
rows locally, and a small table of per-task counts (one row per task and group) turns the local
numbers into exact row numbers. This is the DataFrame form of `zipWithIndex`.

The range bounds come from a sample, so the locally numbered rows are written once with
`checkpoint()` to the shared checkpoint folder: the per-task counts and the rows they offset
then read the very same partitioning, and a lost executor cannot renumber anything. The order
must be total (end with a unique key) so the numbering is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.sources.storage import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits


def ordered_index(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                  name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based row number of each row within its group, in `order`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups]
    ranged = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    shared_root(spark)
    tagged = (ranged
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS))
              ).checkpoint(eager=True)
    per_task = tagged.groupBy("_task", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", *groups, "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    o = offsets.select(*[F.col(c).alias(f"_o{c}") for c in offsets.columns])
    cond = F.col("_task") == F.col("_o_task")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o{g}"))
    joined = tagged.join(o, cond, "inner").select(
        *tagged.columns, F.col("_o_first").alias("_first"), F.col("_o_before").alias("_before"))
    return joined.withColumn(
        name, F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)
    ).drop("_task", "_local", "_first", "_before")


def with_next(df: DataFrame, order: Sequence[Column], groups: Sequence[str],
              carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add the values of `carry` from the following row of the same group (NULL for the last).

    Rows are numbered with `ordered_index` and joined to their successor on (group, number),
    a key spread evenly over all tasks.
    """
    numbered = ordered_index(df, order, groups, name="_seq")
    successor = numbered.select(
        *groups, (F.col("_seq") - F.lit(1)).alias("_seq"),
        *[F.col(c).alias(prefix + c) for c in carry])
    return numbered.join(successor, [*groups, "_seq"], "left").drop("_seq")
