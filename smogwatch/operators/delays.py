"""How far 24-hour averages are off if they are published before late readings have arrived.

Windows end and waits last whole hours, so the hour of arrival decides what an early average holds.
Readings are summed per city, hour taken and hour of arrival before they fan out to windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.columns import ROUNDING, floor_to, hour_start
from smogwatch.model import HOUR, MEASURES, WINDOW_SECONDS

WAIT_HOURS = (0, 1, 2, 6, 12, 24, 48, 96)


def window_parts(readings: DataFrame, waits: Sequence[int]) -> DataFrame:
    """Per city, window start and `wait`: sum and count of each measure over the readings that need that
    wait and no shorter one. It is the position in `waits`, or their number for readings later than all."""
    arrived = floor_to(F.unix_seconds("received_at"), HOUR)
    panes = readings.groupBy("city", hour_start("timestamp").alias("pane_start"), arrived.alias("arrived")).agg(
        *[F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in MEASURES])
    fanned = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_SECONDS // HOUR - 1)))).withColumn(
        "start_s", F.try_subtract("pane_start", F.col("_k") * F.lit(HOUR)))
    after_start = F.try_subtract("arrived", "start_s")
    wait = F.lit(len(waits))
    for i, hours in reversed(list(enumerate(waits))):
        wait = F.when(after_start < WINDOW_SECONDS + hours * HOUR, i).otherwise(wait)
    return fanned.withColumn("wait", wait).groupBy("city", "start_s", "wait").agg(
        *[F.sum(f"{part}_{m}").alias(f"{part}_{m}") for part in ("sum", "n") for m in MEASURES])


def error_of(early_sum: Column, early_n: Column, total: Column, n: Column) -> Column:
    """Difference of two means of one window; 0 for the same readings and for rounding alone."""
    early, final = F.try_divide(early_sum, early_n), F.try_divide(total, n)
    off = F.abs(early - final)
    same = (early_n == n) | (off <= F.lit(ROUNDING) * F.greatest(F.abs(early), F.abs(final)))
    return F.when(early_n > 0, F.when(same, 0.0).otherwise(off))


def publication_delay_report(readings: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS) -> DataFrame:
    """Per wait and measure: windows with a final average, those without an early one, and the mean and
    greatest difference between the two over the rest.

    An early average takes the readings that arrived before the window's end plus the wait.
    `readings` must carry received_at.
    """
    waits = sorted(set(wait_hours))
    parts = window_parts(readings, waits).select("city", "start_s", "wait", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"sum_{m}").alias("total"), F.col(f"n_{m}").alias("n"))
        for m in MEASURES])))

    def until(i: int, column: str) -> Column:
        return F.sum(F.when(F.col("wait") <= i, F.col(column)))

    windows = parts.groupBy("city", "start_s", "measure").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"),
        F.array(*[F.struct(F.lit(hours).alias("wait_hours"), until(i, "total").alias("early_total"),
                           F.coalesce(until(i, "n"), F.lit(0)).alias("early_n"))
                  for i, hours in enumerate(waits)]).alias("_early"))
    early = windows.where("n > 0").select("measure", "total", "n", F.inline("_early"))
    none = F.lit(None).cast("double")  # every wait and measure has a row, also without any window
    early = early.unionByName(readings.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"), none.alias("total"), F.lit(0).alias("n")).select(
        "*", F.explode(F.array(*map(F.lit, waits))).alias("wait_hours"), none.alias("early_total"), F.lit(0).alias("early_n")))
    error = error_of(F.col("early_total"), F.col("early_n"), F.col("total"), F.col("n"))
    return early.select("wait_hours", "measure", "n", "early_n", error.alias("error")).groupBy("wait_hours", "measure").agg(
        F.count_if(F.col("n") > 0).alias("windows"), F.count_if((F.col("n") > 0) & (F.col("early_n") == 0)).alias("missing"),
        F.avg("error").alias("mean_abs_error"), F.max("error").alias("max_abs_error"))
