"""Hourly forecasts per city from a weighted seasonal profile.

A city's expected value at an hour of the day is the mean of its past values at that hour, in which
older days weigh less, drawn towards the city's overall level. How far depends on the series: hours
that differ much, as those of temperature do, keep their own means after a few values, while hours
that differ little beside the scatter within each share one level. This is the usual estimate of
a random-effects model. All of it comes from hourly sums, so a model costs one row per city and hour
however many readings there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.columns import epoch_to_timestamp, hour_start
from smogwatch.model import DAY, HOUR

FORECAST_MEASURES = ("temperature", "aqi")
CUT = dt.datetime(2026, 4, 24, tzinfo=dt.UTC)
HOURS = 7 * 24
PANE_SUMS = ("total", "n", "known_total", "known_squares", "known_n")
#: Days after which a value weighs half as much.
HALF_LIFE = 14.0
#: The level counts like so many values of each hour where a series is too short to tell.
LEVEL_VALUES = 3.0


def known_panes(readings: DataFrame, cut: int, measures: tuple[str, ...] = FORECAST_MEASURES) -> DataFrame:
    """Per city, hour and measure: sum and number of all values, and the same of those known at the cut,
    with the sum of their squares.

    A reading is known if it was taken and had arrived before the cut (epoch seconds)."""
    known = (F.col("timestamp") < cut) & (F.col("received_at") < F.timestamp_seconds(F.lit(cut)))
    needed = readings.where(F.col("timestamp") < cut + HOURS * HOUR).groupBy("city", hour_start("timestamp").alias("hour"))
    sums = needed.agg(*[aggregate(value).alias(f"{name}_{m}") for m in measures
                        for name, aggregate, value in (
                            ("total", F.sum, F.col(m).cast("double")), ("n", F.count, F.col(m)),
                            ("known_total", F.sum, F.when(known, F.col(m)).cast("double")),
                            ("known_squares", F.sum, F.pow(F.when(known, F.col(m)).cast("double"), F.lit(2.0))),
                            ("known_n", F.count, F.when(known, F.col(m))))])
    return sums.select("city", "hour", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{c}_{m}").alias(c) for c in PANE_SUMS])
        for m in measures]))).where("n > 0")


def weighted(column: str) -> Column:
    return F.sum(F.col(column) * F.col("_weight"))


def level_pull(unknown: float) -> Column:
    """How many values of an hour the level counts for: the variance within hours over that between
    them. NULL if hours differ by no more than chance, so that all take the level."""
    n, hours, explained = F.sum("_n"), F.count(F.lit(1)), F.sum(F.pow("_total", F.lit(2.0)) / F.col("_n"))
    within = F.try_divide(F.greatest(F.sum("_squares") - explained, F.lit(0.0)), n - hours)
    between = F.try_divide(explained - F.pow(F.sum("_total"), F.lit(2.0)) / n - (hours - 1) * within,
                           n - F.sum(F.pow("_n", F.lit(2.0))) / n)
    return F.when((n <= hours + 1) | (hours < 2), F.lit(unknown)).when(between > 0, F.greatest(within / between, F.lit(1e-3)))


def hourly_forecasts(panes: DataFrame, cut: int, half_life: float = HALF_LIFE, level_values: float = LEVEL_VALUES) -> DataFrame:
    """Forecasts for the week from the cut on, beside what was measured, from stored `known_panes`.

    One row per city, hour and measure of which a value was known. actual is NULL for hours without
    values."""
    series, clock = ["city", "measure"], F.pmod("hour", F.lit(DAY))
    known = panes.where("known_n > 0")
    # Weights count from a series' last value, so they can't all vanish for a city long silent.
    newest = known.groupBy(*series).agg(F.max("hour").alias("_newest"))
    aged = known.join(newest, series).withColumn(
        "_weight", F.pow(F.lit(0.5), (F.col("_newest") - F.col("hour")) / (half_life * DAY)))
    seasons = aged.groupBy(*series, clock.alias("_clock")).agg(
        weighted("known_total").alias("_total"), weighted("known_n").alias("_n"), weighted("known_squares").alias("_squares"))
    levels = seasons.groupBy(*series).agg(
        (F.sum("_total") / F.sum("_n")).alias("_level"), level_pull(level_values).alias("_pull"))
    hours = levels.select("*", F.explode(F.sequence(F.lit(cut), F.lit(cut + (HOURS - 1) * HOUR), F.lit(HOUR))).alias("hour"))
    total, n = (F.coalesce(c, F.lit(0.0)) for c in ("_total", "_n"))
    expected = hours.withColumn("_clock", clock).join(seasons, [*series, "_clock"], "left").withColumn(
        "forecast", F.when(F.col("_pull").isNull(), F.col("_level")).otherwise(
            (total + F.col("_pull") * F.col("_level")) / (n + F.col("_pull"))))
    actual = panes.where(F.col("hour") >= cut).select(*series, "hour", (F.col("total") / F.col("n")).alias("actual"))
    return expected.join(actual, [*series, "hour"], "left").select(
        "city", epoch_to_timestamp("hour").alias("hour_start"), "measure", "forecast", "actual")
