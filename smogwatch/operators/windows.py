"""Sliding-window analytics: hourly panes, 24-hour windows, correlations and thresholds.

Sliding windows are built from panes (Li et al., "No Pane, No Gain", SIGMOD Record 2005):
readings are first summed per city and slide-sized pane, with map-side partial aggregation, and
only the panes fan out to the windows that contain them. The fan-out then costs
(window / slide) rows per pane instead of per reading, and the shuffle carries pane sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.columns import ROUNDING, epoch_to_timestamp, floor_to, safe_corr
from smogwatch.model import MEASURES, SLIDE_SECONDS, WINDOW_LIMITS, WINDOW_SECONDS

WINDOW_COLUMNS = ["city", "window_start", "window_end"] + [f"avg_{m}" for m in MEASURES]
CORRELATION_COLUMNS = [f"temp_{m}_corr" for m in MEASURES if m != "temperature"]


def _check_sizes(window_seconds: int, slide_seconds: int) -> int:
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a whole number of slides")
    return window_seconds // slide_seconds


def pane_sums(readings: DataFrame, slide_seconds: int = SLIDE_SECONDS,
              measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per city and pane: pane_start (epoch seconds), readings, and sum_<m>, n_<m> per measure."""
    return (readings
            .groupBy("city", floor_to("timestamp", slide_seconds).alias("pane_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in measures],
                 *[F.count(m).alias(f"n_{m}") for m in measures]))


def hourly_panes(readings: DataFrame) -> DataFrame:
    """Per city, UTC hour and measure: total and count of non-NULL values, and all readings.

    Summing total and n over the 24 panes of a window and dividing gives the window average.
    """
    panes = pane_sums(readings, 3600)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"sum_{m}").alias("total"),
                 F.col(f"n_{m}").alias("n")) for m in MEASURES]))
    return panes.select("city", epoch_to_timestamp("pane_start").alias("hour_start"), stacked,
                        "readings")


def hourly_city_means(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour holding readings: the reading count and each measure's mean."""
    panes = pane_sums(readings, 3600)
    return panes.select(
        "city", epoch_to_timestamp("pane_start").alias("hour_start"), "readings",
        *[F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}")).alias(f"avg_{m}")
          for m in MEASURES])


def sums_of_panes(panes: DataFrame, window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                  *more: Column) -> DataFrame:
    """Per city and window start (epoch seconds): summed pane totals and counts.

    A pane may come in several parts, such as those of different runs. more: other aggregates."""
    k = _check_sizes(window_seconds, slide_seconds)
    fanned = panes.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_k"))
    fanned = fanned.withColumn(
        "start_s", F.try_subtract("pane_start", F.col("_k") * F.lit(slide_seconds)))
    return (fanned.groupBy("city", "start_s")
            .agg(F.sum("readings").alias("readings"),
                 *[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in MEASURES],
                 *[F.sum(f"n_{m}").alias(f"n_{m}") for m in MEASURES], *more))


def averages(sums: DataFrame, window_seconds: int = WINDOW_SECONDS, *more: str) -> DataFrame:
    """Window averages from summed panes, with other columns of theirs."""
    return sums.select(
        "city",
        epoch_to_timestamp("start_s").alias("window_start"),
        epoch_to_timestamp(F.try_add("start_s", F.lit(window_seconds))).alias("window_end"),
        *[F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}")).alias(f"avg_{m}")
          for m in MEASURES], *more)


def sliding_averages(readings: DataFrame, window_seconds: int = WINDOW_SECONDS,
                     slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Mean of each measure per city over windows [start, start + length) that start on every
    slide boundary; one row per window holding at least one reading. NULLs are skipped."""
    return averages(sums_of_panes(pane_sums(readings, slide_seconds), window_seconds, slide_seconds), window_seconds)


def sliding_averages_by_window(readings: DataFrame, event_time: Column,
                               window_seconds: int = WINDOW_SECONDS,
                               slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The same averages with Spark's window(); the form a streaming aggregation uses."""
    w = F.window(event_time, f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return (readings.groupBy(w.alias("window"), "city")
            .agg(*[F.avg(m).alias(f"avg_{m}") for m in MEASURES])
            .select("city", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    *[f"avg_{m}" for m in MEASURES]))


def correlation_aggregates() -> list[Column]:
    return [safe_corr(F.col(f"avg_{m}"), F.col("avg_temperature"), ROUNDING).alias(f"temp_{m}_corr")
            for m in MEASURES if m != "temperature"]


def threshold_aggregates(limits: tuple[tuple[str, float, str], ...] = WINDOW_LIMITS) -> list[Column]:
    return [F.avg(F.when(F.col(f"avg_{m}") >= F.lit(float(limit)), F.col("avg_temperature"))).alias(name)
            for m, limit, name in limits]


def temperature_correlations(windows: DataFrame) -> DataFrame:
    """Per city: Pearson r of avg_temperature with each other window average, each window
    weighing once; NULL with fewer than two windows or a side that varies by rounding alone."""
    return windows.where(F.col("city").isNotNull()).groupBy("city").agg(
        *correlation_aggregates())


def threshold_temperatures(windows: DataFrame,
                           limits: tuple[tuple[str, float, str], ...] = WINDOW_LIMITS
                           ) -> DataFrame:
    """Per city: mean avg_temperature over the windows whose average reaches each limit."""
    return windows.where(F.col("city").isNotNull()).groupBy("city").agg(
        *threshold_aggregates(limits))


def city_window_summary(windows: DataFrame,
                        limits: tuple[tuple[str, float, str], ...] = WINDOW_LIMITS
                        ) -> DataFrame:
    """Correlations and threshold temperatures per city, in one aggregation over the windows."""
    return windows.groupBy("city").agg(
        *correlation_aggregates(), *threshold_aggregates(limits))


def enrich_windows(windows: DataFrame,
                   limits: tuple[tuple[str, float, str], ...] = WINDOW_LIMITS, *more: str) -> DataFrame:
    """Attach to every window its city's correlations and threshold temperatures. more: columns to keep.

    A city's statistics are one row, joined back to its windows. Both sides of the join share the
    shuffle that sums the windows, so the readings are read once. The statistics go to every task, as
    there are no more of them than cities, and the windows stay where they are. Windows without a city
    are dropped.
    """
    windows = windows.where(F.col("city").isNotNull())
    return windows.join(F.broadcast(city_window_summary(windows, limits)), "city").select(
        *WINDOW_COLUMNS, *CORRELATION_COLUMNS, *[name for _, _, name in limits], *more)


def threshold_violation_windows(windows: DataFrame,
                                limits: tuple[tuple[str, float, str], ...] = WINDOW_LIMITS
                                ) -> DataFrame:
    """One row per window and measure whose window average reaches that measure's limit."""
    checks = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"avg_{m}").alias("average"),
                 F.lit(float(limit)).alias("limit_value"))
        for m, limit, _ in limits]))
    return (windows.select("city", "window_start", "window_end", checks)
            .where(F.col("average") >= F.col("limit_value")))


def window_median_temperature(readings: DataFrame, window_seconds: int = WINDOW_SECONDS,
                              slide_seconds: int = SLIDE_SECONDS, sketch_size: int = 2048) -> DataFrame:
    """Approximate median temperature per city and sliding window; NULL without a temperature.

    Each pane is summed up in one quantile sketch, and a window merges the sketches of its panes.
    The result is one of the window's temperatures. Up to `sketch_size` of them it is exact; beyond,
    its rank is off by about 2 / sketch_size of their number.
    """
    k = _check_sizes(window_seconds, slide_seconds)
    panes = readings.groupBy("city", floor_to("timestamp", slide_seconds).alias("pane_start")).agg(
        F.count("temperature").alias("_n"),
        F.kll_sketch_agg_double(F.col("temperature"), sketch_size).alias("_sketch"))
    fanned = panes.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_k"))
    merged = fanned.groupBy(
        "city", F.try_subtract("pane_start", F.col("_k") * F.lit(slide_seconds)).alias("start_s")).agg(
        F.sum("_n").alias("_n"), F.kll_merge_agg_double(F.col("_sketch"), sketch_size).alias("_sketch"))
    median = F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    return merged.select("city", epoch_to_timestamp("start_s").alias("window_start"),
                         median.alias("median_temperature"))
