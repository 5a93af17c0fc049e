"""Dashboard datasets read from the statistics history table.

The history holds one row per processed message. NaN counts as NULL. Cities match the city
dimension only when spelled exactly alike. All history is kept: nothing is limited or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.columns import nan_to_null, timestamp_day
from smogwatch.model import POLLUTANTS
from smogwatch.operators.ordering import ordered_index

POLLUTANT_MEANS = [f"{p}_mean" for p in POLLUTANTS]
DASHBOARD_COLUMNS = ["id", "city", "timestamp", "aqi_mean", "temperature_mean",
                     *POLLUTANT_MEANS]


def clean_stats(stats: DataFrame) -> DataFrame:
    """The history with every NaN double turned into NULL."""
    return stats.select(*[
        nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name) for f in stats.schema.fields])


def stats_newest_first(stats: DataFrame) -> DataFrame:
    """All rows, newest insert first: position 1 is the greatest timestamp, ties to higher id."""
    rows = clean_stats(stats).select(*DASHBOARD_COLUMNS)
    numbered = ordered_index(rows, [F.col("timestamp").desc(), F.col("id").desc()])
    return numbered.select("position", *DASHBOARD_COLUMNS)


def attach_coordinates(stats: DataFrame, cities: DataFrame) -> DataFrame:
    """Each row with its city's lat and lon; NULL for names that match no configured city."""
    rows = clean_stats(stats).select("id", "city", "timestamp", "aqi_mean", "temperature_mean")
    return rows.join(cities.select("city", "lat", "lon"), "city", "left").select(
        "id", "city", "timestamp", "aqi_mean", "temperature_mean", "lat", "lon")


def aqi_map_points(stats: DataFrame, cities: DataFrame) -> DataFrame:
    """One point per row of a known city, placed at its coordinates, sized by AQI."""
    rows = clean_stats(stats).select("id", "city", "timestamp", "aqi_mean")
    return rows.join(cities.select("city", "lat", "lon"), "city", "inner").select(
        "id", "city", "timestamp", "lat", "lon", "aqi_mean")


def temperature_series(stats: DataFrame) -> DataFrame:
    """One temperature line per city in time order, with each row's position in its line."""
    rows = clean_stats(stats).select("id", "city", "timestamp", "temperature_mean")
    numbered = ordered_index(rows, [F.col("timestamp"), F.col("id")], ["city"], name="seq")
    return numbered.select("id", "city", "timestamp", "temperature_mean", "seq")


def pollutants_long(stats: DataFrame) -> DataFrame:
    """Six rows per history row, one per pollutant, with its value."""
    rows = clean_stats(stats)
    return rows.unpivot(["id", "city", "timestamp"], POLLUTANT_MEANS, "pollutant", "value"
                        ).select("id", "city", "timestamp",
                                 F.regexp_replace("pollutant", "_mean$", "").alias("pollutant"),
                                 "value")


def pollutant_totals(stats: DataFrame) -> DataFrame:
    """Per city and pollutant: the stacked-bar height (a sum), the mean and the value count.

    Aggregated per city first, then unpivoted, so the six pollutants cost one pass.
    """
    rows = clean_stats(stats)
    agg = rows.groupBy("city").agg(
        *[F.sum(c).alias(f"total_{p}") for p, c in zip(POLLUTANTS, POLLUTANT_MEANS)],
        *[F.avg(c).alias(f"mean_{p}") for p, c in zip(POLLUTANTS, POLLUTANT_MEANS)],
        *[F.count(c).alias(f"n_{p}") for p, c in zip(POLLUTANTS, POLLUTANT_MEANS)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(f"total_{p}").alias("total"),
                 F.col(f"mean_{p}").alias("mean"), F.col(f"n_{p}").alias("n"))
        for p in POLLUTANTS]))
    return agg.select("city", stacked)


def latest_stats_per_city(stats: DataFrame) -> DataFrame:
    """The newest row of each city (greatest timestamp, then higher id)."""
    rows = clean_stats(stats)
    latest = rows.groupBy("city").agg(F.max_by(
        F.struct(*DASHBOARD_COLUMNS), F.struct("timestamp", "id")).alias("_row"))
    return latest.select("_row.*")


def stats_daily_rollup(stats: DataFrame) -> DataFrame:
    """Per city and UTC insert day: row count, means and the number of high-AQI rows."""
    rows = clean_stats(stats).withColumn("day", timestamp_day("timestamp"))
    return rows.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("aqi_mean").alias("aqi_mean"), F.avg("temperature_mean").alias("temperature_mean"),
        *[F.avg(c).alias(c) for c in POLLUTANT_MEANS],
        F.sum("high_aqi_hours").cast("bigint").alias("high_aqi_rows"))


def stats_main_pollutant_share(stats: DataFrame) -> DataFrame:
    """How often each stored main pollutant occurs per city, and its share of the city's rows.

    The window runs over the aggregated (city, pollutant) counts, a handful of rows per city.
    """
    counts = stats.groupBy("city", "main_pollutant").agg(F.count(F.lit(1)).alias("rows"))
    city_rows = F.sum("rows").over(Window.partitionBy("city"))
    return counts.select("city", "main_pollutant", "rows",
                         (F.col("rows") / city_rows).alias("share"))
