"""Daily history of each configured city, from stored statistics and topic readings together.

Rows are summed per name and day first. Names are matched to cities after that, so the matching sees
each spelling once a day however many readings carry it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.columns import epoch_day, nan_to_null, timestamp_day
from smogwatch.model import HIGH_AQI, MEASURES

COUNTS = ["history_rows", "topic_rows", "high_aqi_rows"]


def plain_name(name: str | None) -> str | None:
    """A name in lower case without accents and outer white space."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).strip()


@F.pandas_udf(T.StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def daily_sums(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Per name and UTC day: row counts, and each measure's sum and number of values.

    Readings without a date that a calendar holds are left out."""
    zero, one = F.lit(0), F.lit(1)
    stored = history.select(
        F.col("city").alias("name"), timestamp_day("timestamp").alias("day"), one.alias("history_rows"),
        zero.alias("topic_rows"), F.col("high_aqi_hours").alias("high_aqi_rows"),
        *[nan_to_null(F.col(f"{m}_mean")).alias(m) for m in MEASURES])
    received = readings.select(
        F.col("city").alias("name"), epoch_day("timestamp").alias("day"), zero.alias("history_rows"),
        one.alias("topic_rows"), F.when(F.col("aqi") >= HIGH_AQI, 1).otherwise(0).alias("high_aqi_rows"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES])
    return stored.unionByName(received).where(F.col("day").isNotNull()).groupBy("name", "day").agg(
        *[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in COUNTS],
        *[F.sum(m).alias(f"sum_{m}") for m in MEASURES], *[F.count(m).alias(f"n_{m}") for m in MEASURES])


def match_cities(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the configured city that a name stands for: the same name, else the first in code-point
    order that is equal without case, accents and outer white space, else NULL."""
    exact = cities.select(F.col("city").alias("name"), F.col("city").alias("_exact")).distinct()
    plain = cities.groupBy(plain_names("city").alias("_plain")).agg(F.min("city").alias("_alike"))
    return (daily.withColumn("_plain", plain_names("name")).join(exact, "name", "left").join(plain, "_plain", "left")
            .withColumn("city", F.coalesce("_exact", "_alike")).drop("_plain", "_exact", "_alike"))


def unknown_names(matched: DataFrame) -> DataFrame:
    """Names that belong to no configured city, with their row counts."""
    return matched.where(F.col("city").isNull()).groupBy("name").agg(
        F.sum("history_rows").alias("history_rows"), F.sum("topic_rows").alias("topic_rows"))


def city_history(matched: DataFrame) -> DataFrame:
    """Per configured city and day: row counts, and means in which each row weighs once."""
    return matched.where(F.col("city").isNotNull()).groupBy("city", "day").agg(
        F.sum("history_rows").alias("history_rows"), F.sum("topic_rows").alias("topic_rows"),
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"{m}_mean") for m in MEASURES],
        F.sum("high_aqi_rows").alias("high_aqi_rows"))
