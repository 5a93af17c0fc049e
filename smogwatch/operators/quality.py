"""Checks on the topic and its readings: duplicates, lateness, gaps, partitions, unknown cities.

Every check aggregates before it joins or ranks, so a city, a partition or a group of copies
holding a large share of the records adds one partial row per task to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.codec import STRICT_OPTIONS, city_is_string
from smogwatch.functions.columns import finite_or_null, timestamp_day, timestamp_epoch_seconds, utf8_text
from smogwatch.model import MEASURES, POLLUTANTS, READING_COLUMNS
from smogwatch.operators.ordering import with_next
from smogwatch.operators.readings import decode_records

DAY = 86400
HOUR = 3600


#: The fields of a message, each with the objects above it.
FIELD_PLACES = {"city": (), "timestamp": (), "temperature": (), "aqi": ("air_quality", "main"),
                **{p: ("air_quality", "components") for p in POLLUTANTS}}
FIELD_STATES = ("usable", "missing", "null_values", "nan_values", "wrong_type")
KEYS = "map<string,string>"
#: How a bare NaN reads as text; a string's own quotes are gone.
BARE_NAN = '"NaN"'


def field_quality_report(messages: DataFrame) -> DataFrame:
    """Per arrival day and message field: how many records hold a usable value, none (missing key, or
    no object where the field belongs), an explicit NULL, a bare NaN, or anything else.

    Counts every record that holds a JSON object, readings or not, repeats included.
    """
    doc, text = F.col("_doc"), F.col("_text")
    records = decode_records(messages).where("reason IS NULL OR reason != 'unparseable'").withColumn(
        "_top", F.from_json(text, KEYS, STRICT_OPTIONS)).withColumn(
        "_air", F.from_json(text, f"air_quality struct<main {KEYS}, components {KEYS}>", STRICT_OPTIONS)["air_quality"])

    def state(field: str, above: tuple[str, ...]) -> Column:
        keys, value = F.col("_air")[above[-1]] if above else F.col("_top"), doc
        for name in (*above, field):
            value = value[name]
        usable = (city_is_string(doc) if field == "city" else
                  value.isNotNull() if field in ("timestamp", "aqi") else finite_or_null(value).isNotNull())
        return (F.when(usable, "usable")
                .when(~F.coalesce(F.map_contains_key(keys, F.lit(field)), F.lit(False)), "missing")
                .when(keys[field].isNull(), "null_values")
                .when(keys[field] == BARE_NAN, "nan_values").otherwise("wrong_type"))

    fields = F.inline(F.array(*[F.struct(F.lit(field).alias("field"), state(field, above).alias("_state"))
                                for field, above in FIELD_PLACES.items()]))
    return records.select(timestamp_day("received_at").alias("day"), fields).groupBy("day", "field").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col("_state") == name).alias(name) for name in FIELD_STATES])


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads, compared as exact bytes, held by more than one record."""
    groups = (messages.where(F.col("value").isNotNull())
              .groupBy("value")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
              .where(F.col("copies") > 1))
    return groups.select(utf8_text("value").alias("value"), "copies", "first_seen", "last_seen")


def dedup_readings(readings: DataFrame, *more: str) -> DataFrame:
    """One reading per group of copies (same city, time and eight measures, NULLs equal):
    the earliest-arriving copy (broker time, then partition, then offset), with the group size.

    `readings` must carry received_at. more: other columns of that copy to keep.
    """
    keys = ["city", "timestamp", *MEASURES]
    first = (readings.groupBy(*keys)
             .agg(F.min(F.struct("received_at", "partition", "offset", *more)).alias("_first"),
                  F.count(F.lit(1)).alias("copies")))
    return first.select("_first.partition", "_first.offset", *keys, "copies", *[f"_first.{c}" for c in more]).select(
        *READING_COLUMNS, "copies", *more)


def arrival_lateness(readings: DataFrame) -> DataFrame:
    """Per city: how late readings reach the topic relative to their own time."""
    lag = timestamp_epoch_seconds("received_at") - F.col("timestamp")
    return (readings.select("city", lag.alias("lag"))
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("lag") > HOUR).alias("late_1h"),
                 F.count_if(F.col("lag") > DAY).alias("late_24h"),
                 F.count_if(F.col("lag") < 0).alias("ahead"),
                 F.max("lag").alias("max_lag_seconds")))


def unknown_cities(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Reading cities that equal no configured city exactly; aggregated before the anti-join."""
    per_city = readings.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    return per_city.join(cities.select("city"), "city", "left_anti")


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range and gaps, tombstones, arrival span."""
    return (messages.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.min("timestamp").alias("first_received"),
                 F.max("timestamp").alias("last_received"))
            .select("partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("missing_offsets"),
                    "tombstones", "first_received", "last_received"))


def repeated_observations(readings: DataFrame) -> DataFrame:
    """Upstream observation hours (dt) counted by more than one reading of a city.

    Two aggregation levels replace a distinct count of measure combinations.
    `readings` must carry dt.
    """
    variants = (readings.where(F.col("dt").isNotNull())
                .groupBy("city", "dt", *MEASURES)
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    return (variants.groupBy("city", "dt")
            .agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("variants"),
                 F.min("_first").alias("first_timestamp"),
                 F.max("_last").alias("last_timestamp"))
            .where(F.col("readings") > 1))


def observation_staleness(readings: DataFrame) -> DataFrame:
    """Per city: age of the upstream observation (timestamp - dt) when each reading was taken."""
    stale = (F.col("timestamp") - F.col("dt")).alias("staleness")
    return (readings.where(F.col("dt").isNotNull()).select("city", stale)
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("staleness").alias("mean_staleness_seconds"),
                 F.max("staleness").alias("max_staleness_seconds"),
                 F.count_if(F.col("staleness") > HOUR).alias("stale_over_1h"),
                 F.count_if(F.col("staleness") < 0).alias("future_dt")))


def reading_gaps(readings: DataFrame, min_gap: int = HOUR) -> DataFrame:
    """Per city: consecutive distinct reading times more than `min_gap` seconds apart."""
    times = readings.select("city", "timestamp").distinct()
    paired = with_next(times, [F.col("timestamp")], ["city"], ["timestamp"])
    gaps = paired.where(F.col("next_timestamp").isNotNull()).select(
        "city", F.col("timestamp").alias("gap_start"),
        F.col("next_timestamp").alias("gap_end"),
        (F.col("next_timestamp") - F.col("timestamp")).alias("gap_seconds"))
    return gaps.where(F.col("gap_seconds") > F.lit(min_gap))


def latest_reading_per_city(readings: DataFrame) -> DataFrame:
    """Per city, the reading with the greatest time, ties to the later broker time, then the
    higher partition and offset. `readings` must carry received_at."""
    latest = readings.groupBy("city").agg(F.max_by(
        F.struct(*READING_COLUMNS),
        F.struct("timestamp", "received_at", "partition", "offset")).alias("_row"))
    return latest.select("_row.*")
