"""Landed HTTP responses to readings: pair each poll's two responses, accept or reject it.

A poll asks two endpoints, `air` and `weather`; its responses share (poll_id, city) and may land
in any order, twice, or not at all. One aggregation per poll gathers its distinct responses, so
the work shuffles on the poll key, which spreads evenly however skewed the cities are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.codec import encode_message, json_object, message_struct, with_json_object
from smogwatch.functions.columns import epoch_day, finite_or_null
from smogwatch.model import POLLUTANTS

POLL_KEY = ["poll_id", "city"]
ACCEPTED_COLUMNS = ["poll_id", "city", "timestamp", "temperature", "aqi", *POLLUTANTS, "dt"]

#: What a reading takes from the bodies of both endpoints.
BODY = T.StructType([
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField("components", T.StructType(
            [T.StructField(p, T.DoubleType()) for p in POLLUTANTS])),
        T.StructField("dt", T.LongType()),
    ]))),
    T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())])),
])
ANY_LIST = T.StructType([T.StructField("list", T.ArrayType(T.StringType()))])


def with_bodies(responses: DataFrame, schema: T.StructType = BODY, more: dict[str, Column] | None = None) -> DataFrame:
    """Add what successful responses hold: has_reading, first (the first air reading) and temp.

    schema: what to read of a body, BODY at least. more: other values to take from `_body`, by name.
    Only lists without a typed element are read again, to see whether they have any at all."""
    body = F.when(F.coalesce(F.col("status_code") == 200, F.lit(True)), F.col("body"))
    is_air, found = F.col("endpoint") == "air", F.col("_body")["list"]
    anything = F.size(json_object(body, ANY_LIST)["list"]) > 0
    return with_json_object(responses, "_body", body, schema).select(
        *responses.columns,
        F.when(is_air, F.coalesce(F.when(F.size(found) > 0, F.lit(True)), anything, F.lit(False))).alias("has_reading"),
        F.when(is_air, F.get(found, F.lit(0))).alias("first"),
        F.when(F.col("endpoint") == "weather", finite_or_null(F.col("_body")["main"]["temp"])).alias("temp"),
        *[value.alias(name) for name, value in (more or {}).items()])


def pair_responses(responses: DataFrame) -> DataFrame:
    """One row per (poll_id, city): how many distinct responses each endpoint gave, the single
    response of each endpoint when there is exactly one, and the latest poll time."""
    distinct = responses.dropDuplicates()
    is_air = F.col("endpoint") == "air"
    is_weather = F.col("endpoint") == "weather"
    response = F.struct("status_code", "body")
    return distinct.groupBy(*POLL_KEY).agg(
        F.count_if(is_air).alias("air_responses"),
        F.count_if(is_weather).alias("weather_responses"),
        F.max(F.when(is_air, response)).alias("air"),
        F.max(F.when(is_weather, response)).alias("weather"),
        F.max(F.when(is_air, F.col("polled_at"))).alias("air_polled_at"),
        F.max(F.when(is_weather, F.col("polled_at"))).alias("weather_polled_at"),
        F.max("polled_at").alias("polled_at"))


def classify_polls(responses: DataFrame, schema: T.StructType = BODY, more: dict[str, Column] | None = None) -> DataFrame:
    """Per poll: the first reason it fails (NULL when accepted) and the decoded first reading, with
    other values of its responses if `more` asks for them (see `with_bodies`).

    Bodies are decoded before the one shuffle, which carries a digest in their place. Rows that
    repeat a response have its digest; an endpoint with two digests has conflicting responses.
    """
    is_air, is_weather = F.col("endpoint") == "air", F.col("endpoint") == "weather"
    decoded = with_bodies(responses, schema, more).select(
        *POLL_KEY, "endpoint", "polled_at", "status_code",
        F.struct("polled_at", "status_code", F.sha2("body", 256).alias("body")).alias("_digest"),
        F.col("has_reading").alias("_has_reading"), F.col("first").alias("_first"), F.col("temp").alias("_temp"),
        *(more or ()))

    def single(endpoint: Column) -> Column:
        digest = F.when(endpoint, F.col("_digest"))
        return F.min(digest) == F.max(digest)

    polls = decoded.groupBy(*POLL_KEY).agg(
        F.max("polled_at").alias("polled_at"),
        single(is_air).alias("_one_air"), single(is_weather).alias("_one_weather"),
        F.max(F.when(is_air, F.col("status_code"))).alias("_air_status"),
        F.max(F.when(is_weather, F.col("status_code"))).alias("_weather_status"),
        F.max("_has_reading").alias("_has_reading"), F.max("_first").alias("_first"),
        F.max("_temp").alias("_temp"), *[F.max(name).alias(name) for name in more or ()])
    one_air, one_weather = F.col("_one_air"), F.col("_one_weather")
    reason = (F.when(one_air.isNull(), F.lit("missing_air"))
              .when(one_weather.isNull(), F.lit("missing_weather"))
              .when(~one_air | ~one_weather, F.lit("conflicting"))
              .when(F.col("_air_status") != 200, F.lit("air_status"))
              .when(F.col("_weather_status") != 200, F.lit("weather_status"))
              .when(~F.col("_has_reading"), F.lit("empty_list")))
    return polls.select(
        *POLL_KEY, "polled_at", F.when(one_air, F.col("_air_status")).alias("air_status"),
        F.when(one_weather, F.col("_weather_status")).alias("weather_status"),
        reason.alias("reason"), "_first", "_temp", *(more or ()))


def accepted_polls(classified: DataFrame, *more: str) -> DataFrame:
    """One reading per accepted poll, from the first element of the air list. more: columns to keep."""
    first = F.col("_first")
    return classified.where(F.col("reason").isNull()).select(
        *POLL_KEY, F.col("polled_at").alias("timestamp"), F.col("_temp").alias("temperature"),
        first["main"]["aqi"].alias("aqi"),
        *[finite_or_null(first["components"][p]).alias(p) for p in POLLUTANTS],
        first["dt"].alias("dt"), *more)


def rejected_polls(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        *POLL_KEY, "polled_at", "air_status", "weather_status", "reason")


def ingest_polls(responses: DataFrame) -> DataFrame:
    return accepted_polls(classify_polls(responses))


def poll_rejects(responses: DataFrame) -> DataFrame:
    return rejected_polls(classify_polls(responses))


def poll_messages(accepted: DataFrame) -> DataFrame:
    """Accepted polls as keyless topic records whose value is the reading's JSON message."""
    msg = message_struct(
        F.col("city"), F.col("timestamp"), F.col("temperature"), F.col("aqi"),
        {p: F.col(p) for p in POLLUTANTS}, F.col("dt"))
    return accepted.select(F.lit(None).cast("binary").alias("key"),
                           encode_message(msg).alias("value"))


def poll_success_rates(responses: DataFrame) -> DataFrame:
    """Per city and UTC day of the poll's latest response: polls, accepted, rejected, HTTP
    failures and the success rate."""
    classified = classify_polls(responses)
    return (classified.withColumn("day", epoch_day("polled_at"))
            .groupBy("city", "day")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reason").isin("air_status", "weather_status"))
                  .alias("http_failures"))
            .select("city", "day", "polls", "accepted",
                    (F.col("polls") - F.col("accepted")).alias("rejected"), "http_failures",
                    (F.col("accepted") / F.col("polls")).alias("success_rate")))
