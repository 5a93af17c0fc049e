"""Schemas, measure lists and default limits shared by every job.

Every table is read with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Pollutants reported by the air endpoint, in the order that breaks ties
# when naming the main pollutant.
POLLUTANTS: tuple[str, ...] = ("co", "no2", "o3", "so2", "pm2_5", "pm10")

# All measures of a reading: temperature, the air quality index, then the pollutants.
MEASURES: tuple[str, ...] = ("temperature", "aqi") + POLLUTANTS

# Inclusive limits on 24-hour window averages, in the order the results table lists them,
# with the name of the column that holds the mean temperature of the qualifying windows.
WINDOW_LIMITS: tuple[tuple[str, float, str], ...] = (
    ("aqi", 100.0, "moderate_aqi_temp_threshold"),
    ("so2", 80.0, "high_so2_temp_threshold"),
    ("no2", 70.0, "high_no2_temp_threshold"),
    ("pm10", 50.0, "high_pm10_temp_threshold"),
    ("pm2_5", 25.0, "high_pm2_5_temp_threshold"),
    ("o3", 100.0, "high_o3_temp_threshold"),
    ("co", 9400.0, "high_co_temp_threshold"),
)

# A reading counts as high when its AQI reaches this value.
HIGH_AQI = 4

TOPIC = "air_quality_data"
RESULTS_TABLE = "air_quality_results"
STATS_TABLE = "air_quality_stats"

HOUR = 3600
DAY = 86400
WINDOW_SECONDS = DAY
SLIDE_SECONDS = HOUR

# Largest whole-second epoch value that a Spark timestamp can hold, and the last epoch day
# that has a date (9999-12-31).
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854
MAX_EPOCH_DAY = 2_932_896
MIN_EPOCH_DAY = -719_162

# --- raw tables -----------------------------------------------------------------------------

CITIES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# A topic as a Kafka source yields it.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

POLL_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("polled_at", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STATS_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature_mean", T.DoubleType()),
    T.StructField("temperature_min", T.DoubleType()),
    T.StructField("temperature_max", T.DoubleType()),
    T.StructField("aqi_mean", T.DoubleType()),
    T.StructField("aqi_min", T.IntegerType()),
    T.StructField("aqi_max", T.IntegerType()),
    *[T.StructField(f"{p}_mean", T.DoubleType()) for p in POLLUTANTS],
    T.StructField("main_pollutant", T.StringType()),
    T.StructField("temp_aqi_correlation", T.DoubleType()),
    T.StructField("high_aqi_hours", T.IntegerType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "cities": CITIES,
    "air_messages": TOPIC_RECORDS,
    "poll_responses": POLL_RESPONSES,
    "air_quality_stats": STATS_HISTORY,
}

# --- the message layout ---------------------------------------------------------------------

# The JSON document of one reading as the topic carries it. `city` is decoded as a VARIANT so
# that a non-string JSON value can be told apart from a string; every other field has its
# final type, so a value of the wrong JSON type decodes to NULL without losing the record.
MESSAGE_DECODE = T.StructType([
    T.StructField("city", T.VariantType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("air_quality", T.StructType([
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField("components", T.StructType(
            [T.StructField(p, T.DoubleType()) for p in POLLUTANTS])),
        T.StructField("dt", T.LongType()),
    ])),
])

# The message as it is published: the same document with a string city.
MESSAGE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("air_quality", T.StructType([
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField("components", T.StructType(
            [T.StructField(p, T.DoubleType()) for p in POLLUTANTS])),
        T.StructField("dt", T.LongType()),
    ])),
])

# --- derived tables -------------------------------------------------------------------------

READING_COLUMNS: tuple[str, ...] = ("partition", "offset", "city", "timestamp") + MEASURES

READINGS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("aqi", T.IntegerType()),
    *[T.StructField(p, T.DoubleType()) for p in POLLUTANTS],
])
