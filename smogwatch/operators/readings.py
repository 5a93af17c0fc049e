"""Topic records to typed readings, and the quarantine of records that cannot become one.

Each payload is parsed once. A record becomes a reading when its value is UTF-8 text holding a JSON object whose `city` is a JSON string and whose `timestamp` is a JSON integer.
Any other field that is missing, NULL, not finite or of the wrong JSON type is NULL in the reading.
Every record lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.codec import (
    city_is_string,
    city_text,
    reading_fields,
    with_json_object,
)
from smogwatch.functions.columns import epoch_day, utf8_text
from smogwatch.model import MESSAGE_DECODE, READING_COLUMNS


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode every topic record once, tagging each with a reject reason or NULL.

    Columns: partition, offset, received_at, value, reason, and the decoded `_doc` struct.
    The reason is the first that applies: 'unparseable' (NULL, empty, invalid UTF-8, not JSON or
    not an object), 'no_city' (missing, NULL or not a string), 'no_timestamp' (missing, NULL or
    not an integer).
    """
    step = messages.select(
        "partition", "offset", F.col("timestamp").alias("received_at"), "value",
        F.col("value").cast("string").alias("_text"))
    text, doc = F.col("_text"), F.col("_doc")
    step = with_json_object(step, "_doc", text, MESSAGE_DECODE)
    reason = (
        F.when(doc.isNull() | ~F.is_valid_utf8(text), F.lit("unparseable"))
        .when(~city_is_string(doc), F.lit("no_city"))
        .when(doc["timestamp"].isNull(), F.lit("no_timestamp")))
    return step.withColumn("reason", reason)


def decoded_readings(messages: DataFrame) -> DataFrame:
    """Readings with the extra fields some jobs need: received_at (broker time) and dt."""
    return decoded_readings_from(decode_records(messages))


def decoded_readings_from(decoded: DataFrame) -> DataFrame:
    """Readings from the output of `decode_records`."""
    dec = decoded.where(F.col("reason").isNull())
    doc = F.col("_doc")
    return dec.select(
        "partition", "offset", city_text(doc).alias("city"),
        doc["timestamp"].alias("timestamp"), *reading_fields(doc),
        "received_at", doc["air_quality"]["dt"].alias("dt"))


def flatten_readings(messages: DataFrame) -> DataFrame:
    """One typed flat reading per decodable record, repeats included."""
    return decoded_readings(messages).select(*READING_COLUMNS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Every record that cannot become a reading, with why and its payload as text."""
    return (decode_records(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "received_at", "reason",
                    utf8_text("value").alias("value")))


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add event_date, the UTC date of the reading time; NULL after 9999-12-31."""
    return readings.withColumn("event_date", epoch_day("timestamp"))
