"""Repairs of readings: numbers sent as text, times in milliseconds, misspelt city names.

A payload is parsed a second time only if it may hold a number in quotes. Names are matched once
each, not once a reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.codec import STRICT_OPTIONS, city_text, reading_fields
from smogwatch.functions.columns import finite_or_null, utf8_text
from smogwatch.model import MEASURES, POLLUTANTS, READING_COLUMNS
from smogwatch.operators.history import match_cities
from smogwatch.operators.quality import dedup_readings
from smogwatch.operators.readings import decode_records

#: Epoch values from here on are milliseconds.
MILLISECONDS = 100_000_000_000
INTEGER = "-?(?:0|[1-9][0-9]*)"
NUMBER = INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
#: A text without a match has no number in quotes; a backslash may stand for any character.
QUOTED_NUMBER = r'(?U)"\s*[-0-9]|\\'
#: The numbers of a message as text, whether they were sent in quotes or not.
AS_TEXT = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("temperature", T.StringType()),
    T.StructField("air_quality", T.StructType([
        T.StructField("main", T.StructType([T.StructField("aqi", T.StringType())])),
        T.StructField("components", T.StructType([T.StructField(p, T.StringType()) for p in POLLUTANTS]))]))])


def number_in(text: Column, pattern: str, kind: str) -> Column:
    """The number that a text holds, outer white space aside; NULL for any other text."""
    found = F.regexp_extract(text, rf"(?U)^\s*({pattern})\s*$", 1)
    return F.when(found != "", found.try_cast(kind))


def repaired_records(messages: DataFrame) -> DataFrame:
    """Every topic record with repaired numbers and times.

    Columns: those of a reading, with the city as sent in `name`; received_at; `changed`, whether a number
    or the time was repaired; and for records that still give no reading, reason and value.
    """
    records, doc = decode_records(messages), F.col("_doc")
    quoted = F.when(F.col("_text").rlike(QUOTED_NUMBER), F.col("_text"))
    # Behind a generator the second parse runs once, however many fields come from it.
    records = records.select("*", F.inline(F.array(F.struct(F.from_json(quoted, AS_TEXT, STRICT_OPTIONS).alias("_said")))))
    said, air = F.col("_said"), F.col("_said")["air_quality"]
    texts = {"temperature": said["temperature"], "aqi": air["main"]["aqi"], **{p: air["components"][p] for p in POLLUTANTS}}
    sent = dict(zip(MEASURES, reading_fields(doc)))
    measures = {m: F.coalesce(sent[m], number_in(text, INTEGER, "int") if m == "aqi" else
                              finite_or_null(number_in(text, NUMBER, "double"))) for m, text in texts.items()}
    records = records.withColumn("_sent_at", F.coalesce(doc["timestamp"], number_in(said["timestamp"], INTEGER, "bigint")))
    time = F.expr(f"IF(_sent_at >= {MILLISECONDS}, _sent_at div 1000, _sent_at)")
    same = time.eqNullSafe(doc["timestamp"])
    for m in MEASURES:
        same &= measures[m].eqNullSafe(sent[m])
    reason = F.when((F.col("reason") != "no_timestamp") | F.col("_sent_at").isNull(), F.col("reason"))
    return records.select(
        "partition", "offset", "received_at", city_text(doc).alias("name"), time.alias("timestamp"),
        *[measures[m].alias(m) for m in MEASURES], (~same).alias("changed"), reason.alias("reason"),
        F.when(reason.isNotNull(), utf8_text("value")).alias("value"))


def remaining_rejects(repaired: DataFrame) -> DataFrame:
    """Records that give no reading even after repairs."""
    return repaired.where("reason IS NOT NULL").select("partition", "offset", "received_at", "reason", "value")


def clean_readings(repaired: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings with configured city names, each observation once.

    repaired: output of `repaired_records`, best stored, since names are matched before readings are read
    again. `repaired` in the result tells whether anything differs from what was sent.
    """
    readings = repaired.where("reason IS NULL")
    names = match_cities(readings.select("name").distinct(), cities).where("city IS NOT NULL AND city != name")
    named = readings.join(names, "name", "left").withColumn("repaired", F.col("changed") | F.col("city").isNotNull())
    return dedup_readings(named.withColumn("city", F.coalesce("city", "name")), "repaired").select(
        *READING_COLUMNS, "repaired")
