"""JSON codec for topic messages, as column expressions.

Decoding parses each payload once with `from_json` against a declared schema (never an inferred
one). A field of the wrong JSON type becomes NULL and the rest of the object is kept, while a text
that isn't exactly one JSON object gives no object at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.columns import finite_or_null
from smogwatch.model import POLLUTANTS

STRICT_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
ENCODE_OPTIONS = {"ignoreNullFields": "false"}
SEAL = "_seal"


def sealed_array(text: Column, schema: T.StructType) -> Column:
    """A text parsed as the first element of an array whose second holds the text's hash.

    The parser stops after the first value of its input and ignores the rest. Within an array it has
    to read on: two elements, the second with the right hash, mean that the text was one value.
    """
    element = T.StructType([*schema.fields, T.StructField(SEAL, T.LongType())])
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":'), F.xxhash64(text).cast("string"), F.lit("}]")),
        T.ArrayType(element), STRICT_OPTIONS)


def opened(parsed: Column, text: Column) -> Column:
    """The object of a sealed array, or NULL if its text wasn't exactly one JSON object."""
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[SEAL] == F.xxhash64(text)), F.get(parsed, F.lit(0)))


def json_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that a text holds; NULL for any other text."""
    return opened(sealed_array(text, schema), text)


def with_json_object(rows: DataFrame, name: str, text: Column, schema: T.StructType) -> DataFrame:
    """Add `json_object` as a column that is parsed once, however often later steps use it."""
    # Later expressions aren't pushed through a generator, so they can't repeat the parse.
    parsed = rows.select("*", F.inline(F.array(F.struct(sealed_array(text, schema).alias("_parsed")))))
    return parsed.withColumn(name, opened(F.col("_parsed"), text)).drop("_parsed")


def city_is_string(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc["city"]) == F.lit("STRING"), F.lit(False))


def city_text(doc: Column) -> Column:
    return F.variant_get(doc["city"], "$", "string")


def reading_fields(doc: Column) -> list[Column]:
    """Measures of a decoded message, with numbers that aren't finite as NULL."""
    aq = doc["air_quality"]
    return [
        finite_or_null(doc["temperature"]).alias("temperature"),
        aq["main"]["aqi"].alias("aqi"),
        *[finite_or_null(aq["components"][p]).alias(p) for p in POLLUTANTS],
    ]


def message_struct(city: Column, timestamp: Column, temperature: Column, aqi: Column,
                   pollutants: dict[str, Column], dt: Column) -> Column:
    """The nested message of one reading, in the topic's layout."""
    return F.struct(
        city.cast("string").alias("city"),
        timestamp.cast("bigint").alias("timestamp"),
        temperature.cast("double").alias("temperature"),
        F.struct(
            F.struct(aqi.cast("int").alias("aqi")).alias("main"),
            F.struct(*[pollutants[p].cast("double").alias(p) for p in POLLUTANTS]
                     ).alias("components"),
            dt.cast("bigint").alias("dt"),
        ).alias("air_quality"),
    )


def encode_message(message: Column) -> Column:
    """Serialise a message struct to UTF-8 JSON bytes, writing NULL fields explicitly."""
    return F.to_json(message, ENCODE_OPTIONS).cast("binary")
