"""Readers for the service's raw tables, in batch and as streams.

Tables are Parquet datasets named `<name>.parquet` under a data folder, or a live Kafka topic.
Every reader declares its schema, so a changed file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.model import TABLE_SCHEMAS, TOPIC, TOPIC_RECORDS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic dump `air_messages`: one row per record, as a Kafka source yields it."""
    return read_table(spark, data_dir, "air_messages")


def published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that a job published to a folder, as topic records of one partition.

    Offsets follow the stored files, so they stay the same until the folder is written anew.
    """
    messages = spark.read.schema("key binary, value binary").parquet(folder)
    return messages.select(
        "key", "value", F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def read_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_quality_stats")


def read_poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poll_responses")


def city_dimension(spark: SparkSession, rows: list[tuple[str, float, float]] | None = None,
                   data_dir: str | None = None) -> DataFrame:
    """The configured cities with their coordinates, from a table or from caller-given rows."""
    if data_dir is not None:
        return read_cities(spark, data_dir)
    return spark.createDataFrame(rows or [], TABLE_SCHEMAS["cities"])


# --- streams ----------------------------------------------------------------------------------

def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """A raw table read as a file stream: each new Parquet file is a new batch of records.

    A trigger takes `max_files_per_trigger` files at most and leaves the rest to the next ones.
    A table is either a folder of Parquet files or a single file `<name>.parquet`; a file
    stream watches a folder, so a single file is watched through its folder and a name filter.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def kafka_source_options(bootstrap_servers: str, topic: str = TOPIC,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int = 50_000_000,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for `readStream.format("kafka")` subscribed to the readings topic.

    A stream fails when the topic no longer holds records that it hasn't read; a caller who
    accepts the loss can say so in `extra`."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }
    opts.update(extra or {})
    return opts


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                       **kwargs) -> DataFrame:
    """The live topic. Needs the Kafka connector on the classpath."""
    opts = kafka_source_options(bootstrap_servers, topic, **kwargs)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_sink_options(bootstrap_servers: str, topic: str = TOPIC) -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
