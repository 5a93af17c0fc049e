"""Structured Streaming jobs over the readings topic and the response landing table.

Every job reads its source as a stream with a declared schema and keeps its progress and state
in a checkpoint under the shared job folder, so a stopped job resumes where it stopped without
losing or double-counting a record. Sinks are exactly-once: the file sink's commit log, or
`foreachBatch` writes that overwrite the `batch_id=N` partition they own, so a replayed trigger
replaces its own output.

The query functions run their stream over what is available and return the stored result. With
`source=` a Kafka stream and `trigger={"processingTime": "1 minute"}` they run until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.columns import epoch_day, epoch_to_timestamp
from smogwatch.model import HIGH_AQI, MEASURES, READING_COLUMNS, READINGS, WINDOW_LIMITS
from smogwatch.operators import readings as rd
from smogwatch.operators import stats, windows
from smogwatch.sources.storage import job_dir, replace_partitions
from smogwatch.sources.tables import is_directory, stream_table, table_path

Trigger = dict[str, str]
MOST_AHEAD = "INTERVAL 1 DAY"
WINDOW_OUT = ["city", "window_start", "window_end"] + [f"avg_{m}" for m in MEASURES]


def _dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    return job_dir(spark, job, table_path(data_dir, table))


def run_stream(writer, checkpoint: str, trigger: Trigger | None = None, beside: tuple | None = None) -> None:
    """Run a configured stream writer over all available input, then stop.

    trigger: options of `DataStreamWriter.trigger`; with them the stream runs until someone stops
    it. beside: another writer and its checkpoint, which start and end with this one."""
    queries = [w.option("checkpointLocation", c).trigger(**(trigger or {"availableNow": True})).start()
               for w, c in [(writer, checkpoint), *([beside] if beside else [])]]
    try:
        for query in queries if trigger is None else queries[:1]:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def append_batches(path: str, partition_cols: tuple[str, ...] = ()
                   ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each micro-batch as partition batch_id=N, replacing
    that partition if the batch is replayed."""
    def write(df: DataFrame, batch_id: int) -> None:
        replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path,
                           ["batch_id", *partition_cols])
    return write


def last_per_key(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The latest logged version (greatest batch_id) of each key."""
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), F.col("batch_id")).alias("_row"))
    return latest.select("_row.*")


def topic_readings(records: DataFrame) -> DataFrame:
    """Readings of a stream of topic records, with received_at, dt and event_time."""
    return rd.decoded_readings(records).withColumn(
        "event_time", epoch_to_timestamp("timestamp"))


def _topic(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    return source if source is not None else stream_table(spark, data_dir, "air_messages")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream stored, with its declared schema; empty if it never stored a row."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def split_future(readings: DataFrame, base: str) -> tuple[DataFrame, tuple]:
    """Readings that may move a watermark: those at most MOST_AHEAD ahead of their broker time.

    A single time in milliseconds lies in a far century and would make every later reading late.
    Such readings go to `quarantine`, by the writer and checkpoint returned for `run_stream`."""
    future = ~F.coalesce(F.col("event_time") <= F.col("received_at") + F.expr(MOST_AHEAD), F.lit(False))
    writer = readings.where(future).writeStream.outputMode("append").format("parquet").option(
        "path", f"{base}/quarantine")
    return readings.where(~future), (writer, f"{base}/quarantine-checkpoint")


# --- sliding windows ----------------------------------------------------------------------

def _window_aggregate(readings: DataFrame) -> DataFrame:
    return windows.sliding_averages_by_window(readings, F.col("event_time"))


def run_window_updates(spark: SparkSession, data_dir: str, watermark: str | None = None,
                       source: DataFrame | None = None, job: str = "window_updates",
                       trigger: Trigger | None = None) -> str:
    """Keep 24-hour sliding averages per city as state and log, per trigger, the windows it
    changed with their current values and the trigger's batch_id. Without a watermark late
    readings always count and state is kept; with one, readings later than the watermark are
    dropped and closed windows are evicted. Returns the log's folder."""
    base = _dir(spark, job, data_dir, "air_messages")
    r, beside = topic_readings(_topic(spark, data_dir, source)), None
    if watermark:
        r, beside = split_future(r, base)
        r = r.withWatermark("event_time", watermark)
    agg = _window_aggregate(r)
    log = f"{base}/log"
    run_stream(agg.writeStream.outputMode("update").foreachBatch(append_batches(log)),
               f"{base}/checkpoint", trigger, beside)
    return log


def _log_schema() -> T.StructType:
    fields = [T.StructField("city", T.StringType()),
              T.StructField("window_start", T.TimestampType()),
              T.StructField("window_end", T.TimestampType()),
              *[T.StructField(f"avg_{m}", T.DoubleType()) for m in MEASURES],
              T.StructField("batch_id", T.LongType())]
    return T.StructType(fields)


def window_update_log(spark: SparkSession, data_dir: str, source: DataFrame | None = None,
                      trigger: Trigger | None = None) -> DataFrame:
    """Every logged window update: one row per trigger and changed window, with batch_id."""
    log = run_window_updates(spark, data_dir, source=source, trigger=trigger)
    return read_batches(spark, log, _log_schema()).select("batch_id", *WINDOW_OUT)


def stream_window_updates(spark: SparkSession, data_dir: str, source: DataFrame | None = None,
                          trigger: Trigger | None = None) -> DataFrame:
    """The current value of each window after the stream: the last update per key."""
    log = run_window_updates(spark, data_dir, source=source, trigger=trigger)
    updates = read_batches(spark, log, _log_schema())
    return last_per_key(updates, ["city", "window_start"], WINDOW_OUT)


def watermarked_window_updates(spark: SparkSession, data_dir: str,
                               watermark: str = "2 hours", source: DataFrame | None = None,
                               trigger: Trigger | None = None) -> DataFrame:
    """Sliding averages with an event-time watermark: readings later than the watermark are
    dropped and closed windows leave the state. The last update per window, with batch_id."""
    log = run_window_updates(spark, data_dir, watermark, source, "window_updates_wm", trigger)
    updates = read_batches(spark, log, _log_schema())
    return last_per_key(updates, ["city", "window_start"], [*WINDOW_OUT, "batch_id"])


def run_enriched_results(records: DataFrame, base: str, trigger: Trigger | None = None) -> DataFrame:
    """Append the windows that each micro-batch changes to the results table below `base`, enriched
    with correlations and threshold temperatures over that batch's windows, and with its batch_id."""
    spark = records.sparkSession
    agg = _window_aggregate(topic_readings(records))
    table, changed = f"{base}/results", f"{base}/changed_windows"
    store, store_changed = append_batches(table), append_batches(changed)

    def enrich(df: DataFrame, batch_id: int) -> None:
        store_changed(df, batch_id)  # the state is updated once, the windows are read twice
        rows = read_batches(df.sparkSession, changed, with_batch_id(agg.schema)).where(F.col("batch_id") == batch_id)
        store(windows.enrich_windows(rows.drop("batch_id")), batch_id)

    run_stream(agg.writeStream.outputMode("update").foreachBatch(enrich),
               f"{base}/checkpoint", trigger)
    enriched = windows.enrich_windows(spark.createDataFrame([], agg.schema)).schema
    return read_batches(spark, table, with_batch_id(enriched))


def stream_enriched_results(spark: SparkSession, data_dir: str,
                            source: DataFrame | None = None,
                            trigger: Trigger | None = None) -> DataFrame:
    """Per micro-batch, enrich the windows it changed with correlations and threshold
    temperatures computed over that batch's windows, and append them to the results table with
    the batch_id. Values depend on batch boundaries by design."""
    base = _dir(spark, "enriched_results", data_dir, "air_messages")
    return run_enriched_results(_topic(spark, data_dir, source), base, trigger)


def stream_threshold_alerts(spark: SparkSession, data_dir: str, watermark: str = "2 hours",
                            source: DataFrame | None = None,
                            trigger: Trigger | None = None) -> DataFrame:
    """Emit each 24-hour window once, when the watermark closes it, for every measure whose
    window average reaches its limit."""
    base = _dir(spark, "threshold_alerts", data_dir, "air_messages")
    r, beside = split_future(topic_readings(_topic(spark, data_dir, source)), base)
    alerts = windows.threshold_violation_windows(
        _window_aggregate(r.withWatermark("event_time", watermark)), WINDOW_LIMITS)
    out = f"{base}/alerts"
    run_stream(alerts.writeStream.outputMode("append").format("parquet").option("path", out),
               f"{base}/checkpoint", trigger, beside)
    return read_batches(spark, out, alerts.schema)


# --- per-reading streams ------------------------------------------------------------------

def stream_high_aqi_alerts(spark: SparkSession, data_dir: str, limit: int = HIGH_AQI,
                           source: DataFrame | None = None,
                           trigger: Trigger | None = None) -> DataFrame:
    """One alert per incoming reading whose AQI reaches the limit, written exactly once."""
    base = _dir(spark, "high_aqi_alerts", data_dir, "air_messages")
    r = topic_readings(_topic(spark, data_dir, source))
    alerts = r.where(F.col("aqi") >= F.lit(limit)).select(
        "partition", "offset", "city", "event_time", "aqi", "received_at")
    out = f"{base}/alerts"
    run_stream(alerts.writeStream.outputMode("append").format("parquet").option("path", out),
               f"{base}/checkpoint", trigger)
    return read_batches(spark, out, alerts.schema)


def stream_raw_archive(spark: SparkSession, data_dir: str,
                       source: DataFrame | None = None,
                       trigger: Trigger | None = None) -> DataFrame:
    """Append decoded readings to the archive partitioned by UTC event date, each exactly once."""
    base = _dir(spark, "raw_archive_stream", data_dir, "air_messages")
    r = rd.with_event_date(rd.flatten_readings(_topic(spark, data_dir, source)))
    out = f"{base}/readings"
    run_stream(r.writeStream.outputMode("append").format("parquet").option("path", out)
               .partitionBy("event_date"), f"{base}/checkpoint", trigger)
    schema = T.StructType([*READINGS.fields, T.StructField("event_date", T.DateType())])
    return read_batches(spark, out, schema).select(*schema.fieldNames())


def stream_reading_stats(spark: SparkSession, data_dir: str,
                         source: DataFrame | None = None,
                         trigger: Trigger | None = None) -> DataFrame:
    """Append one statistics row per message, with no state across messages, and quarantine
    the records that cannot become a reading. Both writes of a trigger are replaced together
    if the trigger is replayed. Each decodes the records for itself; decoded records are several
    times larger than the topic, so they aren't kept."""
    base = _dir(spark, "reading_stats_stream", data_dir, "air_messages")
    records = _topic(spark, data_dir, source)
    stats_path, rejects_path = f"{base}/air_quality_stats", f"{base}/message_rejects"
    write_stats, write_rejects = append_batches(stats_path), append_batches(rejects_path)

    def process(df: DataFrame, batch_id: int) -> None:
        write_rejects(rd.message_rejects(df), batch_id)
        write_stats(stats.reading_stats(rd.flatten_readings(df)), batch_id)

    run_stream(records.writeStream.foreachBatch(process), f"{base}/checkpoint", trigger)
    schema = stats.reading_stats(spark.createDataFrame([], READINGS)).schema
    return read_batches(spark, stats_path, schema).select(*stats.READING_STATS_COLUMNS)


# --- running per-key state ----------------------------------------------------------------

def _run_keyed_updates(spark: SparkSession, data_dir: str, job: str, updates: DataFrame,
                       trigger: Trigger | None) -> str:
    base = _dir(spark, job, data_dir, "air_messages")
    log = f"{base}/log"
    run_stream(updates.writeStream.outputMode("update").foreachBatch(append_batches(log)),
               f"{base}/checkpoint", trigger)
    return log


def stream_latest_per_city(spark: SparkSession, data_dir: str,
                           source: DataFrame | None = None,
                           trigger: Trigger | None = None) -> DataFrame:
    """The latest reading of each city (greatest time, then broker time, partition, offset),
    kept as per-city state; the final state is read as the last update per city."""
    r = topic_readings(_topic(spark, data_dir, source))
    latest = r.groupBy("city").agg(F.max_by(
        F.struct(*READING_COLUMNS),
        F.struct("timestamp", "received_at", "partition", "offset")).alias("_row")
    ).select("_row.*")
    log = _run_keyed_updates(spark, data_dir, "latest_per_city", latest, trigger)
    return last_per_key(read_batches(spark, log, with_batch_id(latest.schema)), ["city"], list(READING_COLUMNS))


def stream_city_running_stats(spark: SparkSession, data_dir: str,
                              source: DataFrame | None = None,
                              trigger: Trigger | None = None) -> DataFrame:
    """Descriptive statistics per city over everything received so far; no reading is late."""
    r = rd.flatten_readings(_topic(spark, data_dir, source))
    running = stats.city_stats_summary(r)
    log = _run_keyed_updates(spark, data_dir, "city_running_stats", running, trigger)
    return last_per_key(read_batches(spark, log, with_batch_id(running.schema)), ["city"], running.columns)


def stream_daily_city_stats(spark: SparkSession, data_dir: str,
                            source: DataFrame | None = None,
                            trigger: Trigger | None = None) -> DataFrame:
    """Descriptive statistics per city and UTC day, updated as readings arrive, late included."""
    r = rd.flatten_readings(_topic(spark, data_dir, source))
    dated = r.withColumn("day", epoch_day("timestamp")).where(F.col("day").isNotNull())
    daily = stats.group_statistics(dated, ["city", "day"])
    log = _run_keyed_updates(spark, data_dir, "daily_city_stats", daily, trigger)
    return last_per_key(read_batches(spark, log, with_batch_id(daily.schema)), ["city", "day"], daily.columns)
