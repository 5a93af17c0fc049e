"""Batch jobs that store what they compute: results, quarantines, archives, merged statistics,
published messages and dashboard datasets.

Each job takes a SparkSession and the folder of raw tables, writes under the shared job folder
(see `smogwatch.sources.storage`) unless given another target, and returns the stored rows read
back, so what a caller sees is what the table holds. Every job can be rerun: it replaces its own
output rather than appending to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.model import READINGS, RESULTS_TABLE, STATS_TABLE, TOPIC
from smogwatch.operators import cleaning, forecast, history, polls, profiles, readings, serving, stats, trends, windows
from smogwatch.sources.storage import (
    TableTarget,
    job_dir,
    merge_snapshot,
    read_target,
    replace_partitions,
    write_table,
)
from smogwatch.sources.tables import (
    kafka_sink_options,
    published_records,
    read_cities,
    read_messages,
    read_poll_responses,
    read_stats_history,
    table_path,
)

#: Records of a topic partition that a merge of the statistics table writes together.
MERGED_OFFSETS = 10_000_000
ARCHIVE_SCHEMA = T.StructType([*READINGS.fields, T.StructField("event_date", T.DateType())])


def _job_dir(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    return job_dir(spark, job, *[table_path(data_dir, t) for t in tables])


def store_window_results(records: DataFrame, results: TableTarget, quarantine: TableTarget) -> DataFrame:
    """Store the undecodable records of a topic, and the enriched windows of all others.

    Each of the two writes decodes the topic for itself; keeping it decoded would take more room
    than the topic.
    """
    write_table(readings.message_rejects(records), quarantine, mode="overwrite")
    enriched = windows.enrich_windows(windows.sliding_averages(readings.flatten_readings(records)))
    write_table(enriched, results, mode="overwrite")
    return read_target(records.sparkSession, results).select(*enriched.columns)


def window_results_job(spark: SparkSession, data_dir: str,
                       results: TableTarget | None = None,
                       quarantine: TableTarget | None = None) -> DataFrame:
    """All topic records as one batch: quarantine the undecodable ones, compute 24-hour sliding
    averages per city enriched with the city's correlations and threshold temperatures, and
    store them as the results table (created from the output schema if absent)."""
    base = _job_dir(spark, "window_results", data_dir, "air_messages")
    return store_window_results(
        read_messages(spark, data_dir), results or TableTarget(path=f"{base}/{RESULTS_TABLE}"),
        quarantine or TableTarget(path=f"{base}/message_rejects"))


def raw_readings_archive(spark: SparkSession, data_dir: str,
                         archive_path: str | None = None) -> DataFrame:
    """Store every decoded reading, partitioned by UTC event date. A rerun replaces the
    partitions it writes, so the archive holds each record once."""
    path = archive_path or f"{_job_dir(spark, 'raw_archive', data_dir, 'air_messages')}/readings"
    dated = readings.with_event_date(readings.flatten_readings(read_messages(spark, data_dir)))
    replace_partitions(dated.hint("rebalance", "event_date"), path, ["event_date"])
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.fieldNames())


def stats_backfill_merge(spark: SparkSession, data_dir: str,
                         table_path_: str | None = None) -> DataFrame:
    """Recompute the per-message statistics row of every retained topic record and upsert the
    rows into the statistics table keyed by (partition, offset): present keys are replaced, new
    keys inserted, other keys untouched. A rerun leaves the same rows."""
    path = table_path_ or f"{_job_dir(spark, 'stats_merge', data_dir, 'air_messages')}/{STATS_TABLE}"
    rows = stats.reading_stats(readings.flatten_readings(read_messages(spark, data_dir)))
    block = F.concat_ws("-", "partition", F.expr(f"offset div {MERGED_OFFSETS}"))
    return merge_snapshot(spark, path, rows, ["partition", "offset"], block)


def ingest_polls(spark: SparkSession, data_dir: str, topic_path: str | None = None,
                 kafka_servers: str | None = None,
                 quarantine: TableTarget | None = None) -> DataFrame:
    """Turn landed responses into one reading per accepted poll, publish each as a JSON message
    in the topic layout, and quarantine every other poll with its reason.

    Messages go to Kafka when `kafka_servers` is given, else to a Parquet folder of topic
    records. The batch run replaces what an earlier run of the same job published.
    """
    base = _job_dir(spark, "ingest_polls", data_dir, "poll_responses")
    quarantine = quarantine or TableTarget(path=f"{base}/poll_rejects")
    classified_path, accepted_path = f"{base}/classified", f"{base}/accepted"
    classified = polls.classify_polls(read_poll_responses(spark, data_dir))
    classified.write.mode("overwrite").parquet(classified_path)
    classified = spark.read.schema(classified.schema).parquet(classified_path)
    write_table(polls.rejected_polls(classified), quarantine, mode="overwrite")
    accepted = polls.accepted_polls(classified)
    messages = polls.poll_messages(accepted)
    if kafka_servers:
        messages.write.format("kafka").options(**kafka_sink_options(kafka_servers)).save()
    else:
        messages.write.mode("overwrite").parquet(topic_path or f"{base}/{TOPIC}")
    accepted.write.mode("overwrite").parquet(accepted_path)
    return spark.read.schema(accepted.schema).parquet(accepted_path).select(*polls.ACCEPTED_COLUMNS)


def responses_to_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service in one run: landed responses become messages, and the messages read back
    become the results table, the statistics table and the dashboard's datasets.

    Returns the results table. Rejected polls are quarantined and influence no other table.
    """
    base = _job_dir(spark, "responses_to_results", data_dir, "poll_responses", "cities")
    topic = f"{base}/{TOPIC}"
    ingest_polls(spark, data_dir, topic_path=topic, quarantine=TableTarget(path=f"{base}/poll_rejects"))
    records = published_records(spark, topic)
    rows = stats.reading_stats(readings.flatten_readings(records)).withColumn("id", F.col("offset"))
    rows.write.mode("overwrite").parquet(f"{base}/{STATS_TABLE}")
    store_dashboard(spark.read.schema(rows.schema).parquet(f"{base}/{STATS_TABLE}"),
                    read_cities(spark, data_dir), f"{base}/dashboard")
    return store_window_results(records, TableTarget(path=f"{base}/{RESULTS_TABLE}"),
                                TableTarget(path=f"{base}/message_rejects"))


def store_dashboard(history: DataFrame, cities: DataFrame, folder: str) -> list[str]:
    """Write the dashboard's three datasets, each in a folder of its own; returns their names."""
    datasets = {
        "aqi_map_points": serving.aqi_map_points(history, cities),
        "temperature_series": serving.temperature_series(history),
        "pollutant_bars": serving.pollutant_totals(history),
    }
    for name, rows in datasets.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    return list(datasets)


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Rebuild the three dashboard datasets from the statistics table: AQI map points,
    temperature series per city and pollutant bars per city. Returns one row per dataset with
    its row and city counts, read from what was written."""
    base = out_dir or f"{_job_dir(spark, 'dashboard', data_dir, 'air_quality_stats', 'cities')}"
    summaries = []
    for name in store_dashboard(read_stats_history(spark, data_dir), read_cities(spark, data_dir), base):
        stored = spark.read.parquet(f"{base}/{name}")
        summaries.append(stored.agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct("city").alias("cities"))
                         .select(F.lit(name).alias("dataset"), "rows", "cities"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def city_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily history per configured city, from the statistics table and the topic together.

    Misspelt city names count for the city they stand for. Names that belong to no configured city
    are stored under `unknown_names` with their row counts.
    """
    base = _job_dir(spark, "city_history", data_dir, "air_quality_stats", "air_messages", "cities")
    daily = history.daily_sums(read_stats_history(spark, data_dir),
                               readings.flatten_readings(read_messages(spark, data_dir)))
    matched = history.match_cities(daily, read_cities(spark, data_dir))
    matched.write.mode("overwrite").parquet(f"{base}/daily_sums")
    matched = spark.read.schema(matched.schema).parquet(f"{base}/daily_sums")
    history.unknown_names(matched).write.mode("overwrite").parquet(f"{base}/unknown_names")
    return history.city_history(matched)


def written(frame: DataFrame, path: str) -> DataFrame:
    """The same rows, read back from a table that several steps read."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def city_profile_clusters_fixed(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cities grouped by how their days go: means of all measures in each quarter of the day."""
    base = _job_dir(spark, "city_profiles", data_dir, "air_messages")
    daily = profiles.daily_profiles(readings.flatten_readings(read_messages(spark, data_dir)))
    return profiles.profile_clusters(written(daily, f"{base}/profiles"), k)


def city_forecast(spark: SparkSession, data_dir: str, cut: dt.datetime = forecast.CUT) -> DataFrame:
    """Hourly temperature and AQI of each city for the week after `cut`, from what was known then."""
    base = _job_dir(spark, f"forecast-{cut:%Y%m%d%H%M%S}", data_dir, "air_messages")
    known = forecast.known_panes(readings.decoded_readings(read_messages(spark, data_dir)), int(cut.timestamp()))
    return forecast.hourly_forecasts(written(known, f"{base}/panes"), int(cut.timestamp()))


def pollution_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term trend of every measure per configured city, over its whole daily history."""
    return trends.pollution_trends(city_history_report(spark, data_dir))


def clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's readings with repaired times, numbers and city names, each observation once.

    Records that stay unusable are stored under `rejects` with their reason. A rerun replaces both.
    """
    base = _job_dir(spark, "clean_readings", data_dir, "air_messages", "cities")
    repaired = written(cleaning.repaired_records(read_messages(spark, data_dir)), f"{base}/repaired")
    written(cleaning.remaining_rejects(repaired), f"{base}/rejects")
    return written(cleaning.clean_readings(repaired, read_cities(spark, data_dir)), f"{base}/readings")
