"""Jobs that run again and again over tables that grow, each run taking in only what is new.

What a run adds is stored under its number. The last thing that a run writes is its entry in the
job's ledger, so a run that breaks off leaves no trace that readers see, and the next one does its
work again under the same number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.model import RESULTS_TABLE, TOPIC, TOPIC_RECORDS
from smogwatch.operators import polls, readings, windows
from smogwatch.sources.storage import (
    TableTarget,
    finished_runs,
    job_dir,
    read_runs,
    read_target,
    run_folder,
    write_table,
)
from smogwatch.sources.tables import kafka_sink_options, read_messages, read_poll_responses, table_path

ARRIVALS = (dt.datetime(2026, 3, 22, tzinfo=dt.UTC), dt.datetime(2026, 4, 11, tzinfo=dt.UTC))
LEDGER = T.StructType([T.StructField("until", T.LongType())])


def micros(instant: dt.datetime) -> int:
    return (instant - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)


def take_in_records(records: DataFrame, base: str, until: dt.datetime | None = None) -> bool:
    """Add the topic records that arrived since the last run, up to `until`, to the stored panes.

    Arrival is the broker's append time, and the ledger keeps the time up to which each run read. A
    run stores the hourly sums of its own readings and quarantines its undecodable records. Returns
    whether there was anything to read."""
    spark = records.sparkSession
    ledger = f"{base}/ledger"
    runs = finished_runs(spark, ledger)
    since = read_runs(spark, ledger, LEDGER, runs[-1:]).first()[0] if runs else None
    limit = micros(until) if until else (records.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0) + 1
    if since is not None and limit <= since:
        return False
    arrived = F.col("timestamp") < F.timestamp_micros(F.lit(limit))
    if since is not None:
        arrived &= F.col("timestamp") >= F.timestamp_micros(F.lit(since))
    new, run = records.where(arrived), len(runs)
    readings.message_rejects(new).write.mode("overwrite").parquet(run_folder(f"{base}/message_rejects", run))
    windows.pane_sums(readings.flatten_readings(new)).write.mode("overwrite").parquet(run_folder(f"{base}/panes", run))
    spark.createDataFrame([(limit,)], LEDGER).write.mode("overwrite").parquet(run_folder(ledger, run))
    return True


def store_run_results(spark: SparkSession, base: str, results: TableTarget) -> None:
    """Compute the results table from the panes of all finished runs, without reading the topic."""
    panes = windows.pane_sums(readings.flatten_readings(spark.createDataFrame([], TOPIC_RECORDS))).schema
    stored = read_runs(spark, f"{base}/panes", panes, finished_runs(spark, f"{base}/ledger"))
    sums = windows.sums_of_panes(stored, windows.WINDOW_SECONDS, windows.SLIDE_SECONDS, F.max("run").alias("last_run"))
    # Every window has a last run. Asking for it lets both sides of the join in enrich_windows need the
    # same columns, so that they share one reading of the panes and one shuffle.
    averages = windows.averages(sums, windows.WINDOW_SECONDS, "last_run").where(F.col("last_run").isNotNull())
    write_table(windows.enrich_windows(averages, windows.WINDOW_LIMITS, "last_run"), results)


def incremental_window_results(spark: SparkSession, data_dir: str, arrivals: Sequence[dt.datetime] = ARRIVALS,
                               results: TableTarget | None = None) -> DataFrame:
    """Window results kept up to date by runs that each read only records that arrived since the last.

    One run for each time in `arrivals` and one for the rest; runs that an earlier call finished
    aren't repeated, and records that have arrived since are taken in. Late readings change the windows of
    earlier runs. last_run is the latest run that brought a reading of the window."""
    base = job_dir(spark, "incremental_results", table_path(data_dir, "air_messages"), *map(str, arrivals))
    results = results or TableTarget(path=f"{base}/{RESULTS_TABLE}")
    records = read_messages(spark, data_dir)
    for until in [*arrivals, None]:
        take_in_records(records, base, until)
    store_run_results(spark, base, results)
    return read_target(spark, results)


# --- publishing -------------------------------------------------------------------------------

def publish_new_polls(responses: DataFrame, base: str, kafka_servers: str | None = None) -> None:
    """Publish every accepted poll that no earlier run published.

    A run first stores the polls that it is going to send in an outbox, and then sends what it
    stored. If it breaks off in between, the next call sends the stored polls before it looks for
    new ones. A topic kept as files holds a folder for each run, which sending again replaces. A Kafka topic can't
    take messages back: a run that breaks off while it sends may repeat some."""
    spark = responses.sparkSession
    outbox, topic, sent = (f"{base}/{name}" for name in ("outbox", TOPIC, "sent"))

    def send(run: int) -> None:
        chosen = read_runs(spark, outbox, accepted_schema(spark), [run])
        messages = polls.poll_messages(chosen)
        if kafka_servers:
            messages.write.format("kafka").options(**kafka_sink_options(kafka_servers)).save()
        else:
            messages.write.mode("overwrite").parquet(run_folder(topic, run))
        chosen.select("run").limit(1).write.mode("overwrite").parquet(run_folder(sent, run))

    chosen = finished_runs(spark, outbox)
    for run in sorted(set(chosen) - set(finished_runs(spark, sent))):
        send(run)
    classified = polls.classify_polls(responses)
    classified.write.mode("overwrite").parquet(f"{base}/classified")
    classified = spark.read.schema(classified.schema).parquet(f"{base}/classified")
    run = len(chosen)
    polls.rejected_polls(classified).write.mode("overwrite").parquet(f"{base}/poll_rejects")
    before = read_runs(spark, outbox, accepted_schema(spark), chosen).select(*(F.col(c).alias(f"_{c}") for c in polls.POLL_KEY))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in polls.POLL_KEY]
    polls.accepted_polls(classified).join(before, same, "left_anti").write.mode("overwrite").parquet(run_folder(outbox, run))
    send(run)


def accepted_schema(spark: SparkSession) -> T.StructType:
    return polls.ingest_polls(spark.createDataFrame([], "poll_id long, city string, polled_at long, endpoint string, "
                                                        "status_code int, body string")).schema


def publish_polls_once(spark: SparkSession, data_dir: str, polled: Sequence[dt.datetime] = ARRIVALS) -> DataFrame:
    """Publish accepted polls from repeated runs over a growing landing table, each poll once.

    Run N reads the responses polled before the Nth time of `polled`, and the last run reads all.
    Returns the polls in the topic with the values that they were sent with and the run that sent
    them. A poll that was sent stays, even if later responses contradict it."""
    base = job_dir(spark, "publish_once", table_path(data_dir, "poll_responses"), *map(str, polled))
    responses = read_poll_responses(spark, data_dir)
    for until in [*polled, None]:
        publish_new_polls(responses.where(F.col("polled_at") < micros(until) // 1_000_000) if until else responses, base)
    return read_runs(spark, f"{base}/outbox", accepted_schema(spark), finished_runs(spark, f"{base}/sent"))
