"""Replaying a stored topic as a stream whose micro-batches are stretches of arrival time.

A live stream's batches depend on when its triggers fired. A replay lands one stretch of records
after the other in a folder that the stream watches, and lets the stream take each in before the
next one lands, so the same records always meet in the same batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.model import TOPIC_RECORDS
from smogwatch.sources.storage import finished_runs, job_dir, run_folder
from smogwatch.sources.tables import read_messages, table_path
from smogwatch.streaming.jobs import run_enriched_results

ARRIVALS = tuple(dt.datetime(2026, *day, tzinfo=dt.UTC) for day in ((3, 17), (4, 1), (4, 16)))


def landed_stretches(records: DataFrame, folder: str, arrivals: Sequence[dt.datetime]) -> Iterator[int]:
    """Land the records between successive arrival times, one stretch for each step of the iterator.

    A record at one of the times belongs to the later stretch. After a stop, stretches that have
    landed stay as they are, and the first step lets the stream finish the last of them."""
    landed = len(finished_runs(records.sparkSession, folder))
    if landed:
        yield landed - 1
    for stretch, (since, until) in enumerate(zip([None, *arrivals], [*arrivals, None])):
        if stretch < landed:
            continue
        later = F.col("timestamp") >= F.lit(since) if since else F.lit(True)
        earlier = F.col("timestamp") < F.lit(until) if until else F.lit(True)
        records.where(later & earlier).write.mode("overwrite").parquet(run_folder(folder, stretch))
        yield stretch


def stream_enriched_results_fixed_batches(spark: SparkSession, data_dir: str,
                                          arrivals: Sequence[dt.datetime] = ARRIVALS) -> DataFrame:
    """Enriched results of the topic replayed in micro-batches that end at the given arrival times.

    Each batch adds the windows that it changed, with their means so far and with correlations and
    threshold temperatures over the city's windows of that batch. batch_id counts the stretches."""
    base = job_dir(spark, "replayed_results", table_path(data_dir, "air_messages"), *map(str, arrivals))
    for _ in landed_stretches(read_messages(spark, data_dir), f"{base}/topic", arrivals):
        # Without a limit on files, everything that has landed is one micro-batch.
        stream = spark.readStream.schema(TOPIC_RECORDS).parquet(f"{base}/topic/*")
        results = run_enriched_results(stream, base)
    return results.select("batch_id", *[c for c in results.columns if c != "batch_id"])
