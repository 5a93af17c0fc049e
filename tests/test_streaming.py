"""Streams replayed over several triggers end where the batch queries do, and a restart
resumes without losing or repeating a record."""

from __future__ import annotations

import json
import os
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smogwatch.model import TABLE_SCHEMAS
from smogwatch.operators import windows
from smogwatch.operators.polls import ingest_polls
from smogwatch.operators.readings import flatten_readings
from smogwatch.sources.tables import read_messages, read_poll_responses
from smogwatch.streaming import jobs
from smogwatch.streaming.polls import accepted_poll_stream, stream_poll_ingest
from tests.compare import assert_same_rows, spark_rows


def split_table(src_dir: str, name: str, dest_dir: str, parts: int) -> None:
    """Copy a table as a folder of `parts` files in landing order, one trigger each."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    out = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(out, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def landed(odd_dir):
    import tempfile
    d = tempfile.mkdtemp(prefix="run-")
    split_table(odd_dir, "air_messages", d, 3)
    split_table(odd_dir, "poll_responses", d, 3)
    return d


def stream(spark, data_dir, name):
    from smogwatch.sources.tables import stream_table
    return stream_table(spark, data_dir, name, max_files_per_trigger=1)


def test_window_updates_end_at_batch_averages(spark, landed):
    log = jobs.run_window_updates(spark, landed, source=stream(spark, landed, "air_messages"))
    updates = spark.read.parquet(log)
    assert updates.select("batch_id").distinct().count() == 3
    final = jobs.last_per_key(updates, ["city", "window_start"], jobs.WINDOW_OUT)
    batch = windows.sliding_averages(flatten_readings(read_messages(spark, landed)))
    assert_same_rows(spark_rows(final), spark_rows(batch), ["city", "window_start"])


def test_latest_per_city_matches_batch(spark, landed):
    from smogwatch.operators.quality import latest_reading_per_city
    from smogwatch.operators.readings import decoded_readings
    got = jobs.stream_latest_per_city(spark, landed, stream(spark, landed, "air_messages"))
    batch = latest_reading_per_city(decoded_readings(read_messages(spark, landed)))
    assert_same_rows(spark_rows(got), spark_rows(batch), ["city"])


def test_reading_stats_restart_adds_nothing(spark, landed):
    first = jobs.stream_reading_stats(spark, landed, stream(spark, landed, "air_messages"))
    n = first.count()
    again = jobs.stream_reading_stats(spark, landed, stream(spark, landed, "air_messages"))
    assert again.count() == n == flatten_readings(read_messages(spark, landed)).count()
    assert again.select("partition", "offset").distinct().count() == n


def test_reading_stats_keep_no_decoded_records(spark, tiny_dir, monkeypatch):
    def persist(frame, *level):
        raise AssertionError("decoded records are larger than the topic")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    got = jobs.stream_reading_stats(spark, tiny_dir)
    assert got.count() == flatten_readings(read_messages(spark, tiny_dir)).count()


def test_raw_archive_holds_each_record_once(spark, landed):
    a = jobs.stream_raw_archive(spark, landed, stream(spark, landed, "air_messages"))
    b = jobs.stream_raw_archive(spark, landed, stream(spark, landed, "air_messages"))
    n = flatten_readings(read_messages(spark, landed)).count()
    assert a.count() == b.count() == n


def test_poll_stream_publishes_the_batch_polls_once(spark, landed):
    got = stream_poll_ingest(spark, landed, stream(spark, landed, "poll_responses"))
    batch = ingest_polls(read_poll_responses(spark, landed))
    assert got.select("poll_id", "city").distinct().count() == got.count()
    assert_same_rows(spark_rows(got), spark_rows(batch), ["poll_id", "city"])


def test_polls_are_published_by_the_trigger_that_completes_them(spark, scratch):
    """Made-up responses: halves in different triggers, repeats, and conflicts before and after publishing."""
    def air(poll, aqi=2):
        return poll, "X", 100 + poll, "air", 200, json.dumps({"list": [{"main": {"aqi": aqi}, "components": {"co": 1.5}, "dt": 7}]})

    def weather(poll, temperature=3.5, status=200):
        return poll, "X", 200 + poll, "weather", status, json.dumps({"main": {"temp": temperature}})

    triggers = [[air(1), air(2), weather(2), air(3), air(3, 4), weather(3), air(5)],
                [weather(1), air(2), weather(2), air(3), weather(4), weather(5, status=500)],
                [air(1), weather(1), air(2, 5), weather(5), air(6), weather(6)]]
    schema = TABLE_SCHEMAS["poll_responses"]
    names = ["poll_id", "city", "polled_at", "endpoint", "status_code", "body"]
    folder = f"{scratch}/poll_responses.parquet"
    for rows in triggers:
        spark.createDataFrame(rows, names).select([F.col(f.name).cast(f.dataType) for f in schema]).coalesce(1).write.mode(
            "append").parquet(folder)
        sleep(1.1)  # files are read in the order of their times
    source = stream(spark, scratch, "poll_responses")
    assert "Python" not in accepted_poll_stream(source)._jdf.queryExecution().analyzed().toString()
    got = stream_poll_ingest(spark, scratch, source).select("poll_id", "timestamp", "temperature", "aqi", "co", "dt")
    assert sorted(map(tuple, got.collect())) == [(p, 200 + p, 3.5, 2, 1.5, 7) for p in (1, 2, 6)]


def test_high_aqi_alerts_once_per_reading(spark, landed):
    got = jobs.stream_high_aqi_alerts(spark, landed, source=stream(spark, landed, "air_messages"))
    exp = flatten_readings(read_messages(spark, landed)).where(F.col("aqi") >= 4).count()
    assert got.count() == exp
