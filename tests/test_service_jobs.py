"""Jobs that store several tables, and plans that must keep their shape. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from statistics import correlation
from threading import Thread
from time import sleep

from pyspark.sql import functions as F

from smogwatch.model import MEASURES, TABLE_SCHEMAS
from smogwatch.operators import analytics, history, windows
from smogwatch.plans import batch, jobs
from smogwatch.sources.storage import merge_snapshot
from smogwatch.streaming import jobs as streams

START = 1_772_452_800
READING = "partition int, offset long, city string, timestamp long, temperature double, aqi int, " + ", ".join(
    f"{m} double" for m in MEASURES[2:])


def made_readings(spark, rows):
    """rows: (city, timestamp, temperature, aqi)"""
    return spark.createDataFrame([(0, i, *row, *[None] * 6) for i, row in enumerate(rows)], READING)


def test_merge_writes_only_touched_buckets(spark, scratch):
    path = f"{scratch}/table"
    bucket = F.expr("string(id div 10)")
    merge_snapshot(spark, path, spark.createDataFrame([(1, "a"), (2, "b"), (11, "c")], "id long, value string"), ["id"], bucket)
    for _ in range(2):
        rows = merge_snapshot(spark, path, spark.createDataFrame([(2, "B"), (3, "d")], "id long, value string"), ["id"], bucket)
    assert sorted(map(tuple, rows.collect())) == [(1, "a"), (2, "B"), (3, "d"), (11, "c")]
    stored = spark.read.parquet(path).select("bucket", "version").distinct().collect()
    assert sorted((str(r.bucket), r.version) for r in stored) == [("0", 1), ("0", 2), ("0", 3), ("1", 1)]


def test_merge_sends_no_table_of_keys_to_every_task(spark, scratch):
    rows = spark.range(1_000_000).withColumn("value", F.lit("a"))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1g", "spark.sql.maxBroadcastTableSize": "20m"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        for _ in range(2):
            assert merge_snapshot(spark, f"{scratch}/table", rows, ["id"]).count() == 1_000_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_anomalies_send_only_city_means_to_every_task(spark, tiny_dir):
    plan = batch.reading_anomalies(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "BuildLeft" not in plan


def test_city_clusters_read_the_readings_once(spark, tiny_dir):
    found = batch.city_profile_clusters(spark, tiny_dir)
    assert "air_messages" not in found._jdf.queryExecution().executedPlan().toString()
    counts = batch.flatten_readings(spark, tiny_dir).groupBy("city").count()
    assert sorted((r.city, r.readings) for r in found.collect()) == sorted(map(tuple, counts.collect()))


def test_window_medians_are_close_to_the_middle_rank(spark):
    values = [(i * 7919) % 10_007 / 10 for i in range(10_007)]
    rows = [("X", START + i % 7200, v, None) for i, v in enumerate(values)] + [("Y", START, None, 1)]
    found = windows.window_median_temperature(made_readings(spark, rows)).where(
        F.unix_seconds("window_start") == START).collect()
    medians = {r.city: r.median_temperature for r in found}
    assert medians["Y"] is None and medians["X"] in values
    assert abs(sorted(values).index(medians["X"]) - len(values) / 2) <= 0.01 * len(values)


def test_lagged_correlations_against_plain_python(spark):
    warmth = {h: math.sin(h) for h in range(40) if h % 7}
    aqi = {h: (h * h) % 5 + 1 for h in range(40) if h % 5}
    rows = [("X", START + 3600 * h, warmth.get(h), aqi.get(h)) for h in sorted(warmth.keys() | aqi.keys())]
    found = {(r.measure, r.lag_hours): r for r in analytics.lagged_temperature_correlations(
        windows.hourly_city_means(made_readings(spark, rows))).collect()}
    assert len(found) == 175
    for lag in range(25):
        pairs = [(warmth[h], aqi[h + lag]) for h in warmth if h + lag in aqi]
        assert found["aqi", lag].n == len(pairs)
        assert math.isclose(found["aqi", lag].r, correlation(*zip(*pairs)), abs_tol=1e-7)
        assert (found["co", lag].n, found["co", lag].r) == (0, None)


def test_misspelt_names_count_for_their_city(spark):
    noon = dt.datetime(2026, 3, 2, 12)
    row = {f.name: None for f in TABLE_SCHEMAS["air_quality_stats"].fields}
    stored = spark.createDataFrame(
        [tuple({**row, "id": i, "city": c, "timestamp": noon, "temperature_mean": t, "co_mean": math.nan, "high_aqi_hours": 1}.values())
         for i, (c, t) in enumerate([("Lumarès", 1.0), (" lumares ", 2.0), ("Elsewhere", 9.0)])],
        TABLE_SCHEMAS["air_quality_stats"])
    readings = made_readings(spark, [("LUMARÈS", START, 6.0, 4), ("Lumarès", 10**15, 50.0, 5)])
    cities = spark.createDataFrame([("Lumarès", 0.0, 0.0), ("Other", 0.0, 0.0)], TABLE_SCHEMAS["cities"])
    matched = history.match_cities(history.daily_sums(stored, readings), cities)
    report = history.city_history(matched).collect()
    assert [(r.city, str(r.day), r.history_rows, r.topic_rows, r.temperature_mean, r.co_mean, r.high_aqi_rows) for r in report] == [
        ("Lumarès", "2026-03-02", 2, 1, 3.0, None, 3)]
    assert [tuple(r) for r in history.unknown_names(matched).collect()] == [("Elsewhere", 1, 0)]


def test_service_run_from_responses_to_results(spark, scratch):
    air = json.dumps({"list": [{"main": {"aqi": 2}, "components": {"co": 1.5}, "dt": 3}]})
    weather = json.dumps({"main": {"temp": 4.5}})
    landed = [(1, "X", START, "air", 200, air), (1, "X", START, "weather", 200, weather), (1, "X", START, "air", 200, air),
              (2, "X", START, "air", 200, air), (2, "X", START, "weather", 200, '{"main": {"temp": 5.5}}'),
              (3, "X", START, "air", 500, "no"), (3, "X", START, "weather", 200, weather),
              (4, "X", START, "air", 200, air), (4, "X", START + 1, "air", 200, air), (4, "X", START, "weather", 200, weather)]
    spark.createDataFrame(landed, TABLE_SCHEMAS["poll_responses"]).write.parquet(f"{scratch}/poll_responses.parquet")
    spark.createDataFrame([("X", 1.0, 2.0)], TABLE_SCHEMAS["cities"]).write.parquet(f"{scratch}/cities.parquet")
    found = jobs.responses_to_results_job(spark, scratch).collect()
    assert len(found) == 24 and {(r.city, r.avg_temperature, r.avg_co) for r in found} == {("X", 5.0, 1.5)}
    base = jobs._job_dir(spark, "responses_to_results", scratch, "poll_responses", "cities")
    rejects = spark.read.parquet(f"{base}/poll_rejects").collect()
    assert {r.poll_id: r.reason for r in rejects} == {3: "air_status", 4: "conflicting"}
    assert spark.read.parquet(f"{base}/air_quality_stats").count() == 2
    assert spark.read.parquet(f"{base}/dashboard/aqi_map_points").count() == 2


def test_stream_runs_until_stopped(spark, scratch):
    row = (None, json.dumps({"city": "X", "timestamp": START, "temperature": 1.0}).encode(), "t", 0, 0, dt.datetime(2026, 3, 2, 12), 0)
    spark.createDataFrame([row], TABLE_SCHEMAS["air_messages"]).write.parquet(f"{scratch}/air_messages.parquet")
    found = []
    thread = Thread(target=lambda: found.append(streams.watermarked_window_updates(
        spark, scratch, trigger={"processingTime": "1 second"}).count()))
    thread.start()
    for _ in range(120):
        active = spark.streams.active
        if len(active) == 2 and all(q.lastProgress for q in active):
            break
        sleep(0.5)
    for query in active:
        query.processAllAvailable()
    assert thread.is_alive() and not found
    for query in active:
        query.stop()
    thread.join(60)
    assert found == [24]


def test_database_columns_have_types_that_the_database_knows(spark):
    # Only the schema is asked for; no database is started.
    jvm = spark.sparkContext._jvm
    rows = windows.enrich_windows(windows.sliding_averages(made_readings(spark, [("X", START, 1.0, 1)])))
    created = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.schemaString(
        jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:postgresql://host/db"), rows._jdf.schema(), False,
        jvm.scala.Option.empty())
    assert '"city" TEXT' in created and '"window_start" TIMESTAMP WITH TIME ZONE' in created and '"avg_co" FLOAT8' in created
