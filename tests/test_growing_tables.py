"""Scheduled runs, replays, field checks, city groups and forecasts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from smogwatch.model import MEASURES, POLLUTANTS, TABLE_SCHEMAS
from smogwatch.operators import forecast, polls, profiles, quality, readings, windows
from smogwatch.plans import scheduled
from smogwatch.streaming import replay

START = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)
SPLITS = [START + dt.timedelta(hours=h) for h in (10, 30)]


def message(city, timestamp, temperature=1.0, aqi=2, **components):
    return json.dumps({"city": city, "timestamp": int(timestamp), "temperature": temperature,
                       "air_quality": {"main": {"aqi": aqi}, "components": components, "dt": 5}})


def topic(spark, values, folder=None):
    """values: (hours until arrival, payload)"""
    rows = [(None, value.encode(), "air_quality_data", 0, i, START + dt.timedelta(hours=h), 0) for i, (h, value) in enumerate(values)]
    frame = spark.createDataFrame(rows, TABLE_SCHEMAS["air_messages"])
    if folder:
        frame.write.mode("append").parquet(f"{folder}/air_messages.parquet")
    return frame


def stretches():
    rng, at = random.Random(3), START.timestamp()
    rows = [(h, message(c, at + 3600 * (h - rng.choice([0, 0, 1, 15])), rng.uniform(0, 9), co=rng.uniform(1, 5), no2=0.1))
            for h in range(45) for c in "AB" if rng.random() < 0.6]
    return [*rows, (5, "{oops"), (30, message("C", at, co=1.0)), (30, message("C", at, co=1.0)), (44, "null")]


def enriched(spark, records):
    return windows.enrich_windows(windows.sliding_averages(readings.flatten_readings(records)))


def as_rows(frame, *keys, places=9):
    """Rows by key, with numbers rounded."""
    return {tuple(row[k] for k in keys): tuple(round(v, places) if isinstance(v, float) else v for v in row)
            for row in frame.collect()}


# --- scheduled runs -------------------------------------------------------------------------

def test_incremental_results_equal_one_run(spark, scratch, monkeypatch):
    rows = stretches()
    whole = as_rows(enriched(spark, topic(spark, rows, scratch)), "city", "window_start")
    keep, calls = windows.pane_sums, []

    def fails_once(frame):
        calls.append(frame)
        if len(calls) == 2:
            raise RuntimeError("broken off")
        return keep(frame)

    monkeypatch.setattr(scheduled.windows, "pane_sums", fails_once)
    with pytest.raises(RuntimeError):
        scheduled.incremental_window_results(spark, scratch, SPLITS)
    monkeypatch.setattr(scheduled.windows, "pane_sums", keep)
    found = scheduled.incremental_window_results(spark, scratch, SPLITS)
    assert as_rows(found.drop("last_run"), "city", "window_start") == whole
    last = {}
    for h, value in rows:
        if value.startswith('{"'):
            hour = json.loads(value)["timestamp"] // 3600
            for start in range(hour - 23, hour + 1):
                key = (json.loads(value)["city"], start * 3600)
                last[key] = max(last.get(key, 0), (h >= 10) + (h >= 30))
    assert {(r.city, r.window_start.timestamp()): r.last_run for r in found.collect()} == last
    base, before = found.inputFiles()[0].split("/air_quality_results")[0], as_rows(found, "city", "window_start")
    assert spark.read.parquet(f"{base}/message_rejects").count() == 2
    assert as_rows(scheduled.incremental_window_results(spark, scratch, SPLITS), "city", "window_start") == before
    topic(spark, [(50, message("A", START.timestamp() + 50 * 3600, 8.0))], scratch)  # arrives after all runs
    again = scheduled.incremental_window_results(spark, scratch, SPLITS)
    assert again.agg(F.max("last_run")).first()[0] == 3
    assert as_rows(again.drop("last_run"), "city", "window_start") == as_rows(
        enriched(spark, spark.read.parquet(f"{scratch}/air_messages.parquet")), "city", "window_start")


def test_results_read_the_panes_once(spark, scratch, monkeypatch):
    records, results = topic(spark, stretches()), []
    records = records.unionAll(records.where("offset % 3 = 0"))  # repeated records count each time
    for until in [*SPLITS, None]:
        scheduled.take_in_records(records, scratch, until)
    monkeypatch.setattr(scheduled, "write_table", lambda frame, target: results.append(frame))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows what is shared only after it ran
    try:
        scheduled.store_run_results(spark, scratch, None)
        plan = results[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
    assert as_rows(results[0].drop("last_run"), "city", "window_start") == as_rows(
        enriched(spark, records), "city", "window_start")


def test_polls_are_published_once(spark, scratch, monkeypatch):
    def response(poll, hours, endpoint, body):
        return (poll, "X", int(START.timestamp()) + 3600 * hours, endpoint, 200, json.dumps(body))

    air, warm = {"list": [{"main": {"aqi": 2}, "components": {"co": 1.5}, "dt": 3}]}, {"main": {"temp": 4.5}}
    rows = [response(1, 1, "air", air), response(1, 1, "weather", warm), response(1, 31, "weather", {"main": {"temp": 9}}),
            response(2, 9, "air", air), response(2, 11, "weather", warm), response(3, 40, "air", air),
            response(3, 40, "weather", warm), response(4, 2, "air", air), response(1, 1, "air", air)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["poll_responses"]).write.parquet(f"{scratch}/poll_responses.parquet")
    encode, calls = polls.poll_messages, []

    def fails_once(frame):
        calls.append(frame)
        if len(calls) == 2:
            raise RuntimeError("broken off between choosing and sending")
        return encode(frame)

    monkeypatch.setattr(scheduled.polls, "poll_messages", fails_once)
    with pytest.raises(RuntimeError):
        scheduled.publish_polls_once(spark, scratch, SPLITS)
    for _ in range(2):
        found = scheduled.publish_polls_once(spark, scratch, SPLITS)
        assert sorted((r.poll_id, r.temperature) for r in found.collect()) == [(1, 4.5), (2, 4.5), (3, 4.5)]
        runs = {r.poll_id: r.run for r in found.collect()}
        assert runs[1] == 0 and runs[1] < runs[2] < runs[3]
        folder = found.inputFiles()[0].split("/outbox")[0]
        sent = spark.read.parquet(f"{folder}/air_quality_data").select(F.col("value").cast("string")).collect()
        assert len(sent) == 3 and all(json.loads(r.value)["temperature"] == 4.5 for r in sent)


# --- replay ---------------------------------------------------------------------------------

def test_replayed_batches_end_at_arrival_times(spark, scratch, monkeypatch):
    rows = stretches()
    topic(spark, rows, scratch)
    run, calls = replay.run_enriched_results, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped after landing the second stretch")
        return run(*args)

    monkeypatch.setattr(replay, "run_enriched_results", stops)
    with pytest.raises(RuntimeError):
        replay.stream_enriched_results_fixed_batches(spark, scratch, SPLITS)
    found = replay.stream_enriched_results_fixed_batches(spark, scratch, SPLITS)
    want = {}
    for batch, (low, high) in enumerate([(0, 10), (10, 30), (30, 99)]):
        until = windows.sliding_averages(readings.flatten_readings(topic(spark, [r for r in rows if r[0] < high])))
        own = windows.sliding_averages(readings.flatten_readings(topic(spark, [r for r in rows if low <= r[0] < high])))
        changed = until.join(own.select("city", "window_start"), ["city", "window_start"], "left_semi")
        want |= as_rows(windows.enrich_windows(changed.select(until.columns)).select(
            F.lit(batch).alias("batch_id"), "*"), "batch_id", "city", "window_start", places=7)
    assert as_rows(found, "batch_id", "city", "window_start", places=7) == want


# --- fields ---------------------------------------------------------------------------------

def test_field_report_tells_states_apart(spark):
    air = '"air_quality": {"main": %s, "components": %s}'
    values = [message("A", 5, co=1, no2=None, o3=2.5), "{oops", '{"city": "", "timestamp": "5", "temperature": NaN}',
              '{"city": null, "timestamp": NaN, "temperature": "NaN", %s}' % air % ("null", '{"co": "NaN", "no2": NaN, "o3": "x"}'),
              '{"city": 7, "temperature": null, %s}' % air % ('"{\\"aqi\\": 2}"', "[1]"),
              '{"city": "NaN", "timestamp": 6, "temperature": Infinity, %s}' % air % ('{"aqi": 2.5}', "{}")]
    found = {r.field: tuple(r)[2:] for r in quality.field_quality_report(topic(spark, [(1, v) for v in values])).collect()}
    assert set(found) == {"city", "timestamp", *MEASURES}
    # records, usable, missing, null, NaN, wrong type
    assert found["city"] == (5, 3, 0, 1, 0, 1)
    assert found["timestamp"] == (5, 2, 1, 0, 1, 1)
    assert found["temperature"] == (5, 1, 0, 1, 1, 2)
    assert found["aqi"] == (5, 1, 3, 0, 0, 1)
    assert found["co"] == (5, 1, 3, 0, 0, 1)
    assert found["no2"] == (5, 0, 3, 1, 1, 0)
    assert found["so2"] == (5, 0, 5, 0, 0, 0)


# --- city groups and forecasts ----------------------------------------------------------------

def plain_groups(cities, k):
    """cities: name -> (readings, features or None)"""
    whole = {c: f for c, (_, f) in cities.items() if f}
    columns = list(zip(*whole.values()))
    means = [math.fsum(c) / len(c) for c in columns]
    deviations = [math.sqrt(math.fsum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, means)]
    scaled = {c: [(x - m) / d if d > 1e-9 * abs(m) else 0.0 for x, m, d in zip(f, means, deviations)] for c, f in whole.items()}
    centres = [scaled[c] for c in sorted(whole, key=lambda c: (-cities[c][0], c))[:k]]
    groups = None
    while True:
        nearest = {c: min((math.dist(f, centre), i) for i, centre in enumerate(centres)) for c, f in scaled.items()}
        if groups == (groups := {c: i for c, (_, i) in nearest.items()}):
            return {c: (n, groups.get(c), round(nearest[c][0], 6) if c in nearest else None) for c, (n, _) in cities.items()}
        for i in range(len(centres)):
            own = [scaled[c] for c in scaled if groups[c] == i]
            centres[i] = [math.fsum(x) / len(own) for x in zip(*own)] if own else centres[i]


def test_city_groups_against_plain_python(spark):
    rng, cities, rows = random.Random(8), {}, []
    for i in range(30):
        kind, count = rng.randrange(4), rng.randint(1, 3)
        features = [10.0 * kind + rng.random() if m else 7.7 for q in range(4) for m in range(len(MEASURES))]
        for q in range(4 if i % 10 else 3):
            rows += [(f"c{i}", 86400 * (n - 1) + 21600 * q + n, *features[8 * q:8 * q + 8]) for n in range(count)]
        cities[f"c{i}"] = (count * (4 if i % 10 else 3), features if i % 10 else None)
    frame = spark.createDataFrame(rows, "city string, timestamp long, " + ", ".join(f"{m} double" for m in MEASURES))
    daily = profiles.daily_profiles(frame).cache()
    for k in (1, 4, 40):
        found = {r.city: (r.readings, r.cluster, None if r.distance is None else round(r.distance, 6))
                 for r in profiles.profile_clusters(daily, k).collect()}
        assert found == plain_groups(cities, k)
    assert profiles.profile_clusters(daily.where("features IS NULL"), 4).where("cluster IS NULL").count() == 3


def test_forecasts_use_only_what_was_known(spark):
    rng, cut = random.Random(5), START + dt.timedelta(days=20)
    rows = [(c, int(START.timestamp()) + 3600 * h, 15 + 8 * math.sin(h * math.pi / 12) + rng.gauss(0, 1), rng.randint(1, 5) if c == "A" else None,
             START + dt.timedelta(hours=h, minutes=1)) for c in "AB" for h in range(27 * 24)]
    schema = "city string, timestamp long, temperature double, aqi int, received_at timestamp"
    late = [("A", int(START.timestamp()) + 3600, 900.0, 5, cut + dt.timedelta(days=1)), ("C", int(cut.timestamp()), 1.0, 1, cut)]
    seconds = int(cut.timestamp())

    def forecasts(rows):
        return forecast.hourly_forecasts(forecast.known_panes(spark.createDataFrame(rows, schema), seconds), seconds)

    found = forecasts(rows).toPandas()
    assert found.groupby(["city", "measure"]).size().to_dict() == {("A", "aqi"): 168, ("A", "temperature"): 168, ("B", "temperature"): 168}
    assert found.forecast.notna().all() and found.actual.notna().all()
    warm = found[found.measure == "temperature"]
    assert ((warm.forecast - warm.actual) ** 2).mean() < 2 < ((15 - warm.actual) ** 2).mean()
    keys = ["city", "hour_start", "measure"]
    other = forecasts(rows + late).toPandas()
    assert other.sort_values(keys).forecast.round(9).tolist() == found.sort_values(keys).forecast.round(9).tolist()
    alone = forecasts([("A", seconds - 10**9, 3.0, None, START)]).toPandas()
    assert (alone.forecast == 3.0).all() and len(alone) == 168
