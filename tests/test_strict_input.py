"""Malformed payloads, extreme times and repeated runs, with expected values written by hand.

All payloads here are made up for the tests, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from smogwatch.model import TABLE_SCHEMAS
from smogwatch.operators import polls, readings, windows
from smogwatch.sources import tables
from smogwatch.sources.storage import merge_snapshot
from smogwatch.streaming import jobs
from smogwatch.streaming.polls import stream_poll_ingest

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.UTC)
GOOD = '{"city": "X", "timestamp": 5, "temperature": 1.5, "air_quality": {"main": {"aqi": 2}, "components": {"co": 1}}}'


def topic(spark, values, start=0):
    return spark.createDataFrame(
        [(None, None if v is None else v.encode(), "air_quality_data", 0, start + i, NOON, 0) for i, v in enumerate(values)],
        TABLE_SCHEMAS["air_messages"])


def message(timestamp, **fields):
    return json.dumps({"city": "X", "timestamp": timestamp, "temperature": 1.0, **fields})


@pytest.mark.parametrize("value, reason", [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD + " xyz", "unparseable"), (GOOD + GOOD, "unparseable"),
    (GOOD + "}", "unparseable"), (GOOD + "] }", "unparseable"), (GOOD + ", " + GOOD, "unparseable"),
    (GOOD + ',"a":{"b":1}', "unparseable"), (GOOD + '],{"b":1}', "unparseable"), (GOOD + ',{"_seal":1}', "unparseable"),
    ("{'city':'X','timestamp':5}", "unparseable"), ("[" + GOOD + "]", "unparseable"), ("null", "unparseable"),
    ('{"city": "}{", "timestamp": 5}', None), ('{"city": "X", "timestamp": 5, "more": [{"a": 1}, 2, "b", {"c": "{"}]}', None),
    ('{"city": 7, "timestamp": 5}', "no_city"), ('{"city": "X", "timestamp": "5"}', "no_timestamp"),
])
def test_only_a_single_object_is_a_reading(spark, value, reason):
    found = readings.decode_records(topic(spark, [value])).first()
    assert found.reason == reason


def test_numbers_given_as_text_are_missing(spark):
    rows = readings.flatten_readings(topic(spark, [
        message(5, temperature="Infinity"), message(5, temperature="NaN"), message(5, temperature="3"), message(5)])).collect()
    assert sorted((r.offset, r.temperature) for r in rows) == [(0, None), (1, None), (2, None), (3, 1.0)]


def test_payload_is_parsed_once(spark):
    plan = readings.flatten_readings(topic(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def responses(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["poll_responses"])


AIR = '{"list": [{"main": {"aqi": 2}, "components": {"co": 1.5}, "dt": 3}]}'


def test_poll_bodies_must_be_json(spark):
    def poll(poll_id, air, weather='{"main": {"temp": 4.5}}'):
        return [(poll_id, "X", 10, "air", 200, air), (poll_id, "X", 12, "weather", 200, weather)]

    table = responses(spark, [*poll(1, AIR), *poll(2, AIR + " trailing"), *poll(3, '{"list": [7]}'), *poll(4, '{"list": []}'),
                              *poll(5, AIR, '{"main": {"temp": 4.5}} trailing')])
    accepted = {r.poll_id: (r.temperature, r.aqi, r.timestamp) for r in polls.ingest_polls(table).collect()}
    assert accepted == {1: (4.5, 2, 12), 3: (4.5, None, 12), 5: (None, 2, 12)}
    assert {r.poll_id: r.reason for r in polls.poll_rejects(table).collect()} == {2: "empty_list", 4: "empty_list"}
    sent = polls.poll_messages(polls.ingest_polls(table)).select(F.col("value").cast("string")).collect()
    assert sorted(json.loads(r.value)["temperature"] or 0 for r in sent) == [0, 4.5, 4.5]


def test_poll_stream_resumes_with_late_halves_and_repeats(spark, scratch):
    folder = f"{scratch}/poll_responses.parquet"
    air = [(i, "X", 10, "air", 200, AIR) for i in range(4)]
    weather = [(i, "X", 11, "weather", 200, '{"main": {"temp": 1}}') for i in range(4)]
    responses(spark, air + weather[:2]).write.parquet(folder)
    assert {r.poll_id for r in stream_poll_ingest(spark, scratch).collect()} == {0, 1}
    responses(spark, air[:1] + weather).write.mode("append").parquet(folder)
    assert sorted(r.poll_id for r in stream_poll_ingest(spark, scratch).collect()) == [0, 1, 2, 3]


def test_one_far_time_does_not_end_a_watermarked_stream(spark, scratch):
    at = int(NOON.timestamp())
    folder = f"{scratch}/air_messages.parquet"
    updates = []
    for turn, times in enumerate([[at, at * 1000], [at + 60], [at + 120]]):
        topic(spark, [message(t) for t in times], 10 * turn).coalesce(1).write.mode("append").parquet(folder)
        found = jobs.watermarked_window_updates(spark, scratch)
        updates.append(found.agg(F.max("batch_id"), F.count("*")).first())
    assert updates[0][0] < updates[1][0] < updates[2][0]
    assert [u[1] for u in updates] == [24, 24, 24]


def test_streams_over_an_empty_topic(spark, scratch):
    topic(spark, []).write.parquet(f"{scratch}/air_messages.parquet")
    for stream in (jobs.stream_reading_stats, jobs.stream_city_running_stats, jobs.stream_latest_per_city,
                   jobs.stream_enriched_results, jobs.stream_threshold_alerts, jobs.stream_high_aqi_alerts):
        found = stream(spark, scratch)
        assert found.count() == 0 and "city" in found.columns


def test_merge_replaces_keys_and_keeps_others(spark, scratch):
    path = os.path.join(scratch, "table")
    for rows in ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(2, "c"), (3, "d")]):
        merged = merge_snapshot(spark, path, spark.createDataFrame(rows, "id long, value string"), ["id"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_responses_of_a_poll_are_paired(spark):
    rows = [(1, "X", 10, "air", 200, AIR), (1, "X", 10, "air", 200, AIR), (1, "X", 12, "weather", 500, None),
            (1, "Y", 9, "air", 200, "a"), (1, "Y", 11, "air", 200, "b"), (2, "X", 3, "weather", 200, "w")]
    found = {(r.poll_id, r.city): r for r in polls.pair_responses(responses(spark, rows)).collect()}
    assert {k: (r.air_responses, r.weather_responses, r.polled_at) for k, r in found.items()} == {
        (1, "X"): (1, 1, 12), (1, "Y"): (2, 0, 11), (2, "X"): (0, 1, 3)}
    assert found[1, "X"].air == (200, AIR) and found[1, "X"].weather == (500, None) and found[2, "X"].air is None


def test_cities_keep_their_exact_names(spark, scratch):
    rows = [("Lumarès", 1.5, -2.25), (" x ", 0.0, 0.0)]
    tables.city_dimension(spark, rows).write.parquet(f"{scratch}/cities.parquet")
    assert sorted(map(tuple, tables.city_dimension(spark, data_dir=scratch).collect())) == sorted(rows)


def test_topic_options_and_record_layout(spark):
    # No broker runs here: these are the options and columns that the connector documents.
    options = tables.kafka_source_options("a:9092,b:9092", extra={"maxOffsetsPerTrigger": "5"})
    assert options == {"kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "air_quality_data", "startingOffsets": "earliest",
                       "failOnDataLoss": "true", "maxOffsetsPerTrigger": "5"}
    assert tables.kafka_sink_options("a:9092") == {"kafka.bootstrap.servers": "a:9092", "topic": "air_quality_data"}
    sent = polls.poll_messages(polls.ingest_polls(responses(spark, [])))
    assert [(f.name, f.dataType.simpleString()) for f in sent.schema] == [("key", "binary"), ("value", "binary")]
