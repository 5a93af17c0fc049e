"""Hand-computed cases for windows, correlations, thresholds and grouped statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogwatch.model import MEASURES, READINGS
from smogwatch.operators import analytics, windows

# Two made-up readings of one city, one hour apart.
TWO_READINGS = [
    (0, 1, "Rabat", 1704067200, 10.5, 2, 200.0, 80.0, 60.0, 5.0, 25.0, 20.0),
    (0, 2, "Rabat", 1704070800, 20.5, 4, 300.0, 20.0, 160.0, 5.0, 45.0, 50.0),
]


@pytest.fixture()
def two(spark):
    return spark.createDataFrame(TWO_READINGS, READINGS)


def test_two_readings_give_25_windows(two):
    w = windows.sliding_averages(two)
    assert w.count() == 25
    both = w.where(F.col("avg_temperature") == 15.5).count()
    assert both == 23


def test_window_edges_are_half_open(spark):
    rows = [(0, 1, "A", 86400 * 10, 1.0, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    w = windows.sliding_averages(spark.createDataFrame(rows, READINGS)).collect()
    starts = sorted(int(r.window_start.timestamp()) for r in w)
    assert starts[0] == 86400 * 10 - 86400 + 3600
    assert starts[-1] == 86400 * 10


def test_panes_equal_spark_window(two, spark):
    with_time = two.withColumn("ts", F.timestamp_seconds("timestamp"))
    a = windows.sliding_averages(two).orderBy("window_start").collect()
    b = windows.sliding_averages_by_window(with_time, F.col("ts")).orderBy("window_start").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_correlations_and_thresholds(two):
    s = windows.city_window_summary(windows.sliding_averages(two)).collect()[0]
    assert s.temp_aqi_corr == pytest.approx(1.0)
    assert s.temp_co_corr == pytest.approx(1.0)
    assert s.temp_no2_corr == pytest.approx(-1.0)
    assert s.temp_so2_corr is None
    assert s.high_no2_temp_threshold == pytest.approx(10.5)
    assert s.high_pm10_temp_threshold == pytest.approx(20.5)
    assert s.high_pm2_5_temp_threshold == pytest.approx(15.5)
    assert s.high_o3_temp_threshold == pytest.approx(15.708333, abs=1e-6)
    assert s.moderate_aqi_temp_threshold is None
    assert s.high_so2_temp_threshold is None
    assert s.high_co_temp_threshold is None


def test_aqi_limit_is_a_parameter(two):
    limits = (("aqi", 4.0, "moderate_aqi_temp_threshold"),)
    s = windows.threshold_temperatures(windows.sliding_averages(two), limits).collect()[0]
    assert s.moderate_aqi_temp_threshold is not None


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], READINGS)
    w = windows.enrich_windows(windows.sliding_averages(empty))
    assert w.count() == 0 and len(w.columns) == 25


def test_enrichment_equals_join_with_city_summary(spark, odd_dir):
    from smogwatch.operators.readings import flatten_readings
    from smogwatch.sources.tables import read_messages
    from tests.compare import assert_same_rows, spark_rows

    w = windows.sliding_averages(flatten_readings(read_messages(spark, odd_dir))).cache()
    enriched = windows.enrich_windows(w)
    joined = w.join(windows.city_window_summary(w), "city").select(*enriched.columns)
    assert_same_rows(spark_rows(enriched), spark_rows(joined), ["city", "window_start"],
                     rel=1e-9, abs_=1e-12)


def test_constant_measures_have_no_correlation(spark):
    # The sum of n times 0.1 is rounded differently for each n, so window means differ in their last bits.
    rows = [(0, i, "A", 3600 * (i * i // 3), 15.0 + i % 7, 2, 0.1, 9400.7, 60.0 + i, 0.3, 25.0, 1e-7) for i in range(40)]
    found = windows.enrich_windows(windows.sliding_averages(spark.createDataFrame(rows, READINGS)))
    assert found.agg(F.count_distinct("avg_co")).first()[0] > 1
    for row in found.collect():
        assert [row[f"temp_{m}_corr"] for m in ("aqi", "co", "no2", "so2", "pm2_5", "pm10")] == [None] * 6
        assert row.temp_o3_corr is not None


def test_earliest_of_equally_polluted_hours_is_the_peak(spark):
    rows = [(0, i, "A", 3600 * hour, 1.0, 1, *[0.1 * (p + 1) for p in range(6)])
            for i, hour in enumerate(h for h in range(24) for _ in range(h % 5 + 1))]
    assert {r.peak_hour for r in analytics.peak_pollution_hours(spark.createDataFrame(rows, READINGS)).collect()} == {0}


def test_city_statistics_are_sent_to_the_windows(spark):
    def window(city, hour, temperature, aqi):
        start = dt.datetime(2026, 3, 2, hour)
        return city, start, start + dt.timedelta(days=1), temperature, aqi, *[None] * 6

    schema = "city string, window_start timestamp, window_end timestamp, " + ", ".join(f"avg_{m} double" for m in MEASURES)
    rows = [window("A", 1, 1.0, 1.0), window("A", 2, 2.0, 5.0), window("A", 2, 2.0, 5.0), window("", 1, None, None),
            window(None, 1, 3.0, 3.0)]
    found = windows.enrich_windows(spark.createDataFrame(rows, schema).hint("merge"))
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.city, r.window_start.hour, r.temp_aqi_corr and round(r.temp_aqi_corr, 9)) for r in found.collect()) == [
        ("", 1, None), ("A", 1, 1.0), ("A", 2, 1.0), ("A", 2, 1.0)]
