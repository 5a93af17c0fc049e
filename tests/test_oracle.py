"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from smogwatch.oracle import oracle_queries
from smogwatch.plans import batch
from tests.compare import assert_same_rows, duck_rows, spark_rows

QUERIES = {"ingest_polls": batch.accepted_polls}

KEYS = {
    "flatten_readings": ["partition", "offset"],
    "sliding_averages": ["city", "window_start"],
    "temperature_correlations": ["city"],
    "threshold_temperatures": ["city"],
    "city_stats_summary": ["city"],
    "daily_city_stats": ["city", "day"],
    "hourly_panes": ["city", "hour_start", "measure"],
    "threshold_violation_windows": ["city", "window_start", "measure"],
    "city_pollutant_ranking": ["pollutant", "city"],
    "peak_pollution_hours": ["city", "pollutant"],
    "pollutants_long": ["id", "pollutant"],
    "pollutant_totals": ["city", "pollutant"],
    "stats_main_pollutant_share": ["city", "main_pollutant"],
    "stats_newest_first": ["id"],
    "attach_coordinates": ["id"],
    "aqi_map_points": ["id"],
    "temperature_series": ["id"],
    "latest_stats_per_city": ["city"],
    "repeated_observations": ["city", "dt"],
    "reading_gaps": ["city", "gap_start"],
    "poll_rejects": ["poll_id", "city"],
    "aqi_episodes": ["city", "episode"],
    "trailing_24h_means": ["partition", "offset"],
    "correlation_matrix": ["city", "x", "y"],
    "reading_anomalies": ["partition", "offset", "measure"],
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("air_messages", "poll_responses", "air_quality_stats", "cities"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck_rows(duck(data_dir), oracle_queries()[name])
    actual = spark_rows(QUERIES.get(name, getattr(batch, name, None))(spark, data_dir))
    assert_same_rows(actual, expected, KEYS.get(name, list(actual.columns)[:2]), rel=1e-9,
                     abs_=1e-9)
