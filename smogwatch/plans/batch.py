"""Batch queries over a folder of raw tables.

Each function takes a SparkSession and the folder holding the raw tables (`air_messages`,
`poll_responses`, `air_quality_stats`, `cities`) and returns a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.operators import analytics, delays, polls, quality, readings, serving, stats, weather, windows
from smogwatch.sources.tables import (
    read_cities,
    read_messages,
    read_poll_responses,
    read_stats_history,
)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.flatten_readings(read_messages(spark, data_dir))


def _readings_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with received_at and dt."""
    return readings.decoded_readings(read_messages(spark, data_dir))


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_averages(_readings(spark, data_dir))


# --- decoding -------------------------------------------------------------------------------

def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable topic record as one typed flat reading."""
    return _readings(spark, data_dir)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot become a reading, with the reason."""
    return readings.message_rejects(read_messages(spark, data_dir))


# --- windows ----------------------------------------------------------------------------------

def hourly_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hourly_panes(_readings(spark, data_dir))


def hourly_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hourly_city_means(_readings(spark, data_dir))


def sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windows(spark, data_dir)


def temperature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.temperature_correlations(_windows(spark, data_dir))


def threshold_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.threshold_temperatures(_windows(spark, data_dir))


def enriched_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with their city's correlations and threshold temperatures (not stored)."""
    return windows.enrich_windows(_windows(spark, data_dir))


def threshold_violation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.threshold_violation_windows(_windows(spark, data_dir))


def approx_window_median_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_median_temperature(_readings(spark, data_dir))


# --- statistics -----------------------------------------------------------------------------

def city_stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_stats_summary(_readings(spark, data_dir))


def daily_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_city_stats(_readings(spark, data_dir))


def city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_means(_readings(spark, data_dir))


def city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.city_extremes(_readings(spark, data_dir))


def main_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.main_pollutant(_readings(spark, data_dir))


def temp_aqi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.temp_aqi_correlation(_readings(spark, data_dir))


def high_aqi_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.high_aqi_count(_readings(spark, data_dir))


def high_aqi_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.high_aqi_distinct_hours(_readings(spark, data_dir))


def reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-message statistics rows of every reading, stamped with the current time."""
    return stats.reading_stats(_readings(spark, data_dir))


# --- dashboard datasets -------------------------------------------------------------------

def stats_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.stats_newest_first(read_stats_history(spark, data_dir))


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.attach_coordinates(read_stats_history(spark, data_dir),
                                      read_cities(spark, data_dir))


def aqi_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.aqi_map_points(read_stats_history(spark, data_dir),
                                  read_cities(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.temperature_series(read_stats_history(spark, data_dir))


def pollutants_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.pollutants_long(read_stats_history(spark, data_dir))


def pollutant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.pollutant_totals(read_stats_history(spark, data_dir))


def latest_stats_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latest_stats_per_city(read_stats_history(spark, data_dir))


def stats_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.stats_daily_rollup(read_stats_history(spark, data_dir))


def stats_main_pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.stats_main_pollutant_share(read_stats_history(spark, data_dir))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cities(spark, data_dir)


# --- polls ------------------------------------------------------------------------------------

def pair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.pair_responses(read_poll_responses(spark, data_dir))


def poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.poll_rejects(read_poll_responses(spark, data_dir))


def accepted_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted polls as readings, without publishing them."""
    return polls.ingest_polls(read_poll_responses(spark, data_dir))


def poll_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.poll_success_rates(read_poll_responses(spark, data_dir))


# --- topic and data quality -----------------------------------------------------------------

def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.field_quality_report(read_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_messages(read_messages(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_readings(_readings_ext(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_lateness(_readings_ext(spark, data_dir))


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_cities(_readings(spark, data_dir), read_cities(spark, data_dir))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.topic_partition_summary(read_messages(spark, data_dir))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_observations(_readings_ext(spark, data_dir))


def observation_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_staleness(_readings_ext(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_gaps(_readings(spark, data_dir))


def latest_reading_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_reading_per_city(_readings_ext(spark, data_dir))


# --- analytics --------------------------------------------------------------------------------

def peak_pollution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_pollution_hours(_readings(spark, data_dir))


def city_pollutant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.city_pollutant_ranking(_readings(spark, data_dir))


def temperature_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_band_means(_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.correlation_matrix(_readings(spark, data_dir))


def lagged_temperature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lagged_temperature_correlations(hourly_city_means(spark, data_dir))


def temp_aqi_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temp_aqi_regression(_readings(spark, data_dir))


def aqi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.aqi_episodes(_readings_ext(spark, data_dir))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reading_anomalies(_readings(spark, data_dir))


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_pollutant_percentiles(_readings(spark, data_dir))


def sampled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sampled_readings(_readings(spark, data_dir))


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.city_profile_clusters(_readings(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_series_filled(_readings(spark, data_dir))


def trailing_24h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trailing_24h_means(_readings(spark, data_dir))


def publication_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far 24-hour averages are off if published a given time after their window ends."""
    return delays.publication_delay_report(_readings_ext(spark, data_dir))


def weather_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How temperature, humidity, pressure and wind each go with air quality, per city."""
    return weather.weather_impact(weather.polls_with_weather(read_poll_responses(spark, data_dir)))
