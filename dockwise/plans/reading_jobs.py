"""Jobs over the stored reading history.

Each job takes a session and the folder holding the tables, pins the session
clock to UTC, scans the history with its declared schema and returns the
result as a lazy DataFrame (nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import extras, history, marts, models, quality, sketches, spatial, staging
from dockwise.session import use_utc
from dockwise.sources.tables import read_readings


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, base_dir)


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_readings(_readings(spark, base_dir))


def stage_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir)


def timed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.timed_readings(_staged(spark, base_dir))


def station_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.station_utilization(_staged(spark, base_dir))


def city_hourly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.city_hourly_trends(_staged(spark, base_dir))


def city_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.city_comparison(_staged(spark, base_dir))


def station_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.station_ranking(_staged(spark, base_dir))


def weekly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.weekly_trends(_staged(spark, base_dir))


def readings_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.readings_per_city(_readings(spark, base_dir))


def not_null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.not_null_checks(_staged(spark, base_dir))


def weekday_weekend(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.weekday_weekend(_staged(spark, base_dir))


def extreme_stations(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return marts.extreme_stations(_staged(spark, base_dir), k)


def stale_clock_readings(spark: SparkSession, base_dir: str,
                         stale_seconds: int = 3600) -> DataFrame:
    return quality.stale_clock_readings(_staged(spark, base_dir), stale_seconds)


def duplicate_readings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_readings_report(_readings(spark, base_dir))


def missing_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.missing_polls(_readings(spark, base_dir))


def reporting_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reporting_coverage(_readings(spark, base_dir))


def current_station_status_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.current_station_status(_staged(spark, base_dir))


def station_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.station_hourly_profile(_readings(spark, base_dir))


def city_weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.city_weekday_hour_profile(_readings(spark, base_dir))


def empty_station_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.empty_station_episodes(_readings(spark, base_dir))


def full_station_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.full_station_episodes(_readings(spark, base_dir))


def station_flow_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.station_flow_estimate(_readings(spark, base_dir))


def rolling_station_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.rolling_station_availability(_readings(spark, base_dir))


def city_daily_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.city_daily_change(_staged(spark, base_dir))


def peak_empty_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.peak_empty_hour(_readings(spark, base_dir))


def capacity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.capacity_changes(_readings(spark, base_dir))


def availability_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.availability_rollup(_readings(spark, base_dir))


def city_hour_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.city_hour_pivot(_readings(spark, base_dir))


def rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.rank_changes(_staged(spark, base_dir))


def top_reporting_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return history.top_reporting_stations(_readings(spark, base_dir), k)


def anomalous_readings(spark: SparkSession, base_dir: str, z_limit: float = 3.0) -> DataFrame:
    return history.anomalous_readings(_readings(spark, base_dir), z_limit)


def ebike_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return extras.ebike_availability(_readings(spark, base_dir))


def payment_methods(spark: SparkSession, base_dir: str) -> DataFrame:
    return extras.payment_methods(_readings(spark, base_dir))


def out_of_service_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return extras.out_of_service_stations(_readings(spark, base_dir))


def approx_active_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_active_stations(_readings(spark, base_dir))


def availability_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.availability_quantiles(_readings(spark, base_dir))


def skewed_station_keys(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    return sketches.skewed_station_keys(_readings(spark, base_dir), threshold)


def nearby_stations(spark: SparkSession, base_dir: str, radius_m: float = 300.0) -> DataFrame:
    return spatial.nearby_stations(_readings(spark, base_dir), radius_m)


def station_neighbourhoods(spark: SparkSession, base_dir: str, radius_m: float = 300.0) -> DataFrame:
    return spatial.station_neighbourhoods(_readings(spark, base_dir), radius_m)


def availability_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free bikes predicted 1, 2, 3 and 6 hours after each station's last poll."""
    return models.availability_forecast(_readings(spark, base_dir))


def station_usage_clusters(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Usage type of every station from its weekday availability shape."""
    return models.station_usage_clusters(_readings(spark, base_dir), k)
