"""Reading-history queries against their DuckDB reference SQL, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dockwise.operators import extras, history, marts, quality, spatial, staging
from dockwise.plans import reading_jobs as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.stage_readings, staging.STAGED_READINGS_SQL),
    (jobs.timed_readings, staging.TIMED_READINGS_SQL),
    (jobs.station_utilization, marts.STATION_UTILIZATION_SQL),
    (jobs.city_hourly_trends, marts.CITY_HOURLY_TRENDS_SQL),
    (jobs.city_comparison, marts.CITY_COMPARISON_SQL),
    (jobs.station_ranking, marts.STATION_RANKING_SQL),
    (jobs.weekly_trends, marts.WEEKLY_TRENDS_SQL),
    (jobs.readings_per_city, marts.READINGS_PER_CITY_SQL),
    (jobs.weekday_weekend, marts.WEEKDAY_WEEKEND_SQL),
    (jobs.extreme_stations, marts.EXTREME_STATIONS_SQL),
    (jobs.not_null_checks, quality.NOT_NULL_CHECKS_SQL),
    (jobs.stale_clock_readings, quality.STALE_CLOCK_READINGS_SQL),
    (jobs.duplicate_readings_report, quality.DUPLICATE_READINGS_REPORT_SQL),
    (jobs.missing_polls, quality.MISSING_POLLS_SQL),
    (jobs.reporting_coverage, quality.REPORTING_COVERAGE_SQL),
    (jobs.current_station_status_view, history.CURRENT_STATION_STATUS_SQL),
    (jobs.station_hourly_profile, history.STATION_HOURLY_PROFILE_SQL),
    (jobs.city_weekday_hour_profile, history.CITY_WEEKDAY_HOUR_PROFILE_SQL),
    (jobs.empty_station_episodes, history.EMPTY_STATION_EPISODES_SQL),
    (jobs.full_station_episodes, history.FULL_STATION_EPISODES_SQL),
    (jobs.station_flow_estimate, history.STATION_FLOW_ESTIMATE_SQL),
    (jobs.rolling_station_availability, history.ROLLING_STATION_AVAILABILITY_SQL),
    (jobs.city_daily_change, history.CITY_DAILY_CHANGE_SQL),
    (jobs.peak_empty_hour, history.PEAK_EMPTY_HOUR_SQL),
    (jobs.capacity_changes, history.CAPACITY_CHANGES_SQL),
    (jobs.availability_rollup, history.AVAILABILITY_ROLLUP_SQL),
    (jobs.city_hour_pivot, history.CITY_HOUR_PIVOT_SQL),
    (jobs.rank_changes, history.RANK_CHANGES_SQL),
    (jobs.top_reporting_stations, history.TOP_REPORTING_STATIONS_SQL),
    (jobs.anomalous_readings, history.ANOMALOUS_READINGS_SQL),
    (jobs.ebike_availability, extras.EBIKE_AVAILABILITY_SQL),
    (jobs.payment_methods, extras.PAYMENT_METHODS_SQL),
    (jobs.out_of_service_stations, extras.OUT_OF_SERVICE_STATIONS_SQL),
    (jobs.nearby_stations, spatial.NEARBY_STATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
