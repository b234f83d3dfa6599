"""Plan checks: every query stays on the JVM (no Python evaluation nodes),
scans read only the columns they need, and poll replacement reads only the
touched partitions of the history."""

from __future__ import annotations

import os

import pytest

from dockwise.operators import backfill
from dockwise.plans import feed_jobs, history_jobs, reading_jobs
from dockwise.sources import history
from dockwise.sources.tables import read_reading_batches, read_readings
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    reading_jobs.city_comparison, reading_jobs.station_ranking, reading_jobs.station_utilization,
    reading_jobs.city_hourly_trends, reading_jobs.weekly_trends, reading_jobs.empty_station_episodes,
    reading_jobs.anomalous_readings, reading_jobs.nearby_stations, reading_jobs.ebike_availability,
    reading_jobs.rolling_station_availability, feed_jobs.normalize_readings,
    feed_jobs.validate_payloads, feed_jobs.load_catalogue, history_jobs.expand_snapshot,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, base, job):
    plan = _plan(job(spark, base))
    assert not any(node in plan for node in PYTHON_NODES)


def test_city_mart_reads_only_needed_columns(spark, base):
    plan = _plan(reading_jobs.city_comparison(spark, base))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "extra" not in scan and "latitude" not in scan and "name" not in scan


def test_poll_replacement_prunes_partitions(spark, base):
    path = history_jobs.store_history(spark, read_readings(spark, base), "plan-check")
    winners = history_jobs.winning_batches(read_reading_batches(spark, base))
    parts = history.touched_partitions(winners)
    scan = history.scan_history(spark, path).where(history.partitions_filter(parts))
    line = next(x for x in _plan(scan).split("\n") if "FileScan" in x)
    assert "PartitionFilters: [struct(" in line
    assert scan.count() < read_readings(spark, base).count()


def test_documents_are_shuffled_once(spark, base):
    plan = _plan(feed_jobs.normalize_readings(spark, base))
    exchanges = [x for x in plan.split("\n") if "Exchange" in x]
    assert len(exchanges) == 1 and "hashpartitioning" in exchanges[0]


def test_latest_snapshot_prunes_dates(spark, base):
    path = history_jobs.store_history(spark, read_readings(spark, base), "plan-snapshot")
    plan = _plan(backfill.latest_snapshot(history.scan_history(spark, path)))
    assert "PartitionFilters: [((date" in plan
    snapshot = history_jobs.expand_snapshot(spark, base)
    assert "REPARTITION_BY_NUM" in _plan(snapshot)
