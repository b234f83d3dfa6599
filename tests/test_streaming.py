"""Streaming jobs equal their batch versions, across several landed files,
late rows, re-landed documents and restarts from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import history as ops, marts, quality, staging
from dockwise.plans import feed_jobs
from dockwise.session import scratch_path
from dockwise.sources import feeds
from dockwise.streaming import jobs as S
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return os.path.join(data_root(), "sf0.001")


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split_readings(spark, base, landing):
    """Land the readings as three files; the last holds the earliest days, so
    it arrives late."""
    r = spark.read.schema(schemas.READINGS).parquet(f"{base}/readings.parquet")
    _land(r.where(F.col("date") >= "2024-03-20"), landing, "part1")
    _land(r.where((F.col("date") >= "2024-03-12") & (F.col("date") < "2024-03-20")), landing, "part2")
    late = r.where(F.col("date") < "2024-03-12")
    return r, late


def test_stream_marts_restart_equals_rebuild(spark, base):
    root = scratch_path(spark, "t-stream-marts")
    landing = f"{root}/landing"
    readings, late = _split_readings(spark, base, landing)
    stream = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
    args = (f"{root}/history", f"{root}/marts", f"{root}/ckpt")
    S.start_stream_marts(stream, *args, trigger="once", wait=True)
    _land(late, landing, "part3")
    stream = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
    S.start_stream_marts(stream, *args, trigger="once", wait=True)
    staged = staging.stage_readings(readings)
    for name, build in (("city_comparison", marts.city_comparison),
                        ("weekly_trends", marts.weekly_trends),
                        ("station_ranking", marts.station_ranking)):
        want = build(staged)
        got = spark.read.parquet(f"{root}/marts/{name}").select(*want.columns)
        assert _rows(got) == _rows(want), name
    checks = spark.read.parquet(f"{root}/marts/not_null_checks")
    assert _rows(checks) == _rows(quality.not_null_checks(staged))


def test_stream_checks_and_status_restart(spark, base):
    root = scratch_path(spark, "t-stream-checks")
    landing = f"{root}/landing"
    readings, late = _split_readings(spark, base, landing)

    def run():
        s = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
        S.start_stream_checks(s, f"{root}/report", f"{root}/ckpt-checks", trigger="once", wait=True)
        s = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
        S.start_stream_current_status(s, f"{root}/status", f"{root}/ckpt-status", trigger="once", wait=True)
        s = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
        S.start_stream_city_hourly_counts(s, f"{root}/hourly", f"{root}/ckpt-hourly",
                                          trigger="once", wait=True)
    run()
    _land(late, landing, "part3")
    run()
    staged = staging.stage_readings(readings)
    assert _rows(spark.read.parquet(f"{root}/report")) == _rows(quality.not_null_checks(staged))
    schema = staged.select(*ops.STATUS_COLUMNS).schema
    assert _rows(S.read_status(spark, f"{root}/status", schema)) == _rows(ops.current_station_status(staged))
    hourly = spark.read.parquet(f"{root}/hourly/hourly_counts").select(
        "city", "window_start", "readings_count", "active_stations", "avg_free_bikes")
    want = (readings.groupBy("city", F.date_trunc("hour", "ingestion_timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings_count"),
                 F.count_distinct("station_id").alias("active_stations"),
                 F.avg("free_bikes").alias("avg_free_bikes")))
    got = {(r[0], r[1]): r[2:] for r in hourly.collect()}
    exp = {(r[0], r[1]): r[2:] for r in want.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][:2] == exp[k][:2]
        assert abs(got[k][2] - exp[k][2]) < 1e-9


def test_stream_ingest_relanded_and_late_documents(spark, base):
    root = scratch_path(spark, "t-stream-ingest")
    landing = f"{root}/landing"
    payloads = spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{base}/feed_payloads.parquet")
    ordered = payloads.orderBy("fetched_at")
    n = payloads.count()
    first = ordered.limit(n // 2)
    _land(first, landing, "a")
    args = (f"{root}/history", f"{root}/quarantine", f"{root}/ckpt")
    S.start_stream_ingest(S.landed_stream(spark, landing, schemas.FEED_PAYLOADS, recursive=True), *args,
                          trigger="once", wait=True)
    # The second file repeats the first half (a re-landing) and adds the rest.
    _land(payloads, landing, "b")
    S.start_stream_ingest(S.landed_stream(spark, landing, schemas.FEED_PAYLOADS, recursive=True), *args,
                          trigger="once", wait=True)
    got = S.read_streamed_history(spark, f"{root}/history")
    want = feeds.normalize_readings(payloads)
    assert _rows(got.select(*schemas.READING_COLUMNS)) == _rows(want.select(*schemas.READING_COLUMNS))


def test_stream_feed_health_equals_summary(spark, base):
    root = scratch_path(spark, "t-stream-health")
    landing = f"{root}/landing"
    payloads = spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{base}/feed_payloads.parquet")
    _land(payloads, landing, "a")
    S.start_stream_feed_health(S.landed_stream(spark, landing, schemas.FEED_PAYLOADS, recursive=True),
                               f"{root}/report", f"{root}/ckpt", trigger="once", wait=True)
    _land(payloads, landing, "b")
    S.start_stream_feed_health(S.landed_stream(spark, landing, schemas.FEED_PAYLOADS, recursive=True),
                               f"{root}/report", f"{root}/ckpt", trigger="once", wait=True)
    got = spark.read.parquet(f"{root}/report").select(
        "network_id", "documents", "succeeded", "failed", "stations")
    assert _rows(got) == _rows(feed_jobs.feeds.ingest_summary(payloads))


@pytest.mark.parametrize("job,sql", [
    (S.stream_marts, marts.CITY_COMPARISON_SQL),
    (S.stream_not_null_checks, quality.NOT_NULL_CHECKS_SQL),
    (S.stream_current_status, ops.CURRENT_STATION_STATUS_SQL),
    (S.stream_city_hourly_counts, S.CITY_HOURLY_COUNTS_SQL),
], ids=["marts", "checks", "status", "hourly"])
def test_stream_jobs_match_sql(spark, base, job, sql):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(job(spark, base), sql, base)


def test_stream_marts_replayed_batch_counts_once(spark, base):
    root = scratch_path(spark, "t-stream-replay")
    landing = f"{root}/landing"
    readings, late = _split_readings(spark, base, landing)
    _land(late, landing, "part3")
    args = (f"{root}/history", f"{root}/marts", f"{root}/ckpt")
    stream = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
    S.start_stream_marts(stream, *args, trigger="once", wait=True)
    # Simulate a crash after the last batch ran but before its commit was
    # recorded: drop the newest commit entry this test's query wrote.
    commits = f"{root}/ckpt/commits"
    local = commits.replace("file:", "")
    last = max((f for f in os.listdir(local) if f.isdigit()), key=int)
    os.remove(os.path.join(local, last))
    if os.path.exists(os.path.join(local, f".{last}.crc")):
        os.remove(os.path.join(local, f".{last}.crc"))
    stream = S.landed_stream(spark, landing, schemas.READINGS, max_files_per_trigger=1, recursive=True)
    S.start_stream_marts(stream, *args, trigger="once", wait=True)
    got = spark.read.parquet(f"{root}/marts/city_comparison").select(
        *marts.city_comparison(staging.stage_readings(readings)).columns)
    assert _rows(got) == _rows(marts.city_comparison(staging.stage_readings(readings)))
    assert S.read_streamed_history(spark, f"{root}/history").count() == readings.count()


@pytest.fixture(scope="module")
def in_folders(spark, base):
    """The tables as folders of three files each."""
    root = scratch_path(spark, "t-table-folders")
    for name in ("readings", "feed_payloads"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    S.stream_city_hourly_counts,
    S.stream_current_status,
    S.stream_ingest,
    S.stream_not_null_checks,
    S.stream_marts,
    S.stream_feed_health,
], ids=lambda job: job.__name__)
def test_tables_may_be_folders_of_files(spark, base, in_folders, job):
    want = _rows(job(spark, base))
    assert want and _rows(job(spark, in_folders)) == want
