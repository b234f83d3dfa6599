"""Round trips and invariants of the jobs that write the partitioned history."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import backfill, history as ops, marts, quality, staging
from dockwise.plans import history_jobs, refresh_jobs
from dockwise.session import scratch_path
from dockwise.sources import history
from dockwise.sources.tables import read_reading_batches, read_readings
from tests.conftest import data_root, rows_match


@pytest.fixture(scope="module")
def base(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return os.path.join(data_root(), "sf0.001")


def _bag(df):
    return collections.Counter(tuple(r) for r in df.select(*schemas.READING_COLUMNS).collect())


def test_store_and_scan_round_trip_keeps_city_text(spark, base):
    readings = read_readings(spark, base)
    odd_cities = spark.createDataFrame(
        [("x1", "n", 1.0, 2.0, 1, 1, None, None, "t", dt.datetime(2024, 1, 1, 12), c,
          dt.date(2024, 1, 1)) for c in ["Neustadt/Weinberg", "Bad Sonnfeld", "Köln", "a+b"]],
        schemas.READINGS)
    rows = readings.unionByName(odd_cities)
    path = history_jobs.store_history(spark, rows, "roundtrip")
    assert _bag(history.scan_history(spark, path)) == _bag(rows)


def test_empty_batch_writes_no_files(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.READINGS)
    target = str(tmp_path / "h")
    assert history.append_history(empty, target) is False
    assert not os.path.exists(target)


def test_append_keeps_every_row(spark, base):
    got = history_jobs.append_history(spark, base)
    want = _bag(read_readings(spark, base)) + _bag(read_reading_batches(spark, base))
    assert _bag(got) == want


def test_register_lists_partitions(spark, base):
    got = {(r.date, r.city): r.readings_count for r in history_jobs.register_history(spark, base).collect()}
    want = collections.Counter((r.date, r.city) for r in read_readings(spark, base).collect())
    assert got == dict(want)


def test_compaction_keeps_rows(spark, base):
    assert _bag(history_jobs.compact_history(spark, base)) == _bag(read_readings(spark, base))


def test_merge_batches_matches_brute_force(spark, base):
    readings = [tuple(r) for r in read_readings(spark, base).collect()]
    batches = set(tuple(r) for r in read_reading_batches(spark, base).collect())
    best = {}
    for b in batches:
        key = (b[10], b[9].replace(microsecond=0))
        rank = (b[13], b[12])
        if key not in best or rank > best[key]:
            best[key] = rank
    want = collections.Counter(r for r in readings
                               if (r[10], r[9].replace(microsecond=0)) not in best)
    for b in batches:
        key = (b[10], b[9].replace(microsecond=0))
        if best[key] == (b[13], b[12]):
            want[b[:12]] += 1
    assert _bag(history_jobs.merge_reading_batches(spark, base)) == want


def test_replacement_is_idempotent(spark, base):
    readings = read_readings(spark, base)
    path = history_jobs.store_history(spark, readings, "idem")
    rows = backfill.expand_snapshot(readings, "2024-03-30", "2024-03-31", 60)
    history.replace_polls_in_place(spark, path, rows)
    once = _bag(history.scan_history(spark, path))
    history.replace_polls_in_place(spark, path, rows)
    assert _bag(history.scan_history(spark, path)) == once


def test_expand_snapshot_invariants(spark, base):
    readings = read_readings(spark, base)
    snap = backfill.latest_snapshot(readings).count()
    out = backfill.expand_snapshot(readings, "2024-01-01", "2024-01-08", 30)
    assert out.count() == 336 * snap
    positive = out.where(F.coalesce(F.nullif("slots", F.lit(0)), F.col("free_bikes") + F.col("empty_slots")) > 0)
    bad = positive.where(F.col("free_bikes") + F.col("empty_slots")
                         != F.coalesce(F.nullif("slots", F.lit(0)),
                                       F.col("free_bikes") + F.col("empty_slots")))
    assert bad.count() == 0


def test_time_grid_bounds(spark):
    assert backfill.time_grid(spark, "2024-01-01", "2024-01-08", 30).count() == 336
    assert backfill.time_grid(spark, "2024-01-01T00:00", "2024-01-01T00:45", 30).count() == 2
    with pytest.raises(ValueError):
        backfill.time_grid(spark, "2024-01-02", "2024-01-01", 30)


def test_incremental_refresh_equals_full_rebuild(spark, base):
    got = refresh_jobs.incremental_mart_refresh(spark, base)
    merged = history_jobs.merge_reading_batches(spark, base)
    want = marts.city_comparison(staging.stage_readings(merged))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, want.select(*refresh_jobs.CITY_COMPARISON_COLUMNS).collect()), key=repr)


def test_cycle_appends_feed_readings_once(spark, base):
    root = scratch_path(spark, "cycle-test")
    path = history_jobs.store_history(spark, read_readings(spark, base), "cycle-test")
    payloads = spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{base}/feed_payloads.parquet")
    args = (f"{root}/marts", f"{root}/ledger", f"{root}/quarantine")
    refresh_jobs.run_cycle(spark, payloads, path, *args)
    after_first = _bag(history.scan_history(spark, path))
    refresh_jobs.run_cycle(spark, payloads, path, *args)
    assert _bag(history.scan_history(spark, path)) == after_first


def test_current_status_upsert_ignores_older_rows(spark, base):
    staged = staging.stage_readings(read_readings(spark, base))
    full = ops.current_station_status(staged)
    cut = dt.datetime(2024, 3, 20)
    early = staged.where(F.col("ingestion_timestamp") < F.lit(cut))
    late = staged.where(F.col("ingestion_timestamp") >= F.lit(cut))
    step1 = ops.current_station_status(late)
    merged = ops.upsert_current_status(step1, early)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_dimension_merge_equals_full(spark, base):
    readings = read_readings(spark, base)
    cut = dt.datetime(2024, 3, 18)
    first = ops.station_dimension(readings.where(F.col("ingestion_timestamp") < F.lit(cut)))
    merged = ops.merge_station_dimension(first, readings.where(F.col("ingestion_timestamp") >= F.lit(cut)))
    full = ops.station_dimension_history(readings)
    assert sorted(map(tuple, merged.select(*ops.DIMENSION_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr)


def test_nanosecond_history_reads_as_instants(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    ns = 1_709_514_000_123_456_789
    table = pa.table({"station_id": ["s"], "name": ["n"], "latitude": [1.0], "longitude": [2.0],
                      "free_bikes": [1], "empty_slots": [2], "slots": pa.array([None], pa.int64()),
                      "extra": pa.array([None], pa.string()), "timestamp": ["t"],
                      "ingestion_timestamp": [ns], "city": ["Berlin"],
                      "date": [dt.date(2024, 3, 4)]})
    pq.write_table(table, str(tmp_path / "part.parquet"))
    row = history.scan_nanosecond_history(spark, str(tmp_path)).first()
    assert row.ingestion_timestamp == dt.datetime(2024, 3, 4, 1, 0, 0, 123456)


def test_union_and_staging_view(spark, base):
    readings = read_readings(spark, base)
    both = staging.union_readings(readings, readings)
    assert both.count() == 2 * readings.count()
    staging.register_staging_view(staging.stage_readings(readings), "stg_test")
    assert spark.table("stg_test").count() == readings.count()


def test_incremental_cycle_equals_full_rebuild(spark, base):
    root = scratch_path(spark, "cycle-incr")
    readings = read_readings(spark, base)
    path = history_jobs.store_history(spark, readings, "cycle-incr")
    refresh_jobs.refresh_history(spark, path, f"{root}/marts")
    payloads = spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{base}/feed_payloads.parquet")
    refresh_jobs.run_cycle(spark, payloads, path, f"{root}/marts", f"{root}/ledger",
                           f"{root}/quarantine", incremental=True)
    staged = staging.stage_readings(history.scan_history(spark, path))
    for name in (*refresh_jobs.MARTS, "city_hourly_trends"):
        want = getattr(marts, name)(staged)
        got = spark.read.parquet(f"{root}/marts/{name}").select(*want.columns)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), name


def test_marts_read_the_history_twice(spark, base):
    readings = read_readings(spark, base)
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(len(batch))
            yield batch

    rows = readings.mapInArrow(counted, readings.schema)
    root = scratch_path(spark, "two-scans")
    staged = staging.stage_readings(readings)
    report = refresh_jobs.run_checks(refresh_jobs.write_marts(staging.stage_readings(rows), root), root)
    assert passed.value == 2 * readings.count()
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, quality.not_null_checks(staged).collect()))
    for name in (*refresh_jobs.MARTS, "city_hourly_trends"):
        want = getattr(marts, name)(staged)
        ok, why = rows_match(map(tuple, spark.read.parquet(f"{root}/{name}").select(*want.columns).collect()),
                             map(tuple, want.collect()))
        assert ok, f"{name}: {why}"


def test_compaction_of_selected_dates(spark, base):
    readings = read_readings(spark, base)
    path = history_jobs.store_history(spark, readings, "compact-dates")
    table = "compact_dates_test"
    history.create_history_table(spark, table, path)
    history.compact_partitions(spark, path, [dt.date(2024, 3, 10)])
    history.refresh_history_table(spark, table, path)
    assert _bag(spark.table(table)) == _bag(readings)


def test_scheduled_cycle_equals_batch_result(spark, base):
    from dockwise.sources import feeds
    got = refresh_jobs.scheduled_cycle(spark, base)
    payloads = spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{base}/feed_payloads.parquet")
    combined = read_readings(spark, base).unionByName(feeds.normalize_readings(payloads))
    want = marts.city_comparison(staging.stage_readings(combined))
    cols = refresh_jobs.CITY_COMPARISON_COLUMNS
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(
        map(tuple, want.select(*cols).collect()), key=repr)


def test_empty_history_registers_without_rows(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    path = history_jobs.store_history(spark, empty, "empty-register")
    assert history.create_history_table(spark, "empty_history_test", path).count() == 0
    assert spark.table("empty_history_test").count() == 0


def test_failed_append_raises_and_keeps_rows(spark, base):
    readings = read_readings(spark, base)
    path = history_jobs.store_history(spark, readings, "failed-append")
    before = _bag(history.scan_history(spark, path))
    # A batch whose evaluation fails part-way through the write.
    broken = readings.withColumn(
        "free_bikes", F.when(F.col("station_id").isNotNull(),
                             F.raise_error(F.lit("made-up failure for the test"))).cast("long"))
    with pytest.raises(Exception):
        history.append_history(broken, path)
    assert _bag(history.scan_history(spark, path)) == before
