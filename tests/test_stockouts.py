"""Streamed stock-out alerts against SQL over the whole table, with late
readings, repeated batches and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import stockouts
from dockwise.session import scratch_path
from dockwise.sources.tables import read_network_readings
from dockwise.streaming import jobs
from tests.conftest import rows_match, run_duckdb

START = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)


def wanted(base):
    return run_duckdb(stockouts.STOCKOUT_ALERTS_SQL, base, ("network_readings",))


def test_alerts_match_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        ok, why = rows_match(map(tuple, jobs.stockout_alerts(spark, base).collect()), wanted(base))
        assert ok, why


def test_late_readings_and_restarts(spark, small_dir):
    """Days arrive out of order, some instants in parts, by several runs of the job."""
    root = scratch_path(spark, "t-stockouts")
    rows = read_network_readings(spark, small_dir)
    day, share = F.dayofyear("ingestion_timestamp"), F.pmod(F.xxhash64("station_id", "ingestion_timestamp"), F.lit(3))
    parts = [(day >= 108) & (share > 0), (day < 103) & (share > 0), (day >= 103) & (day < 108), share == 0]
    for number, part in enumerate(parts):
        rows.where(part).coalesce(1).write.parquet(f"{root}/landing/part{number}")
        source = jobs.landed_stream(spark, f"{root}/landing", schemas.NETWORK_READINGS, recursive=True)
        jobs.start_stockout_alerts(source, f"{root}/alerts", f"{root}/checkpoint", trigger="once", wait=True)
    want = wanted(small_dir)
    assert want
    ok, why = rows_match(map(tuple, stockouts.read_alerts(spark, f"{root}/alerts").collect()), want)
    assert ok, why

    known = {}  # whoever follows the changes in order ends with the same alerts
    for change in spark.read.parquet(f"{root}/alerts/changes").orderBy("batch").collect():
        key = (change.network_id, change.station_id, change.empty_since)
        assert (key in known) == (change.change != "raised")
        known[key] = change
        if change.change == "withdrawn":
            del known[key]
    ok, why = rows_match([tuple(c)[:5] for c in known.values()],
                         map(tuple, stockouts.read_alerts(spark, f"{root}/alerts").collect()))
    assert ok, why


def readings(spark, *rows):
    """Made-up readings of one network: (station, hours since the start, free bikes)."""
    return spark.createDataFrame([("n", s, 0.0, 0.0, free, 1, 9, START + dt.timedelta(hours=h), "Ulm", START.date())
                                  for s, h, free in rows], schemas.NETWORK_READINGS)


def test_alerts_follow_the_clock_of_all_stations(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = scratch_path(spark, "t-stockout-steps")

    def step(number, *rows):
        stockouts.add_readings(readings(spark, *rows), root, number)
        changes = spark.read.parquet(f"{root}/changes/batch={number}")
        return sorted((c.station_id, c.change) for c in changes.collect())

    assert step(0, ("a", 0, 0), ("b", 0, 3)) == []
    assert step(1, ("b", 80, 3)) == [("a", "raised")]  # a itself sends nothing, for three days
    assert step(1, ("b", 80, 3)) == [("a", "raised")]  # repeated after a stop
    assert step(2, ("a", 50, 1)) == [("a", "closed")]
    assert step(3, ("a", 30, 2), ("a", 31, 0)) == [("a", "amended"), ("a", "raised")]
    assert step(4, ("a", 0, 1)) == [("a", "withdrawn")]
    stockouts.add_readings(readings(spark), root, 5)
    (left,) = stockouts.read_alerts(spark, root).select(F.unix_micros("empty_since"), F.unix_micros("recovered_at")).collect()
    assert [x / 3.6e9 - START.timestamp() / 3600 for x in left] == [31, 50]
