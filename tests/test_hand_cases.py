"""Hand-computed cases: a six-reading mart example and the backfill profile
at chosen instants. Stations, names and counts are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import backfill, marts, staging


@pytest.fixture(scope="module")
def staged(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    d7, d8 = dt.date(2024, 1, 7), dt.date(2024, 1, 8)   # a Sunday and the Monday after
    polled7, polled8 = dt.datetime(2024, 1, 7, 12), dt.datetime(2024, 1, 8, 12)
    rows = [
        ("s1", 2, 8, 10, "2024-01-07T08:00:00Z", polled7, d7),
        ("s1", 6, 0, 20, "2024-01-07T08:30:00Z", polled7, d7),
        ("s2", 0, 5, None, "2024-01-07T09:00:00Z", polled7, d7),
        ("s3", 0, 0, 0, "2024-01-07T09:00:00Z", polled7, d7),
        ("s4", 3, 3, 6, "2024-01-06T23:50:00Z", polled7, d7),
        ("s1", 4, 4, 8, "2024-01-08T08:00:00Z", polled8, d8),
    ]
    df = spark.createDataFrame(
        [(s, s.upper(), 50.0, 8.0, f, e, sl, None, ts, p, "Testcity", d) for s, f, e, sl, ts, p, d in rows],
        schemas.READINGS)
    return staging.stage_readings(df)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))


def test_utilization(staged):
    got = {r.station_id: (r.avg_total_slots, r.avg_utilization_rate)
           for r in marts.station_utilization(staged).where("date = '2024-01-07'").collect()}
    want = {"s1": (15.0, 0.25), "s2": (5.0, 0.0), "s3": (0.0, None), "s4": (6.0, 0.5)}
    assert got.keys() == want.keys()
    for k, (slots, rate) in want.items():
        assert _close(got[k][0], slots) and _close(got[k][1], rate), k


def test_hourly_trends(staged):
    got = {(str(r.date), r.hour_of_day): (r.day_of_week, r.total_free_bikes, r.active_stations)
           for r in marts.city_hourly_trends(staged).collect()}
    assert got == {("2024-01-07", 8): (0, 8, 1), ("2024-01-07", 9): (0, 0, 2),
                   ("2024-01-07", 23): (0, 3, 1), ("2024-01-08", 8): (1, 4, 1)}


def test_city_comparison(staged):
    r = marts.city_comparison(staged).where("date = '2024-01-07'").first()
    assert r.total_stations == 4
    assert _close(r.avg_free_bikes, 2.2) and _close(r.avg_empty_slots, 3.2)
    assert _close(r.avg_availability_rate, 11 / 27)
    assert _close(r.pct_empty_readings, 0.4) and _close(r.pct_full_readings, 0.4)


def test_ranking(staged):
    got = {r.station_id: (r.avg_availability_rate, r.utilization_rank)
           for r in marts.station_ranking(staged).where("date = '2024-01-07'").collect()}
    assert got == {"s2": (0.0, 1), "s1": (0.5, 2), "s4": (0.5, 2), "s3": (None, 4)}


def test_weekly(staged):
    got = {str(r.week_start): (r.avg_free_bikes, r.avg_availability_rate, r.active_stations)
           for r in marts.weekly_trends(staged).collect()}
    assert got.keys() == {"2024-01-01", "2024-01-08"}
    a = got["2024-01-01"]
    assert _close(a[0], 2.2) and _close(a[1], 11 / 27) and a[2] == 4
    b = got["2024-01-08"]
    assert _close(b[0], 4.0) and _close(b[1], 0.5) and b[2] == 1


CASES = [  # instant, city, free, empty for a capacity of 23
    (dt.datetime(2024, 1, 1, 0, 0), "Mainz", 16, 7),
    (dt.datetime(2024, 1, 1, 4, 0), "Mainz", 19, 4),
    (dt.datetime(2024, 1, 1, 7, 0), "Berlin", 5, 18),
    (dt.datetime(2024, 1, 1, 12, 15), "Mainz", 12, 11),
    (dt.datetime(2024, 1, 1, 17, 0), "Köln", 7, 16),
    (dt.datetime(2024, 1, 6, 3, 0), "Berlin", 16, 7),
    (dt.datetime(2024, 1, 6, 13, 0), "Mainz", 7, 16),
]


def test_backfill_profile_cases(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [("s", "n", 1.0, 1.0, 0, 0, 23, None, "t", t, c, t.date()) for t, c, _, _ in CASES]
    df = spark.createDataFrame(rows, schemas.READINGS).withColumn("_t", F.col("ingestion_timestamp"))
    got = {(r.ingestion_timestamp, r.city): (r.free_bikes, r.empty_slots, r.timestamp)
           for r in backfill.shape_rows(df, "_t").collect()}
    for t, c, free, empty in CASES:
        assert got[(t, c)][:2] == (free, empty), (t, c)
        assert got[(t, c)][2] == t.strftime("%Y-%m-%dT%H:%M:%S+00:00")


def test_zero_capacity_is_copied(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = dt.datetime(2024, 1, 1, 7)
    df = spark.createDataFrame([("s", "n", 1.0, 1.0, 0, 0, 0, None, "t", t, "Mainz", t.date())],
                               schemas.READINGS).withColumn("_t", F.col("ingestion_timestamp"))
    r = backfill.shape_rows(df, "_t").first()
    assert (r.free_bikes, r.empty_slots, r.slots) == (0, 0, 0)
