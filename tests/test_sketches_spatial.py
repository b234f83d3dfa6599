"""Approximate dashboards within their error bounds, and neighbourhoods
against a brute-force union-find."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from dockwise.operators import sketches, spatial
from dockwise.sources.tables import read_readings
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def readings(request, spark):
    root = data_root()
    d = os.path.join(root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} folder")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_readings(spark, d)


def test_approx_active_stations_bounds(readings):
    got = {(r.city, r.date): (r.approx_stations, r.readings_count)
           for r in sketches.approx_active_stations(readings).collect()}
    exact = {(r.city, r.date): (r.n, r.rows) for r in readings.groupBy("city", "date").agg(
        F.count_distinct("station_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert got.keys() == exact.keys()
    within5 = 0
    for k, (n, rows) in exact.items():
        approx, count = got[k]
        assert count == rows
        assert abs(approx - n) <= math.ceil(0.10 * n)
        within5 += abs(approx - n) <= math.ceil(0.05 * n)
    assert within5 >= 0.99 * len(exact)


def test_quantiles_rank_error(readings):
    got = {(r.city, r.date): r for r in sketches.availability_quantiles(readings).collect()}
    total = F.col("free_bikes") + F.col("empty_slots")
    ratios = {}
    for r in readings.where(total != 0).select(
            "city", "date", (F.col("free_bikes") / total).alias("x")).collect():
        ratios.setdefault((r.city, r.date), []).append(r.x)
    assert got.keys() == ratios.keys()
    for k, xs in ratios.items():
        xs.sort()
        n = len(xs)
        assert got[k].n == n
        for p, v in ((0.1, got[k].p10), (0.5, got[k].p50), (0.9, got[k].p90)):
            exact_rank = next(i for i, x in enumerate(xs) if (i + 1) >= p * n)
            assert v in xs
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1


def test_skewed_keys_bounds(readings):
    threshold = 0.01
    total = readings.count()
    shares = {(r.city, r.station_id): r.n / total for r in readings.groupBy("city", "station_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.city, r.station_id): r.approx_share
           for r in sketches.skewed_station_keys(readings, threshold).collect()}
    for k, s in shares.items():
        if s >= threshold:
            assert k in got
        if s < threshold / 2:
            assert k not in got
    for k, a in got.items():
        assert abs(a - shares[k]) <= threshold / 2


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_neighbourhoods_match_union_find(readings):
    for radius in (300.0, 3000.0):
        pos = {(r.city, r.station_id): (r.latitude, r.longitude)
               for r in spatial.station_positions(readings).collect()}
        parent = {k: k for k in pos}

        def find(k):
            while parent[k] != k:
                parent[k] = parent[parent[k]]
                k = parent[k]
            return k
        keys = sorted(pos)
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                if a[0] == b[0] and _haversine(pos[a], pos[b]) <= radius:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
        comps = {}
        for k in keys:
            comps.setdefault(find(k), []).append(k)
        want = {}
        for members in comps.values():
            label = min(m[1] for m in members)
            for m in members:
                want[m] = (label, len(members))
        got = {(r.city, r.station_id): (r.neighbourhood, r.size)
               for r in spatial.station_neighbourhoods(readings, radius).collect()}
        assert got == want
