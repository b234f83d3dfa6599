"""Stations of similar rhythm against a comparison of all pairs."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import similar_demand as rhythms
from dockwise.plans import network_jobs
from dockwise.sources.tables import read_network_readings


def plain_curves(rows):
    """Each station's centred means by hour, in plain Python."""
    bikes = collections.defaultdict(lambda: collections.defaultdict(list))
    for network, station, hour, free in rows:
        bikes[network, station][hour].append(free)
    curves = {}
    for station, hours in bikes.items():
        means = {h: sum(v) / len(v) for h, v in hours.items()}
        if len(set(means.values())) > 1:
            middle = sum(means.values()) / len(means)
            curves[station] = np.array([means[h] - middle if h in means else 0.0 for h in range(24)])
    return curves


def share_right(got, curves, k):
    """The share of rows as similar as the k-th best; checks their form."""
    names = list(curves)
    unit = np.array([curves[n] / np.linalg.norm(curves[n]) for n in names])
    scores = unit @ unit.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(names) - 1)
    least = dict(zip(names, -np.sort(-scores, axis=1)[:, k - 1]))
    at = {n: i for i, n in enumerate(names)}
    right, partners = 0, collections.defaultdict(set)
    for network, station, other_network, other, similarity in got:
        one, two = (network, station), (other_network, other)
        partners[one].add(two)
        assert one != two and abs(similarity - scores[at[one], at[two]]) < 1e-9
        right += similarity >= least[one] - 1e-9
    assert {n: len(partners[n]) for n in names} == dict.fromkeys(names, k) and len(got) == k * len(names)
    return right / len(got)


def listed(readings):
    return [tuple(r) for r in readings.select("network_id", "station_id", F.hour("ingestion_timestamp"), "free_bikes").collect()]


def test_few_stations_are_compared_exactly(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        got = [tuple(r) for r in network_jobs.similar_demand(spark, base).collect()]
        assert share_right(got, plain_curves(listed(read_network_readings(spark, base))), 10) == 1


def test_trees_find_nine_of_ten(spark):
    """Made-up stations in many leaves; a third of them share one rhythm exactly."""
    random = np.random.default_rng(3)
    shapes = random.normal(size=(6, 24)).cumsum(axis=1)
    levels = np.rint(200 + 20 * (random.normal(size=(6000, 6)) @ shapes + random.normal(size=(6000, 24)))).astype(int)
    levels[::3] = levels[0]
    levels[1] = 5  # no rhythm
    start = dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc)
    stations = spark.createDataFrame([(str(i), row.tolist()) for i, row in enumerate(levels)], "station_id string, level array<long>")
    rows = stations.select("station_id", F.posexplode("level").alias("hour", "free_bikes")).select(
        F.lit("n").alias("network_id"), "station_id", "free_bikes",
        F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("hour") * 3600).alias("ingestion_timestamp"))
    got = [tuple(r) for r in rhythms.similar_demand(rows, leaf=400).collect()]
    curves = plain_curves([("n", str(i), h, v) for i, row in enumerate(levels.tolist()) for h, v in enumerate(row)])
    share = share_right(got, curves, 10)
    print("share of right rows", share)
    assert share >= 0.9


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], schemas.NETWORK_READINGS)
    assert rhythms.similar_demand(empty).count() == 0
