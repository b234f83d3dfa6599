"""Learned views: held-out forecast accuracy and usage types of stations with
known patterns."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import models
from dockwise.sources.tables import read_readings
from tests.conftest import data_root


def test_forecast_beats_persistence_on_held_out_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    readings = read_readings(spark, os.path.join(data_root(), "sf0.01"))
    scores = models.evaluate_forecast(readings, dt.datetime(2024, 3, 25)).collect()
    assert {r.horizon_hours for r in scores} == set(models.DEFAULT_HORIZONS)
    for r in scores:
        assert r.pairs > 0
        assert r.mae_model <= r.mae_persistence
        assert r.mae_model <= r.mae_profile * 1.05


def test_forecast_learns_persistent_deviation(spark):
    """Invented stations whose level drifts slowly: the fitted anomaly weight
    must be clearly positive, and forecasts must follow the current level."""
    rows = []
    start = dt.datetime(2024, 1, 1)
    for s in range(6):
        level = 10.0
        for i in range(24 * 2 * 20):
            ts = start + dt.timedelta(minutes=30 * i)
            level += math.sin(i / 37.0 + s) * 0.8
            free = max(0, int(round(level + 5 * math.sin(2 * math.pi * ts.hour / 24))))
            rows.append((f"s{s}", "n", 50.0, 8.0, free, 20, None, None, "t", ts, "Testcity", ts.date()))
    df = spark.createDataFrame(rows, schemas.READINGS)
    _, _, coef = models.fit_forecast(df)
    assert coef[1][0] > 0.5
    out = models.availability_forecast(df).where(F.col("horizon_hours") == 1).collect()
    assert len(out) == 6
    assert all(r.predicted_free_bikes >= 0 for r in out)


def test_usage_clusters_name_known_patterns(spark):
    """Invented weekday stations: one empties during the working day, one fills
    during it, one stays flat."""
    rows = []
    day = dt.date(2024, 1, 8)
    shapes = {
        "home": lambda h: 0.2 if 9 <= h <= 17 else 0.8,
        "office": lambda h: 0.8 if 9 <= h <= 17 else 0.2,
        "park": lambda h: 0.5,
    }
    for name, shape in shapes.items():
        for copy in range(3):
            for d in range(5):
                for h in range(24):
                    ts = dt.datetime.combine(day + dt.timedelta(days=d), dt.time(h))
                    free = int(round(shape(h) * 20))
                    rows.append((f"{name}{copy}", name, 50.0, 8.0, free, 20 - free, 20, None, "t",
                                 ts, "Testcity", ts.date()))
    df = spark.createDataFrame(rows, schemas.READINGS)
    got = {r.station_id: r.usage_type for r in models.station_usage_clusters(df, k=3).collect()}
    assert all(got[f"home{i}"] == "commuter_origin" for i in range(3))
    assert all(got[f"office{i}"] == "commuter_destination" for i in range(3))
    assert all(got[f"park{i}"] == "leisure" for i in range(3))
