"""Service levels against reference SQL, and the forecast against repeating
last week; feed reports with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from dockwise import schemas
from dockwise.operators import networks
from dockwise.plans import network_jobs
from dockwise.sources import catalogue, feeds
from tests.conftest import rows_match, run_duckdb

NOON = dt.datetime(2024, 3, 4, 12)


def test_service_levels_match_sql(spark, small_dir):
    got = network_jobs.network_service_levels(spark, small_dir)
    assert got.where("network_name is not null and size(company) > 0").count() > 0
    ok, why = rows_match(map(tuple, got.drop("network_name", "company").collect()),
                         run_duckdb(networks.NETWORK_SERVICE_HOURS_SQL, small_dir, ("network_readings",)))
    assert ok, why


def test_forecast_beats_repeating_last_week(spark, small_dir):
    rows = network_jobs.forecast_backtest(spark, small_dir).collect()
    assert len({r.date for r in rows}) == 7
    assert sum(r.cases * r.model_mae for r in rows) <= sum(r.cases * r.naive_mae for r in rows)


def test_feed_reports_by_hand(spark):
    # Invented: two stations with clocks 1 and 90 seconds behind, one vehicle.
    station = {"name": "S", "latitude": 1.0, "longitude": 2.0, "free_bikes": "4", "empty_slots": None}
    payload = json.dumps({"network": {
        "id": "n", "name": "N", "href": "/", "company": "C",
        "location": {"city": "Ulm", "country": "DE", "latitude": 1.0, "longitude": 2.0},
        "stations": [{**station, "id": "1", "timestamp": "2024-03-04T11:59:59Z", "extra": {"uid": "u", "slots": 9, "x": 1}},
                     {**station, "id": "2", "timestamp": "2024-03-04T11:58:30+00:00Z"}],
        "vehicles": [{"id": "v", "latitude": 1.5, "longitude": 2.5, "timestamp": "t", "kind": "bike"}]}})
    docs = spark.createDataFrame([("n", NOON, payload), ("n", NOON, payload)], schemas.FEED_PAYLOADS)
    (vehicle,) = feeds.flatten_vehicles(docs).collect()
    assert tuple(vehicle) == ("n", NOON, "Ulm", "v", 1.5, 2.5, "t", "bike", None)
    (poll,) = feeds.network_feed_freshness(docs).collect()
    assert tuple(poll) == ("n", NOON, 2, 0, 1.0, 90.0)
    flat = {r.station_id: (r.free_bikes, r.raw_empty_slots, r.extra_json) for r in feeds.flatten_stations(docs).collect()}
    assert flat["2"] == (4, None, None) and json.loads(flat["1"][2]) == {"uid": "u", "slots": 9, "x": 1}
    extra = {r.station_id: (r.has_extra, r.uid, r.slots, r.payment) for r in feeds.project_extra(docs).collect()}
    assert extra == {"1": (True, "u", "9", None), "2": (False, None, None, None)}

    stored = spark.createDataFrame(
        [(i, "S", lat, 2.0, 1, 1, 2, None, "t", NOON, "Ulm", NOON.date()) for i, lat in (("1", 1.0), ("8", 2.0))],
        schemas.READINGS)
    sighted = {r.station_id: (r.networks, r.ambiguous) for r in feeds.station_network_map(stored, docs).collect()}
    assert sighted == {"1": (["n"], False), "8": ([], False)}
    network = json.loads(payload)["network"]
    snapshots = spark.createDataFrame([(1, NOON, json.dumps({"networks": [network]}))], schemas.CATALOGUE_SNAPSHOTS)
    (far,) = catalogue.stations_outside_city(stored, snapshots, 25.0).collect()
    assert far.station_id == "8" and abs(far.distance_km - 111.2) < 0.1
