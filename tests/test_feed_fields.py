"""Fields of feed documents against a plain walk, networks of stored readings
worked out by hand, and files of an earlier ingestion taken over."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

from dockwise import schemas
from dockwise.operators import details
from dockwise.plans import history_jobs
from dockwise.sources import feeds
from dockwise.sources.tables import read_feed_payloads

NOON = dt.datetime(2024, 3, 4, 12)


def kind(v):
    if isinstance(v, bool) or v is None:
        return "null" if v is None else "boolean"
    if isinstance(v, (int, float)):
        return "integer" if v == int(v) else "decimal"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def walk(documents):
    found = collections.defaultdict(list)
    for network_id, at, payload in set(map(tuple, documents)):
        try:
            network = json.loads(payload)["network"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(network, dict):
            continue

        def each(key):
            return [x for x in network[key] if isinstance(x, dict)] if isinstance(network.get(key), list) else []
        extras = [s["extra"] for s in each("stations") if isinstance(s.get("extra"), dict)]
        for level, objects in (("network", [network]), ("station", each("stations")), ("extra", extras), ("vehicle", each("vehicles"))):
            for o in objects:
                for field, value in o.items():
                    found[network_id, level, field, kind(value)].append(at)
    return sorted((*k, len(v), min(v), max(v)) for k, v in found.items())


def test_fields_equal_plain_walk(spark, small_dir):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    odd = ['{"network": {"a": 5.0, "b": 5.5, "c": 1e3, "d": 1.5e-2, "e\\u0301 x.y": null, "f": {}, "a": "twice"}}',
           '{"network": {"stations": [{"extra": {"$": true, "": []}}, 7, null, {"extra": []}], "vehicles": [{"v": -0.0}]}}',
           '{"network": {"stations": {"x": 1}, "vehicles": null, "big": 123456789012345678901234567890}}',
           '{"network": []}', '{"network": null}', '[1]', "cut {", "", '{"other": 1}']
    docs = read_feed_payloads(spark, small_dir).unionByName(
        spark.createDataFrame([("odd", NOON, p) for p in odd + odd[:1]], schemas.FEED_PAYLOADS))
    assert sorted(map(tuple, feeds.feed_schema_drift(docs).collect())) == walk(docs.collect())


def network(name, *stations):
    return {"id": name, "name": name.title(), "href": "/", "company": [name, "Ltd"],
            "location": {"city": "Ulm", "country": "DE", "latitude": 1.0, "longitude": 2.0},
            "stations": [{"id": i, "name": i, "latitude": lat, "longitude": 2.0, "timestamp": "t", "free_bikes": 1}
                         for i, lat in stations]}


def test_networks_of_readings_by_hand(spark):
    # Invented: stations 1 and 2 belong to two networks, at different places and at the same one.
    feeds_ = [network("a", ("1", 1.0), ("2", 5.0), ("3", 1.0)), network("b", ("1", 2.0), ("2", 5.0))]
    docs = spark.createDataFrame([(n["id"], NOON, json.dumps({"network": n})) for n in feeds_], schemas.FEED_PAYLOADS)
    hour = dt.timedelta(hours=1)
    old = {**network("a"), "name": "Old"}
    snapshots = spark.createDataFrame(
        [(5, NOON - hour, json.dumps({"networks": [network("a"), old]})), (6, NOON, json.dumps({"networks": [network("b")]})),
         (4, NOON, json.dumps({"networks": [old]})), (7, NOON, "cut {")], schemas.CATALOGUE_SNAPSHOTS)
    rows = [("1", 1.0, NOON), ("1", 2.0, NOON), ("1", 3.0, NOON), ("2", 5.0, NOON), ("3", 9.0, NOON - hour), ("3", 9.0, NOON - hour),
            ("3", 9.0, NOON - 2 * hour), ("9", 1.0, NOON)]
    readings = spark.createDataFrame([(i, "n", lat, 2.0, 1, 1, 2, None, "t", at, "Ulm", at.date()) for i, lat, at in rows], schemas.READINGS)
    got = details.with_network_details(readings, docs, snapshots).collect()
    want = [("1", 1.0, "a", 6, None, None), ("1", 2.0, "b", 6, "B", ["b", "Ltd"]), ("1", 3.0, None, 6, None, None),
            ("2", 5.0, None, 6, None, None), *[("3", 9.0, "a", 5, "Old", ["a", "Ltd"])] * 2, ("3", 9.0, "a", None, None, None),
            ("9", 1.0, None, 6, None, None)]
    assert sorted([(r.station_id, r.latitude, *r[12:]) for r in got], key=repr) == sorted(want, key=repr)


def test_old_files_are_taken_over_as_they_are(spark, tmp_path):
    """Two files: one without any ``extra``; one that crosses midnight."""
    late = dt.datetime(2024, 3, 4, 23, 59, 59, 123456)
    rows = [[("a", "n", 1.0, 2.0, 1, 2, None, None, "t", NOON, "Bad Ort/West", "2024-03-04")] * 2,
            [("b", "é", 1.0, 2.0, 1, 2, 3, '{"uid": "1"}', "t", at, "Ulm", f"{at:%Y-%m-%d}") for at in (late, late + dt.timedelta(seconds=1))]]
    for folder, part in zip(("date=2024-03-04/city=Bad Ort-West", "date=2024-03-04/city=Ulm"), rows):
        columns = dict(zip(schemas.READING_COLUMNS, map(list, zip(*part))))
        columns["ingestion_timestamp"] = pa.array(columns["ingestion_timestamp"], pa.timestamp("ns"))
        columns["slots"] = pa.array(columns["slots"], pa.int64())
        (tmp_path / folder).mkdir(parents=True)
        pq.write_table(pa.table(columns), tmp_path / folder / "file.parquet")
    got = history_jobs.migrate_history(spark, str(tmp_path)).collect()
    want = [(*r[:11], dt.date.fromisoformat(r[11])) for part in rows for r in part]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
