"""Feed operators against the brute-force Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dockwise.sources import catalogue, feeds
from dockwise.sources.tables import read_catalogue_snapshots, read_feed_payloads
from tests import feed_rules as ref
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def payloads(request, spark):
    root = data_root()
    d = os.path.join(root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} folder")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = read_feed_payloads(spark, d)
    return df, [tuple(r) for r in df.collect()]


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


def test_validate_matches_reference(payloads):
    df, rows = payloads
    got = sorted((r.network_id, _utc(r.fetched_at), r.valid, r.reason is None)
                 for r in feeds.validate_payloads(df).collect())
    want = sorted((n, _utc(f), ref.document_ok(p), ref.document_ok(p)) for n, f, p in rows)
    assert got == want
    # Rejected rows carry a non-empty reason.
    assert all(r.reason for r in feeds.validate_payloads(df).where("NOT valid").collect())


def test_normalize_matches_reference(payloads):
    df, rows = payloads
    got = []
    for r in feeds.normalize_readings(df).collect():
        t = tuple(r)
        extra = json.loads(t[7]) if t[7] is not None else None
        got.append(t[:7] + (extra,) + t[8:])
    want = ref.normalize([(n, _utc(f), p) for n, f, p in rows])
    key = repr
    assert sorted(got, key=key) == sorted(want, key=key)


def test_ingest_summary_totals(payloads):
    df, rows = payloads
    distinct = set(rows)
    summary = {r.network_id: r for r in feeds.ingest_summary(df).collect()}
    total = summary[None]
    assert total.documents == len(distinct)
    assert total.succeeded == sum(ref.document_ok(p) for _, _, p in distinct)
    assert total.failed == total.documents - total.succeeded
    assert total.stations == sum(len(ref.parse(p)["network"]["stations"])
                                 for _, _, p in distinct if ref.document_ok(p))
    assert sum(r.documents for k, r in summary.items() if k is not None) == total.documents


def test_scan_payloads_counts(payloads):
    df, rows = payloads
    got = sorted((r.network_id, r.parsed, r.station_count, r.vehicle_count)
                 for r in feeds.scan_payloads(df).collect())
    want = []
    for n, _, p in rows:
        doc = ref.parse(p)
        net = doc.get("network") if isinstance(doc, dict) else None
        if not isinstance(net, dict):
            want.append((n, False, None, None))
            continue
        st = net.get("stations")
        ve = net.get("vehicles")
        want.append((n, True, len(st) if isinstance(st, list) else None,
                     0 if ve is None else (len(ve) if isinstance(ve, list) else None)))
    assert got == sorted(want)


def test_isolate_bad_rows_keeps_neighbours(payloads):
    df, rows = payloads
    got = sorted((r.network_id, r.station_id, r.valid) for r in feeds.judge_stations(df).collect())
    want = []
    for n, _, p in set(rows):
        doc = ref.parse(p)
        net = doc.get("network") if isinstance(doc, dict) else None
        if not isinstance(net, dict) or not isinstance(net.get("stations"), list):
            continue
        for s in net["stations"]:
            sid = s.get("id") if isinstance(s, dict) and isinstance(s.get("id"), str) else None
            want.append((n, sid, ref.station_ok(s)))
    assert got == sorted(want, key=lambda t: (t[0], t[1] is None, t[1] or "", t[2]))


def test_select_networks_allow_list(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), "{}"), ("b", dt.datetime(2024, 1, 1), "{}"),
         ("A", dt.datetime(2024, 1, 1), "{}"), ("a", dt.datetime(2024, 1, 1), "{}")],
        "network_id string, fetched_at timestamp, payload string")
    assert sorted(r.network_id for r in feeds.select_networks(df, " a ,, c ").collect()) == ["a", "a"]
    assert feeds.select_networks(df, "  ").count() == 4
    assert feeds.parse_allow_list(" x, y ,,") == ["x", "y"]


def test_payload_cases(spark):
    """Single-change cases of one invented Frankfurt station (made up for the test)."""
    def doc(station=None, vehicles=None, **net_over):
        s = {"id": "s1", "name": "Platz", "latitude": 50.1, "longitude": 8.6,
             "timestamp": "2024-01-01T12:00:00+00:00Z", "free_bikes": 10, "empty_slots": 5,
             "extra": {"slots": "20", "uid": "u1"}}
        s.update(station or {})
        s = {k: v for k, v in s.items() if v is not _DROP}
        net = {"id": "n1", "name": "N", "href": "/n1", "company": "C",
               "location": {"city": "Frankfurt", "country": "DE", "latitude": 50.1, "longitude": 8.6},
               "stations": [s]}
        if vehicles is not None:
            net["vehicles"] = vehicles
        net.update(net_over)
        return json.dumps({"network": net})
    cases = {
        "int20": (doc({"extra": {"slots": 20}}), 20),
        "na": (doc({"extra": {"slots": "n/a"}}), 15),
        "frac": (doc({"extra": {"slots": "20.5"}}), 15),
        "zero": (doc({"extra": {"slots": 0}}), 0),
        "noextra": (doc({"extra": _DROP}), 15),
        "emptyextra": (doc({"extra": {}}), 15),
        "textfree": (doc({"free_bikes": "10"}), 20),
        "nullempty": (doc({"empty_slots": None, "extra": {}}), 10),
        "nullfree": (doc({"free_bikes": None}), None),
        "halffree": (doc({"free_bikes": 1.5}), None),
        "numuid": (doc({"extra": {"uid": 123}}), None),
        "vehnolat": (doc(vehicles=[{"id": "v", "longitude": 1.0, "timestamp": "t"}]), None),
    }
    df = spark.createDataFrame(
        [(k, dt.datetime(2024, 1, 1, 12), p.replace('"Frankfurt"', f'"{k}"'))
         for k, (p, _) in cases.items()],
        "network_id string, fetched_at timestamp, payload string")
    out = {r.city: r for r in feeds.normalize_readings(df).collect()}
    for k, (_, slots) in cases.items():
        if slots is None:
            assert k not in out, k
        else:
            assert out[k].slots == slots, k
    assert out["int20"].timestamp == "2024-01-01T12:00:00+00:00"
    assert out["noextra"].extra is None
    assert json.loads(out["emptyextra"].extra) == {k: None for k in ref.EXTRA_KEYS}
    assert out["nullempty"].empty_slots == 0
    assert json.loads(out["int20"].extra)["slots"] == 20


_DROP = object()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_catalogue_and_changes(spark, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} folder")
    snaps = read_catalogue_snapshots(spark, d)
    rows = set(tuple(r) for r in snaps.collect())
    accepted = {}
    for sid, fetched, payload in rows:
        doc = ref.parse(payload)
        nets = doc.get("networks") if isinstance(doc, dict) else None
        if isinstance(nets, list) and all(ref.network_summary_ok(n) for n in nets):
            accepted[sid] = (fetched, nets)
    got = catalogue.load_catalogue(snaps)
    assert got.count() == sum(len(n) for _, n in accepted.values())
    companies = {tuple(r.company) for r in got.select("company").collect()}
    assert all(isinstance(c, tuple) and len(c) >= 1 for c in companies)
    # Changes: replay the comparison in Python.
    order = sorted(accepted, key=lambda s: (accepted[s][0], s))
    want = set()
    prev = {}
    for sid in order:
        cur = {n["id"]: n for n in accepted[sid][1]}
        p_id = order[order.index(sid) - 1] if order.index(sid) > 0 else None

        def sig(n):
            c = n["company"] if isinstance(n["company"], list) else [n["company"]]
            loc = n["location"]
            return (n["name"], n["href"], tuple(c), loc["city"], loc["country"],
                    float(loc["latitude"]), float(loc["longitude"]), n.get("gbfs_href"),
                    n.get("ebikes"))
        for k in cur.keys() - prev.keys():
            want.add((sid, p_id, k, "added"))
        for k in prev.keys() - cur.keys():
            want.add((sid, p_id, k, "removed"))
        for k in cur.keys() & prev.keys():
            if sig(cur[k]) != sig(prev[k]):
                want.add((sid, p_id, k, "changed"))
        prev = cur
    got_changes = {tuple(r) for r in catalogue.catalogue_changes(snaps).collect()}
    assert got_changes == want
    assert catalogue.catalogue_rejections(snaps).where(F.col("reason").isNull()).count() == 0


def test_feed_rejections_count_rejected_documents(payloads):
    df, rows = payloads
    got = feeds.feed_rejections(df).collect()
    rejected = [r for r in set(rows) if not ref.document_ok(r[2])]
    assert sum(r.documents for r in got) == len(rejected)
    assert all(r.reason for r in got)


def test_three_networks_one_failing(spark):
    """Invented networks: two stations, a failing document, one station."""
    def net(nid, stations):
        return json.dumps({"network": {
            "id": nid, "name": nid, "href": f"/{nid}", "company": ["A", "B"],
            "location": {"city": nid.title(), "country": "DE", "latitude": 1.0, "longitude": 2.0},
            "stations": stations}})

    def st(sid, free=3, ts="2024-01-01T12:00:00Z"):
        return {"id": sid, "name": sid, "latitude": 1.0, "longitude": 2.0, "timestamp": ts,
                "free_bikes": free, "empty_slots": 1}
    t = dt.datetime(2024, 1, 1, 12)
    df = spark.createDataFrame(
        [("a", t, net("a", [st("1"), st("2", ts="2024-01-01T11:59:00-05:00Z")])),
         ("b", t, net("b", [st("1", free=None)])),
         ("c", t, net("c", [st("9", ts="2024-01-01T11:58:00+00:00Z")]))],
        "network_id string, fetched_at timestamp, payload string")
    rows = feeds.normalize_readings(df).collect()
    assert sorted((r.city, r.station_id) for r in rows) == [("A", "1"), ("A", "2"), ("C", "9")]
    clocks = {r.station_id: r.timestamp for r in rows}
    assert clocks["2"] == "2024-01-01T11:59:00-05:00Z"
    assert clocks["9"] == "2024-01-01T11:58:00+00:00"
    total = [r for r in feeds.ingest_summary(df).collect() if r.network_id is None][0]
    assert (total.documents, total.succeeded, total.failed, total.stations) == (3, 2, 1, 3)
    from dockwise.operators.staging import stage_readings
    staged = {r.station_id: r.station_timestamp for r in stage_readings(feeds.normalize_readings(df)).collect()}
    assert staged["2"] is None
    assert staged["9"] == dt.datetime(2024, 1, 1, 11, 58)
