"""Writers of one history that are stopped between their steps and started
again: every row is there once. Also what the ledger and reports record."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import history as ops, staging
from dockwise.plans import feed_jobs, refresh_jobs
from dockwise.session import scratch_path
from dockwise.sources import history
from dockwise.streaming import jobs as streaming

NOON = dt.datetime(2024, 3, 4, 12)


class Stopped(Exception):
    """Made up for the tests: a job is stopped here."""


def stop(*_, **__):
    raise Stopped


def reading(station, free=1, when=NOON, city="Köln"):
    return (station, "n", 1.0, 2.0, free, 1, 2, None, "t", when, city, when.date())


def readings(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.READINGS)


def document(network, stations=("1",), free=3, **extra):
    """An invented feed document."""
    return (network, NOON, json.dumps({"network": {
        "id": network, "name": network, "href": "/", "company": [],
        "location": {"city": network.title(), "country": "DE", "latitude": 1.0, "longitude": 2.0},
        "stations": [{"id": s, "name": s, "latitude": 1.0, "longitude": 2.0, "timestamp": "2024-03-04T11:59:00Z",
                      "free_bikes": free, "empty_slots": 1, **extra} for s in stations]}}))


def documents(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.FEED_PAYLOADS)


def stations(spark, path):
    return sorted(r.station_id for r in history.scan_history(spark, path).collect())


def test_published_batch_counts_once(spark):
    path = f"{scratch_path(spark, 't-publish')}/history"
    rows = readings(spark, reading("a"), reading("b", city="Bonn"), reading("a"))
    # An attempt that was stopped: some files, no success file.
    rows.limit(1).write.partitionBy("date", "city").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch=one")
    assert stations(spark, path) == []
    for _ in range(2):
        assert history.publish_batch(rows, path, "one")
        assert stations(spark, path) == ["a", "a", "b"]


def test_stopped_replacement_changes_nothing(spark, monkeypatch):
    path = f"{scratch_path(spark, 't-replace')}/history"
    history.append_history(readings(spark, reading("a"), reading("b", city="Bonn")), path)
    new = readings(spark, reading("c"), reading("d"))
    with monkeypatch.context() as m:
        m.setattr(history, "write_batch", stop)
        with pytest.raises(Stopped):
            history.replace_polls_in_place(spark, path, new)
    assert stations(spark, path) == ["a", "b"]
    for _ in range(2):
        history.replace_polls_in_place(spark, path, new)
        assert stations(spark, path) == ["b", "c", "d"]
    history.append_history(readings(spark, reading("e")), path)
    assert stations(spark, path) == ["b", "c", "d", "e"]


def test_rows_added_during_and_after_rewrites_stay(spark, monkeypatch):
    """A batch arrives while polls are replaced, another while files are
    compacted, and one afterwards: the table shows each row once."""
    path = f"{scratch_path(spark, 't-meanwhile')}/history"
    history.append_history(readings(spark, reading("a"), reading("b", when=NOON.replace(hour=1))), path)
    history.create_history_table(spark, "meanwhile", path)
    write = history.write_batch

    def rewrite_while(new_station, rewrite):
        def write_after_another(rows, *args):
            write(readings(spark, reading(new_station)), path, new_station)
            write(rows, *args)
        with monkeypatch.context() as m:
            m.setattr(history, "write_batch", write_after_another)
            rewrite()
        history.refresh_history_table(spark, "meanwhile", path)
        return sorted(r.station_id for r in spark.table("meanwhile").collect())

    replaced = rewrite_while("x", lambda: history.replace_polls_in_place(spark, path, readings(spark, reading("c"))))
    assert replaced == ["b", "c", "x"] == stations(spark, path)
    assert rewrite_while("y", lambda: history.compact_partitions(spark, path)) == ["b", "c", "x", "y"]
    history.append_history(readings(spark, reading("z")), path)
    history.refresh_history_table(spark, "meanwhile", path)
    assert sorted(r.station_id for r in spark.table("meanwhile").collect()) == ["b", "c", "x", "y", "z"] == stations(spark, path)
    assert history.publish_batch(readings(spark, reading("x")), path, "x")  # repeated after the compaction
    assert stations(spark, path) == ["b", "c", "x", "y", "z"]


@pytest.mark.parametrize("step", ["run_ingest", "refresh_history", "mark"])
def test_cycle_stopped_at_any_step_ingests_once(spark, monkeypatch, step):
    root = scratch_path(spark, "t-cycle")
    args = (f"{root}/history", f"{root}/marts", f"{root}/ledger", f"{root}/quarantine")
    docs = documents(spark, document("berlin", ("1", "2")), document("bonn"))
    with monkeypatch.context() as m:
        m.setattr(refresh_jobs, step, stop)
        with pytest.raises(Stopped):
            refresh_jobs.run_cycle(spark, docs, *args)
    more = docs.unionByName(documents(spark, document("ulm", ("7",))))
    for _ in range(2):
        refresh_jobs.run_cycle(spark, more, *args)
        assert stations(spark, args[0]) == ["1", "1", "2", "7"]


def test_wider_allow_list_takes_earlier_documents(spark):
    root = scratch_path(spark, "t-allow")
    args = (f"{root}/history", f"{root}/marts", f"{root}/ledger", f"{root}/quarantine")
    bad = documents(spark, document("berlin", free=None))
    report = refresh_jobs.run_cycle(spark, bad, *args)  # the first cycle, with nothing valid
    assert {r.failures for r in report.collect()} == {0}
    docs = bad.unionByName(documents(spark, document("bonn", ("5",)), document("ulm", ("7",))))
    refresh_jobs.run_cycle(spark, docs, *args, networks="ulm")
    assert stations(spark, args[0]) == ["7"]
    refresh_jobs.run_cycle(spark, docs, *args, incremental=True)
    assert stations(spark, args[0]) == ["5", "7"]


def test_unfinished_status_version_is_ignored(spark):
    root = scratch_path(spark, "t-status")
    status = ops.current_station_status(staging.stage_readings(readings(spark, reading("a"), reading("b"))))
    status.write.parquet(f"{root}/version={0:012d}")
    status.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/version={1:012d}")
    assert streaming.read_status(spark, root, status.schema).count() == 2
    assert streaming.read_status(spark, root, status.schema, before=0).count() == 0


def test_ingest_keeps_report_and_rejects(spark):
    root = scratch_path(spark, "t-report")
    docs = documents(spark, document("berlin", ("1", "2")), document("bonn", free="x"))
    result = feed_jobs.run_ingest(spark, docs, f"{root}/history", f"{root}/quarantine")
    got = {r.network_id: (r.succeeded, r.failed, r.stations) for r in result.summary.collect()}
    assert got == {"berlin": (1, 0, 2), "bonn": (0, 1, 0), None: (1, 1, 2)}
    (kept,) = spark.read.parquet(f"{root}/quarantine").collect()
    assert kept.network_id == "bonn" and "free_bikes" in kept.reason and kept.payload == document("bonn", free="x")[2]


def test_rejected_stations_keep_their_json(spark, tmp_path):
    documents(spark, document("ulm", (4,)), document("bonn")).write.parquet(f"{tmp_path}/feed_payloads.parquet")
    verdicts = feed_jobs.isolate_bad_rows(spark, str(tmp_path), f"{tmp_path}/stations")
    assert collections.Counter(r.valid for r in verdicts.collect()) == {True: 1, False: 1}
    (bad,) = spark.read.parquet(f"{tmp_path}/stations").collect()
    assert bad.station_id is None and json.loads(bad.station)["id"] == 4
    feed_jobs.validate_payloads(spark, str(tmp_path), f"{tmp_path}/documents")
    assert [r.network_id for r in spark.read.parquet(f"{tmp_path}/documents").collect()] == ["ulm"]


def test_shared_history_holds_all_writers(spark, small_dir):
    from dockwise.plans.history_jobs import winning_batches
    from dockwise.sources import feeds, tables
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = streaming.shared_history(spark, small_dir)
    loaded = tables.read_readings(spark, small_dir).unionByName(
        feeds.normalize_readings(tables.read_feed_payloads(spark, small_dir)))
    want = history.replace_polls(loaded, winning_batches(tables.read_reading_batches(spark, small_dir)))
    assert os.path.isdir(small_dir)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect()))


def test_late_reading_splits_a_station_version(spark):
    def at(hour, name):
        return ("a", name, *reading("a", when=NOON.replace(hour=hour))[2:])
    first = readings(spark, at(1, "A"), at(3, "A"), at(5, "A"))
    late = readings(spark, at(2, "B"))
    merged = ops.merge_station_dimension(ops.station_dimension(first), late, first.unionByName(late))
    got = [(r.name, r.valid_from.hour) for r in merged.orderBy("valid_from").collect()]
    assert got == [("A", 1), ("B", 2), ("A", 3)]


def test_values_of_odd_documents(spark):
    huge = document("ulm", free="99999999999999999999")
    twice = ("bonn", NOON, document("bonn")[2].replace('"free_bikes": 3', '"free_bikes": 3, "free_bikes": 4'))
    from dockwise.sources import feeds
    rows = feeds.normalize_readings(documents(spark, huge, twice)).collect()
    assert [(r.city, r.free_bikes) for r in rows] == [("Bonn", 4)]  # of a repeated key the last value counts
    clocks = readings(spark, *[("a", "n", *reading("a")[2:8], t, *reading("a")[9:])
                               for t in ("2024-03-04T10:00:00Z", "2024-03-04T10:00:00Z\n")])
    assert staging.stage_readings(clocks).where(F.col("station_timestamp").isNull()).count() == 1
