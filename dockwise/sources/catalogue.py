"""Landed network catalogue documents: ``{"networks": [...]}`` per snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions import variant as V
from dockwise.functions.geo import great_circle_m
from dockwise.sources.feeds import network_summary_checks

NETWORK_COLUMNS = ["network_id", "name", "href", "company", "city", "country", "latitude",
                   "longitude", "gbfs_href", "ebikes"]


def _judged(snapshots: DataFrame) -> DataFrame:
    doc = F.try_parse_json("payload")
    nets = V.as_array(V.member(doc, "networks"))
    bad_network = F.try_element_at(
        F.filter(F.transform(nets, lambda n: V.first_failure(network_summary_checks(n))),
                 lambda r: r.isNotNull()), F.lit(1))
    reason = F.coalesce(
        V.first_failure([(doc.isNotNull(), "payload is not JSON"),
                         (nets.isNotNull(), "no networks array")]),
        bad_network)
    return snapshots.dropDuplicates().select("snapshot_id", "fetched_at", "payload",
                                             nets.alias("_nets"), reason.alias("_reason"))


def catalogue_rejections(snapshots: DataFrame) -> DataFrame:
    """Rejected catalogue documents with the reason."""
    return _judged(snapshots).where(F.col("_reason").isNotNull()).select(
        "snapshot_id", "fetched_at", F.col("_reason").alias("reason"))


def _company(c: Column) -> Column:
    return F.when(V.is_text(c), F.array(V.text(c))).otherwise(V.text_list(c))


def load_catalogue(snapshots: DataFrame) -> DataFrame:
    """One typed row per network of every accepted snapshot."""
    n = F.col("_n")
    loc = V.member(n, "location")
    return (
        _judged(snapshots).where(F.col("_reason").isNull())
        .select("snapshot_id", "fetched_at", F.posexplode("_nets").alias("_pos", "_n"))
        .select(
            "snapshot_id", "fetched_at",
            V.text(V.member(n, "id")).alias("network_id"),
            V.text(V.member(n, "name")).alias("name"),
            V.text(V.member(n, "href")).alias("href"),
            _company(V.member(n, "company")).alias("company"),
            V.text(V.member(loc, "city")).alias("city"),
            V.text(V.member(loc, "country")).alias("country"),
            V.number(V.member(loc, "latitude")).alias("latitude"),
            V.number(V.member(loc, "longitude")).alias("longitude"),
            V.text(V.member(n, "gbfs_href")).alias("gbfs_href"),
            V.boolean(V.member(n, "ebikes")).alias("ebikes"),
        )
    )


def networks_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Name and companies of each network in every accepted snapshot; of one
    listed twice, the last entry. A snapshot without networks has one null row."""
    n = F.col("_n")
    listed = (_judged(snapshots).where(F.col("_reason").isNull())
              .select("snapshot_id", "fetched_at", F.posexplode_outer("_nets").alias("_pos", "_n"))
              .select("snapshot_id", "fetched_at", "_pos", V.text(V.member(n, "id")).alias("network_id"),
                      V.text(V.member(n, "name")).alias("network_name"), _company(V.member(n, "company")).alias("company")))
    return listed.groupBy("snapshot_id", "fetched_at", "network_id").agg(
        F.max_by(F.struct("network_name", "company"), "_pos").alias("_d")).select(
        "snapshot_id", "fetched_at", "network_id", "_d.*")


def catalogue_changes(snapshots: DataFrame) -> DataFrame:
    """Networks added, removed or changed between consecutive accepted
    snapshots (ordered by fetch time, then id). The first accepted snapshot
    is compared with an empty catalogue, so all its networks are added."""
    nets = load_catalogue(snapshots).dropDuplicates()
    order = nets.select("snapshot_id", "fetched_at").distinct()
    w = Window.orderBy("fetched_at", "snapshot_id")
    pairs = order.select("snapshot_id", F.lag("snapshot_id").over(w).alias("previous_snapshot_id"))
    attrs = [c for c in NETWORK_COLUMNS if c != "network_id"]
    cur = nets.join(pairs, "snapshot_id").select(
        "snapshot_id", "previous_snapshot_id", "network_id",
        F.struct(*attrs).alias("_cur"))
    prev = nets.select(F.col("snapshot_id").alias("previous_snapshot_id"), "network_id",
                       F.struct(*attrs).alias("_prev")).join(
        pairs.where(F.col("previous_snapshot_id").isNotNull()), "previous_snapshot_id")
    both = cur.join(prev, ["snapshot_id", "previous_snapshot_id", "network_id"], "full_outer")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"_cur.{a}").eqNullSafe(F.col(f"_prev.{a}"))
    kind = (F.when(F.col("_prev").isNull(), "added").when(F.col("_cur").isNull(), "removed")
            .when(~same, "changed"))
    return both.select("snapshot_id", "previous_snapshot_id", "network_id",
                       kind.alias("change_kind")).where(F.col("change_kind").isNotNull())


def latest_city_centres(snapshots: DataFrame) -> DataFrame:
    """Mean position of each city's networks in the latest accepted snapshot."""
    nets = load_catalogue(snapshots).dropDuplicates()
    latest = nets.select("snapshot_id", "fetched_at").distinct().orderBy(
        F.col("fetched_at").desc(), F.col("snapshot_id").desc()).limit(1)
    return (nets.join(latest, ["snapshot_id", "fetched_at"], "left_semi")
            .groupBy("city").agg(F.avg("latitude").alias("_clat"),
                                 F.avg("longitude").alias("_clon")))


def stations_outside_city(readings: DataFrame, snapshots: DataFrame,
                          limit_km: float = 25.0) -> DataFrame:
    """Station positions more than ``limit_km`` from their city's centre.

    The centre table has one row per catalogue city; Spark broadcasts it when
    its size allows."""
    centres = latest_city_centres(snapshots)
    positions = readings.select("city", "station_id", "latitude", "longitude").distinct()
    dist_km = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("_clat"),
                             F.col("_clon")) / F.lit(1000.0)
    return (
        positions.join(centres, "city")
        .select("city", "station_id", "latitude", "longitude", dist_km.alias("distance_km"))
        .where(F.col("distance_km") > F.lit(float(limit_km)))
    )
