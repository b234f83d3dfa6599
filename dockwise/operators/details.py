"""Names the network of readings that only keep their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.sources.catalogue import networks_by_snapshot
from dockwise.sources.feeds import sighted_positions


def snapshot_in_force(instants: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(at, snapshot_id) for each instant ``at``: the latest snapshot fetched by
    then, of equal ones that of the larger id; null before the first.

    Instants and snapshots are put in one order and each instant takes the last
    snapshot before it, so no ranges are joined. There is one row per different
    instant, not per reading."""
    both = instants.select("at", F.lit(1).alias("later"), F.lit(None).cast("long").alias("snapshot_id")).unionByName(
        snapshots.select(F.col("fetched_at").alias("at"), F.lit(0).alias("later"), "snapshot_id"))
    so_far = Window.orderBy("at", "later", F.asc_nulls_first("snapshot_id")).rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("snapshot_id", F.last("snapshot_id", ignorenulls=True).over(so_far))
            .where("later = 1").select("at", "snapshot_id"))


def with_network_details(readings: DataFrame, payloads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Readings with ``network_id``, the catalogue in force at the poll and,
    from it, the network's name and companies.

    The network is the only one that feeds show with the reading's city and
    station id, or else the only one of these at the reading's position."""
    seen = sighted_positions(payloads)
    station, position = ["city", "station_id"], ["city", "station_id", "latitude", "longitude"]

    def only_network(keys: list[str], name: str) -> DataFrame:
        """Null where several networks share the keys."""
        lowest, highest = F.min("network_id"), F.max("network_id")
        return seen.groupBy(*keys).agg(F.when(lowest == highest, lowest).alias(name))

    listed = networks_by_snapshot(snapshots)
    instants = readings.select(F.col("ingestion_timestamp").alias("at")).distinct()
    in_force = snapshot_in_force(instants, listed.select("snapshot_id", "fetched_at").distinct())
    named = (readings.join(only_network(station, "_by_id"), station, "left")
             .join(only_network(position, "_by_place"), position, "left")
             .withColumn("network_id", F.coalesce("_by_id", "_by_place"))
             .join(in_force.withColumnRenamed("at", "ingestion_timestamp"), "ingestion_timestamp", "left"))
    return named.join(listed.drop("fetched_at"), ["snapshot_id", "network_id"], "left").select(
        *readings.columns, "network_id", "snapshot_id", "network_name", "company")
