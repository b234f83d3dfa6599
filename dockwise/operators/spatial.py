"""Spatial jobs: walking-distance station pairs and neighbourhoods.

Pairs are found with a grid join: each station gets the integer cube of its
position on the sphere (side = radius), one side is replicated to the 27
neighbouring cubes, and the equi-join on (city, cube) only forms candidate
pairs that can possibly be within the radius; the exact great-circle test
then filters them. No city-wide product of stations is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.geo import great_circle_m, neighbour_offsets, unit_cube_cells
from dockwise.operators.components import component_labels

_LONG_MAX = 9223372036854775807


def station_positions(readings: DataFrame) -> DataFrame:
    """Position of each station: its row with the latest poll, ties to the
    smallest latitude, then the smallest longitude (one partial aggregate)."""
    key = F.struct(F.coalesce(-F.unix_micros("ingestion_timestamp"), F.lit(_LONG_MAX)).alias("t"),
                   F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude"))
    return (readings.groupBy("city", "station_id").agg(F.min(key).alias("_p"))
            .select("city", "station_id", F.col("_p.latitude").alias("latitude"),
                    F.col("_p.longitude").alias("longitude")))


def _with_cells(positions: DataFrame, radius_m: float) -> DataFrame:
    cx, cy, cz = unit_cube_cells(F.col("latitude"), F.col("longitude"), radius_m)
    return positions.select("city", "station_id", "latitude", "longitude",
                            cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))


def nearby_pairs(positions: DataFrame, radius_m: float = 300.0) -> DataFrame:
    """Pairs ``a < b`` of one city at most ``radius_m`` apart."""
    cells = _with_cells(positions.where(F.col("latitude").isNotNull()
                                        & F.col("longitude").isNotNull()), radius_m)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in neighbour_offsets()])
    probe = cells.select(
        "city", F.col("station_id").alias("station_id_b"), F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"), F.explode(offsets).alias("_o"),
        "cx", "cy", "cz",
    ).select("city", "station_id_b", "lat_b", "lon_b",
             (F.col("cx") + F.col("_o")[0]).alias("cx"),
             (F.col("cy") + F.col("_o")[1]).alias("cy"),
             (F.col("cz") + F.col("_o")[2]).alias("cz"))
    a = cells.select("city", F.col("station_id").alias("station_id_a"),
                     F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
                     "cx", "cy", "cz")
    dist = great_circle_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (a.join(probe, ["city", "cx", "cy", "cz"])
            .where(F.col("station_id_a") < F.col("station_id_b"))
            .select("city", "station_id_a", "station_id_b", dist.alias("distance_m"))
            .where(F.col("distance_m") <= F.lit(float(radius_m))))


def nearby_stations(readings: DataFrame, radius_m: float = 300.0) -> DataFrame:
    """Station pairs of one city within walking distance of each other."""
    return nearby_pairs(station_positions(readings), radius_m)


def connected_stations(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest station id of each station's chain of links (``city,
    station_id, label``); a station without links is its own."""
    def node(column: str) -> Column:
        return F.struct("city", F.col(column).alias("station_id"))

    labels = component_labels(links.select(node("station_id_a").alias("a"), node("station_id_b").alias("b"))).select(
        "node.city", "node.station_id", F.col("label.station_id").alias("label"))
    return stations.select("city", "station_id").join(labels, ["city", "station_id"], "left").withColumn(
        "label", F.coalesce("label", "station_id"))


def station_neighbourhoods(readings: DataFrame, radius_m: float = 300.0) -> DataFrame:
    """Neighbourhoods: connected chains of stations each within walking
    distance of the next. Every station gets the smallest id of its component
    and the component's size; a station without links is its own."""
    positions = station_positions(readings)
    links = nearby_pairs(positions, radius_m)
    labels = connected_stations(positions, links)
    sizes = labels.groupBy("city", "label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, ["city", "label"])
            .select("city", "station_id", F.col("label").alias("neighbourhood"), "size"))


# Reference SQL (DuckDB): positions by latest poll, then a within-city
# self-join (fine for checking small tables).
NEARBY_STATIONS_SQL = """
WITH p AS (
  SELECT city, station_id, arg_min(latitude, (-epoch_us(ingestion_timestamp), latitude, longitude)) AS lat,
         arg_min(longitude, (-epoch_us(ingestion_timestamp), latitude, longitude)) AS lon
  FROM readings GROUP BY city, station_id),
d AS (
  SELECT a.city, a.station_id AS station_id_a, b.station_id AS station_id_b,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
           AS distance_m
  FROM p a JOIN p b ON a.city = b.city AND a.station_id < b.station_id)
SELECT * FROM d WHERE distance_m <= 300
"""
