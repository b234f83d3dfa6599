"""Stations with the most similar daily rhythm, without comparing all stations.

Random trees split the stations' curves again and again at the middle of a random
direction, so similar curves mostly end in the same leaf, and leaves stay even however
crowded a rhythm is. Only stations of one leaf are compared; several trees make up for
neighbours that a split took apart. The trees are fitted on a bounded sample and then
place every station. Few stations fit into one leaf, where the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.session import checkpoint_root

STATION = ["network_id", "station_id"]

#: Trees, and the stations that a leaf should hold.
TREES, LEAF = 12, 2000

#: Stations on which the trees are fitted at most, and at least per leaf. Beyond
#: SAMPLE / PER_LEAF * LEAF stations (two million), leaves grow instead of trees.
SAMPLE, PER_LEAF = 1 << 16, 64

#: Stations compared in one task at most. A leaf beyond that (billions of stations, or
#: as many equal curves) is split at random.
MOST = 50_000


def daily_curves(readings: DataFrame) -> DataFrame:
    """(network_id, station_id, curve): mean free bikes in each UTC hour of the
    day, less the mean of these means, scaled to length 1; 0 in hours without
    readings. Stations without any rhythm are left out."""
    hourly = (readings.groupBy(*STATION, F.hour("ingestion_timestamp").alias("hour")).agg(F.avg("free_bikes").alias("bikes"))
              .where("hour IS NOT NULL AND bikes IS NOT NULL"))
    days = (hourly.groupBy(*STATION).agg(F.sort_array(F.collect_list(F.struct("hour", "bikes"))).alias("hours"),
                                         F.min("bikes").alias("least"), F.max("bikes").alias("most")).where("least < most"))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    centred = (days.withColumn("mean", total(F.col("hours.bikes")) / F.size("hours"))
               .withColumn("by_hour", F.map_from_entries("hours"))
               .withColumn("raw", F.transform(F.sequence(F.lit(0), F.lit(23)),
                                              lambda h: F.coalesce(F.col("by_hour")[h] - F.col("mean"), F.lit(0.0))))
               .withColumn("length", F.sqrt(total(F.transform("raw", lambda x: x * x)))))
    return centred.select(*STATION, F.transform("raw", lambda x: x / F.col("length")).alias("curve"))


def fit_trees(sample: np.ndarray, depth: int, trees: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Directions and middles of each tree's nodes; node i has children 2i and 2i + 1."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(trees, 1 << depth, sample.shape[1]))
    middles = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        members = {1: np.arange(len(sample))}
        for node in range(1, 1 << depth):
            rows = members.pop(node)
            if len(rows) > 1:  # the line between two members follows the spread of the curves
                one, other = random.choice(rows, 2, replace=False)
                if (sample[one] != sample[other]).any():
                    directions[tree, node] = sample[one] - sample[other]
            at = sample[rows] @ directions[tree, node]
            middles[tree, node] = np.median(at) if len(rows) else 0.0
            right = at > middles[tree, node]
            members[2 * node], members[2 * node + 1] = rows[~right], rows[right]
    return directions, middles


def find_leaves(curves: np.ndarray, directions: np.ndarray, middles: np.ndarray) -> np.ndarray:
    """The leaf of each curve (a row) in each tree (a column)."""
    trees, nodes = middles.shape
    leaves = np.ones((len(curves), trees), np.int64)
    for tree in range(trees):
        node = leaves[:, tree]
        for _ in range(nodes.bit_length() - 1):
            at = np.einsum("ij,ij->i", curves, directions[tree, node])
            node[:] = 2 * node + (at > middles[tree, node])
    return leaves


def _nearest(curves: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (row, other row, similarity), the k most similar others of each row."""
    k = min(k, len(curves) - 1)
    for at in range(0, len(curves) if k else 0, 500):
        scores = curves[at:at + 500] @ curves.T
        rows = np.arange(len(scores))
        scores[rows, rows + at] = -np.inf
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        yield np.repeat(rows + at, k), best.ravel(), np.clip(np.take_along_axis(scores, best, 1), -1, 1).ravel()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def similar_demand(readings: DataFrame, k: int = 10, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """For each station the ``k`` others with the most similar daily rhythm, of
    any network: (network_id, station_id, similar_network_id, similar_station_id,
    similarity), the cosine of their :func:`daily_curves`."""
    spark = readings.sparkSession
    checkpoint_root(spark)
    curves = daily_curves(readings).checkpoint()
    count = curves.count()
    leaf = max(leaf, 2 * (k + 1))
    depth = max(0, min(int(np.ceil(np.log2(max(count, 1) / leaf))), int(np.log2(SAMPLE / PER_LEAF))))
    if depth:
        taken = curves.orderBy(F.xxhash64(*STATION)).limit(SAMPLE).select("curve").toArrow()
        model = fit_trees(_matrix(taken.column(0).combine_chunks()), depth, trees)
    else:
        model = np.zeros((1, 1, 24)), np.zeros((1, 1))
    shared = spark.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = find_leaves(_matrix(batch.column("curve")), *shared.value)
            for tree in range(leaves.shape[1]):
                place_of = [pa.array(np.full(len(batch), tree)), pa.array(leaves[:, tree])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *place_of], [*batch.schema.names, "tree", "leaf"])

    placed = curves.mapInArrow(place, "network_id string, station_id string, curve array<double>, tree long, leaf long")
    placed = placed.checkpoint()
    sizes = placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / MOST).alias("parts"))
    parted = placed.join(sizes, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("tree", *STATION), "parts"))

    def compare(table: pa.Table) -> pa.Table:
        ids = [table.column(c).combine_chunks() for c in STATION]
        names = [*STATION, "similar_network_id", "similar_station_id", "similarity"]
        found = [pa.table([*(c.take(pa.array(row)) for c in ids), *(c.take(pa.array(other)) for c in ids), pa.array(score)], names)
                 for row, other, score in _nearest(_matrix(table.column("curve").combine_chunks()), k)]
        nothing = pa.table([*(c.slice(0, 0) for c in ids * 2), pa.array([], pa.float64())], names)
        return pa.concat_tables([nothing, *found])

    pairs = parted.groupBy("tree", "leaf", "part").applyInArrow(
        compare, "network_id string, station_id string, similar_network_id string, similar_station_id string, similarity double")
    once = pairs.groupBy(*STATION, "similar_network_id", "similar_station_id").agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy(*STATION).orderBy(F.desc("similarity"), "similar_network_id", "similar_station_id")
    return once.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
