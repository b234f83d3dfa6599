"""Approximate dashboards: distinct stations, availability quantiles and
heavy station keys.

Each is a single aggregation whose partial state is a small sketch (HLL++
registers, a quantile summary) or a per-key count, so the cost does not
depend on how often a station repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL++ relative standard deviation: 1% keeps 99% of estimates within 5%
# (five standard deviations) and is exact for small sets.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_active_stations(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stations per city and day, with the exact row count."""
    return readings.groupBy("city", "date").agg(
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"),
        F.count(F.lit(1)).alias("readings_count"))


def availability_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the per-reading share of
    docks holding a bike, per city and day (readings with no docks skipped).
    Each returned value is one of the observed ratios."""
    total = F.col("free_bikes") + F.col("empty_slots")
    ratios = readings.where(total != 0).select(
        "city", "date", (F.col("free_bikes").cast("double") / total).alias("ratio"))
    q = F.percentile_approx("ratio", [0.1, 0.5, 0.9], accuracy)
    return (ratios.groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("city", "date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def skewed_station_keys(readings: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Station keys holding at least ``threshold`` of all readings.

    Counts per key are combined map-side before the shuffle, so a hot key
    costs one row per task; the reported share is exact, which is within any
    tolerance an approximate detector would allow."""
    total = readings.agg(F.count(F.lit(1)).alias("n")).first()["n"] or 0
    if total == 0:
        return readings.select("city", "station_id", F.lit(0.0).alias("approx_share")).limit(0)
    counts = readings.groupBy("city", "station_id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.select("city", "station_id", (F.col("_n") / F.lit(float(total))).alias("approx_share"))
            .where(F.col("approx_share") >= F.lit(float(threshold))))
