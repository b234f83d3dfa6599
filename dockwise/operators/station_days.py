"""Marts built from daily sums of each station instead of from readings.

Four of the five marts need no more than sums and counts per station and day. Those are
gathered in one pass over the readings; the marts then follow from a table that doesn't
grow with how often stations report. Results equal the functions of the same names in
``marts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.measures import availability_rate, safe_ratio, total_slots, week_start
from dockwise.operators.marts import rank_stations
from dockwise.operators.quality import NOT_NULL_COLUMNS

STATION_DAY = ["station_id", "name", "city", "date"]


def station_days(staged: DataFrame) -> DataFrame:
    """Per station, name, city and date: rows, sums and counts of the measures,
    latest clocks, and the nulls of each checked column."""
    measures = {"free_bikes": F.col("free_bikes"), "empty_slots": F.col("empty_slots"), "total_slots": total_slots(),
                "utilization": safe_ratio("free_bikes", total_slots())}
    return staged.groupBy(*STATION_DAY).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(value).alias(f"{name}_sum") for name, value in measures.items()],
        *[F.count(value).alias(f"{name}_count") for name, value in measures.items()],
        F.count_if(F.col("free_bikes") == 0).alias("empty_readings"),
        F.count_if(F.col("empty_slots") == 0).alias("full_readings"),
        F.max("station_timestamp").alias("latest_station_timestamp"),
        F.max("ingestion_timestamp").alias("latest_ingestion_timestamp"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in NOT_NULL_COLUMNS])


def _mean(measure: str) -> Column:
    """The mean over all readings of a group of station days."""
    return safe_ratio(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def station_utilization(days: DataFrame) -> DataFrame:
    def mean(measure: str) -> Column:
        return safe_ratio(f"{measure}_sum", f"{measure}_count")

    return days.select(*STATION_DAY, F.col("readings").alias("readings_count"), mean("free_bikes").alias("avg_free_bikes"),
                       mean("empty_slots").alias("avg_empty_slots"), mean("total_slots").alias("avg_total_slots"),
                       mean("utilization").alias("avg_utilization_rate"),
                       "latest_station_timestamp", "latest_ingestion_timestamp")


def city_comparison(days: DataFrame) -> DataFrame:
    cities = days.groupBy("city", "date").agg(
        F.count_distinct("station_id").alias("total_stations"), _mean("free_bikes").alias("avg_free_bikes"),
        _mean("empty_slots").alias("avg_empty_slots"),
        (F.sum("empty_readings") / F.sum("readings")).alias("pct_empty_readings"),
        (F.sum("full_readings") / F.sum("readings")).alias("pct_full_readings"))
    return cities.select("city", "date", "total_stations", "avg_free_bikes", "avg_empty_slots",
                         availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
                         "pct_empty_readings", "pct_full_readings")


def station_ranking(days: DataFrame) -> DataFrame:
    means = station_utilization(days)
    return rank_stations(means.select(
        "city", "station_id", "name", "date", "avg_free_bikes", "avg_empty_slots",
        availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
        F.col("readings_count").alias("reading_count")))


def weekly_trends(days: DataFrame) -> DataFrame:
    weeks = days.groupBy("city", week_start("date").alias("week_start")).agg(
        _mean("free_bikes").alias("avg_free_bikes"), _mean("empty_slots").alias("avg_empty_slots"),
        F.count_distinct("station_id").alias("active_stations"))
    return weeks.select("city", "week_start", "avg_free_bikes",
                        availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
                        "active_stations")


def null_counts(days: DataFrame) -> DataFrame:
    """One row holding the number of nulls in each checked column of the readings."""
    return days.agg(*[F.coalesce(F.sum(f"{c}_nulls"), F.lit(0)).cast("long").alias(c) for c in NOT_NULL_COLUMNS])
