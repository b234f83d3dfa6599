"""The five availability marts and the small reports built beside them.

All marts read staged readings and count every stored row (repeats included).
Each is one hash aggregation: Spark computes partial aggregates map-side, so a
station reporting many times per poll collapses before the shuffle. Exact
distinct counts cost a second exchange on (keys, station_id), never an
approximation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.measures import (
    availability_rate,
    day_of_week_sunday0,
    is_weekend,
    safe_ratio,
    total_slots,
    utc_hour,
    week_start,
)
from dockwise.operators.staging import STAGED_READINGS_SQL, timed_readings


def station_utilization(staged: DataFrame) -> DataFrame:
    """Per station, name, city and day: reading count, mean bikes, docks and
    capacity, the mean per-reading share of capacity holding a bike (over rows
    with a non-zero capacity; never clamped), and the two latest clocks."""
    cap = total_slots()
    return (
        staged.groupBy("station_id", "name", "city", "date")
        .agg(
            F.count(F.lit(1)).alias("readings_count"),
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.avg(cap).alias("avg_total_slots"),
            F.avg(safe_ratio("free_bikes", cap)).alias("avg_utilization_rate"),
            F.max("station_timestamp").alias("latest_station_timestamp"),
            F.max("ingestion_timestamp").alias("latest_ingestion_timestamp"),
        )
    )


def city_hourly_trends(staged: DataFrame) -> DataFrame:
    """Per city, ingestion date and station-clock hour (UTC): mean bikes and
    docks, total bikes and distinct active stations. The day of week comes
    from the ingestion date (Sunday 0), so a stale clock read after midnight
    lands in the next date."""
    timed = timed_readings(staged)
    return (
        timed.groupBy(
            "city", "date",
            utc_hour("station_timestamp").alias("hour_of_day"),
            day_of_week_sunday0("date").alias("day_of_week"),
        )
        .agg(
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.sum("free_bikes").cast("long").alias("total_free_bikes"),
            F.count_distinct("station_id").alias("active_stations"),
        )
    )


def city_comparison(staged: DataFrame) -> DataFrame:
    """Per city and day: distinct stations, mean bikes and docks, the
    availability rate (ratio of averages) and the shares of readings with no
    bike and with no free dock (unknown docks count as full)."""
    return (
        staged.groupBy("city", "date")
        .agg(
            F.count_distinct("station_id").alias("total_stations"),
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("free_bikes") == 0).alias("_empty"),
            F.count_if(F.col("empty_slots") == 0).alias("_full"),
        )
        .select(
            "city", "date", "total_stations", "avg_free_bikes", "avg_empty_slots",
            availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
            (F.col("_empty") / F.col("_n")).alias("pct_empty_readings"),
            (F.col("_full") / F.col("_n")).alias("pct_full_readings"),
        )
    )


def station_day_rates(staged: DataFrame) -> DataFrame:
    """Per city, station, name and day: mean bikes and docks, the availability
    rate and the reading count -- the input of every ranking."""
    return (
        staged.groupBy("city", "station_id", "name", "date")
        .agg(
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.count(F.lit(1)).alias("reading_count"),
        )
        .withColumn("avg_availability_rate",
                    availability_rate("avg_free_bikes", "avg_empty_slots"))
    )


def rank_stations(station_days: DataFrame) -> DataFrame:
    """Competition rank within each city and day by availability rate,
    ascending with nulls last: rank 1 is the emptiest station."""
    w = Window.partitionBy("city", "date").orderBy(F.col("avg_availability_rate").asc_nulls_last())
    return station_days.withColumn("utilization_rank", F.rank().over(w).cast("long"))


def station_ranking(staged: DataFrame) -> DataFrame:
    """Daily station ranking within each city (rank 1 = fewest bikes left)."""
    ranked = rank_stations(station_day_rates(staged))
    return ranked.select(
        "city", "station_id", "name", "date", "avg_free_bikes", "avg_empty_slots",
        "avg_availability_rate", "reading_count", "utilization_rank",
    )


def weekly_trends(staged: DataFrame) -> DataFrame:
    """Per city and week (Monday start): mean bikes, availability rate and the
    distinct stations active during the whole week."""
    return (
        staged.groupBy("city", week_start("date").alias("week_start"))
        .agg(
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("_avg_empty"),
            F.count_distinct("station_id").alias("active_stations"),
        )
        .select(
            "city", "week_start", "avg_free_bikes",
            availability_rate("avg_free_bikes", "_avg_empty").alias("avg_availability_rate"),
            "active_stations",
        )
    )


def readings_per_city(readings: DataFrame) -> DataFrame:
    """Stored readings per city (the column is named ``stations`` but counts rows)."""
    return readings.groupBy("city").agg(F.count(F.lit(1)).alias("stations"))


def weekday_weekend(staged: DataFrame) -> DataFrame:
    """Each city's availability on weekdays against weekends."""
    return (
        staged.groupBy("city", is_weekend("date").alias("is_weekend"))
        .agg(
            F.count(F.lit(1)).alias("readings_count"),
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.count_distinct("station_id").alias("total_stations"),
        )
        .select(
            "city", "is_weekend", "readings_count", "avg_free_bikes", "avg_empty_slots",
            availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
            "total_stations",
        )
    )


def extreme_stations(staged: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest ('most_used') and k highest ('least_used') availability
    rates per city and day; ties share a competition rank, so more than k rows
    may appear. Station-days without a rate are left out. Planned as a
    window-group limit, so only the top rows of each partition are ranked."""
    rated = station_day_rates(staged).where(F.col("avg_availability_rate").isNotNull())
    parts = []
    for direction, order in (("most_used", F.col("avg_availability_rate").asc()),
                             ("least_used", F.col("avg_availability_rate").desc())):
        w = Window.partitionBy("city", "date").orderBy(order)
        parts.append(
            rated.withColumn("position", F.rank().over(w).cast("long"))
            .where(F.col("position") <= k)
            .select("city", "date", F.lit(direction).alias("direction"), "station_id",
                    "name", "position", "avg_availability_rate")
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each mart, over a ``readings`` view.
# ---------------------------------------------------------------------------

_STAGED = f"({STAGED_READINGS_SQL})"

STATION_UTILIZATION_SQL = f"""
SELECT station_id, name, city, date,
       count(*)::BIGINT AS readings_count,
       avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       avg(coalesce(slots, free_bikes + empty_slots)) AS avg_total_slots,
       avg(free_bikes::DOUBLE / nullif(coalesce(slots, free_bikes + empty_slots), 0))
           AS avg_utilization_rate,
       max(station_timestamp) AS latest_station_timestamp,
       max(ingestion_timestamp) AS latest_ingestion_timestamp
FROM {_STAGED}
GROUP BY station_id, name, city, date
"""

CITY_HOURLY_TRENDS_SQL = f"""
SELECT city, date, hour(station_timestamp)::BIGINT AS hour_of_day,
       dayofweek(date)::BIGINT AS day_of_week,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
       sum(free_bikes)::BIGINT AS total_free_bikes,
       count(DISTINCT station_id)::BIGINT AS active_stations
FROM {_STAGED} WHERE station_timestamp IS NOT NULL
GROUP BY ALL
"""

CITY_COMPARISON_SQL = """
SELECT city, date,
       count(DISTINCT station_id)::BIGINT AS total_stations,
       avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
       count_if(free_bikes = 0)::DOUBLE / count(*) AS pct_empty_readings,
       count_if(empty_slots = 0)::DOUBLE / count(*) AS pct_full_readings
FROM readings
GROUP BY city, date
"""

STATION_RANKING_SQL = """
WITH d AS (
  SELECT city, station_id, name, date,
         avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
         avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
         count(*)::BIGINT AS reading_count
  FROM readings GROUP BY city, station_id, name, date)
SELECT *, rank() OVER (PARTITION BY city, date ORDER BY avg_availability_rate ASC NULLS LAST)::BIGINT
          AS utilization_rank
FROM d
"""

WEEKLY_TRENDS_SQL = """
SELECT city, date_trunc('week', date)::DATE AS week_start,
       avg(free_bikes) AS avg_free_bikes,
       avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
       count(DISTINCT station_id)::BIGINT AS active_stations
FROM readings
GROUP BY 1, 2
"""

READINGS_PER_CITY_SQL = "SELECT city, count(*)::BIGINT AS stations FROM readings GROUP BY city"

WEEKDAY_WEEKEND_SQL = """
SELECT city, dayofweek(date) IN (0, 6) AS is_weekend,
       count(*)::BIGINT AS readings_count,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
       avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
       count(DISTINCT station_id)::BIGINT AS total_stations
FROM readings GROUP BY 1, 2
"""

EXTREME_STATIONS_SQL = """
WITH d AS (
  SELECT city, station_id, name, date,
         avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate
  FROM readings GROUP BY city, station_id, name, date),
r AS (
  SELECT *, rank() OVER (PARTITION BY city, date ORDER BY avg_availability_rate ASC) AS up,
            rank() OVER (PARTITION BY city, date ORDER BY avg_availability_rate DESC) AS down
  FROM d WHERE avg_availability_rate IS NOT NULL)
SELECT city, date, 'most_used' AS direction, station_id, name, up::BIGINT AS position,
       avg_availability_rate FROM r WHERE up <= 3
UNION ALL
SELECT city, date, 'least_used', station_id, name, down::BIGINT, avg_availability_rate
FROM r WHERE down <= 3
"""
