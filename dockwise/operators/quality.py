"""Data checks and damage reports over the reading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.clock import SLOT_MINUTES, seconds_between, slot_start
from dockwise.operators.staging import STAGED_READINGS_SQL

# Columns of the staged readings that must never be null.
NOT_NULL_COLUMNS = [
    "station_id", "latitude", "longitude", "free_bikes", "empty_slots",
    "station_timestamp", "ingestion_timestamp", "city", "date",
]


def not_null_counts(staged: DataFrame) -> DataFrame:
    """One row holding the null count of each checked column (one pass)."""
    return staged.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c)
                        for c in NOT_NULL_COLUMNS])


def not_null_report(counts: DataFrame) -> DataFrame:
    """Unpivot a one-row count table into ``(column_name, failures, passed)``."""
    return (
        counts.unpivot([], NOT_NULL_COLUMNS, "column_name", "failures")
        .select("column_name", F.col("failures").cast("long").alias("failures"),
                (F.col("failures") == 0).alias("passed"))
    )


def not_null_checks(staged: DataFrame) -> DataFrame:
    """The nine not-null checks on staged readings; an unparsable station clock
    counts as a null ``station_timestamp``."""
    return not_null_report(not_null_counts(staged))


def stale_clock_readings(staged: DataFrame, stale_seconds: int = 3600) -> DataFrame:
    """Per city and day: readings whose station clock is unparsable, more than
    ``stale_seconds`` behind the poll, or ahead of it, and the largest lag."""
    lag_us = F.unix_micros("ingestion_timestamp") - F.unix_micros("station_timestamp")
    return (
        staged.groupBy("city", "date")
        .agg(
            F.count(F.lit(1)).alias("readings_count"),
            F.count_if(F.col("station_timestamp").isNull()).alias("unparsed_clocks"),
            F.count_if(lag_us > F.lit(int(stale_seconds) * 1_000_000)).alias("stale_clocks"),
            F.count_if(F.col("station_timestamp") > F.col("ingestion_timestamp"))
            .alias("ahead_clocks"),
            F.max(seconds_between("ingestion_timestamp", "station_timestamp"))
            .alias("max_lag_seconds"),
        )
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Each distinct reading once (all twelve columns, nulls equal).

    Planned as a hash aggregate with a map-side partial step, so a group of
    copies collapses before the shuffle however large it is."""
    return readings.dropDuplicates()


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Per city and day: rows, distinct rows, repeated rows, and station-poll
    keys that occur in more than one row.

    Copies are collapsed first (partial aggregation), then per key, then per
    city-day, so no step holds an unbounded group."""
    cols = readings.columns
    copies = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy("city", "date", "station_id", "ingestion_timestamp").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return (
        per_key.groupBy("city", "date")
        .agg(
            F.sum("_rows").cast("long").alias("row_count"),
            F.sum("_distinct").cast("long").alias("distinct_rows"),
            F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        )
        .select("city", "date", "row_count", "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "repeated_keys")
    )


def present_slots(readings: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Distinct ``(city, slot)`` pairs that have at least one reading."""
    return readings.select("city", slot_start("ingestion_timestamp", minutes).alias("slot")).distinct()


def slot_gaps(readings: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Missing slots of each city with the city's latest earlier slot that has
    readings (``source_slot``, null before the city's first slot).

    Slots run from the one holding the table's earliest poll to the one holding
    its latest. Gaps are found between consecutive present slots of a city (a
    window over distinct slots, not over readings), then expanded with
    ``sequence`` -- no city x slot product is built.
    """
    present = present_slots(readings, minutes)
    bounds = present.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return present.select("city", F.col("slot").alias("slot_start"),
                              F.col("slot").alias("source_slot")).limit(0)
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    cities = present.select("city").distinct()
    sentinels = cities.select(
        "city", (F.lit(bounds["lo"]).cast("timestamp") - step).alias("slot"),
        F.lit(False).alias("real"),
    ).unionByName(cities.select(
        "city", (F.lit(bounds["hi"]).cast("timestamp") + step).alias("slot"),
        F.lit(False).alias("real"),
    ))
    marks = present.withColumn("real", F.lit(True)).unionByName(sentinels)
    w = Window.partitionBy("city").orderBy("slot")
    gaps = (
        marks.withColumn("next_slot", F.lead("slot").over(w))
        .where(F.col("next_slot").isNotNull()
               & (F.col("next_slot") > F.col("slot") + step))
    )
    return gaps.select(
        "city",
        F.explode(F.sequence(F.col("slot") + step, F.col("next_slot") - step, step))
        .alias("slot_start"),
        F.when(F.col("real"), F.col("slot")).alias("source_slot"),
    )


def missing_polls(readings: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """30-minute slots (aligned to UTC midnight) in which a city delivered no
    reading, between the table's first and last slot."""
    return slot_gaps(readings, minutes).select("city", "slot_start")


def reporting_coverage(readings: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per station and day: slots in which the station reported, over the slots
    in which any station of its city reported."""
    slotted = readings.select("city", "station_id", "date",
                              slot_start("ingestion_timestamp", minutes).alias("slot"))
    station = slotted.distinct().groupBy("city", "station_id", "date").agg(
        F.count(F.lit(1)).alias("station_slots"))
    city = slotted.select("city", "date", "slot").distinct().groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("city_slots"))
    return (
        station.join(city, ["city", "date"])
        .select("city", "station_id", "date", "station_slots", "city_slots",
                (F.col("station_slots") / F.col("city_slots")).alias("coverage"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

NOT_NULL_CHECKS_SQL = f"""
WITH s AS ({STAGED_READINGS_SQL}),
c AS (SELECT {", ".join(f"count_if({c} IS NULL)::BIGINT AS {c}" for c in NOT_NULL_COLUMNS)} FROM s)
SELECT column_name, failures, failures = 0 AS passed
FROM (UNPIVOT c ON {", ".join(NOT_NULL_COLUMNS)} INTO NAME column_name VALUE failures)
"""

STALE_CLOCK_READINGS_SQL = f"""
SELECT city, date, count(*)::BIGINT AS readings_count,
       count_if(station_timestamp IS NULL)::BIGINT AS unparsed_clocks,
       count_if(epoch_us(ingestion_timestamp) - epoch_us(station_timestamp) > 3600000000)::BIGINT
           AS stale_clocks,
       count_if(station_timestamp > ingestion_timestamp)::BIGINT AS ahead_clocks,
       max((epoch_us(ingestion_timestamp) - epoch_us(station_timestamp)) / 1e6) AS max_lag_seconds
FROM ({STAGED_READINGS_SQL})
GROUP BY city, date
"""

DEDUP_READINGS_SQL = "SELECT DISTINCT * FROM readings"

DUPLICATE_READINGS_REPORT_SQL = """
WITH k AS (
  SELECT city, date, station_id, ingestion_timestamp, count(*) AS n_rows,
         count(DISTINCT (station_id, name, latitude, longitude, free_bikes, empty_slots, slots,
                         extra, timestamp, ingestion_timestamp, city, date)) AS n_distinct
  FROM readings GROUP BY city, date, station_id, ingestion_timestamp)
SELECT city, date, sum(n_rows)::BIGINT AS row_count, sum(n_distinct)::BIGINT AS distinct_rows,
       (sum(n_rows) - sum(n_distinct))::BIGINT AS repeated_rows,
       count_if(n_rows > 1)::BIGINT AS repeated_keys
FROM k GROUP BY city, date
"""

_SLOT = "to_timestamp(floor(epoch_us(ingestion_timestamp) / 1800000000) * 1800)"

MISSING_POLLS_SQL = f"""
WITH p AS (SELECT DISTINCT city, timezone('UTC', {_SLOT}) AS slot FROM readings),
b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM p),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS slot_start FROM b),
c AS (SELECT DISTINCT city FROM p)
SELECT c.city, g.slot_start FROM c CROSS JOIN g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.city = c.city AND p.slot = g.slot_start)
"""

REPORTING_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT city, station_id, date, {_SLOT} AS slot FROM readings),
st AS (SELECT city, station_id, date, count(*)::BIGINT AS station_slots FROM s GROUP BY ALL),
ct AS (SELECT city, date, count(DISTINCT slot)::BIGINT AS city_slots FROM s GROUP BY ALL)
SELECT st.city, st.station_id, st.date, station_slots, city_slots,
       station_slots::DOUBLE / city_slots AS coverage
FROM st JOIN ct USING (city, date)
"""
