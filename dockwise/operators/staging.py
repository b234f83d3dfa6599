"""Staging: type the clocks of raw readings without dropping or merging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.clock import parse_station_clock


def stage_readings(readings: DataFrame) -> DataFrame:
    """Rename the station clock to ``station_timestamp`` and type it.

    Every row is kept -- repeats included, no filter -- so the marts count
    exactly what was stored. A clock that does not parse becomes null (the
    not-null checks report it) instead of failing the whole refresh.
    """
    return readings.select(
        "station_id", "name", "latitude", "longitude", "free_bikes", "empty_slots",
        "slots", "extra",
        parse_station_clock("timestamp").alias("station_timestamp"),
        F.col("ingestion_timestamp").cast("timestamp").alias("ingestion_timestamp"),
        "city", "date",
    )


def timed_readings(staged: DataFrame) -> DataFrame:
    """Staged readings whose station clock parsed; stale or future clocks stay."""
    return staged.where(F.col("station_timestamp").isNotNull())


# DuckDB text of the staged view, used as the reference form of the clock rule
# in SQL checks: ISO-8601 with one optional zone, no-zone text read as UTC.
STAGED_READINGS_SQL = r"""
SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots, extra,
       CASE WHEN regexp_full_match(timestamp,
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', try_cast(
                 CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                      ELSE timestamp || 'Z' END AS TIMESTAMPTZ))
       END AS station_timestamp,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
       city, date
FROM readings
"""

TIMED_READINGS_SQL = f"SELECT * FROM ({STAGED_READINGS_SQL}) WHERE station_timestamp IS NOT NULL"


def register_staging_view(staged: DataFrame, name: str = "staged_readings") -> None:
    """Expose staged readings as a temporary view: staging stays lazy (a
    view), while marts are written as tables rebuilt in full."""
    staged.createOrReplaceTempView(name)


def union_readings(*batches: DataFrame) -> DataFrame:
    """Concatenate reading batches (for example one per network), keeping
    duplicates, matched by column name."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
