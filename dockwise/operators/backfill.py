"""Stand-in history: a time grid, the time-of-day profile, and expansion of
the latest poll snapshot over the grid.

Expansion is a generator (``explode(sequence(...))``) on each snapshot row,
not a join: the output is inherently instants x snapshot rows, and no
product of two tables is planned.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.functions.clock import SLOT_MINUTES, format_instant, slot_start
from dockwise.functions.profile import DEFAULT_MAJOR_CITIES, availability_factor, split_capacity
from dockwise.operators.quality import slot_gaps

UTC = dt.timezone.utc


def _aware(t: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if isinstance(t, dt.date) and not isinstance(t, dt.datetime):
        t = dt.datetime(t.year, t.month, t.day)
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def default_window(now: dt.datetime | None = None, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """Default grid bounds: UTC midnight ``days`` days before ``now``, to ``now``."""
    now = _aware(now) if now is not None else dt.datetime.now(UTC)
    midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - dt.timedelta(days=days), now


def resolve_window(start=None, end=None, now: dt.datetime | None = None
                   ) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of a grid: naive values are UTC, a start in the future is moved
    back to ``now``, and an empty range is an error."""
    now = _aware(now) if now is not None else dt.datetime.now(UTC)
    d_start, d_end = default_window(now)
    s = _aware(start) if start is not None else d_start
    e = _aware(end) if end is not None else d_end
    if s > now:
        s = now
    if s >= e:
        raise ValueError(f"grid start {s.isoformat()} is not before end {e.isoformat()}")
    return s, e


def grid_size(start: dt.datetime, end: dt.datetime, step_minutes: int) -> int:
    """Instants in ``[start, end)`` at the step."""
    step = dt.timedelta(minutes=step_minutes)
    return math.ceil((end - start) / step)


def time_grid(spark: SparkSession, start=None, end=None, step_minutes: int = SLOT_MINUTES,
              now: dt.datetime | None = None) -> DataFrame:
    """Instants ``start, start + step, ...`` strictly before ``end`` (column ``ts``)."""
    if step_minutes <= 0:
        raise ValueError("step must be positive")
    s, e = resolve_window(start, end, now)
    n = grid_size(s, e, step_minutes)
    start_us = int(s.timestamp() * 1_000_000)
    return spark.range(n).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_minutes * 60_000_000))
        .alias("ts"))


def history_now(readings: DataFrame) -> dt.datetime | None:
    """The clock a backfill of this history runs at: the UTC midnight after
    its latest poll (so the default grid is the last seven whole days)."""
    latest = readings.agg(F.max("ingestion_timestamp").alias("m")).first()["m"]
    if latest is None:
        return None
    latest = _aware(latest)
    return latest.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)


def availability_profile(readings: DataFrame, grid: DataFrame,
                         major_cities: Sequence[str] = DEFAULT_MAJOR_CITIES) -> DataFrame:
    """Expected fill factor for every grid instant and city of the history.

    The grid is built from two parameters (its row count is known before the
    job runs), so attaching it to each city is a generator over the grid's
    bounds rather than a join."""
    cities = readings.select("city").distinct()
    bounds = grid.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n"))
    b = bounds.first()
    if not b["n"]:
        return cities.select(F.lit(None).cast("timestamp").alias("ts"), "city",
                             F.lit(None).cast("double").alias("factor")).limit(0)
    step_us = 0 if b["n"] < 2 else int((_aware(b["hi"]) - _aware(b["lo"])).total_seconds()
                                       * 1_000_000) // (b["n"] - 1)
    instants = _instants(b["lo"], b["n"], step_us)
    return cities.select(F.explode(instants).alias("ts"), "city").select(
        "ts", "city", availability_factor("ts", "city", major_cities).alias("factor"))


def _instants(first: dt.datetime, n: int, step_us: int):
    start_us = int(_aware(first).timestamp() * 1_000_000)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.timestamp_micros(F.lit(start_us) + i.cast("long") * F.lit(step_us)))


#: Grid instants that one row of the dealt-out snapshot stands for.
STRETCH = 48


def latest_snapshot(readings: DataFrame) -> DataFrame:
    """Rows of the last poll: ingestion at or after the start of the 30-minute
    slot holding the table's latest ingestion (repeats kept).

    The latest date is found first and filters the rest, so a partitioned
    history is opened at that date only (rows without a date are looked at too)."""
    day = readings.agg(F.max("date").alias("d")).first()["d"]
    if day is not None:
        readings = readings.where((F.col("date") >= F.lit(day)) | F.col("date").isNull())
    latest = readings.agg(F.max("ingestion_timestamp").alias("m")).first()["m"]
    if latest is None:
        return readings.limit(0)
    return readings.where(F.col("ingestion_timestamp") >= slot_start(F.lit(latest).cast("timestamp")))


def shape_rows(rows: DataFrame, instant: str, major_cities: Sequence[str] = DEFAULT_MAJOR_CITIES
               ) -> DataFrame:
    """Restamp rows at the instant column and split capacity by the profile."""
    factor = availability_factor(instant, "city", major_cities)
    free, empty = split_capacity(factor)
    return rows.select(
        "station_id", "name", "latitude", "longitude",
        free.alias("free_bikes"), empty.alias("empty_slots"), "slots", "extra",
        format_instant(instant).alias("timestamp"),
        F.col(instant).alias("ingestion_timestamp"), "city",
        F.to_date(instant).alias("date"),
    )


def expand_snapshot(readings: DataFrame, start=None, end=None, step_minutes: int = SLOT_MINUTES,
                    now: dt.datetime | None = None,
                    major_cities: Sequence[str] = DEFAULT_MAJOR_CITIES) -> DataFrame:
    """Repeat the last poll's snapshot at every grid instant, splitting each
    station's capacity into bikes and docks by the time-of-day profile.

    The snapshot may lie in one small file. It is first repeated per stretch of
    the grid, dealt out, and only then expanded to single instants, so that
    the large result is made by many tasks."""
    if now is None:
        now = history_now(readings) or dt.datetime.now(UTC)
    s, e = resolve_window(start, end, now)
    n = grid_size(s, e, step_minutes)
    snap = latest_snapshot(readings)
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (snap.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n - 1), F.lit(STRETCH))))
             .repartition(tasks, "station_id", "_i"))
    places = F.sequence(F.col("_i"), F.least(F.col("_i") + STRETCH, F.lit(n)) - 1)
    start_us, step_us = int(s.timestamp() * 1_000_000), step_minutes * 60_000_000
    expanded = dealt.withColumn("_t", F.explode(F.transform(
        places, lambda i: F.timestamp_micros(F.lit(start_us) + i.cast("long") * F.lit(step_us)))))
    return shape_rows(expanded, "_t", major_cities).select(*schemas.READING_COLUMNS)


def backfill_summary(generated: DataFrame) -> DataFrame:
    """One row: records generated, distinct instants and distinct cities."""
    return generated.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("ingestion_timestamp").alias("time_points"),
        F.count_distinct("city").alias("cities"),
    )


def fill_missing_polls(readings: DataFrame, minutes: int = SLOT_MINUTES,
                       major_cities: Sequence[str] = DEFAULT_MAJOR_CITIES) -> DataFrame:
    """Rows for the slots a city is missing, copied from the city's latest
    earlier poll slot and shaped by the profile at the missing slot.

    The gap list is small (slots, not readings); joining it to the source
    slot's readings is an equi-join that adaptive execution broadcasts when
    the runtime size allows."""
    gaps = slot_gaps(readings, minutes).where(F.col("source_slot").isNotNull())
    sources = readings.withColumn("_slot", slot_start("ingestion_timestamp", minutes))
    joined = sources.join(
        gaps.withColumnRenamed("city", "_gcity"),
        (sources.city == F.col("_gcity")) & (sources._slot == F.col("source_slot")))
    return shape_rows(joined, "slot_start", major_cities).select(*schemas.READING_COLUMNS)


def factor_sql(ts: str, city: str) -> str:
    """DuckDB text of :func:`availability_factor` for a UTC ``TIMESTAMP``."""
    h = f"hour({ts})::DOUBLE"
    m = f"minute({ts})::DOUBLE"
    base = (f"CASE WHEN {h} <= 4 THEN 0.7::DOUBLE + {h} / 20.0::DOUBLE "
            f"WHEN {h} BETWEEN 7 AND 8 THEN 0.3::DOUBLE + ({h} - 7.0::DOUBLE) / 10.0::DOUBLE "
            f"WHEN {h} BETWEEN 16 AND 18 THEN 0.35::DOUBLE + ({h} - 16.0::DOUBLE) / 15.0::DOUBLE "
            f"ELSE 0.5::DOUBLE + abs({h} - 12.0::DOUBLE) / 48.0::DOUBLE END")
    weekend = (f"CASE WHEN dayofweek({ts}) NOT IN (0, 6) THEN ({base}) "
               f"WHEN {h} BETWEEN 12 AND 17 THEN greatest(0.3::DOUBLE, ({base}) - 0.2::DOUBLE) "
               f"ELSE least(0.8::DOUBLE, ({base}) + 0.1::DOUBLE) END")
    cities = ", ".join(f"'{c}'" for c in DEFAULT_MAJOR_CITIES)
    major = (f"CASE WHEN {city} IN ({cities}) THEN greatest(0.25::DOUBLE, ({weekend}) - 0.1::DOUBLE) "
             f"ELSE ({weekend}) END")
    return (f"least(0.85::DOUBLE, greatest(0.25::DOUBLE, ({major}) "
            f"+ 0.05::DOUBLE * sin(0.1047::DOUBLE * {m})))")


def shaped_columns_sql(t: str, src: str = "r") -> str:
    """DuckDB select list restamping ``src`` rows at instant ``t``."""
    cap = f"coalesce(nullif({src}.slots, 0), {src}.free_bikes + {src}.empty_slots)"
    bikes = f"least(greatest(floor({cap} * ({factor_sql(t, src + '.city')}))::BIGINT, 0), {cap})"
    return (f"{src}.station_id, {src}.name, {src}.latitude, {src}.longitude, "
            f"CASE WHEN {cap} > 0 THEN {bikes} ELSE {src}.free_bikes END AS free_bikes, "
            f"CASE WHEN {cap} > 0 THEN {cap} - {bikes} ELSE {src}.empty_slots END AS empty_slots, "
            f"{src}.slots, {src}.extra, strftime({t}, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS timestamp, "
            f"{t} AS ingestion_timestamp, {src}.city, {t}::DATE AS date")


# The readings view with UTC wall-clock timestamps and 30-minute slots.
_UTC_READINGS = """
SELECT * REPLACE (timezone('UTC', ingestion_timestamp) AS ingestion_timestamp),
       make_timestamp(epoch_us(ingestion_timestamp) // 1800000000 * 1800000000) AS slot
FROM readings
"""

# Reference SQL (DuckDB) for the profile over the default grid of the given
# tables: the seven whole days before the midnight after the latest poll.
AVAILABILITY_PROFILE_SQL = f"""
WITH b AS (SELECT date_trunc('day', max(timezone('UTC', ingestion_timestamp))) + INTERVAL 1 DAY AS e
           FROM readings),
g AS (SELECT unnest(generate_series(e - INTERVAL 7 DAY, e - INTERVAL 30 MINUTE, INTERVAL 30 MINUTE)) AS ts
      FROM b),
c AS (SELECT DISTINCT city FROM readings)
SELECT ts, city, {factor_sql("ts", "city")} AS factor FROM g CROSS JOIN c
"""

EXPAND_SNAPSHOT_SQL = f"""
WITH r AS ({_UTC_READINGS}),
m AS (SELECT max(ingestion_timestamp) AS mx, max(slot) AS cut FROM r),
g AS (SELECT unnest(generate_series(date_trunc('day', mx) - INTERVAL 6 DAY,
                                    date_trunc('day', mx) + INTERVAL 1 DAY - INTERVAL 30 MINUTE,
                                    INTERVAL 30 MINUTE)) AS t FROM m),
s AS (SELECT r.* FROM r, m WHERE r.ingestion_timestamp >= m.cut)
SELECT {shaped_columns_sql("g.t", "s")} FROM s CROSS JOIN g
"""

BACKFILL_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS records, count(DISTINCT ingestion_timestamp)::BIGINT AS time_points,
       count(DISTINCT city)::BIGINT AS cities
FROM ({EXPAND_SNAPSHOT_SQL})
"""

FILL_MISSING_POLLS_SQL = f"""
WITH r AS ({_UTC_READINGS}),
p AS (SELECT DISTINCT city, slot FROM r),
b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM p),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS slot_start FROM b),
c AS (SELECT DISTINCT city FROM p),
miss AS (SELECT c.city, g.slot_start FROM c CROSS JOIN g
         WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.city = c.city AND p.slot = g.slot_start)),
src AS (SELECT m.city, m.slot_start, p.slot AS source_slot
        FROM miss m ASOF JOIN p ON m.city = p.city AND m.slot_start > p.slot)
SELECT {shaped_columns_sql("q.slot_start", "r")}
FROM src q JOIN r ON r.city = q.city AND r.slot = q.source_slot
"""
