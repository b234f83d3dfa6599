"""Analyses over a station's history: latest state, versions, episodes,
flows, rolling rates, profiles and rank movement.

Per-station time-series steps first collapse the readings of one poll to
one row per ``(city, station_id, instant)`` with a partial aggregate, so a
station that reports many times per poll cannot make a window partition
larger than its number of polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.measures import availability_rate, utc_hour
from dockwise.operators.marts import (
    STATION_RANKING_SQL,
    city_comparison,
    rank_stations,
    station_day_rates,
)
from dockwise.operators.staging import STAGED_READINGS_SQL

_LONG_MAX = 9223372036854775807

STATUS_COLUMNS = ["city", "station_id", "name", "free_bikes", "empty_slots", "slots",
                  "station_timestamp", "ingestion_timestamp"]


def _status_key(df: DataFrame) -> DataFrame:
    """Attach an ordering struct whose minimum is the row that wins as the
    station's current state: latest poll, then latest station clock (null
    lowest), most bikes, most docks, largest capacity (null lowest), and the
    smallest name."""
    def desc_long(c):
        return F.coalesce(-c, F.lit(_LONG_MAX))
    key = F.struct(
        desc_long(F.unix_micros("ingestion_timestamp")).alias("k1"),
        desc_long(F.unix_micros("station_timestamp")).alias("k2"),
        desc_long(F.col("free_bikes")).alias("k3"),
        desc_long(F.col("empty_slots")).alias("k4"),
        desc_long(F.col("slots")).alias("k5"),
        F.col("name").alias("k6"),
        F.col("free_bikes").alias("free_bikes"),
        F.col("empty_slots").alias("empty_slots"),
        F.col("slots").alias("slots"),
        F.col("station_timestamp").alias("station_timestamp"),
        F.col("ingestion_timestamp").alias("ingestion_timestamp"),
    )
    return df.select("city", "station_id", key.alias("_best"))


def _status_from_best(df: DataFrame) -> DataFrame:
    return df.select(
        "city", "station_id", F.col("_best.k6").alias("name"),
        F.col("_best.free_bikes").alias("free_bikes"),
        F.col("_best.empty_slots").alias("empty_slots"),
        F.col("_best.slots").alias("slots"),
        F.col("_best.station_timestamp").alias("station_timestamp"),
        F.col("_best.ingestion_timestamp").alias("ingestion_timestamp"),
    )


def current_station_status(staged: DataFrame) -> DataFrame:
    """The latest known state of every ``(city, station_id)``.

    One ``min`` of an ordering struct per station: a declarative aggregate
    with a map-side partial step, so a hot station costs one row per task."""
    best = _status_key(staged).groupBy("city", "station_id").agg(F.min("_best").alias("_best"))
    return _status_from_best(best)


def upsert_current_status(status: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge new staged readings into a stored status table.

    The stored rows compete with the new ones under the same ordering, so a
    late reading older than the stored state changes nothing."""
    stored = status.select(
        "city", "station_id", "name", "free_bikes", "empty_slots", "slots",
        "station_timestamp", "ingestion_timestamp")
    candidates = _status_key(stored).unionByName(_status_key(staged))
    best = candidates.groupBy("city", "station_id").agg(F.min("_best").alias("_best"))
    return _status_from_best(best)


_ATTRS = ["name", "latitude", "longitude", "slots"]


def _versions_from_tuples(tuples: DataFrame) -> DataFrame:
    """Collapse ordered attribute tuples into versions (maximal runs of equal
    attributes, nulls equal) with validity intervals and the last instant
    seen in each run."""
    order = [F.col("ingestion_timestamp").asc(), F.col("name").asc_nulls_first(),
             F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first(),
             F.col("slots").asc_nulls_first()]
    w = Window.partitionBy("city", "station_id").orderBy(*order)
    same_as_prev = None
    for a in _ATTRS:
        cond = F.lag(F.col(a)).over(w).eqNullSafe(F.col(a))
        same_as_prev = cond if same_as_prev is None else same_as_prev & cond
    first = F.row_number().over(w) == 1
    marked = tuples.withColumn("_start", first | ~same_as_prev)
    marked = marked.withColumn(
        "_run", F.sum(F.col("_start").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy("city", "station_id", "_run").agg(
        F.min_by(F.struct(*_ATTRS), "ingestion_timestamp").alias("_a"),
        F.min("ingestion_timestamp").alias("valid_from"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    wv = Window.partitionBy("city", "station_id").orderBy("_run")
    return runs.select(
        "city", "station_id",
        *[F.col(f"_a.{a}").alias(a) for a in _ATTRS],
        "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        "last_seen",
    ).withColumn("is_current", F.col("valid_to").isNull())


def station_attribute_tuples(readings: DataFrame) -> DataFrame:
    """Distinct ``(instant, name, position, capacity)`` tuples per station."""
    return readings.select("city", "station_id", "ingestion_timestamp", *_ATTRS).distinct()


DIMENSION_COLUMNS = ["city", "station_id", "name", "latitude", "longitude", "slots",
                     "valid_from", "valid_to", "is_current"]


def station_dimension(readings: DataFrame) -> DataFrame:
    """Slowly changing station dimension with ``last_seen`` kept for merges."""
    return _versions_from_tuples(station_attribute_tuples(readings))


def station_dimension_history(readings: DataFrame) -> DataFrame:
    """Versions of each station's name, position and capacity with validity
    intervals; a station flipping back and forth gets a version per flip."""
    return station_dimension(readings).select(*DIMENSION_COLUMNS)


def merge_station_dimension(stored: DataFrame, readings: DataFrame,
                            history: DataFrame | None = None) -> DataFrame:
    """Merge new readings into a stored dimension (with ``last_seen``).

    A stored version stands for a run of equal tuples by its first and last
    instants, which is enough to close it and to add later versions. A reading
    older than what the dimension has seen of its station can split a run in
    the middle; such stations are derived anew from ``history``, which then
    must hold all their readings, the new ones included."""
    tuples = station_attribute_tuples(readings)
    edges = stored.select("city", "station_id", F.explode(F.array("valid_from", "last_seen")).alias(
        "ingestion_timestamp"), *_ATTRS)
    if history is None:
        return _versions_from_tuples(edges.unionByName(tuples).distinct())
    key = ["city", "station_id"]
    seen = stored.groupBy(*key).agg(F.max("last_seen").alias("_seen"))
    late = tuples.join(seen, key).where(F.col("ingestion_timestamp") < F.col("_seen")).select(*key).distinct()
    known = edges.unionByName(tuples).join(late, key, "left_anti")
    anew = station_attribute_tuples(history).join(late, key, "left_semi")
    return _versions_from_tuples(known.unionByName(anew).distinct())


def station_hourly_profile(readings: DataFrame) -> DataFrame:
    """Typical day of each station: availability by UTC hour of the poll."""
    return (
        readings.groupBy("city", "station_id", utc_hour("ingestion_timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("readings_count"),
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.count_if(F.col("free_bikes") == 0).alias("_empty"),
        )
        .select("city", "station_id", "hour_of_day", "readings_count", "avg_free_bikes",
                "avg_empty_slots",
                availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
                (F.col("_empty") / F.col("readings_count")).alias("share_empty"))
    )


def city_weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Weekly pattern per city: availability by poll weekday (Sunday 0) and hour."""
    return (
        readings.groupBy(
            "city",
            (F.dayofweek("ingestion_timestamp") - 1).cast("long").alias("day_of_week"),
            utc_hour("ingestion_timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("readings_count"),
            F.avg("free_bikes").alias("avg_free_bikes"),
            F.avg("empty_slots").alias("avg_empty_slots"),
            F.count_distinct("station_id").alias("active_stations"),
        )
        .select("city", "day_of_week", "hour_of_day", "readings_count", "avg_free_bikes",
                "avg_empty_slots",
                availability_rate("avg_free_bikes", "avg_empty_slots").alias("avg_availability_rate"),
                "active_stations")
    )


def station_instants(readings: DataFrame, value: str) -> DataFrame:
    """One row per ``(city, station_id, instant)`` with the largest ``value``
    among the station's rows of that poll."""
    return readings.groupBy("city", "station_id", "ingestion_timestamp").agg(
        F.max(value).alias("v"))


def _episodes(readings: DataFrame, value: str) -> DataFrame:
    inst = station_instants(readings, value).withColumn("_flag", F.col("v") <= 0)
    w = Window.partitionBy("city", "station_id").orderBy("ingestion_timestamp")
    prev_flag = F.lag("_flag").over(w)
    marked = (
        inst.withColumn("_next", F.lead("ingestion_timestamp").over(w))
        .withColumn("_start", F.col("_flag") & F.coalesce(~prev_flag, F.lit(True)))
        .withColumn("_run", F.sum(F.col("_start").cast("long"))
                    .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return (
        marked.where("_flag")
        .groupBy("city", "station_id", "_run")
        .agg(
            F.min("ingestion_timestamp").alias("episode_start"),
            F.max("ingestion_timestamp").alias("episode_end"),
            F.count(F.lit(1)).alias("polls"),
            F.max_by("_next", "ingestion_timestamp").alias("recovered_at"),
        )
        .drop("_run")
    )


def empty_station_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of a station's consecutive polls with no bike."""
    return _episodes(readings, "free_bikes")


def full_station_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of a station's consecutive polls with no free dock."""
    return _episodes(readings, "empty_slots")


def station_flow_estimate(readings: DataFrame) -> DataFrame:
    """Bikes taken and returned per station and day from changes between the
    station's consecutive polls (each change dated by the later poll)."""
    inst = station_instants(readings, "free_bikes")
    w = Window.partitionBy("city", "station_id").orderBy("ingestion_timestamp")
    deltas = inst.withColumn("delta", F.col("v") - F.lag("v").over(w)).where(
        F.col("delta").isNotNull())
    return (
        deltas.groupBy("city", "station_id", F.to_date("ingestion_timestamp").alias("date"))
        .agg(
            F.sum(F.greatest(F.col("delta"), F.lit(0))).cast("long").alias("bikes_returned"),
            F.sum(F.greatest(-F.col("delta"), F.lit(0))).cast("long").alias("bikes_taken"),
            F.sum("delta").cast("long").alias("net_change"),
            F.count(F.lit(1)).alias("transitions"),
        )
    )


def rolling_station_availability(readings: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day availability per station and day.

    Rows are first summed per station-day; the range window then runs over
    at most one row per calendar day of the station."""
    daily = readings.groupBy("city", "station_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("free_bikes").alias("sf"),
        F.sum("empty_slots").alias("se"))
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("city", "station_id").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    n7, f7, e7 = F.sum("n").over(w), F.sum("sf").over(w), F.sum("se").over(w)
    avg_free = f7 / n7
    return daily.select(
        "city", "station_id", "date", n7.cast("long").alias("readings_7d"),
        avg_free.alias("avg_free_bikes_7d"),
        availability_rate(avg_free, e7 / n7).alias("rate_7d"),
    )


def city_daily_change(readings: DataFrame) -> DataFrame:
    """Day-over-day change of each city's availability rate against the
    city's previous day with data."""
    days = city_comparison(readings).select("city", "date", "avg_availability_rate")
    w = Window.partitionBy("city").orderBy("date")
    return days.select(
        "city", "date", "avg_availability_rate",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("avg_availability_rate").over(w).alias("previous_rate"),
    ).withColumn("rate_change", F.col("avg_availability_rate") - F.col("previous_rate"))


def peak_empty_hour(readings: DataFrame) -> DataFrame:
    """Each city's hour of day (UTC poll hour) with the lowest availability
    rate; ties all kept."""
    hours = (
        readings.groupBy("city", utc_hour("ingestion_timestamp").alias("hour_of_day"))
        .agg(F.avg("free_bikes").alias("_f"), F.avg("empty_slots").alias("_e"),
             F.count(F.lit(1)).alias("readings_count"))
        .withColumn("avg_availability_rate", availability_rate("_f", "_e"))
        .where(F.col("avg_availability_rate").isNotNull())
    )
    w = Window.partitionBy("city")
    return (
        hours.withColumn("_low", F.min("avg_availability_rate").over(w))
        .where(F.col("avg_availability_rate") == F.col("_low"))
        .select("city", "hour_of_day", "avg_availability_rate", "readings_count")
    )


def capacity_changes(readings: DataFrame) -> DataFrame:
    """Polls at which a station's reported capacity changed (rows with null
    capacity ignored)."""
    inst = (readings.where(F.col("slots").isNotNull())
            .groupBy("city", "station_id", "ingestion_timestamp")
            .agg(F.max("slots").alias("cap")))
    w = Window.partitionBy("city", "station_id").orderBy("ingestion_timestamp")
    return (
        inst.withColumn("old_slots", F.lag("cap").over(w))
        .where(F.col("old_slots").isNotNull() & (F.col("old_slots") != F.col("cap")))
        .select("city", "station_id", F.col("ingestion_timestamp").alias("changed_at"),
                "old_slots", F.col("cap").alias("new_slots"))
    )


def availability_rollup(readings: DataFrame) -> DataFrame:
    """Availability at three levels in one pass: per city and day, per city,
    and overall (a ROLLUP, so the table is scanned once)."""
    g = readings.rollup("city", "date").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("readings_count"),
        F.count_distinct("station_id").alias("total_stations"),
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.avg("empty_slots").alias("_e"),
    )
    level = (F.when(F.col("_g") == 0, "city_date").when(F.col("_g") == 1, "city")
             .otherwise("all"))
    return g.select(level.alias("level"), "city", "date", "readings_count", "total_stations",
                    "avg_free_bikes",
                    availability_rate("avg_free_bikes", "_e").alias("avg_availability_rate"))


HOURS = list(range(24))


def city_hour_pivot(readings: DataFrame) -> DataFrame:
    """One row per city and day with mean free bikes for each UTC poll hour.

    The pivot values are given, so Spark needs no extra pass to find them."""
    p = (readings.withColumn("_h", F.hour("ingestion_timestamp"))
         .groupBy("city", "date").pivot("_h", HOURS).agg(F.avg("free_bikes")))
    return p.select("city", "date", *[F.col(str(h)).alias(f"h{h:02d}") for h in HOURS])


def rank_changes(readings: DataFrame) -> DataFrame:
    """How each station's daily rank moved against its previous ranked day."""
    ranked = rank_stations(station_day_rates(readings))
    w = Window.partitionBy("city", "station_id", "name").orderBy("date")
    return ranked.select(
        "city", "station_id", "name", "date", "utilization_rank",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("utilization_rank").over(w).alias("previous_rank"),
    ).withColumn("rank_change", F.col("utilization_rank") - F.col("previous_rank"))


def top_reporting_stations(readings: DataFrame, k: int = 10) -> DataFrame:
    """Stations with the most stored readings; ties share a rank.

    The per-station counts come from a partial aggregate; the global rank is
    a window-group limit, so each task forwards only its top rows."""
    counts = readings.groupBy("city", "station_id").agg(
        F.count(F.lit(1)).alias("readings_count"))
    total = readings.agg(F.count(F.lit(1)).alias("n")).first()["n"] or 0
    w = Window.orderBy(F.col("readings_count").desc())
    return (
        counts.withColumn("position", F.rank().over(w).cast("long"))
        .where(F.col("position") <= k)
        .select("city", "station_id", "readings_count",
                (F.col("readings_count") / F.lit(float(total) if total else None)).alias("share"),
                "position")
    )


def anomalous_readings(readings: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Readings whose free bikes lie more than ``z_limit`` population standard
    deviations from the station's mean at that UTC hour.

    Statistics are a partial aggregate per (station, hour); joining them back
    is an equi-join that adaptive execution splits if one station dominates."""
    with_hour = readings.withColumn("_h", F.hour("ingestion_timestamp"))
    stats = with_hour.groupBy("city", "station_id", "_h").agg(
        F.avg("free_bikes").alias("mean"), F.stddev_pop("free_bikes").alias("stddev"))
    stats = stats.where(F.col("stddev") > 0)
    z = (F.col("free_bikes") - F.col("mean")) / F.col("stddev")
    return (
        with_hour.select("city", "station_id", "_h", "ingestion_timestamp", "free_bikes")
        .join(stats, ["city", "station_id", "_h"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(float(z_limit)))
        .select("city", "station_id", "ingestion_timestamp", "free_bikes", "mean", "stddev", "z")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

CURRENT_STATION_STATUS_SQL = f"""
SELECT city, station_id, name, free_bikes, empty_slots, slots, station_timestamp, ingestion_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY city, station_id ORDER BY ingestion_timestamp DESC,
        station_timestamp DESC NULLS LAST, free_bikes DESC, empty_slots DESC,
        slots DESC NULLS LAST, name COLLATE "C" ASC) AS rn
      FROM ({STAGED_READINGS_SQL}))
WHERE rn = 1
"""

STATION_DIMENSION_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT city, station_id, timezone('UTC', ingestion_timestamp) AS ts,
                  name, latitude, longitude, slots FROM readings),
o AS (SELECT *, lag(name) OVER w AS pn, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo,
             lag(slots) OVER w AS ps, row_number() OVER w AS rn
      FROM t WINDOW w AS (PARTITION BY city, station_id
                          ORDER BY ts, name COLLATE "C" NULLS FIRST, latitude NULLS FIRST,
                                   longitude NULLS FIRST, slots NULLS FIRST)),
s AS (SELECT * FROM o WHERE rn = 1 OR pn IS DISTINCT FROM name OR pla IS DISTINCT FROM latitude
                       OR plo IS DISTINCT FROM longitude OR ps IS DISTINCT FROM slots)
SELECT city, station_id, name, latitude, longitude, slots, ts AS valid_from,
       lead(ts) OVER (PARTITION BY city, station_id ORDER BY rn) AS valid_to,
       lead(ts) OVER (PARTITION BY city, station_id ORDER BY rn) IS NULL AS is_current
FROM s
"""

STATION_HOURLY_PROFILE_SQL = """
SELECT city, station_id, hour(timezone('UTC', ingestion_timestamp))::BIGINT AS hour_of_day,
       count(*)::BIGINT AS readings_count, avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
       count_if(free_bikes = 0)::DOUBLE / count(*) AS share_empty
FROM readings GROUP BY ALL
"""

CITY_WEEKDAY_HOUR_PROFILE_SQL = """
SELECT city, dayofweek(timezone('UTC', ingestion_timestamp))::BIGINT AS day_of_week,
       hour(timezone('UTC', ingestion_timestamp))::BIGINT AS hour_of_day,
       count(*)::BIGINT AS readings_count, avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
       count(DISTINCT station_id)::BIGINT AS active_stations
FROM readings GROUP BY ALL
"""


def _episodes_sql(value: str) -> str:
    return f"""
WITH i AS (SELECT city, station_id, timezone('UTC', ingestion_timestamp) AS ts, max({value}) <= 0 AS f
           FROM readings GROUP BY ALL),
m AS (SELECT *, lead(ts) OVER w AS nxt,
             f AND coalesce(NOT lag(f) OVER w, true) AS st
      FROM i WINDOW w AS (PARTITION BY city, station_id ORDER BY ts)),
r AS (SELECT *, sum(st::INT) OVER (PARTITION BY city, station_id ORDER BY ts
                                   ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT city, station_id, min(ts) AS episode_start, max(ts) AS episode_end,
       count(*)::BIGINT AS polls, arg_max_null(nxt, ts) AS recovered_at
FROM r WHERE f GROUP BY city, station_id, run
"""


EMPTY_STATION_EPISODES_SQL = _episodes_sql("free_bikes")
FULL_STATION_EPISODES_SQL = _episodes_sql("empty_slots")

STATION_FLOW_ESTIMATE_SQL = """
WITH i AS (SELECT city, station_id, timezone('UTC', ingestion_timestamp) AS ts, max(free_bikes) AS v
           FROM readings GROUP BY ALL),
d AS (SELECT *, v - lag(v) OVER (PARTITION BY city, station_id ORDER BY ts) AS delta FROM i)
SELECT city, station_id, ts::DATE AS date,
       sum(greatest(delta, 0))::BIGINT AS bikes_returned,
       sum(greatest(-delta, 0))::BIGINT AS bikes_taken,
       sum(delta)::BIGINT AS net_change, count(*)::BIGINT AS transitions
FROM d WHERE delta IS NOT NULL GROUP BY ALL
"""

ROLLING_STATION_AVAILABILITY_SQL = """
WITH d AS (SELECT city, station_id, date, count(*) AS n, sum(free_bikes) AS sf,
                  sum(empty_slots) AS se FROM readings GROUP BY ALL),
w AS (SELECT city, station_id, date,
             sum(n) OVER x AS n7, sum(sf) OVER x AS f7, sum(se) OVER x AS e7
      FROM d WINDOW x AS (PARTITION BY city, station_id ORDER BY date
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT city, station_id, date, n7::BIGINT AS readings_7d, f7::DOUBLE / n7 AS avg_free_bikes_7d,
       (f7::DOUBLE / n7) / nullif(f7::DOUBLE / n7 + e7::DOUBLE / n7, 0) AS rate_7d
FROM w
"""

CITY_DAILY_CHANGE_SQL = """
WITH d AS (SELECT city, date,
                  avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate
           FROM readings GROUP BY city, date)
SELECT city, date, avg_availability_rate,
       lag(date) OVER w AS previous_date, lag(avg_availability_rate) OVER w AS previous_rate,
       avg_availability_rate - lag(avg_availability_rate) OVER w AS rate_change
FROM d WINDOW w AS (PARTITION BY city ORDER BY date)
"""

PEAK_EMPTY_HOUR_SQL = """
WITH h AS (SELECT city, hour(timezone('UTC', ingestion_timestamp))::BIGINT AS hour_of_day,
                  avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate,
                  count(*)::BIGINT AS readings_count
           FROM readings GROUP BY ALL)
SELECT city, hour_of_day, avg_availability_rate, readings_count FROM h
WHERE avg_availability_rate IS NOT NULL
  AND avg_availability_rate = (SELECT min(avg_availability_rate) FROM h h2 WHERE h2.city = h.city)
"""

CAPACITY_CHANGES_SQL = """
WITH i AS (SELECT city, station_id, timezone('UTC', ingestion_timestamp) AS ts, max(slots) AS cap
           FROM readings WHERE slots IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(cap) OVER (PARTITION BY city, station_id ORDER BY ts) AS old_slots FROM i)
SELECT city, station_id, ts AS changed_at, old_slots, cap AS new_slots FROM l
WHERE old_slots IS NOT NULL AND old_slots <> cap
"""

AVAILABILITY_ROLLUP_SQL = """
SELECT CASE grouping(city, date) WHEN 0 THEN 'city_date' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, date, count(*)::BIGINT AS readings_count,
       count(DISTINCT station_id)::BIGINT AS total_stations, avg(free_bikes) AS avg_free_bikes,
       avg(free_bikes) / nullif(avg(free_bikes) + avg(empty_slots), 0) AS avg_availability_rate
FROM readings GROUP BY ROLLUP (city, date)
"""

CITY_HOUR_PIVOT_SQL = "SELECT city, date, " + ", ".join(
    f"avg(free_bikes) FILTER (WHERE hour(timezone('UTC', ingestion_timestamp)) = {h}) AS h{h:02d}"
    for h in HOURS) + " FROM readings GROUP BY city, date"

RANK_CHANGES_SQL = f"""
WITH r AS ({STATION_RANKING_SQL})
SELECT city, station_id, name, date, utilization_rank,
       lag(date) OVER w AS previous_date, lag(utilization_rank) OVER w AS previous_rank,
       utilization_rank - lag(utilization_rank) OVER w AS rank_change
FROM r WINDOW w AS (PARTITION BY city, station_id, name ORDER BY date)
"""

TOP_REPORTING_STATIONS_SQL = """
WITH c AS (SELECT city, station_id, count(*)::BIGINT AS readings_count FROM readings GROUP BY ALL),
r AS (SELECT *, readings_count::DOUBLE / (SELECT count(*) FROM readings) AS share,
             rank() OVER (ORDER BY readings_count DESC)::BIGINT AS position FROM c)
SELECT * FROM r WHERE position <= 10
"""

ANOMALOUS_READINGS_SQL = """
WITH r AS (SELECT city, station_id, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
                  free_bikes, hour(timezone('UTC', ingestion_timestamp)) AS h FROM readings),
s AS (SELECT city, station_id, h, avg(free_bikes) AS mean, stddev_pop(free_bikes) AS stddev
      FROM r GROUP BY ALL)
SELECT city, station_id, ingestion_timestamp, free_bikes, mean, stddev,
       (free_bikes - mean) / stddev AS z
FROM r JOIN s USING (city, station_id, h)
WHERE stddev > 0 AND abs(free_bikes - mean) / stddev > 3
"""
