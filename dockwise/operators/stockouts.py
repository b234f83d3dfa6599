"""Alerts for stations that stay without bikes, kept up to date batch by batch.

A folder holds, per batch of readings, what it brought (``levels``), the runs of
empty instants it led to (``runs``), the alerts it changed (``changes``) and, written
last, its first day and the latest instant so far (``log``). Nothing is rewritten: a
repeated batch replaces only its own files, and one without a log entry doesn't count.

A batch works out the runs anew from its first day on. What came before is known from
the runs still open when that day began, so readings in time read one day again, and
late ones the days since. Each run is filed under the day on which it ended, and under
each day that ended during it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.session import path_exists

STATION = ["network_id", "station_id"]
ALERT_COLUMNS = [*STATION, "empty_since", "alert_at", "recovered_at"]

#: Minutes without a bike after which a station is reported.
ALERT_MINUTES = 60

_LEVELS = "network_id string, station_id string, instant timestamp, level long, batch long, day date"
_RUNS = "network_id string, station_id string, empty_since timestamp, recovered_at timestamp, day date, batch long"
_LOG = "first_day date, last_day date, latest long, batch long"


def station_levels(readings: DataFrame) -> DataFrame:
    """Each station's level (largest free bikes) per instant; repeats collapse."""
    timed = readings.where(F.col("ingestion_timestamp").isNotNull())
    return timed.groupBy(*STATION, F.col("ingestion_timestamp").alias("instant")).agg(F.max("free_bikes").alias("level"))


def empty_runs(levels: DataFrame) -> DataFrame:
    """Runs of consecutive instants without a bike, with the next instant that
    has one (null if there is none yet). An unknown level is not empty."""
    by_time = Window.partitionBy(*STATION).orderBy("instant")
    turns = (levels.withColumn("empty", F.coalesce(F.col("level") <= 0, F.lit(False)))
             .withColumn("before", F.lag("empty", 1, False).over(by_time)).where("empty != before"))
    return (turns.withColumn("recovered_at", F.lead("instant").over(by_time)).where("empty")
            .select(*STATION, F.col("instant").alias("empty_since"), "recovered_at"))


def _filed(runs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The runs by day: as ended on the day of recovery, as open on earlier ones."""
    began = F.greatest(F.to_date("empty_since"), F.lit(first))
    until = F.coalesce(F.date_sub(F.to_date("recovered_at"), 1), F.lit(last))
    open_days = F.when(began <= until, F.sequence(began, until))
    still_open = runs.select(*STATION, "empty_since", F.lit(None).cast("timestamp").alias("recovered_at"),
                             F.explode(open_days).alias("day"))
    ended = runs.where(F.col("recovered_at").isNotNull()).withColumn("day", F.to_date("recovered_at"))
    return ended.unionByName(still_open)


def _log(spark: SparkSession, root: str, before: int | None) -> DataFrame:
    if not path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], _LOG)
    log = spark.read.schema(_LOG).parquet(f"{root}/log")
    return log if before is None else log.where(F.col("batch") < before)


def _latest(log: DataFrame) -> Row | None:
    return log.orderBy(F.desc("batch")).first()


def _open_before(spark: SparkSession, root: str, log: DataFrame, day: dt.date) -> DataFrame:
    """The runs still open when ``day`` began, as levels at their first instants."""
    holder = _latest(log.where(F.col("first_day") < day))
    if holder is None:
        return spark.createDataFrame([], "network_id string, station_id string, instant timestamp, level long")
    known = min(day - dt.timedelta(days=1), holder["last_day"])
    runs = spark.read.schema(_RUNS).parquet(f"{root}/runs")
    return (runs.where((F.col("batch") == holder["batch"]) & (F.col("day") == known) & F.col("recovered_at").isNull())
            .select(*STATION, F.col("empty_since").alias("instant"), F.lit(0).cast("long").alias("level")))


def _due(runs: DataFrame, latest: int, minutes: int) -> DataFrame:
    """The runs that lasted long enough by the latest instant of all stations."""
    alert_at: Column = F.timestamp_micros(F.unix_micros("empty_since") + F.lit(minutes * 60_000_000))
    lasting = F.col("recovered_at").isNull() | (F.col("recovered_at") > F.col("alert_at"))
    return (runs.withColumn("alert_at", alert_at).where(lasting & (F.unix_micros("alert_at") <= latest))
            .select(*ALERT_COLUMNS))


def read_alerts(spark: SparkSession, root: str, minutes: int = ALERT_MINUTES, before: int | None = None,
                since: dt.date | None = None) -> DataFrame:
    """All alerts as of the latest batch (or the latest ``before`` a number);
    with ``since``, only those open or closed from that day on."""
    log = _log(spark, root, before)
    last = _latest(log)
    if last is None:
        return spark.createDataFrame([], "network_id string, station_id string, empty_since timestamp, "
                                         "alert_at timestamp, recovered_at timestamp")
    # One short row per batch: the day from which later batches know better.
    later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    valid = log.select("batch", F.min("first_day").over(later).alias("until"))
    runs = spark.read.schema(_RUNS).parquet(f"{root}/runs")
    if since is not None:
        runs = runs.where(F.col("day") >= F.least(F.lit(since), F.lit(last["last_day"])))
    current = runs.join(valid, "batch").where(F.col("until").isNull() | (F.col("day") < F.col("until")))
    shown = F.col("recovered_at").isNotNull() | (F.col("day") == last["last_day"])
    return _due(current.where(shown), last["latest"], minutes)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of each alert: raised, closed, amended or withdrawn."""
    key = [*STATION, "empty_since", "alert_at"]
    both = (old.select(*key, F.col("recovered_at").alias("was"), F.lit(True).alias("old"))
            .join(new.select(*key, "recovered_at", F.lit(True).alias("new")), key, "full_outer"))
    change = (F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn")
              .when(F.col("was").isNull() & F.col("recovered_at").isNotNull(), "closed")
              .when(~F.col("was").eqNullSafe(F.col("recovered_at")), "amended"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(*ALERT_COLUMNS, "change")


def add_readings(readings: DataFrame, root: str, number: int, minutes: int = ALERT_MINUTES) -> None:
    """Take in one batch of readings. Batches come in the order of their numbers;
    the last one may be repeated after a stop. Its readings may be of any time."""
    spark = readings.sparkSession
    own = f"{root}/levels/batch={number}"
    station_levels(readings).withColumn("day", F.to_date("instant")).write.mode("overwrite").partitionBy("day").parquet(own)
    brought = spark.read.schema(_LEVELS).parquet(f"{root}/levels").where(F.col("batch") == number).agg(
        F.min("day").alias("first"), F.max(F.unix_micros("instant")).alias("latest")).first()
    if brought["first"] is None:
        return
    log = _log(spark, root, number)
    previous = _latest(log)
    latest = max(brought["latest"], previous["latest"] if previous else brought["latest"])
    last_day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=latest)).date()

    first = brought["first"]
    stored = spark.read.schema(_LEVELS).parquet(f"{root}/levels").where((F.col("batch") <= number) & (F.col("day") >= first))
    levels = stored.groupBy(*STATION, "instant").agg(F.max("level").alias("level"))
    runs = empty_runs(levels.unionByName(_open_before(spark, root, log, first)))
    _filed(runs, first, last_day).write.mode("overwrite").parquet(f"{root}/runs/batch={number}")

    fresh = spark.read.schema(_RUNS).parquet(f"{root}/runs").where(F.col("batch") == number)
    shown = fresh.where(F.col("recovered_at").isNotNull() | (F.col("day") == last_day))
    known = read_alerts(spark, root, minutes, before=number, since=first)
    _changes(known, _due(shown, latest, minutes)).write.mode("overwrite").parquet(f"{root}/changes/batch={number}")
    entry = spark.createDataFrame([(first, last_day, latest)], "first_day date, last_day date, latest long")
    entry.coalesce(1).write.mode("overwrite").parquet(f"{root}/log/batch={number}")


# Reference SQL (DuckDB) over a ``network_readings`` view.
STOCKOUT_ALERTS_SQL = f"""
WITH instants AS (
  SELECT network_id, station_id, ingestion_timestamp AS t, max(free_bikes) <= 0 AS is_empty
  FROM network_readings GROUP BY ALL),
marked AS (
  SELECT *, count_if(NOT is_empty) OVER (PARTITION BY network_id, station_id ORDER BY t) AS refills FROM instants),
runs AS (
  SELECT network_id, station_id, refills, min(t) AS empty_since FROM marked WHERE is_empty GROUP BY ALL),
alerts AS (
  SELECT r.network_id, r.station_id, r.empty_since, r.empty_since + INTERVAL {ALERT_MINUTES} MINUTE AS alert_at,
         m.t AS recovered_at
  FROM runs r LEFT JOIN marked m ON m.network_id = r.network_id AND m.station_id = r.station_id
       AND NOT m.is_empty AND m.refills = r.refills + 1)
SELECT * FROM alerts
WHERE (recovered_at IS NULL OR recovered_at > alert_at)
  AND alert_at <= (SELECT max(ingestion_timestamp) FROM network_readings)
"""
