"""Mart refreshes: full rebuild, incremental refresh of touched dates, and the
30-minute cycle (ingest new documents, then rebuild and check).

Marts are stored partitioned by their date column (``week_start`` for the
weekly mart) so an incremental refresh overwrites only the partitions it
recomputed. A refresh reads the history twice: for the hourly mart, and for the
daily sums of each station, which are stored beside the marts and give all the
others and the checks. Checks always run after the marts are written and never
block them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import marts, quality, staging, station_days
from dockwise.plans.feed_jobs import run_ingest
from dockwise.plans.history_jobs import MERGE_READING_BATCHES_SQL, store_history, winning_batches
from dockwise.session import list_folders, mark, path_exists, scratch_path, use_utc
from dockwise.sources import feeds, history
from dockwise.sources.tables import read_feed_payloads, read_reading_batches, read_readings

# Marts built from station days: name -> (builder, partition column).
MARTS = {
    "station_utilization": (station_days.station_utilization, "date"),
    "city_comparison": (station_days.city_comparison, "date"),
    "station_ranking": (station_days.station_ranking, "date"),
    "weekly_trends": (station_days.weekly_trends, "week_start"),
}


def _write_partitions(df: DataFrame, column: str, path: str, only_touched: bool) -> None:
    """Write a table partitioned by one column, replacing it or, with
    ``only_touched``, just the partitions present in ``df``."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic" if only_touched else "static")
    try:
        history.cluster_for_write(df, [column]).write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_marts(staged: DataFrame, marts_root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Write the five marts in full or, with ``dates``, for those days and their
    weeks only. Returns the stored station days of the whole history."""
    spark, some = staged.sparkSession, dates is not None
    if some:
        staged = staged.where(F.col("date").isin(dates))
    path = f"{marts_root}/station_days"
    fresh = station_days.station_days(staged)
    _write_partitions(fresh, "date", path, some)
    _write_partitions(marts.city_hourly_trends(staged), "date", f"{marts_root}/city_hourly_trends", some)
    stored = spark.read.schema(fresh.schema).parquet(path)
    for name, (build, part) in MARTS.items():
        days = stored
        if some:
            weeks = {d - dt.timedelta(days=d.weekday()) for d in dates}
            week_days = sorted({w + dt.timedelta(days=i) for w in weeks for i in range(7)})
            days = stored.where(F.col("date").isin(dates if part == "date" else week_days))
        _write_partitions(build(days), part, f"{marts_root}/{name}", some)
    return stored


def read_mart(spark: SparkSession, marts_root: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{marts_root}/{name}").select(*columns)


CITY_COMPARISON_COLUMNS = ["city", "date", "total_stations", "avg_free_bikes", "avg_empty_slots",
                           "avg_availability_rate", "pct_empty_readings", "pct_full_readings"]


def run_checks(days: DataFrame, marts_root: str) -> DataFrame:
    """Run the not-null checks on the readings behind the station days and store
    the report; failures are reported, not raised."""
    report = f"{marts_root}/not_null_checks"
    quality.not_null_report(station_days.null_counts(days)).write.mode("overwrite").parquet(report)
    return days.sparkSession.read.parquet(report)


def stored_readings(spark: SparkSession, history_path: str) -> DataFrame:
    """Staged readings of a history; one that does not exist yet is empty."""
    if not path_exists(spark, history_path):
        return staging.stage_readings(spark.createDataFrame([], schemas.READINGS))
    return staging.stage_readings(history.scan_history(spark, history_path))


def refresh_history(spark: SparkSession, history_path: str, marts_root: str) -> DataFrame:
    """Rebuild every mart from the stored history, then run the checks."""
    return run_checks(write_marts(stored_readings(spark, history_path), marts_root), marts_root)


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild from the given history; returns the check report."""
    use_utc(spark)
    root = scratch_path(spark, "marts")
    staged = staging.stage_readings(read_readings(spark, base_dir))
    return run_checks(write_marts(staged, root), root)


def touched_dates(new_rows: DataFrame) -> list[dt.date]:
    """Dates a poll replacement changes: the new rows' dates and the dates of
    the replaced polls (a stored row's date is its ingestion date), found
    without scanning the history."""
    return sorted({d for d, _ in history.touched_partitions(new_rows) if d is not None})


def refresh_touched(spark: SparkSession, history_path: str, marts_root: str,
                    dates: list[dt.date]) -> DataFrame:
    """Recompute the marts and checks only for the touched dates (whole weeks
    for the weekly mart) and overwrite just those partitions. The date list
    becomes a partition filter, so only touched history partitions are scanned.
    Marts that were never built are built in full. Returns the check report."""
    if not all(path_exists(spark, f"{marts_root}/{name}/_SUCCESS") for name in ("station_days", "not_null_checks")):
        return refresh_history(spark, history_path, marts_root)
    return run_checks(write_marts(stored_readings(spark, history_path), marts_root, dates), marts_root)


def incremental_mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build marts over the history, merge the re-landed batches, refresh only
    the touched dates, run the checks, and return the city comparison mart."""
    use_utc(spark)
    path = store_history(spark, read_readings(spark, base_dir), "incremental")
    root = scratch_path(spark, "marts")
    refresh_history(spark, path, root)
    winners = winning_batches(read_reading_batches(spark, base_dir))
    rows_path = scratch_path(spark, "winning-rows")
    winners.write.mode("overwrite").parquet(rows_path)
    winners = spark.read.schema(schemas.READINGS).parquet(rows_path)
    dates = touched_dates(winners)
    history.replace_polls_in_place(spark, path, winners)
    refresh_touched(spark, path, root, dates)
    return read_mart(spark, root, "city_comparison", CITY_COMPARISON_COLUMNS)


LEDGER_SCHEMA = "network_id string, fetched_at timestamp, digest string, batch string"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Documents that cycles took on: network, fetch time, payload digest and
    the batch they belong to. Without a ledger there are none."""
    if not path_exists(spark, f"{ledger_path}/documents"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_path}/documents")


def _keyed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("digest", F.sha2("payload", 256))


def claim_documents(payloads: DataFrame, ledger_path: str) -> str:
    """Record the landed documents that no cycle took on yet as a new batch."""
    batch = uuid.uuid4().hex
    keys = ["network_id", "fetched_at", "digest"]
    fresh = _keyed(payloads).select(*keys).distinct().join(
        read_ledger(payloads.sparkSession, ledger_path), keys, "left_anti")
    fresh.write.parquet(f"{ledger_path}/documents/batch={batch}")
    return batch


def open_batches(spark: SparkSession, ledger_path: str) -> list[str]:
    """Recorded batches that no cycle has finished, oldest runs included."""
    done = set(list_folders(spark, f"{ledger_path}/finished"))
    folders = [f for f in list_folders(spark, f"{ledger_path}/documents")
               if path_exists(spark, f"{ledger_path}/documents/{f}/_SUCCESS")]
    return [f.removeprefix("batch=") for f in folders if f.removeprefix("batch=") not in done]


def run_cycle(spark: SparkSession, payloads: DataFrame, history_path: str, marts_root: str,
              ledger_path: str, quarantine_path: str, networks: str | None = None,
              incremental: bool = False) -> DataFrame:
    """One scheduled cycle: ingest documents not seen before (appending their
    readings, quarantining rejects), refresh the marts and run the checks. When
    nothing new survives, the marts are still refreshed. Returns the report.

    New documents of the allowed networks are first recorded in the ledger as
    one batch, which is marked as finished only after the refresh. A cycle that
    follows a stop takes the open batch on again: its readings are added once,
    and its dates are refreshed.

    By default the marts are rebuilt in full. With ``incremental`` (and marts
    already built) only the dates that received readings are recomputed,
    whole weeks for the weekly mart: the same marts, without rescanning a
    long history every cycle."""
    kept = feeds.select_networks(payloads, networks)
    claim_documents(kept, ledger_path)
    batches, dates = open_batches(spark, ledger_path), set()
    for batch in batches:
        taken = read_ledger(spark, ledger_path).where(F.col("batch") == batch)
        documents = _keyed(payloads).join(taken, ["network_id", "fetched_at", "digest"], "left_semi").drop("digest")
        dates |= set(run_ingest(spark, documents, history_path, quarantine_path, batch_id=batch).dates)
    if incremental:
        report = refresh_touched(spark, history_path, marts_root, sorted(dates))
    else:
        report = refresh_history(spark, history_path, marts_root)
    for batch in batches:
        mark(spark, f"{ledger_path}/finished/{batch}/done")
    return report


def scheduled_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run one cycle over the given history and landed documents and return
    the rebuilt city comparison mart."""
    use_utc(spark)
    path = store_history(spark, read_readings(spark, base_dir), "cycle")
    root = scratch_path(spark, "cycle")
    run_cycle(spark, read_feed_payloads(spark, base_dir), path, f"{root}/marts",
              f"{root}/ledger", f"{root}/quarantine")
    return read_mart(spark, f"{root}/marts", "city_comparison", CITY_COMPARISON_COLUMNS)


# Reference SQL (DuckDB): the city comparison mart over the merged history.
INCREMENTAL_MART_REFRESH_SQL = f"WITH readings AS ({MERGE_READING_BATCHES_SQL}) {marts.CITY_COMPARISON_SQL}"
