"""Jobs over landed feed documents and catalogue snapshots, including the
ingest job that appends readings to the partitioned history."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.sources import catalogue, feeds, history
from dockwise.session import scratch_path, use_utc
from dockwise.sources.tables import read_catalogue_snapshots, read_feed_payloads, read_readings

DEFAULT_ALLOW_LIST = " radnetz-berlin,pedalo-koln ,, spokeline-munchen "


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed_payloads(spark, base_dir)


def scan_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.scan_payloads(_payloads(spark, base_dir))


def select_networks(spark: SparkSession, base_dir: str, networks: str = DEFAULT_ALLOW_LIST) -> DataFrame:
    return feeds.select_networks(_payloads(spark, base_dir), networks)


def validate_payloads(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Verdicts on all landed documents; the rejected ones are kept whole with
    their reason in the quarantine folder."""
    path = scratch_path(spark, "document-verdicts")
    feeds.validate_payloads(_payloads(spark, base_dir)).write.parquet(path)
    verdicts = spark.read.parquet(path)
    verdicts.where(~F.col("valid")).distinct().select("network_id", "fetched_at", "payload", "reason").write.parquet(
        quarantine or scratch_path(spark, "document-quarantine"))
    return verdicts.drop("payload")


def flatten_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.flatten_stations(_payloads(spark, base_dir))


def isolate_bad_rows(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Judge every station on its own; rejected stations are kept with their
    JSON and reason in the quarantine folder, and all verdicts are returned."""
    path = scratch_path(spark, "station-verdicts")
    feeds.judge_stations(_payloads(spark, base_dir)).write.parquet(path)
    verdicts = spark.read.parquet(path)
    verdicts.where(~F.col("valid")).write.parquet(quarantine or scratch_path(spark, "station-quarantine"))
    return verdicts.drop("station")


def project_extra(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.project_extra(_payloads(spark, base_dir))


def normalize_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.normalize_readings(_payloads(spark, base_dir))


def flatten_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.flatten_vehicles(_payloads(spark, base_dir))


def feed_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields each feed sends, with which types and since when."""
    return feeds.feed_schema_drift(_payloads(spark, base_dir))


def feed_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.feed_rejections(_payloads(spark, base_dir))


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_summary(_payloads(spark, base_dir))


def network_feed_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.network_feed_freshness(_payloads(spark, base_dir))


def station_network_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.station_network_map(read_readings(spark, base_dir), _payloads(spark, base_dir))


def load_catalogue(spark: SparkSession, base_dir: str, report: str | None = None) -> DataFrame:
    """The networks of all accepted catalogue documents; the rejected documents
    are reported with their reason in the report folder."""
    use_utc(spark)
    snapshots = read_catalogue_snapshots(spark, base_dir)
    catalogue.catalogue_rejections(snapshots).write.parquet(report or scratch_path(spark, "catalogue-report"))
    return catalogue.load_catalogue(snapshots)


def catalogue_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return catalogue.catalogue_changes(read_catalogue_snapshots(spark, base_dir))


def stations_outside_city(spark: SparkSession, base_dir: str, limit_km: float = 25.0) -> DataFrame:
    use_utc(spark)
    return catalogue.stations_outside_city(read_readings(spark, base_dir),
                                           read_catalogue_snapshots(spark, base_dir), limit_km)


@dataclass
class IngestResult:
    """What one ingest run did: whether readings were written, their dates, and
    the stored report of documents and stations per network."""
    wrote: bool
    dates: list
    summary: DataFrame


def run_ingest(spark: SparkSession, payloads: DataFrame, history_path: str, quarantine_path: str,
               networks: str | None = None, batch_id: str | None = None) -> IngestResult:
    """Ingest landed documents: keep allow-listed networks, reject invalid
    documents whole (quarantined with a reason), normalise the stations of the
    rest and append them to the date- and city-partitioned history.

    Quarantine and report (``_reports`` beside it) get one folder per batch. A
    repeat with the same ``batch_id`` after a stop replaces these and adds to
    the history only what is missing.
    """
    batch_id = batch_id or uuid.uuid4().hex
    kept = feeds.select_networks(payloads, networks)
    # Parsed and judged once, kept for the uses below; recomputed from lineage
    # if an executor is lost.
    judged = feeds.judged_documents(kept).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = f"{quarantine_path}/_reports/batch={batch_id}"
        feeds.rejected(judged).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        feeds.summarise(judged).write.mode("overwrite").parquet(report)
        valid = judged.where(F.col("_reason").isNull())
        wrote = history.append_history(feeds.normalize_stations(valid), history_path, batch_id)
        dates = [r["date"] for r in valid.select(F.to_date("fetched_at").alias("date")).distinct().collect()]
    finally:
        judged.unpersist()
    return IngestResult(wrote, sorted(d for d in dates if d is not None) if wrote else [], spark.read.parquet(report))


def ingest_feeds(spark: SparkSession, base_dir: str, networks: str = "") -> DataFrame:
    """Run the ingest job into a fresh history and return what it stored."""
    payloads = _payloads(spark, base_dir)
    root = scratch_path(spark, "ingest")
    result = run_ingest(spark, payloads, f"{root}/history", f"{root}/quarantine", networks)
    if not result.wrote:
        return spark.createDataFrame([], schemas.READINGS)
    return history.scan_history(spark, f"{root}/history")
