"""Structured Streaming versions of ingest and refresh.

Sources are landed Parquet files read as a file stream: all of a folder, or one
table, stored as a file or as a folder of files. Progress lives in each query's
checkpoint, so a stopped job resumes where it left off. No
watermark is set anywhere: late rows are never dropped; they are filed under
their own date and the affected results are recomputed.

* ingest: stateful de-duplication of landed documents, then the batch ingest
  per micro-batch, named so that a replay adds nothing twice.
* marts: each micro-batch is published to the history in the same way, and
  only the touched dates are recomputed.
* checks and feed health: stateful global or per-network aggregates in
  complete mode, republished after every batch.
* current status: each batch is upserted into a versioned status table; an
  upsert is idempotent, so a replayed batch changes nothing.
* stock-out alerts: each batch works out the empty spells since its first day
  again; the latest instant of all stations is the clock that makes alerts due.
* hourly counts: a stateful per-(city, hour, station) aggregate in update
  mode, merged by key into a station-window table; published windows are
  recomputed from it for the touched days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwise import schemas
from dockwise.operators import history as ops, quality, staging, stockouts
from dockwise.plans import feed_jobs, history_jobs, refresh_jobs
from dockwise.session import list_folders, path_exists, scratch_path, use_utc
from dockwise.sources import feeds, history
from dockwise.sources.tables import read_reading_batches, read_readings


def landed_stream(spark: SparkSession, folder: str, schema, table: str | None = None,
                  max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A file stream over landed Parquet files (optionally one table's, optionally
    searching sub-folders, e.g. one folder per landing batch)."""
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream reads a plain path as a folder only; a pattern may match a file too.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}}}" if table else folder)


def _trigger(writer, trigger: str):
    if trigger == "once":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def distinct_landed_documents(payloads: DataFrame) -> DataFrame:
    """Stateful exact de-duplication of landed documents (network, fetch time
    and payload digest). No watermark: a re-landed copy is recognised however
    late it arrives; state holds one digest per document, not its payload."""
    return (payloads.withColumn("_digest", F.sha2("payload", 256))
            .dropDuplicates(["network_id", "fetched_at", "_digest"]).drop("_digest"))


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that a replay repeats and no other query has:
    the query's id, kept in its checkpoint, and the batch's number."""
    query = spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
    return f"{query}-{batch_id}"


def start_stream_ingest(payloads: DataFrame, history_path: str, quarantine_path: str,
                        checkpoint: str, networks: str | None = None,
                        trigger: str = "30 minutes", wait: bool = False) -> StreamingQuery:
    """Ingest landed documents continuously into the partitioned history.

    Each micro-batch runs the batch ingest under a name of its own, so a replay
    after a restart adds nothing twice, and other jobs can append to, merge
    into, register and compact the same history."""
    spark = payloads.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        feed_jobs.run_ingest(spark, batch, history_path, quarantine_path,
                             batch_id=_batch_name(spark, checkpoint, batch_id))

    docs = distinct_landed_documents(feeds.select_networks(payloads, networks))
    q = _trigger(docs.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def read_streamed_history(spark: SparkSession, history_path: str) -> DataFrame:
    if not path_exists(spark, history_path):
        return spark.createDataFrame([], schemas.READINGS)
    return history.scan_history(spark, history_path)


def stream_ingest(spark: SparkSession, base_dir: str, networks: str = "") -> DataFrame:
    """Ingest the landed documents once over everything available and return
    the history the stream built."""
    use_utc(spark)
    root = scratch_path(spark, "stream-ingest")
    payloads = landed_stream(spark, base_dir, schemas.FEED_PAYLOADS, "feed_payloads.parquet")
    start_stream_ingest(payloads, f"{root}/history", f"{root}/quarantine", f"{root}/checkpoint",
                        networks, trigger="once", wait=True)
    return read_streamed_history(spark, f"{root}/history")


def shared_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One history that every writer adds to in turn: loaded in bulk, fed by the
    document stream, corrected by re-landed batches, compacted and registered.
    Returns the registered table. Each step can be repeated after a stop."""
    use_utc(spark)
    path = history_jobs.store_history(spark, read_readings(spark, base_dir), "shared")
    work = scratch_path(spark, "shared-work")
    payloads = landed_stream(spark, base_dir, schemas.FEED_PAYLOADS, "feed_payloads.parquet")
    start_stream_ingest(payloads, path, f"{work}/quarantine", f"{work}/checkpoint",
                        trigger="once", wait=True)
    batches = read_reading_batches(spark, base_dir)
    history.replace_polls_in_place(spark, path, history_jobs.winning_batches(batches))
    table = f"reading_history_{uuid.uuid4().hex[:8]}"
    history.compact_partitions(spark, path)
    history.create_history_table(spark, table, path)
    return spark.table(table).select(*schemas.READING_COLUMNS)


def _batch_dates(batch: DataFrame) -> list[dt.date]:
    return sorted(r["date"] for r in batch.select("date").distinct().collect() if r["date"] is not None)


def start_stream_marts(readings: DataFrame, history_path: str, marts_root: str,
                       checkpoint: str, trigger: str = "30 minutes",
                       wait: bool = False) -> StreamingQuery:
    """Keep the marts and checks equal to a full rebuild as readings arrive:
    store each batch in the history, recompute the marts for the batch's
    dates (whole weeks for the weekly mart), then rerun the checks.

    A micro-batch is published under a name of its own, so one replayed after
    a restart counts once. Only the touched dates are read again."""
    spark = readings.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schemas.READING_COLUMNS)
        history.publish_batch(rows, history_path, _batch_name(spark, checkpoint, batch_id))
        refresh_jobs.refresh_touched(spark, history_path, marts_root, _batch_dates(rows))

    q = _trigger(readings.writeStream.foreachBatch(per_batch)
                 .option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def stream_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-marts")
    readings = landed_stream(spark, base_dir, schemas.READINGS, "readings.parquet")
    start_stream_marts(readings, f"{root}/history", f"{root}/marts", f"{root}/checkpoint",
                       trigger="once", wait=True)
    return refresh_jobs.read_mart(spark, f"{root}/marts", "city_comparison",
                                  refresh_jobs.CITY_COMPARISON_COLUMNS)


def start_stream_checks(readings: DataFrame, report_path: str, checkpoint: str,
                        trigger: str = "30 minutes", wait: bool = False) -> StreamingQuery:
    """Running not-null counts (a stateful global aggregate); the nine-row
    report is republished after every batch."""
    counts = quality.not_null_counts(staging.stage_readings(readings))

    def publish(batch: DataFrame, batch_id: int) -> None:
        quality.not_null_report(batch).write.mode("overwrite").parquet(report_path)

    q = _trigger(counts.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def stream_not_null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-checks")
    readings = landed_stream(spark, base_dir, schemas.READINGS, "readings.parquet")
    start_stream_checks(readings, f"{root}/report", f"{root}/checkpoint", trigger="once", wait=True)
    return spark.read.parquet(f"{root}/report")


def start_stream_feed_health(payloads: DataFrame, report_path: str, checkpoint: str,
                             trigger: str = "30 minutes", wait: bool = False) -> StreamingQuery:
    """Running per-network document, success, failure and station counts."""
    docs = distinct_landed_documents(payloads)
    judged = feeds.parse_documents(docs).withColumn(
        "_reason", feeds.document_problem(F.col("_doc"), F.col("_net")))
    per_network = judged.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("_reason").isNull()).alias("succeeded"),
        F.count_if(F.col("_reason").isNotNull()).alias("failed"),
        F.sum(F.when(F.col("_reason").isNull(),
                     F.size(feeds.V.as_array(feeds.V.member(F.col("_net"), "stations"))))
              .otherwise(F.lit(0))).cast("long").alias("stations"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(*[F.sum(c).cast("long").alias(c)
                            for c in ("documents", "succeeded", "failed", "stations")])
        report = batch.unionByName(total.select(F.lit(None).cast("string").alias("network_id"), "*"))
        report.write.mode("overwrite").parquet(report_path)

    q = _trigger(per_network.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def stream_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-health")
    payloads = landed_stream(spark, base_dir, schemas.FEED_PAYLOADS, "feed_payloads.parquet")
    start_stream_feed_health(payloads, f"{root}/report", f"{root}/checkpoint", trigger="once", wait=True)
    return spark.read.parquet(f"{root}/report")


def latest_version(spark: SparkSession, table_root: str, before: int | None = None) -> str | None:
    """The newest version whose write ended, optionally older than a batch: a
    version that a stop cut short, or one being replayed, does not count."""
    versions = [v for v in list_folders(spark, table_root) if v.startswith("version=")
                and (before is None or int(v.removeprefix("version=")) < before)
                and path_exists(spark, f"{table_root}/{v}/_SUCCESS")]
    return f"{table_root}/{versions[-1]}" if versions else None


def read_status(spark: SparkSession, table_root: str, schema, before: int | None = None) -> DataFrame:
    latest = latest_version(spark, table_root, before)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def start_stream_current_status(readings: DataFrame, status_root: str, checkpoint: str,
                                trigger: str = "30 minutes", wait: bool = False) -> StreamingQuery:
    """Upsert each batch into a versioned status table; an older reading never
    replaces a newer stored one."""
    spark = readings.sparkSession
    staged = staging.stage_readings(readings)
    schema = staged.select(*ops.STATUS_COLUMNS).schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_status(spark, status_root, schema, before=batch_id)
        merged = ops.upsert_current_status(stored, batch)
        merged.write.mode("overwrite").parquet(f"{status_root}/version={batch_id:012d}")

    q = _trigger(staged.writeStream.foreachBatch(per_batch)
                 .option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def stream_current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-status")
    readings = landed_stream(spark, base_dir, schemas.READINGS, "readings.parquet")
    start_stream_current_status(readings, f"{root}/status", f"{root}/checkpoint", trigger="once", wait=True)
    schema = staging.stage_readings(spark.createDataFrame([], schemas.READINGS)).select(
        *ops.STATUS_COLUMNS).schema
    return read_status(spark, f"{root}/status", schema)


def start_stockout_alerts(readings: DataFrame, root: str, checkpoint: str, minutes: int = stockouts.ALERT_MINUTES,
                          trigger: str = "30 minutes", wait: bool = False) -> StreamingQuery:
    """Report stations that stay without bikes, while readings stream in.

    After each micro-batch, ``root/changes/batch=N`` lists the alerts that it
    raised, closed, amended or withdrew, and ``stockouts.read_alerts`` gives all
    alerts so far. A batch replayed after a restart writes the same files."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stockouts.add_readings(batch, root, batch_id, minutes)

    q = _trigger(readings.writeStream.foreachBatch(per_batch)
                 .option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def stockout_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations that stood without bikes for an hour, from the streamed readings."""
    use_utc(spark)
    root = scratch_path(spark, "stockouts")
    readings = landed_stream(spark, base_dir, schemas.NETWORK_READINGS, "network_readings.parquet")
    start_stockout_alerts(readings, root, f"{root}/_checkpoint", trigger="once", wait=True)
    return stockouts.read_alerts(spark, root)


_STATION_WINDOW = "city string, window_start timestamp, station_id string, n long, sf long, day date"


def start_stream_city_hourly_counts(readings: DataFrame, table_root: str, checkpoint: str,
                                    trigger: str = "30 minutes", wait: bool = False) -> StreamingQuery:
    """Hourly tumbling windows of poll time per city. Late rows update their
    windows: the per-station state keeps running totals, each update replaces
    its station-window row by key, and the touched days are republished."""
    spark = readings.sparkSession
    per_station = (readings.groupBy("city", F.window("ingestion_timestamp", "1 hour"), "station_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("free_bikes").alias("sf"))
                   .select("city", F.col("window.start").alias("window_start"), "station_id",
                           "n", F.col("sf").cast("long").alias("sf")))
    station_path = f"{table_root}/station_windows"
    counts_path = f"{table_root}/hourly_counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluated once: the days, the merge and its check all read it.
        updated = batch.withColumn("day", F.to_date("window_start")).persist()
        days = sorted(r["day"] for r in updated.select("day").distinct().collect())
        if not days:
            return
        if path_exists(spark, station_path):
            stored = spark.read.schema(_STATION_WINDOW).parquet(station_path).where(F.col("day").isin(days))
            kept = stored.join(updated, ["city", "window_start", "station_id"], "left_anti")
            merged = kept.unionByName(updated)
        else:
            merged = updated
        stage = f"{table_root}/_stage/batch={batch_id}"
        merged.write.mode("overwrite").partitionBy("day").parquet(stage)
        updated.unpersist()
        _overwrite_days(spark, spark.read.schema(_STATION_WINDOW).parquet(stage), station_path)
        fresh = spark.read.schema(_STATION_WINDOW).parquet(station_path).where(F.col("day").isin(days))
        _overwrite_days(spark, hourly_from_station_windows(fresh).withColumn(
            "day", F.to_date("window_start")), counts_path)

    q = _trigger(per_station.writeStream.outputMode("update").foreachBatch(per_batch)
                 .option("checkpointLocation", checkpoint), trigger).start()
    return _run(q, wait)


def _overwrite_days(spark: SparkSession, df: DataFrame, path: str) -> None:
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy("day").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def hourly_from_station_windows(station_windows: DataFrame) -> DataFrame:
    """Per city and hour: readings, distinct stations and mean free bikes."""
    return station_windows.groupBy("city", "window_start").agg(
        F.sum("n").cast("long").alias("readings_count"),
        F.count(F.lit(1)).alias("active_stations"),
        (F.sum("sf") / F.sum("n")).alias("avg_free_bikes"))


def stream_city_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-hourly")
    readings = landed_stream(spark, base_dir, schemas.READINGS, "readings.parquet")
    start_stream_city_hourly_counts(readings, root, f"{root}/_checkpoint", trigger="once", wait=True)
    return spark.read.parquet(f"{root}/hourly_counts").select(
        "city", "window_start", "readings_count", "active_stations", "avg_free_bikes")


# Reference SQL (DuckDB) of the hourly window counts over the whole table.
CITY_HOURLY_COUNTS_SQL = """
SELECT city, timezone('UTC', date_trunc('hour', ingestion_timestamp)) AS window_start,
       count(*)::BIGINT AS readings_count, count(DISTINCT station_id)::BIGINT AS active_stations,
       avg(free_bikes) AS avg_free_bikes
FROM readings GROUP BY ALL
"""
