"""Jobs that write the partitioned history: store, register, append, merge
re-landed batches, de-duplicate, compact, backfill and fill gaps, plus the
stored current-status table and station dimension.

Each job works in a fresh folder under the session's checkpoint root and
returns what it stored, read back from storage (which also cuts lineage).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import schemas
from dockwise.operators import backfill, details, history as ops, quality, staging
from dockwise.session import scratch_path, use_utc
from dockwise.sources import history
from dockwise.sources.tables import read_catalogue_snapshots, read_feed_payloads, read_reading_batches, read_readings


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, base_dir)


def store_history(spark: SparkSession, readings: DataFrame, label: str) -> str:
    """Write readings as a new partitioned history; returns its location."""
    path = f"{scratch_path(spark, label)}/history"
    history.write_batch(readings, path, "first")
    return path


def scan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored reading table with its declared schema."""
    use_utc(spark)
    return history.scan_history(spark, f"{base_dir.rstrip('/')}/readings.parquet")


def register_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the history partitioned by date and city, register it as an
    external table and list its partitions with row counts."""
    path = store_history(spark, _readings(spark, base_dir), "register")
    table = f"reading_history_{uuid.uuid4().hex[:8]}"
    return history.create_history_table(spark, table, path)


def append_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the re-landed batch rows to a stored history and read it back."""
    path = store_history(spark, _readings(spark, base_dir), "append")
    batch = read_reading_batches(spark, base_dir).select(*schemas.READING_COLUMNS)
    history.append_history(batch, path)
    return history.scan_history(spark, path)


def winning_batches(batches: DataFrame) -> DataFrame:
    """Rows of the winning batch for every covered (city, poll second): the
    latest ``landed_at``, ties to the larger ``batch_id``; repeated rows of a
    re-landed batch count once.

    The choice is one ``max`` of a struct per key (a partial aggregate), and
    the winners are semi-joined back to the batch rows."""
    rows = batches.dropDuplicates().withColumn(
        "_sec", F.date_trunc("second", "ingestion_timestamp"))
    winners = rows.groupBy("city", "_sec").agg(
        F.max(F.struct("landed_at", "batch_id")).alias("_w")).select(
        "city", "_sec", F.col("_w.batch_id").alias("batch_id"))
    return rows.join(winners, ["city", "_sec", "batch_id"], "left_semi").select(
        *schemas.READING_COLUMNS)


def merge_reading_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert re-landed batches into a stored history, rewriting only the
    touched date and city partitions, and read the history back."""
    path = store_history(spark, _readings(spark, base_dir), "merge")
    winners = winning_batches(read_reading_batches(spark, base_dir))
    history.replace_polls_in_place(spark, path, winners)
    return history.scan_history(spark, path)


def migrate_history(spark: SparkSession, old_path: str) -> DataFrame:
    """Take over the files of an earlier ingestion and read the history back."""
    use_utc(spark)
    path = f"{scratch_path(spark, 'migrated')}/history"
    history.migrate_files(spark, old_path, path)
    return history.scan_history(spark, path)


def readings_with_network_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the network of each reading and who ran it then, stored by date and
    city and read back."""
    found = details.with_network_details(_readings(spark, base_dir), read_feed_payloads(spark, base_dir),
                                         read_catalogue_snapshots(spark, base_dir))
    path = scratch_path(spark, "readings-with-networks")
    history.cluster_by_partition(found).write.partitionBy(*history.PARTITION_COLUMNS).parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def dedup_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct readings written as a partitioned history and read back."""
    path = store_history(spark, quality.dedup_readings(_readings(spark, base_dir)), "dedup")
    return history.scan_history(spark, path)


def compact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the history, register it, compact every partition into few files,
    and read the table back."""
    readings = _readings(spark, base_dir)
    path = store_history(spark, readings, "compact")
    table = f"reading_history_{uuid.uuid4().hex[:8]}"
    history.create_history_table(spark, table, path)
    history.compact_partitions(spark, path)
    history.refresh_history_table(spark, table, path)
    return spark.table(table).select(*schemas.READING_COLUMNS)


def current_station_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the latest state of every station into a status table (empty
    before this run) and read the table back."""
    staged = staging.stage_readings(_readings(spark, base_dir))
    path = scratch_path(spark, "current-status")
    empty = spark.createDataFrame([], staged.select(*ops.STATUS_COLUMNS).schema)
    ops.upsert_current_status(empty, staged).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def station_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the station versions of the history into a stored dimension
    (empty before this run) and read it back."""
    readings = _readings(spark, base_dir)
    path = scratch_path(spark, "station-dimension")
    fresh = ops.station_dimension(readings.limit(0))
    ops.merge_station_dimension(fresh, readings, readings).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ops.DIMENSION_COLUMNS)


def availability_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile factor for every instant of the default grid and city."""
    readings = _readings(spark, base_dir)
    grid = backfill.time_grid(spark, now=backfill.history_now(readings))
    return backfill.availability_profile(readings, grid)


def expand_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill.expand_snapshot(_readings(spark, base_dir))


def backfill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill.backfill_summary(backfill.expand_snapshot(_readings(spark, base_dir)))


def run_backfill(spark: SparkSession, history_path: str, start, end, step_minutes: int = 30
                 ) -> DataFrame:
    """Expand the latest snapshot of a stored history over a grid and merge
    the rows into it, replacing polls of the same city and second. Returns
    the stored one-row report (records, time points, cities)."""
    stored = history.scan_history(spark, history_path)
    generated = backfill.expand_snapshot(stored, start, end, step_minutes)
    staged_rows = f"{scratch_path(spark, 'backfill-rows')}"
    generated.write.mode("overwrite").parquet(staged_rows)
    generated = spark.read.schema(schemas.READINGS).parquet(staged_rows)
    history.replace_polls_in_place(spark, history_path, generated)
    report = f"{staged_rows}-report"
    backfill.backfill_summary(generated).write.parquet(report)
    return spark.read.parquet(report)


def backfill_history(spark: SparkSession, base_dir: str, start="2024-03-25T00:00:00",
                     end="2024-04-01T00:00:00", step_minutes: int = 30) -> DataFrame:
    """Backfill a stored copy of the history and read it back."""
    path = store_history(spark, _readings(spark, base_dir), "backfill")
    run_backfill(spark, path, start, end, step_minutes)
    return history.scan_history(spark, path)


def fill_missing_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generate rows for missing city slots, merge them into a stored copy of
    the history (a repeat run adds nothing), and return the generated rows."""
    readings = _readings(spark, base_dir)
    path = store_history(spark, readings, "fill")
    rows_path = scratch_path(spark, "filled-rows")
    backfill.fill_missing_polls(history.scan_history(spark, path)).write.mode("overwrite").parquet(rows_path)
    generated = spark.read.schema(schemas.READINGS).parquet(rows_path)
    # The slots are empty by definition, so the rows are new and only appended.
    history.append_history(generated, path)
    return generated


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of what the history jobs store, over the given tables.
# ---------------------------------------------------------------------------

_COLUMNS_UTC = ("station_id, name, latitude, longitude, free_bikes, empty_slots, slots, extra, "
                "timestamp, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, city, date")

SCAN_HISTORY_SQL = f"SELECT {_COLUMNS_UTC} FROM readings"

COMPACT_HISTORY_SQL = SCAN_HISTORY_SQL

APPEND_HISTORY_SQL = (f"SELECT {_COLUMNS_UTC} FROM readings "
                      f"UNION ALL SELECT {_COLUMNS_UTC} FROM reading_batches")

REGISTER_HISTORY_SQL = "SELECT date, city, count(*)::BIGINT AS readings_count FROM readings GROUP BY date, city"

# History after upserting the winning batch of every covered (city, second).
MERGE_READING_BATCHES_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM reading_batches),
s AS (SELECT *, date_trunc('second', timezone('UTC', ingestion_timestamp)) AS sec FROM k),
w AS (SELECT city, sec, arg_max(batch_id, (landed_at, batch_id)) AS batch_id FROM s GROUP BY city, sec),
win AS (SELECT s.* FROM s JOIN w USING (city, sec, batch_id)),
keep AS (SELECT r.* FROM readings r
         WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.city = r.city
                           AND w.sec = date_trunc('second', timezone('UTC', r.ingestion_timestamp))))
SELECT {_COLUMNS_UTC} FROM keep UNION ALL SELECT {_COLUMNS_UTC} FROM win
"""


def _backfill_history_sql() -> str:
    shaped_columns_sql = backfill.shaped_columns_sql
    return f"""
WITH r AS (SELECT * REPLACE (timezone('UTC', ingestion_timestamp) AS ingestion_timestamp),
                  make_timestamp(epoch_us(ingestion_timestamp) // 1800000000 * 1800000000) AS slot
           FROM readings),
m AS (SELECT max(slot) AS cut FROM r),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-25 00:00:00', TIMESTAMP '2024-03-31 23:30:00',
                                    INTERVAL 30 MINUTE)) AS t),
s AS (SELECT r.* FROM r, m WHERE r.ingestion_timestamp >= m.cut),
gen AS (SELECT {shaped_columns_sql("g.t", "s")} FROM s CROSS JOIN g),
keys AS (SELECT DISTINCT city, date_trunc('second', ingestion_timestamp) AS sec FROM gen)
SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots, extra, timestamp,
       ingestion_timestamp, city, date
FROM r WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.city = r.city
                         AND keys.sec = date_trunc('second', r.ingestion_timestamp))
UNION ALL SELECT * FROM gen
"""


BACKFILL_HISTORY_SQL = _backfill_history_sql()
