"""The reading history: Parquet partitioned by ``batch``, ``date`` and ``city``.

Every write adds one batch with Spark's own partitioned write; its success file
makes the batch visible, all at once, and files never change afterwards. A batch
that takes the place of earlier partitions (corrected polls, compacted files)
names them in a small table beside the history, and readers leave those out from
the moment it is complete. So rows added in the meantime stay, a stop at any
point leaves the history as it was, and a repeated batch adds nothing.

Writes cluster rows by partition with a REBALANCE hint and an explicit task
count, so each date and city gets few files, writes use every core, and
adaptive execution still splits an outsized partition (one hot city-day
cannot pin a single task).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise import schemas
from dockwise.functions.clock import instant_from_epoch_nanos
from dockwise.session import list_folders, list_matches, path_exists

PARTITION_COLUMNS = ["date", "city"]


#: Names a stored partition in one text.
PARTITION_NAME = "concat_ws('\\n', batch, cast(date AS string), city)"


def _batches(spark: SparkSession, path: str) -> tuple[set[str], set[str]]:
    """The names of all batches, and of those that are complete."""
    names = {f.removeprefix("batch=") for f in list_folders(spark, path) if f.startswith("batch=")}
    return names, {f.split("/")[-2].removeprefix("batch=") for f in list_matches(spark, f"{path}/batch=*/_SUCCESS")}


def replaced_partitions(spark: SparkSession, path: str) -> list[str]:
    """Stored partitions whose place a complete batch has taken, by name. Their
    files are no longer read and may be removed when no reader uses them."""
    if not path_exists(spark, f"{path}-replaced"):
        return []
    records = spark.read.schema("name string, by string").parquet(f"{path}-replaced")
    return sorted(r["name"] for r in records.where(F.col("by").isin(sorted(_batches(spark, path)[1]))).distinct().collect())


def _visible(spark: SparkSession, path: str) -> str:
    """The SQL condition on partition columns that visible rows fulfil."""
    names, complete = _batches(spark, path)
    hidden = {"batch": sorted(names - complete), PARTITION_NAME: replaced_partitions(spark, path)}
    return " AND ".join(["true", *(f"{column} NOT IN ({', '.join(map(_sql_text, values))})"
                                   for column, values in hidden.items() if values)])


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The visible rows of a history, with the batch that holds each."""
    schema = T.StructType([*schemas.READINGS.fields, T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(path).where(_visible(spark, path))


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Every visible row with the declared twelve-column schema; ``date`` and
    ``city`` come from the partition folders, or from the files of a table that
    is stored without batches."""
    if not any(f.startswith("batch=") for f in list_folders(spark, path)):
        return spark.read.schema(schemas.READINGS).parquet(path).select(*schemas.READING_COLUMNS)
    return stored_rows(spark, path).select(*schemas.READING_COLUMNS)


def migrate_files(spark: SparkSession, old_path: str, path: str) -> None:
    """Take over a history of plain Parquet files that a single-machine
    ingestion wrote, as one batch; a repeat after a stop starts it again.

    Each file holds all twelve columns, and rows go by their own date and city,
    whatever the file's folder is called. Instants are stored in nanoseconds and
    dates as text; ``extra`` has no type in files without any value. Only
    Spark's row reader takes such a column for text, so it is used here."""
    stored = {"ingestion_timestamp": T.LongType(), "date": T.StringType()}
    schema = T.StructType([T.StructField(f.name, stored.get(f.name, f.dataType)) for f in schemas.READINGS.fields])
    settings = {"spark.sql.parquet.enableVectorizedReader": "false", "spark.sql.legacy.parquet.nanosAsLong": "true"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(old_path)
        publish_batch(rows.withColumns({"ingestion_timestamp": instant_from_epoch_nanos("ingestion_timestamp"),
                                        "date": F.to_date("date")}), path, "migrated")
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def write_parallelism(spark: SparkSession) -> int:
    """Tasks a partitioned write is spread over: the larger of the cluster's
    cores and the configured shuffle partitions."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def cluster_for_write(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    REBALANCE with an explicit task count: each partition folder is written
    by one task (few files) unless adaptive execution splits an outsized
    one, and a small write is not coalesced into a single task."""
    return df.hint("rebalance", write_parallelism(df.sparkSession), *columns)


def scan_nanosecond_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history whose files store ``ingestion_timestamp`` as epoch
    nanoseconds (as some Parquet writers do): the column is declared as a
    long and converted to an instant, keeping microseconds."""
    fields = [T.StructField(f.name, T.LongType() if f.name == "ingestion_timestamp" else f.dataType)
              for f in schemas.READINGS.fields]
    raw = spark.read.schema(T.StructType(fields)).parquet(path)
    return raw.withColumn("ingestion_timestamp",
                          instant_from_epoch_nanos("ingestion_timestamp")).select(*schemas.READING_COLUMNS)


def cluster_by_partition(readings: DataFrame) -> DataFrame:
    """Group rows so each date and city lands in few files."""
    return cluster_for_write(readings, PARTITION_COLUMNS)


def write_batch(rows: DataFrame, path: str, batch_id: str) -> None:
    """Write rows as a batch of their own; files that a stopped attempt left
    under its name are replaced."""
    (cluster_by_partition(rows.select(*schemas.READING_COLUMNS)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*PARTITION_COLUMNS).parquet(f"{path}/batch={batch_id}"))


def publish_batch(rows: DataFrame, path: str, batch_id: str) -> bool:
    """Add a batch to the history exactly once, however often it is repeated.

    Batches can be added while others are written, replaced or compacted.
    Returns False when the batch has no rows.
    """
    spark, folder = rows.sparkSession, f"{path}/batch={batch_id}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        if not path_exists(spark, path) and rows.isEmpty():
            return False
        write_batch(rows, path, batch_id)
    return bool(list_folders(spark, folder))


def append_history(readings: DataFrame, path: str, batch_id: str | None = None) -> bool:
    """Append readings under their own date and city partitions.

    Returns False when the batch is empty. A failed write raises and leaves
    the history as it was. Give a ``batch_id`` to make a repeat harmless.
    """
    return publish_batch(readings, path, batch_id or uuid.uuid4().hex)


def put_in_place(old: DataFrame, rows: DataFrame, path: str) -> None:
    """Publish ``rows`` in place of the partitions that ``old`` was read from
    (see :func:`stored_rows`). Readers see either the old rows or the new ones.
    One history takes one replacement or compaction at a time."""
    batch_id = uuid.uuid4().hex
    old.selectExpr(f"{PARTITION_NAME} AS name").distinct().coalesce(1).write.parquet(f"{path}-replaced/by={batch_id}")
    write_batch(rows, path, batch_id)


def replacement_keys(rows: DataFrame) -> DataFrame:
    """Distinct ``(city, second)`` keys of a set of polls."""
    return rows.select("city", F.date_trunc("second", "ingestion_timestamp").alias("_sec")).distinct()


def replace_polls(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History after replacing every poll (city and ingestion second) that
    ``new_rows`` covers: matching rows removed, new rows added, all other rows
    kept as they are (repeats included)."""
    keys = replacement_keys(new_rows)
    kept = history.join(
        keys, (history.city == keys.city)
        & (F.date_trunc("second", history.ingestion_timestamp) == keys._sec), "left_anti")
    return kept.select(*schemas.READING_COLUMNS).unionByName(
        new_rows.select(*schemas.READING_COLUMNS))


def partitions_filter(parts: list[tuple]) -> "F.Column":
    """A filter on ``(date, city)`` pairs that Spark applies as partition
    pruning: only the listed partition folders are listed and read."""
    if not parts:
        return F.lit(False)
    pairs = [F.struct(F.lit(d).cast("date").alias("date"), F.lit(c).alias("city")) for d, c in parts]
    return F.struct(F.col("date"), F.col("city")).isin(pairs)


def touched_partitions(new_rows: DataFrame) -> list[tuple]:
    """Partitions a poll replacement can change: those of the new rows and
    those holding the replaced polls. A stored row's ``date`` is the UTC date
    of its ingestion time, so a replaced poll's partition follows from its
    (city, second) key. The list is small (cities x days touched)."""
    keys = replacement_keys(new_rows)
    parts = keys.select(F.to_date("_sec").alias("date"), "city").unionByName(
        new_rows.select("date", "city")).distinct()
    return [(r["date"], r["city"]) for r in parts.collect()]


def replace_polls_in_place(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Apply :func:`replace_polls` to a stored history, reading and rewriting
    only the touched date and city partitions. Running it twice with the same
    rows leaves the same history, and so does a repeat after a stop."""
    new = new_rows.select(*schemas.READING_COLUMNS)
    parts = touched_partitions(new)
    if parts:
        old = stored_rows(spark, path).where(partitions_filter(parts))
        put_in_place(old, replace_polls(old, new), path)


def compact_partitions(spark: SparkSession, path: str, dates: list | None = None) -> None:
    """Rewrite the partitions of a history into few files each.

    ``dates`` limits the work to those days (a daily job compacts yesterday);
    by default every partition is rewritten. Old files are left in place for a
    later clean-up.
    """
    old = stored_rows(spark, path)
    if dates is not None:
        old = old.where(F.col("date").isin(list(dates)))
    put_in_place(old, old, path)


def create_history_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register the history by name: an external table over its files, and over
    it a view of the visible rows. Returns its dates and cities with their row
    counts. Call :func:`refresh_history_table` after later writes."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.READINGS.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}_files")
    spark.sql(f"CREATE TABLE {table}_files ({cols}, batch string) USING parquet "
              f"PARTITIONED BY (batch, date, city) LOCATION {_sql_text(path)}")
    refresh_history_table(spark, table, path)
    return spark.table(table).groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("readings_count"))


def refresh_history_table(spark: SparkSession, table: str, path: str) -> None:
    """Show what was added, replaced or compacted since, in one step: queries
    see the table either as before or with all of it."""
    visible = _visible(spark, path)
    spark.catalog.recoverPartitions(f"{table}_files")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(f'`{c}`' for c in schemas.READING_COLUMNS)} "
              f"FROM {table}_files WHERE {visible}")


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
