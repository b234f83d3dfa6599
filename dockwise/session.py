"""Session set-up and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "dockwise") -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, adaptive
    execution with skew-join splitting, and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streaming state (document digests, per-station windows) grows with
        # the history; RocksDB keeps it on local disk with checkpointed changes.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All calendar logic (dates, hours, weekdays, slots) is defined in UTC.
    JSON objects that repeat a key are read like most readers do: the last
    value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; a
    cluster session without it is an error. Only a local session (one
    machine, e.g. tests) with the setting unset gets a private folder, which
    is then registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage: jobs keep their "
                               "checkpoints and intermediate tables there")
        configured = tempfile.mkdtemp(prefix="dockwise-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/dockwise-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query as soon as it ends.

    For jobs of many steps that each store their result: the files would stay on
    the executors' disks until the job is over. A DataFrame made in here should
    run once; a second run shuffles again."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-compatible store)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern of the file system."""
    p, fs = _fs_path(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, with its folder."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()
