"""Scans of the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading history stored as one Parquet table (or folder) under ``base_dir``."""
    return spark.read.schema(schemas.READINGS).parquet(table_path(base_dir, "readings"))


def read_reading_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(schemas.READING_BATCHES).parquet(
        table_path(base_dir, "reading_batches"))


def read_feed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_PAYLOADS).parquet(table_path(base_dir, "feed_payloads"))


def read_catalogue_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOGUE_SNAPSHOTS).parquet(
        table_path(base_dir, "catalogue_snapshots"))


def read_network_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(schemas.NETWORK_READINGS).parquet(
        table_path(base_dir, "network_readings"))
