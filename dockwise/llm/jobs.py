"""Jobs over the text tables of one folder: each reads its whole tables and
returns one digest row per document or conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.llm import (bpe, decontamination, lexical_search, license_scan, long_matches, near_duplicates,
                          personal_data, quality_rules, secret_scan, set_join, substring_dedup, token_alignment)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_rules_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts of every document."""
    return quality_rules.quality_report(read_documents(spark, sf_dir))


def secret_scan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    return secret_scan.secret_report(read_documents(spark, sf_dir))


def license_scan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document carries or consists of."""
    return license_scan.license_report(read_documents(spark, sf_dir))


def encoding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.encoding_report(read_documents(spark, sf_dir))


def substring_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document without passages that earlier ones have."""
    return substring_dedup.repeats_report(read_documents(spark, sf_dir))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, and which are contaminated."""
    return decontamination.contamination_report(
        read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def long_matches_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document without long strings that occur again."""
    return long_matches.matches_report(read_documents(spark, sf_dir))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers and telling terms in every document."""
    return personal_data.personal_data_report(read_documents(spark, sf_dir))


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates_report(read_documents(spark, sf_dir))


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.alignment_report(read_documents(spark, sf_dir))


def similar_sets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return set_join.similar_groups(read_documents(spark, sf_dir))


def search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return lexical_search.search(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
