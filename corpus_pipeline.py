"""From raw documents to token ids: the stages that clean a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return documents with their own columns, whatever further ones there are.
Null texts count as empty, and an empty table stays empty in all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.llm import bpe, decontamination, near_duplicates, quality_rules, secret_scan
from dockwise.session import scratch_path


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality policy rejects, such as null, empty and
    very short ones. Repeated rows are judged alike."""
    return quality_rules.apply_policy(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies. Repeated rows are copies
    too, and so are all null and empty texts."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark passages. Null and empty texts
    contain none; repeated rows are judged alike."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by their kind. All rows stay."""
    return secret_scan.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts; the ids take the place of the text. All rows stay;
    null and empty texts have no ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
