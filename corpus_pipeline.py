"""Prepare a document table for language-model training.

``STAGES`` run in order; each takes what its predecessor kept and all but the last return
the columns of the ``documents`` table. ``run`` writes every result as Parquet and reads
it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import byte_bpe, decontaminate, jaccard_join, quality, site_lines
from staylens.sources.scratch import written
from staylens.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that are boilerplate of their source."""
    return site_lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return jaccard_join.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    return byte_bpe.encode(docs, ranks, with_starts=False)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
