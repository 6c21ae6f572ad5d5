"""Corpus jobs over the tables ``documents``, ``pages`` and ``benchmark`` of a folder.

Each function reads whole tables and returns one DataFrame; the operators it calls are
in the other modules of this package and take any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (byte_bpe, decontaminate, disclosure, jaccard_join, language_codes, license_scan, quality,
                          repeats, site_lines, toxicity, url_rules)
from staylens.sources.tables import table_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has: words in
    all and removed, and a digest of what is left."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, chosen by id,
    is held out from training to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_codes.fit(docs.where(~held_out))
    return language_codes.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and which rule decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: the smallest document id that each document is linked to."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents"))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that are boilerplate of their source."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_boilerplate(docs, dropped_col="n_dropped")


def token_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests that show
    whether both agree with another tokenizer and with the text."""
    ranks = byte_bpe.read_ranks(rank_file or byte_bpe.default_rank_file())
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), ranks, with_starts=False)
    decimal = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoder(ranks)("token_ids"), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans with the terms
    that would disclose it."""
    found = disclosure.find_spans(_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != disclosure.TERM)
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return decontaminate.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, with how much of the wording matches and where."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    found = quality.measure(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic. A quarter of the documents, chosen by id,
    is held out from training to measure accuracy."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
