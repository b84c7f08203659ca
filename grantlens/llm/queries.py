"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import (bpe, decontamination, language_model, licenses, line_rules, near_duplicates, quality, repeats,
                           sharding, toxicity, whitening)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_documents(_table(spark, tables_dir, "documents"))


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_rules.judge_documents(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), 40)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontamination.contamination(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes these decode to."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"), rank_file)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates.linked_groups(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each document repeats from earlier ones, and a digest of those that stay."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("carried.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings"))
