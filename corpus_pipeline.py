"""Prepare a document table for training: filter, de-duplicate, decontaminate and tokenise it.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes every stage's
result as Parquet and reads it again as the next one's documents, so a lost executor never
repeats an earlier stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import bpe, decontamination, near_duplicates, quality, repeats
from grantlens.llm.labelled import fold
from grantlens.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Words in a row that near duplicates are compared by.
SHINGLE_WORDS = 5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; a quarter of the labels is held out from it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.train(docs, labels, fold("doc_id", 4) != 2)
    score = quality.quality_score(model)("text")
    return docs.select(*COLUMNS).filter(score >= quality.KEEP_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = near_duplicates.linked_groups(docs, SHINGLE_WORDS)
    kept = groups.filter("kept or doc_id is null").select("doc_id").distinct()
    return docs.select(*COLUMNS).alias("d").join(
        kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; characters that a cut splits go as well."""
    cut = repeats.remove_repeats(docs, tuple(c for c in COLUMNS if c != "text"))
    text = cut.select("carried.*", repeats.whole_characters()("kept").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    marked = decontamination.mark_passages(docs.select(*COLUMNS), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = decontamination.covered(F.col("passages.spans"))
    return marked.filter(~decontamination.is_contaminated(n_hit, F.col("passages.n_words"))).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.tokenised(ranks)("text").alias("tokens"))
    same = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").cast("long").alias("n_tokens"),
                          same.alias("round_trip"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
