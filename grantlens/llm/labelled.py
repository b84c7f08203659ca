"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """One of ``folds`` parts that a document belongs to for good."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training: Column, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents of each label, the same ones every time.

    ``training`` says by ``doc_id`` which labels may be used. Rows without a label, and documents
    labelled both ways, are left out.
    """
    usable = (labels.filter(training & F.col(label).isin(0, 1)).groupBy("doc_id")
              .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other"))
              .filter("label = other").select("doc_id", "label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (usable.filter("label = 0").orderBy(*order).limit(rows)
              .union(usable.filter("label = 1").orderBy(*order).limit(rows)))
    # At most 2 * rows ids and labels: small enough to send to every task.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
