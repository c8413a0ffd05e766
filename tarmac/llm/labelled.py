"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold for holding out: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents: (doc_id, text, label 0/1).

    ``usable`` is a condition on ``doc_id`` that keeps held-out rows away.
    Rows are taken in hash order of their id, so the sample is the same for
    any partitioning. The sampled labels have at most ``limit`` rows, so they
    are broadcast and the documents are not shuffled. Null labels are skipped.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(usable & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
        .dropDuplicates(["doc_id"])
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
