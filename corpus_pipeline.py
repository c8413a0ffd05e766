"""Prepare a corpus for training: clean, deduplicate, decontaminate and pack it.

Each stage takes the session, the documents that the previous stage kept and
the folder of tables, and returns what it keeps with the columns of the
documents; the last returns packed sequences. Between stages the documents are
written as Parquet and read again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import mark_benchmark_passages
from tarmac.llm.jaccard_join import jaccard_components
from tarmac.llm.packing import pack
from tarmac.llm.quality import score_quality
from tarmac.llm.toxicity import score_toxicity
from tarmac.operators.joins import join_small
from tarmac.storage import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Rows handed to a Python worker at once.
TEXTS_PER_BATCH = 1000


def small_batches(stage: Stage) -> Stage:
    """Let the session hand texts to Python in small batches: executors hold several copies of a batch off the heap."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
        return stage(spark, docs, sf_dir)

    return run_stage


@small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, labels, threshold=0.7).where("NOT is_toxic").select(*docs.columns)


@small_batches
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that more neighbours call good than poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels, threshold=0.5).where("is_good").select(*docs.columns)


@small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    # Ids may repeat or be null; row numbers, fixed by writing them, tell the rows apart.
    rows = write_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    found = write_table(jaccard_components(rows.select(F.col("row").alias("doc_id"), "doc.text"), n=5, percent=80), "near-copies")
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return join_small(rows, copies, "row", "left_anti", max_rows=4_000_000).select("doc.*")


@small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_benchmark_passages(docs, benchmark, window=10).where("n_hit = 0").select(*docs.columns)


@small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
