"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder and returns a digest of the
operator's result per document, page or piece: checksums in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import mark_benchmark_passages
from tarmac.llm.fingerprints import compare_with_edits
from tarmac.llm.jaccard_join import jaccard_components
from tarmac.llm.labelled import fold
from tarmac.llm.lexical_search import rank_documents
from tarmac.llm.packing import pack
from tarmac.llm.quality import score_quality
from tarmac.llm.sharding import shard_by_curve
from tarmac.llm.suffix_tree import score_texts
from tarmac.llm.toxicity import score_toxicity
from tarmac.llm.vector_search import nearest_neighbours
from tarmac.llm.warc import read_archives, write_archives
from tarmac.storage import new_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted); a third of the documents is held out of training."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted); a quarter of the documents is held out of training."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_quality(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), F.col("is_good").cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of equal row counts."""
    assigned = shard_by_curve(_table(spark, folder, "documents"), 24)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    pages = _table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    archives = new_path(spark, "warc")
    write_archives(pages, archives)
    return read_archives(spark, archives).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edit of each, with their likeness."""
    return compare_with_edits(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 percent of their 4-word shingles."""
    return jaccard_components(_table(spark, folder, "documents"), n=4, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is held out of training."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document within ten-word passages of benchmark items, and a digest of those items."""
    found = mark_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), limit=20)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, limit=20)
