"""Columns, rows and ties that operators must leave as they are; all texts are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.quality import TERMS, NeighbourVote, Space, score_quality
from tarmac.llm.sharding import shard_by_curve, write_shards
from tarmac.llm.toxicity import score_toxicity
from tarmac.storage import new_path


def test_scores_keep_columns_with_the_names_of_their_own(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    docs = spark.read.parquet(f"{medium}/documents.parquet").select(
        "doc_id", "text", *(F.col("doc_id").alias(c) for c in ("margin", "feature_vector", "label", "part", "counts", "toxicity", "quality_score"))
    )
    for score, added in ((score_toxicity, ("toxicity", "is_toxic")), (score_quality, ("quality_score", "is_good"))):
        found = score(docs, labels)
        kept = [c for c in docs.columns if c not in added]
        assert found.columns == [*kept, *added]
        assert found.where(" OR ".join(f"{c} != doc_id" for c in kept[2:])).count() == 0 and found.count() == docs.count()
        assert found.select(F.max(added[0])).first()[0] <= 1


def test_equal_neighbours_count_from_the_first():
    vectors = np.repeat(np.eye(1, 4, dtype=np.float32), 60, axis=0)
    labels = np.array([1] * 12 + [0] * 48)
    space = Space(np.ones(TERMS, np.float32), np.zeros(TERMS, np.float32), np.eye(TERMS, 4, dtype=np.float32))
    assert np.allclose(NeighbourVote(space, vectors, labels, 15).scores(np.eye(3, TERMS, dtype=np.float32)[:1]), 12 / 15)


def test_written_shards_hold_each_row_once(spark):
    rows = [(None if i % 3 == 0 else i % 7, f"text {i % 50}", f"https://example.org/a/long/common/start/{i % 20:02}", i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    folder = new_path(spark, "shards")
    write_shards(docs, folder, 20, ("source",))
    found = spark.read.parquet(folder)
    assert sorted(map(tuple, found.drop("shard").collect()), key=str) == sorted(rows, key=str)
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {15}


def test_long_common_starts_don_t_hide_differences(spark):
    # Two thousand texts of their own from twenty sources that differ in their last letters.
    rows = [(i, str(i), f"https://example.org/{i % 20:02}") for i in range(2000)]
    found = shard_by_curve(spark.createDataFrame(rows, "doc_id long, text string, source string"), 20, ("source",))
    assert found.select((F.col("doc_id") % 20).alias("source"), "shard").distinct().count() == 20
