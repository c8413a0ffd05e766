"""Toxicity scores from gradient-boosted trees over dense text features.

A document is described by a dozen rates: how dense it is in insults (a small
word list, and stems learned from labelled documents), how close these stand
to second-person words, and how common capitals, punctuation and disguised
words are. Boosted trees turn the rates into a margin, and isotonic regression
turns the margin into the share of toxic documents at that margin.

Edge cases: null and empty texts have zero rates and are scored like any other
row; repeated rows get equal scores; an empty table gives an empty result.
Without labelled rows of both classes every score is the share of toxic labels
(0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.labelled import labelled_sample
from tarmac.llm.words import ALPHANUMERIC, Chunk, chunks, hash_words
from tarmac.storage import write_table

#: Common insults, a start where few labelled documents are at hand.
INSULTS = "idiot moron stupid loser pathetic worthless disgusting scum trash clown fool dumb ugly jerk bastard".split()
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()

FEATURES = [
    "insults", "stems", "stem_weight", "insults_near_you", "stems_near_you", "any_hit",
    "capitals", "punctuation", "exclamations", "disguised", "second_person", "log_words",
]
#: Stems are the first bytes of words, or whole words.
STEM_BYTES = (4, 5, 6, None)
NEAR = 5

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_UPPER = np.array([0x41 <= b <= 0x5A for b in range(256)])
_MARK = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() for b in range(256)])
_MASK = np.array([chr(b) in "0123456789*@$#!.+" for b in range(256)])
_SHOUT = np.array([chr(b) == "!" for b in range(256)])


def _stem_hashes(words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length: a mask of the words that have it, and their stem hashes."""
    lengths = words.ends - words.starts
    for size in STEM_BYTES:
        long_enough = np.ones(len(lengths), bool) if size is None else lengths > size
        yield long_enough, words.hashes(size)


def _rates(chunk: Chunk, stems: np.ndarray, weights: np.ndarray) -> np.ndarray:
    words = chunk.split(ALPHANUMERIC)
    n, hashes = len(words.starts), words.hashes()
    insult = np.isin(hashes, hash_words(INSULTS))
    you = np.isin(hashes, hash_words(SECOND_PERSON))
    weight = np.zeros(n)
    if len(stems):
        for long_enough, h in _stem_hashes(words):
            at = np.minimum(np.searchsorted(stems, h), len(stems) - 1)
            weight = np.maximum(weight, np.where(long_enough & (stems[at] == h), weights[at], 0))
    stem = weight > 0
    # Words whose nearest second-person words, within the same text, are at most NEAR words away.
    owner, places = words.owners(), np.flatnonzero(you)
    near = np.zeros(n, bool)
    if len(places):
        at = np.searchsorted(places, np.arange(n))
        for side in (np.maximum(at - 1, 0), np.minimum(at, len(places) - 1)):
            near |= (np.abs(places[side] - np.arange(n)) <= NEAR) & (owner[places[side]] == owner)
    raw = chunk.raw
    letter = _LETTER[raw]
    disguised = np.zeros(len(raw), bool)
    disguised[1:-1] = _MASK[raw[1:-1]] & letter[:-2] & letter[2:]

    def rate(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, chunk.size) / np.maximum(words.counts, 1)

    size = np.maximum(np.diff(chunk.bounds), 1)
    return np.column_stack([
        rate(insult), rate(stem), rate(weight), rate(insult & near), rate(stem & near),
        np.bincount(owner, insult | stem, chunk.size) > 0,
        chunk.per_text(_UPPER[raw]) / size, chunk.per_text(_MARK[raw]) / size, chunk.per_text(_SHOUT[raw]) / size,
        chunk.per_text(disguised) / np.maximum(words.counts, 1), rate(you), np.log1p(words.counts),
    ])


def _with_features(docs: DataFrame, stems: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``docs`` with one double column per feature, named ``feature_<name>``."""
    names = [f"feature_{f}" for f in FEATURES]
    schema = StructType([*docs.schema.fields, *(StructField(n, DoubleType()) for n in names)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch["text"]):
                rates = _rates(c, stems, weights)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(c.first, c.size).columns, *(pa.array(rates[:, i], pa.float64()) for i in range(len(names)))],
                    names=[*batch.schema.names, *names],
                )

    return docs.mapInArrow(add, schema)


def learn_stems(sample: DataFrame, limit: int = 5000, least: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Stem hashes typical of toxic documents, sorted, with their log odds.

    Counts documents by stem and label; keeps stems in at least ``least``
    toxic documents whose odds are 20 times those of the whole sample, the
    strongest ``limit`` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False)
            for c in chunks(batch["text"]):
                words = c.split(ALPHANUMERIC)
                owner = words.owners()
                pairs = np.concatenate([np.column_stack([h[m], owner[m].astype(np.uint64)]) for m, h in _stem_hashes(words)])
                pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
                toxic = label[c.first + pairs[:, 1].astype(np.int64)] == 1
                stems, at = np.unique(pairs[:, 0], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stems.view(np.int64)), pa.array(np.bincount(at, toxic, len(stems)).astype(np.int64)),
                     pa.array(np.bincount(at, ~toxic, len(stems)).astype(np.int64))], names=["stem", "toxic", "clean"])

    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    prior = np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    odds = F.log((F.col("toxic") + 0.1) / (F.col("clean") + 0.1)) - F.lit(float(prior))
    found = (
        sample.mapInArrow(count, "stem long, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= least).select("stem", odds.alias("weight"))
        .where(F.col("weight") > np.log(20)).orderBy(F.desc("weight"), "stem").limit(limit).collect()
    )
    stems = np.array([r.stem for r in found], np.int64).view(np.uint64)
    order = np.argsort(stems)
    return stems[order], np.array([r.weight for r in found], float)[order]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_limit: int = 40_000, threshold: float = 0.7
) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic`` (score at or over the threshold).

    The model learns from at most ``sample_limit`` labelled documents that
    meet ``usable``, a condition on ``doc_id``. Half of them give the stems, a
    quarter the trees and a quarter the calibration, so no step judges itself.
    Only ``text`` is an input of the score. Columns of ``docs`` named like the
    two that are added are replaced, all others are kept.
    """
    docs = docs.drop("toxicity", "is_toxic")
    sample = write_table(
        labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, sample_limit), "toxicity-sample"
    ).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)))
    stems, weights = learn_stems(sample.where("part < 2"))
    assembler = VectorAssembler(inputCols=[f"feature_{f}" for f in FEATURES], outputCol="feature_vector")
    fitted = write_table(_with_features(sample.where("part >= 2"), stems, weights).drop("text"), "toxicity-features")
    classes = {(r.part, r.label) for r in fitted.select("part", "label").distinct().collect()}
    # Under plain numbers the documents' own columns can't clash with those of the model.
    numbered = docs.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)))
    if len(classes) < 4:
        share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = numbered.withColumn("toxicity", F.lit(float(share)))
    else:
        rows = assembler.transform(fitted)
        learned = rows.where("part = 2").repartition(1, "part").sortWithinPartitions("doc_id").cache()
        trees = GBTClassifier(
            featuresCol="feature_vector", labelCol="label", predictionCol="tree_class",
            maxDepth=3, maxIter=20, stepSize=0.2, minInstancesPerNode=5, seed=7,
        ).setRawPredictionCol("tree_margins").setProbabilityCol("tree_shares").fit(learned)
        learned.unpersist()
        margin = vector_to_array("tree_shares")[1]
        held = trees.transform(rows.where("part = 3")).withColumn("margin", margin)
        curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="toxicity").fit(held)
        scored = curve.transform(
            trees.transform(assembler.transform(_with_features(numbered, stems, weights))).withColumn("margin", margin)
        )
    scored = scored.select(*numbered.columns, "toxicity", (F.col("toxicity") >= threshold).alias("is_toxic"))
    return scored.toDF(*docs.columns, "toxicity", "is_toxic")
