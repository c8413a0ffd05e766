"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts become counts of their words and of all runs of three bytes, both hashed
and weighted by rarity, reduced by a truncated singular value decomposition to
latent-semantic vectors. The runs also tell apart texts without white space. The labelled vectors are few by
construction, so they travel to every task, where blocks of documents are
multiplied with all of them: exact cosines, no index. The nearest ones vote
with their label, weighted by similarity.

Edge cases: null and empty texts get a zero vector, whose score is the share
of good labels in the sample; repeated texts get equal scores; ties between
neighbours go to the lower row of the sample, which is in doc_id order; an
empty table gives an empty result. Without labels every score is 0. Columns of
the input named like the two that are added are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.labelled import labelled_sample
from tarmac.llm.words import Chunk, chunks
from tarmac.storage import write_table

#: Documents multiplied with the labelled vectors at once.
BLOCK = 512
#: Cosines closer than one part of so many are equal.
STEPS = 1 << 17
#: Partitions of the labelled sample.
SAMPLE_PARTS = 8

#: Hash classes of the runs of three bytes, and as many of the words.
CLASSES = 1024
TERMS = 2 * CLASSES


def _term_counts(chunk: Chunk) -> np.ndarray:
    """Log-scaled rates of hashed byte runs and words, one row per text."""
    raw = chunk.raw.astype(np.uint32)
    runs = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    runs = ((runs * np.uint32(0x9E3779B1)) >> np.uint32(22)).astype(np.int64)
    owner = np.repeat(np.arange(chunk.size), np.diff(chunk.bounds))
    same = owner[:-2] == owner[2:]
    words = chunk.split()
    hashed = CLASSES + (words.hashes() >> np.uint64(54)).astype(np.int64)
    terms = np.concatenate([owner[:-2][same] * TERMS + runs[same], words.owners() * TERMS + hashed])
    counts = np.bincount(terms, minlength=chunk.size * TERMS).reshape(chunk.size, TERMS).astype(np.float32)
    return np.log1p(1000 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


class Space:
    """Latent-semantic vectors from term counts: weighted by rarity, centred and turned onto a few axes."""

    def __init__(self, rarity: np.ndarray, centre: np.ndarray, axes: np.ndarray):
        self.rarity, self.centre, self.axes = rarity, centre, axes

    def centred(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.rarity - self.centre

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors; a text without terms has the zero vector."""
        v = self.centred(counts) @ self.axes
        v[counts.sum(axis=1) == 0] = 0
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _sum_over(sample: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` of the term counts in each batch; a task hands on one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch["counts"])) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([np.asarray(total, float).tobytes()], pa.binary())], names=["sum"])

    return sum(np.frombuffer(r["sum"], float) for r in sample.select("counts").mapInArrow(add, "sum binary").collect())


def _matrix(counts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(counts.to_pylist()), np.float32).reshape(len(counts), TERMS)


def fit_space(sample: DataFrame, n: int, dimensions: int, rounds: int = 4) -> Space:
    """The axes along which the ``n`` sampled texts differ most.

    Subspace iteration: tasks multiply their rows with a few trial axes and
    back, so only arrays of terms by axes are summed, whatever the sample's size.
    """
    seen = _sum_over(sample, lambda counts: (counts > 0).sum(axis=0))
    rarity = np.log((1 + n) / (1 + seen)).astype(np.float32) + 1
    space = Space(rarity, (_sum_over(sample, lambda counts: (counts * rarity).sum(axis=0, dtype=float)) / n).astype(np.float32), None)
    width = min(dimensions + 16, TERMS)
    trial = np.random.default_rng(11).normal(size=(TERMS, width)).astype(np.float32)
    for _ in range(rounds):
        trial = np.linalg.qr(trial)[0].astype(np.float32)
        shared = sample.sparkSession.sparkContext.broadcast((space, trial))

        def spread(counts: np.ndarray) -> np.ndarray:
            space, trial = shared.value
            centred = space.centred(counts)
            return (centred.T @ (centred @ trial)).ravel()

        axes, trial = trial, _sum_over(sample, spread).reshape(TERMS, width)
    strength, turn = np.linalg.eigh(axes.T @ trial)
    space.axes = (axes @ turn[:, ::-1][:, :dimensions]).astype(np.float32)
    return space


class NeighbourVote:
    """Latent-semantic vectors of labelled texts, and the vote of the nearest."""

    def __init__(self, space: Space | None, vectors: np.ndarray, labels: np.ndarray, neighbours: int):
        self.space, self.vectors = space, vectors
        self.labels, self.neighbours = labels.astype(np.float32), min(neighbours, len(labels))
        self.prior = float(labels.mean()) if len(labels) else 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        if not self.neighbours:
            return np.zeros(len(counts))
        found = []
        vectors = self.space.project(counts)
        row = np.arange(len(self.labels))
        for at in range(0, len(vectors), BLOCK):
            cosines = vectors[at : at + BLOCK] @ self.vectors.T
            # Whole steps of similarity with the row behind them: of equal ones the lower row is nearer.
            distance = np.rint(cosines * -STEPS).astype(np.int64) * len(row) + row
            near = np.argpartition(distance, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64)
            total = weights.sum(axis=1)
            share = (weights * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
            found.append(np.where(total > 0, np.clip(share, 0, 1), self.prior))
        return np.concatenate(found) if found else np.zeros(0)


def _fit(sample: DataFrame, dimensions: int, neighbours: int) -> NeighbourVote:
    n = sample.count()
    if not n:
        return NeighbourVote(None, np.zeros((0, dimensions)), np.zeros(0), neighbours)
    space = fit_space(sample, n, dimensions)
    shared = sample.sparkSession.sparkContext.broadcast(space)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [v.tobytes() for v in shared.value.project(_matrix(batch["counts"]))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())], names=["doc_id", "label", "vector"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(project, f"doc_id {kind}, label int, vector binary").collect(), key=lambda r: r.doc_id)
    vectors = np.frombuffer(b"".join(r.vector for r in rows), np.float32).reshape(n, -1)
    return NeighbourVote(space, vectors, np.array([r.label for r in rows]), neighbours)


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_limit: int = 6000,
    dimensions: int = 48, neighbours: int = 15, threshold: float = 0.7,
) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``is_good`` (score at or over the threshold).

    At most ``sample_limit`` labelled documents that meet ``usable``, a
    condition on ``doc_id``, vote; their vectors take ``sample_limit *
    dimensions * 4`` bytes. Only ``text`` is an input of the score.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch["text"]):
                own = batch.slice(c.first, c.size)
                rows = [r.tobytes() for r in _term_counts(c)]
                yield pa.RecordBatch.from_arrays([own["doc_id"], own["label"], pa.array(rows, pa.binary())], names=["doc_id", "label", "counts"])

    sample = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, sample_limit)
    # Of texts that share an id the smallest counts, so the sample stays within its limit.
    sample = sample.groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("own")).select("doc_id", "own.*")
    kind = sample.schema["doc_id"].dataType.simpleString()
    counted = write_table(sample.repartition(SAMPLE_PARTS, "doc_id").mapInArrow(count, f"doc_id {kind}, label int, counts binary"), "quality-sample")
    model = docs.sparkSession.sparkContext.broadcast(_fit(counted, dimensions, neighbours))
    docs = docs.drop("quality_score", "is_good")
    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch["text"]):
                found = model.value.scores(_term_counts(c))
                yield pa.RecordBatch.from_arrays([*batch.slice(c.first, c.size).columns, pa.array(found, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema).withColumn("is_good", F.col("quality_score") >= threshold)
