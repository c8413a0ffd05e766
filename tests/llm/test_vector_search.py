"""Nearest neighbours against comparing all vectors; the vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import vector_search
from tarmac.llm.vector_search import balanced_parts, nearest_neighbours, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, query string"


def exact(rows, limit):
    """The nearest vectors of each query, found one by one."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:limit]
        found[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return found


def answers(found):
    by_query = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(by_query[r.query_id])
    return by_query


def recall(found, wanted):
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in near}) / len(near) for q, near in wanted.items()])


def test_few_vectors_are_compared_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(100)]
    rows += [(i, rows[3][1]) for i in range(100, 190)]
    unusable = [(200, None), (220, [0.0] * 8), (240, [1.0, None, *[1.0] * 6]), (260, [float("nan")] * 8), (280, [float("inf")] * 8), (300, [1.0]), (320, []), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *rows[:5], *unusable]], SCHEMA).repartition(3)
    for limit in (20, 500):
        found, wanted = answers(nearest_neighbours(table, F.col("vec_id") % 20 == 0, limit)), exact(rows, limit)
        assert {q: [i for i, _ in near] for q, near in found.items()} == {q: [i for i, _ in near] for q, near in wanted.items()}
        assert all(a[1] == pytest.approx(b[1], abs=1e-12) for q in wanted for a, b in zip(found[q], wanted[q]))


def test_recall_over_partitions(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 300)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[rng.integers(40)] + 0.3 * rng.normal(size=16)).tolist()) for i in range(6000)]
    found = answers(nearest_neighbours(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 20 == 0, sample_limit=3000))
    wanted = exact(rows, 20)
    assert found.keys() == wanted.keys() and recall(found, wanted) > 0.92


def test_parts_are_balanced_and_keep_neighbours_together(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(8, 12)), 100, axis=0) + 0.1 * rng.normal(size=(800, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbour_graph(spark, vectors, 10)
    part = balanced_parts(vectors, graph, 8)
    assert np.bincount(part).max() <= 110 and (part[graph] == part[:, None]).mean() > 0.8


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([(1, [1.0], "x")], SCHEMA), F.lit(True)).count() == 0
