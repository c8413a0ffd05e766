"""Ranked search against scoring every document; texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import lexical_search
from tarmac.llm.lexical_search import rank_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(docs, items, limit):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n, total = sum(size > 0 for *_, size in counted), sum(size for *_, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        found = []
        for i, own, size in counted:
            m = 75 + (25 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * own[t]) // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t])
            if score > 0:
                found.append((-score, i is None, i))
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:limit], 1))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcéß19", k=rng.randint(1, 4))) for _ in range(150)]
    text = lambda n: " ".join(rng.choices(vocabulary, range(150, 0, -1), k=n)).title() + "!"
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(None, "ab c"), (900, None), (901, ""), (902, "?!"), (903, text(30000)), *docs[:30], *((1000 + i, docs[3][1]) for i in range(40))]
    items = [(i, text(rng.choice([1, 8, 30, 90]))) for i in range(25)]
    return docs, [*items, (30, None), (31, "-"), (32, "nowhere-else"), (None, "ab c c")]


def test_against_scoring_every_document(spark, tables):
    docs, items = tables
    frames = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3), spark.createDataFrame(items, "item_id int, text string")
    wanted = sorted(expected(docs, items, 20), key=str)
    assert len(wanted) > 300
    for block_bytes in (1 << 20, 1500):
        assert sorted((tuple(r) for r in rank_documents(*frames, block_bytes=block_bytes).collect()), key=str) == wanted


def test_blocks_smaller_than_a_chunk(tables, monkeypatch):
    docs, items = tables
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in docs], pa.int64()), pa.array([t for _, t in docs])], names=["doc_id", "text"])
    queries = lexical_search.Queries(pa.array([t for _, t in items]))
    queries.weigh({lexical_search.WITH_TERMS: 470, lexical_search.ALL_TERMS: 60000})
    results = []
    for cells in (1 << 23, 2000):
        monkeypatch.setattr(lexical_search, "CELLS", cells)
        results.append(lexical_search._best_of_task(iter([batch]), queries, 20).found)
    assert all(np.array_equal(a, b) for x, y in zip(*results) for a, b in zip(x, y))


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, ("doc_id long, text string", "item_id int, text string")))
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
