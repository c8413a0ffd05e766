"""Suffix-tree scores against a tree grown one context at a time; texts are made up for the test."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm.suffix_tree import score_texts

DEPTH, LEAST_COUNT, LEAST_GAIN, DISCOUNT = 6, 20, 5.0, 0.7


def histories(text):
    """Each symbol of a text with the symbols before it."""
    symbols = "\n" * DEPTH + " ".join(text.split()).lower() + "\n"
    return ((symbols[i - DEPTH : i], symbols[i]) for i in range(DEPTH, len(symbols)))


def grow(texts):
    after = defaultdict(Counter)
    for text in texts:
        for before, symbol in histories(text):
            for d in range(DEPTH + 1):
                after[before[DEPTH - d :]][symbol] += 1
    states = {""}
    for context, found in after.items():
        total, suffix = found.total(), after[context[1:]]
        if context and total >= LEAST_COUNT:
            gain = sum(n * math.log(n / total * suffix.total() / suffix[s]) for s, n in found.items())
            if gain >= LEAST_GAIN:
                states.update(context[k:] for k in range(len(context)))
    return {c: after[c] for c in states}


def log_probability(tree, text):
    total = 0.0
    for before, symbol in histories(text):
        p = 1 / 256
        for d in range(DEPTH + 1):
            if found := tree.get(before[DEPTH - d :]):
                p = (max(found[symbol] - DISCOUNT, 0) + DISCOUNT * len(found) * p) / found.total()
        total += math.log10(p)
    return total


def test_against_a_tree_grown_by_hand(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcde", k=rng.randint(1, 5))) for _ in range(40)]
    texts = ["", "a", "Zebra 7", *(" ".join(rng.choices(words, range(40, 0, -1), k=rng.randint(1, 80))) for _ in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tree = grow(t for i, t in enumerate(texts) if i % 4)
    assert len(tree) > 50
    for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect():
        assert r.score == pytest.approx(log_probability(tree, texts[r.doc_id]), rel=1e-4)
