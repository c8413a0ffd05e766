"""The corpus operators against brute force on small texts made up for the tests, odd rows included."""

import hashlib
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import fingerprints
from tarmac.llm.decontamination import mark_benchmark_passages
from tarmac.llm.jaccard_join import jaccard_components
from tarmac.llm.packing import pack
from tarmac.llm.quality import score_quality
from tarmac.llm.sharding import hilbert_index, shard_by_curve
from tarmac.llm.suffix_tree import score_texts
from tarmac.llm.toxicity import score_toxicity
from tarmac.llm.warc import read_archives, write_archives
from tarmac.storage import new_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, rank long"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def texts():
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdeéß'"), rng.integers(1, 7))) for _ in range(400)]
    found = [None, "", " \n\t", "one", "Two words", "!!", "a b c", "the same text", "the same text", "x" * 3000]
    for i in range(60):
        words = list(rng.choice(vocabulary, rng.integers(5, 300)))
        found.append(" ".join(words).capitalize() + ".")
        if i % 3 == 0:
            for at in rng.integers(0, len(words), max(1, len(words) // 60)):
                words[at] = "CHANGED,"
            found.append(" ".join(words))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names operators use inside."""
    rows = [(i * 3, t, None if i % 9 == 0 else "en", f"s{i % 4}", len(t or ""), "x", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_jaccard_components(spark, docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))
        sets[r.doc_id] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_benchmark_passages(spark, docs):
    long = next(r.text for r in docs.orderBy("doc_id").collect() if r.text and len(r.text.split()) > 60)
    items = [("a", " ".join(long.split()[20:45]).upper()), ("b", "Two, words"), ("c", None), ("d", ""), ("a", "not there at all")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for block_bytes in (1 << 20, 100):
        found = mark_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes).collect()
        for r in found:
            own, hit, names = words(r.text), set(), set()
            for name, item in items:
                w = words(item)
                for k in range(max(1, len(w) - 9) if w else 0):
                    part = w[k : k + 10]
                    for at in range(len(own) - len(part) + 1):
                        if own[at : at + len(part)] == part:
                            hit.update(range(at, at + len(part)))
                            names.add(name)
            assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(names))


def test_packing_round_trip(spark, docs):
    tokenizer, pieces = Tokenizer.from_file(TOKENIZER), pack(docs, TOKENIZER, length=64).collect()
    by_doc = {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert by_doc == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [a for a, _ in places] == np.cumsum([0] + [n for _, n in places[:-1]]).tolist()


def test_shards(spark, docs):
    points = np.array(list(itertools.product(range(8), repeat=3)))
    walk = points[np.argsort(hilbert_index(points, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
    rows = shard_by_curve(docs, 7).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and len(rows) == docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_archives_round_trip(spark):
    html = ["<p>" + "é" * 90 + "</p>", None, "short", "short", "<b>other</b>" * 30]
    pages = [(i, None if i == 3 else f"http://x/{i}", html[i % 5]) for i in range(23)]
    folder = new_path(spark, "warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {int(r.page_id): r for r in read_archives(spark, folder).collect()}
    for i, _, text in pages:
        data, first = (text or "").encode(), i % 5
        refers = str(first) if len(data) >= 100 and i != first else None
        r = found[i]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), refers)
        assert r.record_type == ("revisit" if refers else "response") and (refers or bytes(r.payload) == data)


def test_fingerprints(spark, docs):
    pair = docs.select(F.col("text").alias("a"), F.concat(F.substring("text", 1, 700), F.lit(" and an end of its own")).alias("b"))
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [(t or "").lower().split()] for i in range(max(1, len(w) - 4)) if w}
    for r in pair.select("a", "b", fingerprints.resemblance(a, b).alias("near"), fingerprints.distinct_shingles(a).alias("n")).collect():
        x, y = shingles(r.a), shingles(r.b)
        assert abs(r.near - (len(x & y) / len(x | y) if x | y else 1)) < (1e-9 if len(x | y) < 128 else 0.2)
        assert abs(r.n - len(x)) <= (0 if len(x) < 128 else 0.4 * len(x))


def test_likelihoods(spark, docs):
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)) + [None] for r in docs.collect()}
    seen = [w for i, t in tokens.items() if i % 2 == 0 for w in t]
    counts = {w: seen.count(w) for w in set(seen)}
    for i, t in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(seen) + len(counts) + 1)) for w in t)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(w in counts for w in t))
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_likelihoods_are_the_same_by_join_and_from_memory(spark, docs):
    held, joined = ({r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 2 == 0, **limits).collect()} for limits in ({}, {"frequent_words": 0, "frequent_grams": 0}))
    for i, r in held.items():
        assert (joined[i].n_known, joined[i].base_score, joined[i].score) == (r.n_known, pytest.approx(r.base_score), pytest.approx(r.score, rel=1e-5))


def test_rare_contexts_stay_known_in_a_large_corpus(spark):
    # Repetitive filler made up for the test: 13 million symbols beside 24 copies of one phrase.
    filler = spark.range(13).select(F.col("id").alias("doc_id"), F.expr("repeat('zz ', 350000)").alias("text"))
    phrase = spark.range(100, 125).select(F.col("id").alias("doc_id"), F.lit("quick brown fox").alias("text"))
    found = score_texts(filler.union(phrase), F.col("doc_id") != 124).where("doc_id = 124").first()
    assert found.score > -8


def test_classifiers_on_held_out_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    for score, label, column in ((score_toxicity, "toxic", "toxicity"), (score_quality, "quality", "quality_score")):
        rows = score(docs, labels, F.col("doc_id") % 3 != 1).join(labels.where("doc_id % 3 = 1"), "doc_id").select(column, label).collect()
        right = [float(a[0] > b[0]) + 0.5 * (a[0] == b[0]) for a in rows if a[1] == 1 for b in rows if b[1] == 0]
        assert np.mean(right) > 0.8


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    for found in (
        jaccard_components(none), mark_benchmark_passages(none, items), pack(none, TOKENIZER), shard_by_curve(none), score_texts(none, F.lit(True)),
        fingerprints.compare_with_edits(none), score_toxicity(none, labels), score_quality(none, labels),
    ):
        assert found.count() == 0
    assert score_toxicity(docs, labels).where("toxicity = 0").count() == score_quality(docs, labels).where("quality_score = 0").count() == docs.count()
