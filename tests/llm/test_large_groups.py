"""Near copies in groups larger than those whose pairs are all compared."""

import numpy as np

from tarmac.llm import jaccard_join


def test_only_small_segments_are_compared_in_a_task(spark, monkeypatch):
    # Near copies made up for the test: one long text, each time with another last word.
    words = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{words} end{i}") for i in range(150)] + [(900, "a text of its own")], "doc_id long, text string")
    largest = spark.sparkContext.accumulator(0)
    compare = jaccard_join._possible_links

    def counted(starts, end, *rest):
        largest.add(int((np.diff([*starts, end]) > jaccard_join.ALL_PAIRS).sum()))
        return compare(starts, end, *rest)

    monkeypatch.setattr(jaccard_join, "_possible_links", counted)
    found = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(docs).collect()}
    assert found == {**dict.fromkeys(range(150), 0), 900: 900}
    assert largest.value == 0


def test_common_passages_do_not_make_a_family(spark, monkeypatch):
    # Texts made up for the test: each has words of its own around passages that all of them share.
    passages = [" ".join(f"common{p}x{k}" for k in range(6)) for p in range(12)]
    docs = [(i, " ".join(f"{p} " + " ".join(f"own{i}x{n}x{k}" for k in range(8)) for n, p in enumerate(passages))) for i in range(3000)]
    docs += [(10_000 + i, f"{text} more") for i, text in docs[:3]]
    held, links = [], jaccard_join._links

    def counted(members, *rest):
        held.append(members.count())
        return links(members, *rest)

    monkeypatch.setattr(jaccard_join, "_links", counted)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(table).collect()}
    assert found == {i: i % 10_000 for i, _ in docs}
    assert held == [6]
