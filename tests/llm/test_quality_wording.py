"""Quality scores of texts that differ in nothing but their wording."""

import numpy as np

from tarmac.llm.quality import score_quality


def test_wording_counts_in_scripts_without_spaces(spark):
    # Random characters made up for the test: good texts draw on other ones than poor texts.
    rng = np.random.default_rng(5)
    draw = lambda first: "".join(chr(c) for c in rng.integers(first, first + 40, 200))
    docs = spark.createDataFrame([(i, draw(0x4E00 if i % 2 else 0x6E00)) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, labels).where("doc_id >= 60").collect()}
    assert all(s > 0.8 if i % 2 else s < 0.2 for i, s in scores.items())
