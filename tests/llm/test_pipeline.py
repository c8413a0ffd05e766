"""The corpus pipeline on small tables made up for the tests."""

from corpus_pipeline import drop_near_copies


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    same, other = "one two three four five six seven", "quite another text with words of its own"
    rows = [(1, same), (1, same), (None, same), (2, other), (2, same), (None, "a third text that has no id at all"), (3, None)]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(str(r.text) for r in kept) == sorted([same, other, "a third text that has no id at all", "None"])
