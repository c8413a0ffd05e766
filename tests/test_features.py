"""Encoders on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.plans import jobs


def test_frequency_index_ties_by_value(spark):
    df = spark.createDataFrame([(c,) for c in "zyxx"], "c string")
    got = {r.c: r.idx for r in feat.frequency_index(df, "c", "idx").collect()}
    assert got == {"x": 0.0, "y": 1.0, "z": 2.0}


def test_label_index_text_order_and_guard(spark):
    df = spark.createDataFrame([(v,) for v in [9, 10, -1, 9, 10]], "DepDelay int")
    got = {r.value: r.idx for r in feat.label_index(df, "DepDelay", "DepIdx").collect()}
    assert got == {10: 0.0, 9: 1.0, -1: 2.0}
    with pytest.raises(ValueError):
        feat.label_index(df, "DepDelay", "DepDelay")


def test_one_hot_unseen_month_is_zero_vector(spark):
    rows = [(m, 1, 900, 900, 900, "A_B", "f", i) for i, m in enumerate(range(1, 13))]
    schema = "Month int, DayOfWeek int, CRSDepTime int, CRSArrTime int, DepTime int, OrigDest string, src_file string, src_line long"
    train = spark.createDataFrame(rows, schema)
    fit = feat.fit_one_hot(train)
    assert fit.widths["HotMonth"] == 13 and fit.widths["HotCRSCatDepTime"] == 4
    test = spark.createDataFrame([(13, 1, 900, 900, 900, "A_B", "f", 99), (5, 1, 900, 900, 900, "C_D", "f", 100)], schema)
    out = feat.apply_one_hot(test, fit).collect()
    assert len(out) == 1 and out[0]["HotMonth"] is None


def test_minmax_constant_and_unclipped(spark):
    rows = [("f", 1, "train", 0, 1.0), ("f", 2, "train", 0, 3.0), ("f", 3, "test", 0, 5.0),
            ("f", 1, "train", 1, 7.0), ("f", 2, "train", 1, 7.0), ("f", 3, "test", 1, 9.0)]
    df = spark.createDataFrame(rows, "src_file string, src_line long, split string, slot int, value double")
    got = {(r.src_line, r.slot): r.value for r in feat.minmax_long(df, F.col("split") == "train").collect()}
    assert got[(3, 0)] == 2.0 and got[(1, 0)] == 0.0 and got[(3, 1)] == 0.5


def test_vector_index_zero_first(spark):
    df = spark.createDataFrame([(v, 100 + i, w) for i, (v, w) in enumerate([(0, 3), (-1, 1), (2, 3), (0, 7)])],
                               "DepDelay int, TaxiOut int, DayOfWeek int")
    got = {(r.slot, r.value): r.code for r in feat.vector_index(df, max_categories=3).collect()}
    assert got[(0, 0.0)] == 0.0 and got[(0, -1.0)] == 1.0 and got[(0, 2.0)] == 2.0
    assert (1, 100.0) not in got  # four distinct values: continuous
    assert got[(2, 1.0)] == 0.0 and got[(2, 3.0)] == 1.0


def test_encode_categoricals_drop_last(spark):
    rows = [("a", "x", 1, 0, "f", 1), ("a", "y", 0, 2, "f", 2), ("b", "x", 3, 1, "f", 3)]
    df = spark.createDataFrame(rows, "Origin string, Dest string, DepDelay int, TaxiOut int, src_file string, src_line long")
    got = sorted((r.src_line, r.slot, r.value) for r in feat.encode_categoricals(df).collect())
    # Origin: a -> 0 (width 1, b all zeros); Dest: x -> 0 (width 1); then DepDelay slot 2, TaxiOut slot 3.
    assert got == [(1, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0), (2, 0, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 2, 3.0), (3, 3, 1.0)]


def test_frequency_index_by_range_equals_one_task(spark):
    rows = spark.range(3000).selectExpr("CAST(CAST(sqrt(id) AS int) % 40 AS string) AS c").unionByName(spark.range(500).selectExpr("CAST(id AS string) AS c"))
    one, many = (feat.frequency_index(rows, "c", "idx", one_task=n) for n in (1_000_000, 0))
    assert one.dtypes == many.dtypes and sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_route_vectors_are_exported_whole(spark, small):
    clean = jobs.clean_flights(spark, small)
    found = jobs.export_sparse_features(spark, small, "N3").collect()
    routes = {r.OrigDest: r.IndOrigDest for r in jobs.route_index(spark, small).collect()}
    part = lambda clock: (clock >= 500) + (clock >= 1200) + (clock >= 1700)
    expected = []
    for r in clean.collect():
        slots = {0: r.DepDelay, 1: r.TaxiOut, 2 + int(routes[r.OrigDest]): 1, 2 + len(routes) + part(r.DepTime): 1}
        expected.append((r.ArrDelay, sorted((k, v) for k, v in slots.items() if v)))
    assert {r.features.size for r in found} == {2 + len(routes) + 4}
    assert sorted((r.label, list(zip(r.features.indices.tolist(), r.features.values.tolist()))) for r in found) == sorted(expected)
