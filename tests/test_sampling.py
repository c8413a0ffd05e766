"""Splits and samples: disjoint, complete, exact sizes, independent of partitioning."""

import math

import pytest

from tarmac.operators import sampling
from tarmac.plans import study
from tarmac.plans.study import clean_table


@pytest.fixture(scope="module")
def clean(spark, medium):
    return clean_table(spark, medium).cache()


def test_split_complete_disjoint_and_stable(clean):
    split = sampling.train_test_split(clean)
    n = clean.count()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    assert abs(counts["train"] / n - 0.75) < 0.01
    folds = [r["count"] for r in split.where("split = 'train'").groupBy("fold").count().collect()]
    assert len(folds) == 3 and all(abs(f / counts["train"] - 1 / 3) < 0.01 for f in folds)
    assert split.where("split = 'test' AND fold IS NOT NULL").count() == 0
    again = sampling.train_test_split(clean.repartition(5, "OrigDest"))
    key = ["src_file", "src_line", "split", "fold"]
    assert sorted(split.select(key).collect()) == sorted(again.select(key).collect())


def test_fraction_sample_size(clean):
    n = clean.count()
    f = 0.1
    k = sampling.fraction_sample(clean, f).count()
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f))


def test_fixed_size_sample_exact_and_stable(clean):
    a = sampling.fixed_size_sample(clean, 5000).collect()
    b = sampling.fixed_size_sample(clean.repartition(7), 5000).collect()
    assert len(a) == 5000 and sorted(a) == sorted(b)
    assert len(sampling.fixed_size_sample(clean, 10 ** 7).collect()) == clean.count()


def test_capped_split_sizes_and_spread(clean):
    out = sampling.capped_split(clean, size=1000, train_pct=70)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 700, "test": 300}
    months = out.select("Month").distinct().count()
    assert months == 12
    with pytest.raises(ValueError):
        sampling.capped_split(clean, size=clean.count() + 1)


def test_preview_order(clean):
    rows = sampling.preview_rows(clean, 5, ["src_file", "src_line"]).collect()
    assert rows == sorted(rows)


def test_capped_split_equals_full_ordering(spark, small):
    from tarmac.functions.columns import key_hash60_sql
    from tarmac.operators.cleaning import CLEAN_FLIGHTS_SQL

    from .compare import assert_same_rows
    from .conftest import duck

    got = sampling.capped_split(clean_table(spark, small), size=1001, train_pct=70)
    h = key_hash60_sql("1234:capped")
    sql = (
        f"SELECT * EXCLUDE (h, pos, h32), CASE WHEN pos <= 700 THEN 'train' ELSE 'test' END AS split, "
        "CASE WHEN pos <= 700 THEN CAST((h32 // 100) % 3 AS INTEGER) END AS fold FROM ("
        "SELECT *, row_number() OVER (ORDER BY h, src_file, src_line) AS pos FROM ("
        f"SELECT *, {h} AS h, ('0x' || substr(md5(concat_ws(':', '1234', src_file, CAST(src_line AS VARCHAR))), 1, 8))::BIGINT AS h32 "
        f"FROM ({CLEAN_FLIGHTS_SQL}) c) o) r WHERE pos <= 1000"
    )
    assert_same_rows(got, duck(small).sql(sql))


def test_fraction_sample_independent_of_partitioning(clean):
    key = ["src_file", "src_line"]
    a = sampling.fraction_sample(clean, 0.25).select(key).collect()
    b = sampling.fraction_sample(clean.repartition(9), 0.25).select(key).collect()
    assert sorted(a) == sorted(b)


def test_lines_are_cleaned_and_split_in_one_pass(spark, small, monkeypatch):
    written, write = [], study.reuse_or_write
    monkeypatch.setattr(study, "reuse_or_write", lambda spark, name, *rest: written.append(name) or write(spark, name, *rest))
    assert study.persisted_split(spark, small, train_pct=61).count() == study.clean_table(spark, small).count()
    assert written == ["split"]
