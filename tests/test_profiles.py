"""Approximate profiles stay within their stated error against exact values."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import profiling
from tarmac.plans.study import clean_table


@pytest.fixture(scope="module")
def clean(spark, medium):
    return clean_table(spark, medium).cache()


def test_approx_distinct_within_error(clean):
    got = {r.column: r.n_distinct for r in profiling.approx_distinct_counts(clean).collect()}
    assert set(got) == set(clean.columns) - {"src_file", "src_line"}
    for c, est in got.items():
        exact = clean.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact), (c, est, exact)


def test_quantiles_within_rank_error(clean):
    rows = profiling.delay_quantiles_approx(clean).collect()
    for col in ("ArrDelay", "DepDelay", "TaxiOut"):
        values = sorted(r[0] for r in clean.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        qs = sorted((r.q, r.value) for r in rows if r.column == col)
        assert [v for _, v in qs] == sorted(v for _, v in qs)
        for q, v in qs:
            lo = next(i for i, x in enumerate(values) if x == v)
            hi = n - 1 - next(i for i, x in enumerate(reversed(values)) if x == v)
            target = q * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_select_model_columns_rejects_unknown(clean):
    with pytest.raises(ValueError):
        profiling.select_model_columns(clean, ["DepDelay", "NoSuchColumn"])
    out = profiling.select_model_columns(clean)
    assert out.columns[0] == "label" and "src_line" not in out.columns


def test_input_guard_stops(spark, small):
    from tarmac.plans.study import typed_flights
    typed = typed_flights(spark, small)
    with pytest.raises(ValueError, match="csv"):
        profiling.require_inputs(profiling.input_guard(typed, "2004.parquet", 0))
    with pytest.raises(ValueError, match="is not between"):
        profiling.require_inputs(profiling.input_guard(typed, "2004.csv.gz", 10 ** 9))
    assert profiling.require_inputs(profiling.input_guard(typed, "2004.csv.gz", 10))["ok"]


def test_reference_codes_match_exactly(spark):
    # Made-up codes for the test.
    flights = spark.createDataFrame(
        [("AAA", "BBB", "C1", "N1"), ("AAA", "bbb", "C1", None), ("ZZZ", "BBB", "C9", "N2"), ("AAA", "bbb", "C1", "N1")],
        "Origin string, Dest string, UniqueCarrier string, TailNum string",
    )
    tables = {
        "airports": spark.createDataFrame([("AAA",), ("BBB",)], "iata string"),
        "carriers": spark.createDataFrame([("C1",)], "code string"),
        "planes": spark.createDataFrame([("N1",)], "tailnum string"),
    }
    got = sorted(tuple(r) for r in profiling.validate_references(flights, tables).collect())
    assert got == [("Dest", "bbb", 2), ("Origin", "ZZZ", 1), ("TailNum", "N2", 1), ("UniqueCarrier", "C9", 1)]


def test_missing_markers_trimmed_and_case_sensitive(spark):
    df = spark.createDataFrame([("NA", 1.0), (" NA ", float("nan")), ("na", None), ("7", 2.0)], "t string, x double")
    got = {r.column: (r.n_missing, r.n_rows) for r in profiling.null_profile(df).collect()}
    assert got == {"t": (2, 4), "x": (2, 4)}
