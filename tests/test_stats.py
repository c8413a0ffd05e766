"""Correlations and metrics against brute force on small hand-made tables."""

import numpy as np
import pandas as pd

from tarmac.operators import stats


def test_pairwise_complete_pearson(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (None, 30), (4, 4)], "x int, y int")
    rows = {(r.col_a, r.col_b): r for r in stats.pearson_matrix(df, ["x", "y"]).collect()}
    assert abs(rows[("x", "y")].r - 1.0) < 1e-12 and rows[("x", "y")].n == 3
    assert rows[("y", "y")].n == 4


def test_constant_columns_give_null(spark):
    df = spark.createDataFrame([(1, 5, 2), (2, 5, 2), (3, 5, 2)], "x int, c int, y int")
    rows = {(r.col_a, r.col_b): r.r for r in stats.pearson_matrix(df, ["x", "c"]).collect()}
    assert rows[("x", "c")] is None and rows[("c", "c")] is None and rows[("x", "x")] == 1.0
    m = stats.regression_metrics(df.selectExpr("y AS ArrDelay", "cast(x AS double) AS prediction")).first()
    assert m.r2 is None and m.n == 3


def test_spearman_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({
        "a": rng.integers(0, 5, 300).astype(float),
        "b": rng.integers(0, 40, 300).astype(float),
        "c": rng.normal(size=300).round(1),
    })
    pdf.loc[::17, "c"] = None
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.rho, r.n) for r in stats.spearman_matrix(df, ["a", "b", "c"]).collect()}
    for x in "abc":
        for y in "abc":
            both = pdf[[x, y]].dropna()
            expect = both[x].rank().corr(both[y].rank()) if x != y else 1.0
            rho, n = got[(x, y)]
            assert n == len(both)
            assert abs(rho - expect) < 1e-9
    joined = stats.spearman_matrix(df, ["a", "b", "c"], max_broadcast_rows=0).collect()
    assert all(abs(r.rho - got[r.col_a, r.col_b][0]) < 1e-9 and r.n == got[r.col_a, r.col_b][1] for r in joined)
    # unchanged by a strictly increasing transform
    moved = pdf.assign(b=np.exp(pdf["b"] / 10))
    shifted = spark.createDataFrame(moved.astype(object).where(moved.notna(), None), "a double, b double, c double")
    again = {(r.col_a, r.col_b): r.rho for r in stats.spearman_matrix(shifted, ["a", "b", "c"]).collect()}
    assert all(abs(again[k] - got[k][0]) < 1e-9 for k in again)


def test_trend_line_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 2 * x + 1 + rng.normal(size=200)
    df = spark.createDataFrame(pd.DataFrame({"ArrDelay": x, "TaxiOut": y}))
    row = stats.trend_lines(df, ys=["TaxiOut"]).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert abs(row.slope - slope) < 1e-9 and abs(row.intercept - intercept) < 1e-9
    resid = y - (slope * x + intercept)
    s2 = (resid ** 2).sum() / (len(x) - 2)
    assert abs(row.slope_se - np.sqrt(s2 / ((x - x.mean()) ** 2).sum())) < 1e-9


def test_metrics_laws(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 3.5), (10, 4.0), (None, 1.0)], "ArrDelay int, prediction double")
    m = stats.regression_metrics(df).first()
    assert m.n == 3 and m.mae <= m.rmse and m.r2 <= 1
    assert abs(m.mse - m.rmse ** 2) < 1e-12
