"""Exact least squares with an absorbed categorical factor.

A one-hot route vector can have tens of thousands of slots, too many for a
normal-equation solver and slow for an iterative one. Its fitted values
are, however, those of a fixed-effects model: subtract each route's
training means from the label and the other predictors, solve the small
normal equations of the demeaned predictors, and add the route means back
(the Frisch-Waugh-Lovell theorem). Without a route the factor is the
intercept and the means are global.

The per-route means are one grouped aggregation whose size is the number
of routes; the cross-products are one global aggregation of p x p sums.
Only p x p numbers reach the driver, where a rank-revealing solve gives
the minimum-norm solution, so rank-deficient designs (one-hot vectors next
to an intercept) still get their unique fitted values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.features import LABEL, apply_one_hot, fit_one_hot
from tarmac.operators.joins import join_small
from tarmac.operators.stats import regression_metrics
from tarmac.storage import write_table

#: The predictor whose one-hot vector is absorbed.
ROUTE = "HotIndOrigDest"


def design_columns(columns: list[str], widths: dict) -> list[tuple[str, object]]:
    """(name, expression) of each design column, route vector excluded."""
    out = []
    for c in columns:
        if c == ROUTE:
            continue
        if c in widths:
            for k in range(int(widths[c])):
                out.append((f"{c}_{k}", F.when(F.col(c) == k, 1.0).otherwise(0.0)))
        else:
            out.append((c, F.col(c).cast("double")))
    return out


def solve_normal(xtx: np.ndarray, xty: np.ndarray, rtol: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of ``xtx b = xty`` (xtx symmetric positive semi-definite)."""
    scale = np.sqrt(np.clip(np.diag(xtx), 1e-300, None))
    a = xtx / np.outer(scale, scale)
    w, v = np.linalg.eigh(a)
    keep = w > rtol * max(w.max(), 1e-300)
    inv = (v[:, keep] / w[keep]) @ v[:, keep].T
    return (inv @ (xty / scale)) / scale


def absorbed_ols_metrics(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Test metrics (``n, r2, mae, rmse, mse``) of an exact least-squares fit with intercept.

    Test rows on routes unseen in training are removed whatever the set.
    """
    fit = fit_one_hot(train)
    return encoded_ols_metrics(apply_one_hot(train, fit), apply_one_hot(test, fit), columns, fit.widths)


def absorbed_ols_scan(train: DataFrame, test: DataFrame, sets: dict[str, list[str]]) -> list[dict]:
    """:func:`absorbed_ols_metrics` for several predictor lists sharing one encoding: one metrics dict per set."""
    fit = fit_one_hot(train)
    try:
        found = encoded_ols_scan(apply_one_hot(train, fit), apply_one_hot(test, fit), sets, fit.widths).collect()
    finally:
        fit.routes.unpersist()
    nothing = {"n": 0, "r2": None, "mae": None, "rmse": None, "mse": None}
    by_set = {r["feature_set"]: r.asDict() for r in found}
    return [{"feature_set": name} | by_set.get(name, nothing) for name in sets]


def encoded_ols_metrics(tr: DataFrame, te: DataFrame, columns: list[str], widths: dict) -> DataFrame:
    """Test metrics of a least-squares fit with intercept on rows that hold one-hot values as slot numbers."""
    rows = encoded_ols_scan(tr, te, {"": columns}, widths).drop("feature_set")
    return rows.groupBy().agg(F.coalesce(F.first("n"), F.lit(0)).alias("n"), *(F.first(c).alias(c) for c in rows.columns[1:]))


def encoded_ols_scan(tr: DataFrame, te: DataFrame, sets: dict[str, list[str]], widths: dict) -> DataFrame:
    """:func:`encoded_ols_metrics` of each set, with ``feature_set``, in two passes over training and one over test rows.

    The first pass takes each route's means of all columns that any set uses,
    the second the products of all columns around their overall means. Every
    set's normal equations are a part of these. Products around the routes' own
    means lack what the spread of those means adds. Rows count for a set if
    its columns are present; sets that need the same columns share their sums.
    """
    columns = list(dict.fromkeys(c for s in sets.values() for c in s if c != ROUTE))
    design = design_columns(columns, widths)
    names = [*(n for n, _ in design), "_y"]
    needed = {name: tuple(c for c in columns if c in s and c not in widths) for name, s in sets.items()}
    row_sets = list(dict.fromkeys(needed.values()))
    route = F.col("OrigDest") if any(ROUTE in s for s in sets.values()) else F.lit("")

    def matrix(rows: DataFrame) -> DataFrame:
        present = [reduce(Column.__and__, (F.col(c).isNotNull() for c in used), F.lit(True)) for used in row_sets]
        return rows.select(route.alias("_g"), *(F.coalesce(e, F.lit(0.0)).alias(n) for n, e in design), F.col(LABEL).cast("double").alias("_y"),
                           *(p.alias(f"_in{r}") for r, p in enumerate(present)))

    train = matrix(tr.where(F.col(LABEL).isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    sums = [F.count_if(f"_in{r}").cast("double").alias(f"_n{r}") for r in range(len(row_sets))]
    sums += [F.avg(F.when(F.col(f"_in{r}"), F.col(n))).alias(f"_m{r}_{i}") for r in range(len(row_sets)) for i, n in enumerate(names)]
    routes = train.groupBy("_g").agg(*sums).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = routes.agg(
            *(F.coalesce(F.sum(f"_n{r}"), F.lit(0.0)) for r in range(len(row_sets))),
            *(F.coalesce(F.try_divide(F.sum(F.col(f"_n{r}") * F.col(f"_m{r}_{i}")), F.sum(f"_n{r}")), F.lit(0.0)) for r in range(len(row_sets)) for i in range(len(names))),
        ).first()
        sizes, means = np.array(total[: len(row_sets)]), np.array(total[len(row_sets) :]).reshape(len(row_sets), -1)

        def around_means(rows):
            x = rows[names].to_numpy(float)
            return [x[rows[f"_in{r}"].to_numpy(bool)] - m for r, m in enumerate(means)]

        def spread_of_routes(rows):
            for r, m in enumerate(means):
                own = rows[rows[f"_n{r}"] > 0]
                yield (own[[f"_m{r}_{i}" for i in range(len(names))]].to_numpy(float) - m) * np.sqrt(own[[f"_n{r}"]].to_numpy(float))

        overall = cross_products(train, around_means, len(row_sets), len(names))
        between = cross_products(routes, spread_of_routes, len(row_sets), len(names))
        return _score_sets(matrix(te), sets, widths, names, [row_sets.index(needed[s]) for s in sets], sizes, means, overall, between, routes)
    finally:
        train.unpersist()
        routes.unpersist()


def _score_sets(test, sets, widths, names, row_set, sizes, means, overall, between, routes) -> DataFrame:
    """Solve each set's normal equations and score the test rows of all sets in one pass."""
    predictions, of_routes = [], []
    for k, (name, columns) in enumerate(sets.items()):
        r, own = row_set[k], [names.index(n) for n, _ in design_columns(columns, widths)]
        spread = overall[r] - between[r] if ROUTE in columns else overall[r]
        varied = np.diag(overall[r])
        # Columns that don't vary leave only rounding noise, which no solution may rest on.
        own = [i for i in own if varied[i] > 1e-24 * sizes[r] * means[r, i] ** 2 and spread[i, i] > 1e-11 * varied[i]]
        slopes = solve_normal(spread[np.ix_(own, own)], spread[own, -1]) if own else []
        level = lambda mean: reduce(lambda a, t: a - F.lit(float(t[0])) * mean(t[1]), zip(slopes, own), mean(len(names) - 1))
        if ROUTE in columns:
            of_routes.append(level(lambda i: F.col(f"_m{r}_{i}")).alias(f"_a{k}"))
            start = F.col(f"_a{k}")
        else:
            start = level(lambda i: F.lit(float(means[r, i])))
        value = reduce(lambda a, t: a + F.lit(float(t[0])) * F.col(names[t[1]]), zip(slopes, own), start)
        predictions.append(F.struct(F.lit(name).alias("feature_set"), F.when(F.col(f"_in{r}") & F.lit(bool(sizes[r])), value).alias("prediction")))
    if of_routes:
        test = join_small(test, write_table(routes.select("_g", *of_routes), "route-levels"), "_g", max_rows=2_000_000)
    return write_table(regression_metrics(test.select(F.col("_y").alias(LABEL), F.inline(F.array(*predictions))), by=["feature_set"]), "set-metrics")


def cross_products(rows: DataFrame, matrices: Callable[[pd.DataFrame], Iterable[np.ndarray]], count: int, width: int) -> np.ndarray:
    """``X'X`` of each of the ``count`` matrices that ``matrices`` makes of some rows, summed over all rows.

    A task hands on ``width * width`` numbers a matrix, however many rows there are.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((count, width, width))
        for batch in batches:
            for m, x in enumerate(matrices(batch)):
                total[m] += x.T @ x
        yield pd.DataFrame({"cell": np.arange(total.size), "v": total.ravel()})

    cells = rows.mapInPandas(multiply, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros(count * width * width)
    out[cells["cell"]] = cells["v"]
    return out.reshape(count, width, width)
