"""Choose predictors one at a time by their cross-validated error."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import daypart
from tarmac.operators.cleaning import clean_flights_keeping
from tarmac.operators.features import DAYPART_COLUMNS, LABEL, ONE_HOT_INPUTS
from tarmac.operators.fixed_effects import solve_normal
from tarmac.operators.history import deduplicated_flights

NUMBERS = ["DepDelay", "TaxiOut", "Speed"]
VECTORS = ["HotDayOfWeek", "HotMonth", "HotDepTime", "HotCRSCatDepTime", "HotCRSCatArrTime"]
FOLDS = 3
#: Errors that differ by less than this share are ties.
TIE = 1e-9


def selection_rows(typed: DataFrame) -> DataFrame:
    """Clean flights with a speed, in folds by day of the month, with the values that one-hot vectors stand for."""
    clean = clean_flights_keeping(deduplicated_flights(typed), ["DayofMonth"]).where("Speed IS NOT NULL AND DayofMonth IS NOT NULL")
    parts = clean.select("*", *(daypart(clock).alias(part) for clock, part in DAYPART_COLUMNS.items()))
    return parts.select(
        F.pmod("DayofMonth", F.lit(FOLDS)).alias("fold"), *(F.col(ONE_HOT_INPUTS[v]).cast("int").alias(v) for v in VECTORS),
        "DepDelay", "TaxiOut", F.round(F.col("Speed") * 100).cast("long").alias("Speed"), LABEL,
    )


def select_predictors(rows: DataFrame) -> DataFrame:
    """The predictors in the order in which each lowers the error most: step, added, avg_rmse, selected.

    ``rows`` are those of :func:`selection_rows`. Least squares needs only sums
    of products, so one pass adds the flights up by fold, month, weekday and
    day parts; every fit and every error follows from those sums. The driver
    holds them: one row per combination, some 16,000 at any number of flights.
    Ties go to the earlier predictor and step. Without rows there is no result.
    """
    measures = [*NUMBERS, LABEL]
    pairs = [(i, j) for i in range(len(measures)) for j in range(i, len(measures))]
    cells = rows.groupBy("fold", *VECTORS).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.col(c).cast("long")).alias(f"s{i}") for i, c in enumerate(measures)),
        *(F.sum(F.col(measures[i]).cast("long") * F.col(measures[j])).alias(f"s{i}_{j}") for i, j in pairs),
    ).toPandas()
    steps = []
    if len(cells):
        folds, columns = _fold_sums(cells, pairs, len(measures))
        steps = _forward(folds, columns)
    best = min((error for _, error in steps), default=0.0)
    last = next((i for i, (_, error) in enumerate(steps) if error <= best * (1 + TIE)), 0)
    return rows.sparkSession.createDataFrame(
        [(i + 1, name, error, i <= last) for i, (name, error) in enumerate(steps)],
        "step int, added string, avg_rmse double, selected boolean",
    )


def _fold_sums(cells, pairs, n_measures):
    """For each fold the sums of its training and its scored rows, and each predictor's columns in them."""
    slots = [(cells[v].to_numpy()[:, None] == np.unique(cells[v])).astype(np.int64) for v in VECTORS]
    ends = len(NUMBERS) + np.cumsum([0, *(s.shape[1] for s in slots)])
    columns = {c: [i] for i, c in enumerate(NUMBERS)} | {v: list(range(ends[k], ends[k + 1])) for k, v in enumerate(VECTORS)}
    hot, n = np.hstack(slots), cells["n"].to_numpy(np.int64)
    sums = cells[[f"s{i}" for i in range(n_measures)]].to_numpy(np.int64)

    def add_up(chosen):
        """Rows, sums and products of all columns, the label last, in whole numbers."""
        products = np.zeros((n_measures, n_measures), np.int64)
        for i, j in pairs:
            products[i, j] = products[j, i] = cells[f"s{i}_{j}"].to_numpy(np.int64)[chosen].sum()
        h, s = hot[chosen], sums[chosen]
        mixed = s.T @ h
        both = np.block([[products, mixed], [mixed.T, (h * n[chosen, None]).T @ h]])
        order = [*range(len(NUMBERS)), *range(n_measures, len(both)), n_measures - 1]
        return int(n[chosen].sum()), np.concatenate([s.sum(0), n[chosen] @ h])[order], both[np.ix_(order, order)]

    folds = []
    for f in range(FOLDS):
        own = (cells["fold"] == f).to_numpy()
        # A row is scored if each of its values occurs among the training rows.
        known = (hot @ (hot[~own].sum(0) > 0)) == len(VECTORS)
        if (own & known).any():
            folds.append((add_up(~own), add_up(own & known)))
    return folds, columns


def _around_mean(n, sums, products):
    """Mean products of what the columns differ from their means by, whole numbers up to the division."""
    s = sums.astype(object)
    return ((n * products.astype(object) - np.outer(s, s)) / n**2).astype(float)


def _forward(folds, columns) -> list[tuple[str, float]]:
    """Each step's predictor and mean error over the folds."""
    ready = []
    for (n, sums, products), (n_test, test_sums, test_products) in folds:
        shift = test_sums / n_test - sums / n
        ready.append((_around_mean(n, sums, products), _around_mean(n_test, test_sums, test_products) + np.outer(shift, shift)))

    def error(names):
        used = [i for name in names for i in columns[name]]
        found = []
        for train, test in ready:
            weights = np.append(-solve_normal(train[np.ix_(used, used)], train[used, -1]), 1.0)
            at = [*used, len(train) - 1]
            found.append(np.sqrt(max(weights @ test[np.ix_(at, at)] @ weights, 0.0)))
        return float(np.mean(found))

    steps, left = [], list(columns)
    while left and ready:
        errors = [error([name for name, _ in steps] + [c]) for c in left]
        pick = next(i for i, e in enumerate(errors) if e <= min(errors) * (1 + TIE))
        steps.append((left.pop(pick), errors[pick]))
    return steps
