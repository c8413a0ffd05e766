"""Correlations, trend lines and regression metrics.

Everything is a single aggregation pass (with map-side partial
aggregation) whose result is a handful of numbers, then reshaped into a
long table inside Spark. Undefined statistics (constant columns, too few
rows) are null, never an error and never NaN.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import CLEAN_INT_COLUMNS
from tarmac.operators.joins import MAX_BROADCAST_BYTES

CORRELATION_COLUMNS = CLEAN_INT_COLUMNS + ["Speed"]


def _clamp(c):
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))


def _pearson(a: str, b: str, sxx, syy, sxy):
    """Pearson r from centred sums; null if either side is constant."""
    if a == b:
        return F.when(sxx > 0, F.lit(1.0))
    return _clamp(F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy)))


def label_correlation(clean: DataFrame, label: str = "ArrDelay", columns: list[str] = CLEAN_INT_COLUMNS) -> DataFrame:
    """Pearson r of the label with each column, over rows where both are present."""
    aggs = []
    for c in columns:
        x, y = F.col(c).cast("double"), F.col(label).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n__{c}"),
            F.regr_sxx(y, x).alias(f"sxx__{c}"),
            F.regr_syy(y, x).alias(f"syy__{c}"),
            F.regr_sxy(y, x).alias(f"sxy__{c}"),
        ]
    row = clean.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.col(f"n__{c}") >= 2, _pearson(c, label, F.col(f"sxx__{c}"), F.col(f"syy__{c}"), F.col(f"sxy__{c}"))).alias("r"),
            F.col(f"n__{c}").cast("bigint").alias("n"),
        )
        for c in columns
    ])
    return row.select(F.inline(entries))


def pearson_matrix(clean: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair of columns, diagonal included.

    Each pair uses the rows where both columns are present. One pass groups
    rows by their pattern of nulls and sums deviations from the column means
    and their pairwise products (plain sums, cheap to aggregate); the few
    pattern rows are then combined per pair. A first, cheap pass computes the
    means, so the sums are centred and keep their precision.
    """
    cols = list(columns)
    k = len(cols)
    means = clean.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    dev = [F.coalesce(F.col(c).cast("double") - F.lit(float(means[f"m{i}"] or 0.0)), F.lit(0.0)) for i, c in enumerate(cols)]
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    projected = clean.select(mask.alias("_mask"), *[d.alias(f"d{i}") for i, d in enumerate(dev)])
    sums = [F.count(F.lit(1)).alias("n")] + [F.sum(f"d{i}").alias(f"s{i}") for i in range(k)]
    sums += [F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"q{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [f(f"d{i}").alias(f"{n}{i}") for i in range(k) for n, f in (("lo", F.min), ("hi", F.max))]
    by_mask = projected.groupBy("_mask").agg(*sums)
    entries = []
    for i in range(k):
        for j in range(i, k):
            both = (F.col("_mask").bitwiseAND(F.lit((1 << i) | (1 << j)))) == 0
            entries.append(F.when(both, F.struct(
                F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("n").alias("n"),
                F.col(f"s{i}").alias("sa"), F.col(f"s{j}").alias("sb"),
                F.col(f"q{i}_{i}").alias("qaa"), F.col(f"q{j}_{j}").alias("qbb"), F.col(f"q{i}_{j}").alias("qab"),
                F.col(f"lo{i}").alias("la"), F.col(f"hi{i}").alias("ha"), F.col(f"lo{j}").alias("lb"), F.col(f"hi{j}").alias("hb"),
            )))
    per_pair = (
        by_mask.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
        .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "qaa", "qbb", "qab")],
                                *[F.min(c).alias(c) for c in ("la", "lb")], *[F.max(c).alias(c) for c in ("ha", "hb")])
    )
    n = F.col("n")
    sxx = F.col("qaa") - F.col("sa") * F.col("sa") / n
    syy = F.col("qbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("qab") - F.col("sa") * F.col("sb") / n
    varies = (F.col("la") != F.col("ha")) & (F.col("lb") != F.col("hb"))
    r = F.when(
        (n >= 2) & varies,
        F.when(F.col("i") == F.col("j"), F.when(sxx > 0, F.lit(1.0))).otherwise(
            F.when((sxx > 0) & (syy > 0), _clamp(sxy / (F.sqrt(sxx) * F.sqrt(syy))))),
    )
    names = F.array(*[F.lit(c) for c in cols])
    half = per_pair.select("i", "j", r.alias("r"), n.cast("bigint").alias("n"))
    catalog = clean.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(k) for j in range(i, k)
    ])))
    full = catalog.join(F.broadcast(half), ["i", "j"], "left").select(
        "i", "j", "r", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    both_ways = full.unionByName(full.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "r", "n"))
    return both_ways.select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"), "r", "n")


def spearman_matrix(clean: DataFrame, columns: list[str] = CORRELATION_COLUMNS,
                    max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Spearman rho for every ordered pair: Pearson r of average ranks.

    Each pair is ranked over the rows where both columns are present. Rows
    are grouped by their pattern of nulls; pairs whose row sets coincide
    share one ranking. One pass counts each column's values per row set
    (a partially aggregated histogram whose size is the number of distinct
    values); average ranks are computed on those histograms (ties share the
    mean of the ranks they span); a last pass looks them up, or joins them
    where the tables are too large to hold, and sums the products of centred
    ranks per pair.
    """
    cols = list(columns)
    k = len(cols)
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    rows = clean.select(mask.alias("_mask"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    masks = sorted(r[0] for r in rows.select("_mask").distinct().collect())
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row_sets: dict = {}
    for i, j in pairs:
        members = tuple(m for m in masks if not (m >> i) & 1 and not (m >> j) & 1)
        row_sets.setdefault(members, []).append((i, j))
    subsets = [(sid, list(members), ps, sorted({x for p in ps for x in p}))
               for sid, (members, ps) in enumerate(row_sets.items()) if members]
    entries = []
    for sid, members, _, used in subsets:
        inside = F.col("_mask").isin(members)
        for i in used:
            entries.append(F.when(inside, F.struct(F.lit(sid * k + i).alias("g"), F.col(f"v{i}").alias("v"))))
    hist = (rows.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
            .groupBy("g", "v").agg(F.count(F.lit(1)).alias("w")))
    ranks = average_ranks(hist, "g").persist()
    n_ranks = ranks.count()
    small = n_ranks <= max_broadcast_rows and n_ranks * 32 <= MAX_BROADCAST_BYTES
    try:
        found = (_products_by_lookup if small else _products_by_join)(rows, ranks, subsets, k)
    finally:
        ranks.unpersist()
    table = dict.fromkeys(pairs, (None, 0))
    for sid, members, ps, used in subsets:
        n = found[f"n{sid}"] or 0
        for i, j in ps:
            saa, sbb, sab = found[f"s{sid}_{i}_{i}"] or 0, found[f"s{sid}_{j}_{j}"] or 0, found[f"s{sid}_{i}_{j}"]
            rho = 1.0 if i == j else sab / (saa**0.5 * sbb**0.5) if saa > 0 and sbb > 0 else None
            table[i, j] = (max(-1.0, min(1.0, rho)) if n >= 2 and saa > 0 and sbb > 0 else None, int(n))
    both_ways = {(cols[a], cols[b], *v) for (i, j), v in table.items() for a, b in ((i, j), (j, i))}
    return clean.sparkSession.createDataFrame(sorted(both_ways, key=lambda r: r[:2]), "col_a string, col_b string, rho double, n bigint")


def _products_by_lookup(rows: DataFrame, ranks: DataFrame, subsets: list, k: int) -> dict:
    """Sums of products of centred ranks, from rank tables small enough for every task to hold."""
    held = ranks.select("g", "v", (F.col("rank") - (F.col("total") + 1) / 2.0).alias("d")).toPandas().sort_values(["g", "v"])
    tables = {int(g): (t["v"].to_numpy(), t["d"].to_numpy()) for g, t in held.groupby("g")}
    shared = rows.sparkSession.sparkContext.broadcast(tables)

    def multiply(batches):
        total = {}
        for batch in batches:
            for sid, members, _, used in subsets:
                own = batch[batch["_mask"].isin(members)]
                if len(own):
                    centred = np.zeros((len(own), len(used)))
                    for at, i in enumerate(used):
                        values, ranks_of = shared.value[sid * k + i]
                        centred[:, at] = ranks_of[np.searchsorted(values, own[f"v{i}"].to_numpy(float))]
                    n, products = total.get(sid, (0, 0))
                    total[sid] = n + len(own), products + centred.T @ centred
        for sid, _, _, used in subsets:
            if sid in total:
                n, products = total[sid]
                names = [f"s{sid}_{i}_{j}" for i in used for j in used]
                yield pd.DataFrame({"name": [f"n{sid}", *names], "v": [float(n), *products.ravel()]})

    sums = rows.mapInPandas(multiply, "name string, v double").groupBy("name").agg(F.sum("v").alias("v")).collect()
    return {r["name"]: r["v"] for r in sums}


def _products_by_join(rows: DataFrame, ranks: DataFrame, subsets: list, k: int) -> dict:
    """The same sums, with rank tables too large to hold joined column by column."""
    ranked, sums = rows, []
    for sid, members, ps, used in subsets:
        for i in used:
            table = ranks.where(F.col("g") == sid * k + i).select(
                F.col("v").alias(f"v{i}"),
                (F.col("rank") - (F.col("total") + 1) / 2.0).alias(f"d{sid}_{i}"),
            )
            ranked = ranked.join(table, f"v{i}", "left")
        inside = F.col("_mask").isin(members)
        sums.append(F.count_if(inside).alias(f"n{sid}"))
        for i, j in dict.fromkeys([*ps, *((i, i) for i in used)]):
            sums.append(F.sum(F.when(inside, F.col(f"d{sid}_{i}") * F.col(f"d{sid}_{j}"))).alias(f"s{sid}_{i}_{j}"))
    return ranked.agg(*sums).first().asDict()


def average_ranks(hist: DataFrame, group: str) -> DataFrame:
    """Average rank of each distinct value ``v`` (weight ``w``) within ``group``.

    Adds ``rank`` (the mean of the 1-based ranks its ``w`` copies span) and
    ``total`` (the group's weight). The running sum runs over the histogram,
    whose size is the number of distinct values per group.
    """
    running = Window.partitionBy(group).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = F.sum("w").over(running)
    return hist.select(
        group, "v", "w",
        (cum - F.col("w") + (F.col("w") + 1) / 2.0).alias("rank"),
        F.sum("w").over(whole).alias("total"),
    )


def trend_lines(clean: DataFrame, x: str = "ArrDelay", ys: list[str] = ("TaxiOut", "DepDelay")) -> DataFrame:
    """Least-squares line of each ``y`` on ``x``, with OLS standard errors and r²."""
    aggs = []
    for y in ys:
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_count(yc, xc).alias(f"n__{y}"), F.regr_sxx(yc, xc).alias(f"sxx__{y}"),
            F.regr_syy(yc, xc).alias(f"syy__{y}"), F.regr_sxy(yc, xc).alias(f"sxy__{y}"),
            F.regr_avgx(yc, xc).alias(f"mx__{y}"), F.regr_avgy(yc, xc).alias(f"my__{y}"),
        ]
    row = clean.agg(*aggs)
    entries = []
    for y in ys:
        n, sxx, syy, sxy = (F.col(f"{k}__{y}") for k in ("n", "sxx", "syy", "sxy"))
        mx, my = F.col(f"mx__{y}"), F.col(f"my__{y}")
        ok = (n >= 3) & (sxx > 0)
        slope = sxy / sxx
        resid = F.greatest(syy - slope * sxy, F.lit(0.0)) / (n - 2)
        entries.append(F.struct(
            F.lit(y).alias("y"), F.lit(x).alias("x"), n.cast("bigint").alias("n"),
            F.when(ok, slope).alias("slope"),
            F.when(ok, my - slope * mx).alias("intercept"),
            F.when(ok, F.sqrt(resid / sxx)).alias("slope_se"),
            F.when(ok, F.sqrt(resid * (1.0 / n + mx * mx / sxx))).alias("intercept_se"),
            F.when(ok, _clamp(F.try_divide(sxy * sxy, sxx * syy))).alias("r2"),
        ))
    return row.select(F.inline(F.array(*entries)))


def regression_metrics(scored: DataFrame, label: str = "ArrDelay", prediction: str = "prediction",
                       by: list[str] = ()) -> DataFrame:
    """``n, r2, mae, rmse, mse`` of predictions in one pass, for each value of ``by`` if given.

    Rows with a null label or prediction are skipped. ``r2`` is
    ``1 - SSE / SST``, null when the label is constant.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    used = scored.where(y.isNotNull() & p.isNotNull())
    agg = used.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.var_pop(y).alias("var_y"),
    )
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("var_y") > 0, 1.0 - F.col("mse") / F.col("var_y")).alias("r2"),
        "mae",
        F.sqrt("mse").alias("rmse"),
        "mse",
    )


def metrics_row(scored: DataFrame, label: str = "ArrDelay", prediction: str = "prediction") -> dict:
    """:func:`regression_metrics` collected as a dict (one small row)."""
    return regression_metrics(scored, label, prediction).first().asDict()
