"""How far new flights differ from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import REQUIRED_COLUMNS

CODES = ["Origin", "Dest"]


def column_drift(known: DataFrame, new: DataFrame, columns: list[str] = tuple(REQUIRED_COLUMNS), codes: list[str] = tuple(CODES)) -> DataFrame:
    """Compare each column's values of both tables: missing and unseen shares and the distance of the distributions.

    The distance is the largest gap between the cumulative shares of numbers
    (Kolmogorov-Smirnov), or the total variation of ``codes``. Rows are counted
    by value first, so all that follows is as small as the columns' domains.
    Shares of a side without rows, and comparisons with one without values, are null.
    """

    def values(rows: DataFrame, side: str) -> DataFrame:
        cells = [
            F.struct(
                F.lit(c).alias("column"),
                (F.lit(None) if c in codes else F.col(c)).cast("double").alias("number"),
                (F.col(c) if c in codes else F.lit(None)).cast("string").alias("code"),
            )
            for c in columns
        ]
        count = F.count(F.lit(1))
        return rows.select(F.inline(F.array(*cells))).groupBy("column", "number", "code").agg(
            *((count if side == s else F.lit(0).cast("long")).alias(s) for s in ("n_known", "n_new"))
        )

    # A count of zero for each column, so that empty tables still give a row for it.
    none = known.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, columns))).alias("column"), F.lit(None).cast("double").alias("number"),
        F.lit(None).cast("string").alias("code"), F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("n_new"),
    )
    counts = values(known, "n_known").unionByName(values(new, "n_new")).unionByName(none)
    counts = counts.groupBy("column", "number", "code").agg(F.sum("n_known").alias("n_known"), F.sum("n_new").alias("n_new"))

    present = F.coalesce(F.col("number").isNotNull() | F.col("code").isNotNull(), F.lit(False))
    whole, so_far = Window.partitionBy("column"), Window.partitionBy("column").orderBy("number")
    share = lambda side, window: F.try_divide(F.sum(F.when(present, F.col(side))).over(window), F.sum(F.when(present, F.col(side))).over(whole))
    own = lambda side: F.try_divide(F.col(side), F.sum(F.when(present, F.col(side))).over(whole))
    gaps = counts.select(
        "column", "n_known", "n_new", present.alias("present"),
        F.abs(share("n_known", so_far) - share("n_new", so_far)).alias("gap"),
        F.abs(own("n_known") - own("n_new")).alias("difference"),
    )
    total = lambda side, *where: F.sum(F.when(F.expr(" AND ".join(where)), F.col(side)).otherwise(0))
    drift = gaps.groupBy("column").agg(
        F.try_divide(total("n_known", "NOT present"), F.sum("n_known")).alias("known_null_share"),
        F.try_divide(total("n_new", "NOT present"), F.sum("n_new")).alias("new_null_share"),
        F.try_divide(total("n_new", "present", "n_known = 0"), total("n_new", "present")).alias("unseen_share"),
        F.max(F.when(F.col("present"), F.col("gap"))).alias("_gap"),
        (F.sum(F.when(F.col("present"), F.col("difference"))) / 2).alias("_variation"),
    )
    # Unseen codes alone make up that much of the variation; rounding must not put it below.
    distance = F.when(F.col("column").isin(*codes), F.least(F.greatest("_variation", "unseen_share"), F.lit(1.0))).otherwise(F.col("_gap"))
    comparable = F.col("_gap").isNotNull() | F.col("_variation").isNotNull()
    return drift.select(
        "column", "known_null_share", "new_null_share",
        F.when(comparable, F.col("unseen_share")).alias("unseen_share"), F.when(comparable, distance).alias("distance"),
    )
