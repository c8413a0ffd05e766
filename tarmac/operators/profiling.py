"""Profiles of raw and clean on-time tables.

Each profile is one aggregation pass (partial aggregation on the map side,
so a hot value or airport costs nothing extra) reshaped into a long table
inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.cleaning import REQUIRED_COLUMNS, flown


def table_profile(typed: DataFrame) -> DataFrame:
    """``position, column, type, n_rows``: the schema with the row count on every row."""
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
        )
        for i, f in enumerate(typed.schema.fields)
    ])
    counted = typed.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(entries), "n_rows").select("position", "column", "type", "n_rows")


def _missing(field: T.StructField, markers: list[str]):
    c = F.col(field.name)
    cond = c.isNull()
    if isinstance(field.dataType, T.StringType) and markers:
        cond = cond | F.trim(c).isin(*markers)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        cond = cond | F.isnan(c)
    return cond


def null_profile(raw: DataFrame, markers: list[str] = ("NA",)) -> DataFrame:
    """Missing values per column in one pass: null, a text marker (after
    trimming, case-sensitive) or a floating NaN. ``column, n_missing, n_rows, share``."""
    return unpivot_counts(null_counts(raw, markers), raw.columns)


def null_counts(raw: DataFrame, markers: list[str] = ("NA",)) -> DataFrame:
    """One row ``_n, _m0, _m1, ...``: the row count and the missing count of each column.

    A plain aggregation, so it also runs as a stateful streaming aggregation.
    """
    markers = list(markers)
    return raw.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_missing(f, markers)).alias(f"_m{i}") for i, f in enumerate(raw.schema.fields)],
    )


def unpivot_counts(agg: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of ``_n, _m0, _m1, ...`` into ``column, n_missing, n_rows, share``."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"_m{i}").cast("bigint").alias("n_missing"))
        for i, n in enumerate(names)
    ])
    return agg.select(F.inline(entries), F.col("_n").cast("bigint").alias("n_rows")).select(
        "column", "n_missing", "n_rows",
        F.when(F.col("n_rows") > 0, F.col("n_missing") / F.col("n_rows")).alias("share"),
    )


def distinct_values(raw: DataFrame, column: str = "Origin") -> DataFrame:
    """``value, n_rows`` for each distinct stored value (null included) of one column."""
    return raw.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# (flights column, reference table, its key column) for code validation.
REFERENCE_KEYS = [
    ("Origin", "airports", "iata"),
    ("Dest", "airports", "iata"),
    ("UniqueCarrier", "carriers", "code"),
    ("TailNum", "planes", "tailnum"),
]


def validate_references(raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Codes in flights that match no reference row: ``column, value, n_rows``.

    Each code column is first reduced to its distinct values with counts (a
    partially aggregated shuffle); only those distinct codes are matched
    against the reference keys. The match is a left join kept where no key
    was found: unlike an anti-join, the optimizer does not move it below the
    aggregation, so the reference table (which grows with the data for
    planes) meets distinct codes rather than every flight row.
    """
    parts = []
    for column, table, key in REFERENCE_KEYS:
        counts = raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        known = (tables[table].select(F.col(key).alias("value")).where(F.col("value").isNotNull())
                 .distinct().withColumn("_known", F.lit(True)))
        unknown = counts.join(known, "value", "left").where(F.col("_known").isNull())
        parts.append(unknown.select(F.lit(column).alias("column"), "value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def origin_distance_profile(typed: DataFrame) -> DataFrame:
    """Flown flights per origin and weekday with min / mean / max distance."""
    rows = flown(typed).where(F.col("DayOfWeek").isNotNull())
    return rows.groupBy("Origin", "DayOfWeek").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.min("Distance").alias("min_distance"),
        F.avg("Distance").alias("avg_distance"),
        F.max("Distance").alias("max_distance"),
    )


def approx_distinct_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one pass.

    Rows are unpivoted to ``(column, value as text)`` and one sketch is kept
    per column, so the aggregation buffer stays one sketch wide.
    """
    names = [c for c in clean.columns if c not in ("src_file", "src_line")]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in names
    ])
    long = clean.select(F.inline(entries))
    counted = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct"))
    return counted


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def delay_quantiles_approx(clean: DataFrame, columns: list[str] = ("ArrDelay", "DepDelay", "TaxiOut"),
                           qs: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error at most ``n / accuracy``) in one pass."""
    columns, qs = list(columns), list(qs)
    agg = clean.agg(*[
        F.percentile_approx(c, F.array(*[F.lit(q) for q in qs]), accuracy).alias(f"_q{i}")
        for i, c in enumerate(columns)
    ])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"), F.col(f"_q{i}")[k].cast("int").alias("value"))
        for i, c in enumerate(columns) for k, q in enumerate(qs)
    ])
    return agg.select(F.inline(entries))


def select_by_type(clean: DataFrame, types: list[str] = ("int",), invert: bool = False) -> DataFrame:
    """Columns whose Spark type string is in ``types`` (or, with ``invert``, the others)."""
    wanted = set(types)
    picked = [f.name for f in clean.schema.fields if (f.dataType.simpleString() in wanted) != invert]
    return clean.select(*picked)


def select_model_columns(clean: DataFrame, predictors: list[str] | None = None, rename: bool = True,
                         label: str = "ArrDelay") -> DataFrame:
    """The label first (renamed ``label``), then the predictors in order."""
    if predictors is None:
        numeric = (T.IntegerType, T.DoubleType)
        predictors = [f.name for f in clean.schema.fields
                      if isinstance(f.dataType, numeric) and f.name not in (label, "src_line")]
    unknown = [p for p in predictors if p not in clean.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return clean.select(F.col(label).alias("label" if rename else label), *predictors)


def input_guard(typed: DataFrame, dataset: str = "2004.csv", requested: int = 0) -> DataFrame:
    """Check a run's inputs in one pass: the dataset is a CSV name and the
    requested sample size is within the raw row count."""
    complete = F.col("Cancelled") == 0
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    counts = typed.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.coalesce(complete, F.lit(False))).alias("n_clean"),
    )
    name_ok = ".csv" in dataset
    return counts.select(
        F.lit(dataset).alias("dataset"), F.lit(int(requested)).cast("bigint").alias("requested"),
        F.col("n_raw").cast("bigint").alias("n_raw"), F.col("n_clean").cast("bigint").alias("n_clean"),
        F.lit(name_ok).alias("name_ok"),
        ((F.lit(int(requested)) >= 0) & (F.lit(int(requested)) <= F.col("n_raw"))).alias("size_ok"),
    ).withColumn("ok", F.col("name_ok") & F.col("size_ok"))


def require_inputs(guard: DataFrame) -> dict:
    """Collect the one guard row and stop with an error naming the failed check."""
    row = guard.first().asDict()
    if not row["name_ok"]:
        raise ValueError(f"dataset {row['dataset']!r} is not a .csv name")
    if not row["size_ok"]:
        raise ValueError(f"requested size {row['requested']} is not between 0 and the {row['n_raw']} raw rows")
    return row
