"""Feature engineering for arrival-delay models.

Two forms of every encoding live here:

* Spark ML stages (``Bucketizer``, ``StringIndexer``, ``OneHotEncoder``,
  ``VectorAssembler``, ``MinMaxScaler``), assembled per feature set by
  :func:`feature_stages`, used inside model pipelines and cross-validation;
* DataFrame jobs returning the encodings in long form (one row per row and
  slot), which are what the feature reports return and what is checked.

Fitted state is always small (per-slot ranges, per-route indices, widths)
and comes from aggregations over training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import daypart
from tarmac.operators.joins import join_small
from tarmac.operators.ranking import with_rank
from tarmac.storage import write_table

# Clock edges of the four day parts: night, morning, afternoon, evening.
DAYPART_SPLITS = [-float("inf"), 500.0, 1200.0, 1700.0, float("inf")]

# Clock column -> its day-part index column.
DAYPART_COLUMNS = {
    "CRSDepTime": "CatCRSDepTime",
    "CRSArrTime": "CatCRSArrTime",
    "DepTime": "CatDepTime",
}

# One-hot vector -> the index column it encodes.
ONE_HOT_INPUTS = {
    "HotMonth": "Month",
    "HotDayOfWeek": "DayOfWeek",
    "HotCRSCatDepTime": "CatCRSDepTime",
    "HotCRSCatArrTime": "CatCRSArrTime",
    "HotIndOrigDest": "IndOrigDest",
    "HotDepTime": "CatDepTime",
}

# Named feature sets: predictors of arrival delay, in assembly order.
FEATURE_SETS = {
    "X1": ["DepDelay", "TaxiOut"],
    "X2": ["DepDelay", "TaxiOut", "HotDepTime"],
    "X3": ["DepDelay", "TaxiOut", "HotDayOfWeek", "Speed"],
    "X4": ["DepDelay", "TaxiOut", "HotDayOfWeek", "Speed", "HotMonth"],
    "X5": ["DepDelay", "TaxiOut", "Speed", "HotDepTime", "HotCRSCatArrTime"],
    "X5_readme": ["DepDelay", "TaxiOut", "Speed", "HotDepTime", "HotCRSCatDepTime", "HotCRSCatArrTime"],
    "N3": ["DepDelay", "TaxiOut", "HotIndOrigDest", "HotDepTime"],
    "N4": ["DepDelay", "TaxiOut", "HotDayOfWeek", "HotMonth", "Speed"],
    "N5": ["DepDelay", "TaxiOut", "HotDayOfWeek", "HotIndOrigDest", "Speed"],
    "N6": ["DepDelay", "TaxiOut", "HotIndOrigDest", "Speed", "HotCRSCatDepTime", "HotCRSCatArrTime", "HotDepTime"],
}

# Selections a run can ask for by name.
SET_SELECTIONS = {
    "X1": ["X1"],
    "best": ["X5"],
    "all": ["X1", "X2", "X3", "X4", "X5"],
}

LABEL = "ArrDelay"
KEY = ["src_file", "src_line"]


def feature_set(name_or_columns: str | list[str]) -> list[str]:
    """Predictor columns of a named set, or a custom list as given."""
    if isinstance(name_or_columns, str):
        if name_or_columns not in FEATURE_SETS:
            raise ValueError(f"unknown feature set {name_or_columns!r}")
        return list(FEATURE_SETS[name_or_columns])
    return list(name_or_columns)


def resolve_sets(selection: str | list[str]) -> list[str]:
    """Feature-set names for a selection (``X1``, ``best``, ``all`` or a list)."""
    if isinstance(selection, str):
        if selection in SET_SELECTIONS:
            return list(SET_SELECTIONS[selection])
        feature_set(selection)
        return [selection]
    return list(selection)


# ---------------------------------------------------------------- day parts


def daypart_buckets(clean: DataFrame) -> DataFrame:
    """Key plus the three day-part indices of each row (repeats kept)."""
    return clean.select(
        *KEY, *[daypart(src).alias(dst) for src, dst in DAYPART_COLUMNS.items()]
    )


def daypart_bucketizer() -> Bucketizer:
    """The ML stage form of :func:`daypart_buckets`."""
    return Bucketizer(
        splitsArray=[DAYPART_SPLITS] * len(DAYPART_COLUMNS),
        inputCols=list(DAYPART_COLUMNS),
        outputCols=list(DAYPART_COLUMNS.values()),
    )


# -------------------------------------------------------------- route index


def frequency_index(df: DataFrame, column: str, index_col: str, count_col: str = "n_rows", one_task: int = 1_000_000) -> DataFrame:
    """Distinct values of ``column`` ranked by falling count, ties by value ascending.

    The values are counted once and written, so later uses of the index scan a
    table of distinct values. One task ranks up to ``one_task`` of them; more
    are ranked by range in many.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    counts, order = write_table(counts, "value-counts"), [F.col(count_col).desc(), F.col(column).asc()]
    if counts.count() > one_task:
        return with_rank(counts, *order).withColumn("rank", F.col("rank").cast("double")).withColumnRenamed("rank", index_col)
    return counts.withColumn(index_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("double"))


def route_index(clean: DataFrame) -> DataFrame:
    """``OrigDest, n_rows, IndOrigDest``: routes numbered by falling frequency."""
    return frequency_index(clean, "OrigDest", "IndOrigDest")


def unseen_route_report(split: DataFrame) -> DataFrame:
    """Test-row counts of routes that occur in no training row.

    Both sides are reduced to distinct routes before they are matched (a
    left join kept where no training route was found, which the optimizer
    leaves above the aggregations).
    """
    test_routes = (
        split.where(F.col("split") == "test")
        .groupBy("OrigDest").agg(F.count(F.lit(1)).alias("n_test_rows"))
    )
    train_routes = (split.where(F.col("split") == "train").select("OrigDest").distinct()
                    .withColumn("_seen", F.lit(True)))
    return (test_routes.join(train_routes, "OrigDest", "left").where(F.col("_seen").isNull())
            .select("OrigDest", "n_test_rows"))


def seen_routes_only(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Rows whose route occurs among ``fit_rows`` (what a skipping route index keeps).

    A semi-join against the distinct fitted routes, broadcast when their
    number is within bound.
    """
    routes = fit_rows.select("OrigDest").where(F.col("OrigDest").isNotNull()).distinct()
    return join_small(rows, routes, "OrigDest", how="left_semi", max_rows=2_000_000)


def route_indexer(handle_invalid: str = "skip") -> StringIndexer:
    """ML stage numbering routes by falling frequency; unseen routes skipped by default."""
    return StringIndexer(
        inputCol="OrigDest", outputCol="IndOrigDest",
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
    )


# ------------------------------------------------------------------ one-hot


@dataclass(frozen=True)
class OneHotFit:
    """Fitted one-hot state: a width per vector and the route numbering."""

    widths: dict
    routes: DataFrame  # OrigDest, IndOrigDest (training routes)


def fit_one_hot(train: DataFrame) -> OneHotFit:
    """Widths from training rows: largest value + 1 for Month and DayOfWeek,
    4 for day parts, the number of training routes for the route vector."""
    routes = route_index(train).select("OrigDest", "IndOrigDest").persist()
    stats = train.agg(
        F.max("Month").alias("m"), F.max("DayOfWeek").alias("d"),
        F.countDistinct("OrigDest").alias("r"),
    ).first()
    widths = {
        "HotMonth": int(stats["m"]) + 1 if stats["m"] is not None else 0,
        "HotDayOfWeek": int(stats["d"]) + 1 if stats["d"] is not None else 0,
        "HotCRSCatDepTime": 4,
        "HotCRSCatArrTime": 4,
        "HotIndOrigDest": int(stats["r"]),
        "HotDepTime": 4,
    }
    return OneHotFit(widths, routes)


def apply_one_hot(rows: DataFrame, fit: OneHotFit, drop_unseen_routes: bool = True) -> DataFrame:
    """Add the day-part indices, ``IndOrigDest`` and every one-hot value index.

    A one-hot value is represented by its hot slot (an int), or null for an
    all-zero vector (a value at or beyond the fitted width). Rows on routes
    the fit never saw are removed (the default) or kept with a null route slot.
    """
    how = "inner" if drop_unseen_routes else "left"
    with_parts = rows.select("*", *[daypart(s).alias(d) for s, d in DAYPART_COLUMNS.items()])
    indexed = join_small(with_parts, fit.routes, "OrigDest", how=how, max_rows=2_000_000)
    hot = []
    for vec, src in ONE_HOT_INPUTS.items():
        v = F.col(src).cast("int")
        hot.append(F.when((v >= 0) & (v < fit.widths[vec]), v).alias(vec))
    return indexed.select("*", *hot)


def one_hot_long(encoded: DataFrame, widths: dict) -> DataFrame:
    """Long form: ``src_file, src_line, vector, width, hot`` per row and vector."""
    entries = F.array(*[
        F.struct(F.lit(vec).alias("vector"), F.lit(int(widths[vec])).alias("width"), F.col(vec).alias("hot"))
        for vec in ONE_HOT_INPUTS
    ])
    return encoded.select(*KEY, F.inline(entries))


def one_hot_encoder(columns: list[str]) -> OneHotEncoder:
    """ML stage for the one-hot vectors in ``columns``; unseen values become all zeros."""
    return OneHotEncoder(
        inputCols=[ONE_HOT_INPUTS[c] for c in columns], outputCols=list(columns),
        handleInvalid="keep", dropLast=True,
    )


# -------------------------------------------------------- generic encoders


def encode_categoricals(
    rows: DataFrame,
    categoricals: list[str] = ("Origin", "Dest"),
    numerics: list[str] = ("DepDelay", "TaxiOut"),
) -> DataFrame:
    """Index and one-hot encode string columns, then append numeric columns.

    Each categorical is indexed on all input rows by falling frequency (ties
    by value); its vector has ``distinct - 1`` slots, the last index being all
    zeros. Output is long form, one row per row and non-zero slot, with slots
    counted across the whole assembled vector.
    """
    categoricals, numerics = list(categoricals), list(numerics)
    indexed = rows
    widths = {}
    for c in categoricals:
        idx = frequency_index(rows, c, f"_idx_{c}", count_col=f"_n_{c}").select(c, f"_idx_{c}")
        widths[c] = max(idx.count() - 1, 0)
        indexed = join_small(indexed, idx, c, how="left", max_rows=2_000_000)
    entries = []
    offset = 0
    for c in categoricals:
        i = F.col(f"_idx_{c}").cast("int")
        entries.append(F.when(i < widths[c], F.struct((i + offset).alias("slot"), F.lit(1.0).alias("value"))))
        offset += widths[c]
    for c in numerics:
        v = F.col(c).cast("double")
        entries.append(F.when(v != 0, F.struct(F.lit(offset).alias("slot"), v.alias("value"))))
        offset += 1
    kept = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return indexed.select(*KEY, F.inline(kept))


def label_index(clean: DataFrame, column: str = "DepDelay", output: str = "DepDelayIndex") -> DataFrame:
    """Frequency-ranked class numbers of a numeric column, values compared as text.

    ``output`` names the index column a pipeline would add; it must differ from
    every existing column (overwriting the label is refused).
    """
    if output in clean.columns:
        raise ValueError(f"output column {output!r} already exists")
    text = clean.select(F.col(column).cast("string").alias("_text"))
    ranked = frequency_index(text, "_text", "idx")
    return ranked.select(F.col("_text").cast("int").alias("value"), "n_rows", "idx")


# --------------------------------------------------------------- assembly


def needs(columns: list[str]) -> tuple[bool, bool, list[str]]:
    """(needs day parts, needs route index, one-hot vectors) of a predictor list."""
    hots = [c for c in columns if c in ONE_HOT_INPUTS]
    parts = any(ONE_HOT_INPUTS[c] in DAYPART_COLUMNS.values() for c in hots)
    route = "HotIndOrigDest" in hots
    return parts, route, hots


def feature_stages(
    columns: list[str],
    scaled: bool = False,
    route_filter: bool = False,
    features_col: str = "features",
) -> list:
    """Spark ML stages that turn clean rows into a feature vector.

    Only the stages a predictor list needs are built. With ``route_filter``
    the route indexer is always included, so rows on routes unseen at fit
    time are skipped even when the route is not a predictor. With
    ``scaled`` the assembled vector is min-max scaled into ``features_col``.
    """
    parts, route, hots = needs(columns)
    stages = []
    if parts:
        stages.append(daypart_bucketizer())
    if route or route_filter:
        stages.append(route_indexer("skip"))
    if hots:
        stages.append(one_hot_encoder(hots))
    raw_col = "raw_features" if scaled else features_col
    stages.append(VectorAssembler(inputCols=list(columns), outputCol=raw_col, handleInvalid="skip"))
    if scaled:
        stages.append(MinMaxScaler(inputCol=raw_col, outputCol=features_col))
    return stages


def fit_features(
    train: DataFrame, columns: list[str], scaled: bool = False, route_filter: bool = False
) -> PipelineModel:
    """Fit the feature stages of a predictor list on training rows."""
    return Pipeline(stages=feature_stages(columns, scaled, route_filter)).fit(train)


def vector_long(df: DataFrame, vector_col: str = "features", extra: list[str] = ()) -> DataFrame:
    """Flatten a vector column: one row per row and slot, zeros included."""
    return df.select(
        *KEY, *extra, F.posexplode(vector_to_array(vector_col)).alias("slot", "value")
    ).select(*KEY, *extra, F.col("slot").cast("int").alias("slot"), "value")


def assemble_features(split: DataFrame, set_name: str | list[str] = "X1") -> DataFrame:
    """Long-form assembled vectors of every clean row, one-hot fitted on training rows.

    Rows with a null in a used column, or on a route unseen in training, are
    left out, whether or not the set uses the route.
    """
    train = split.where(F.col("split") == "train")
    model = fit_features(train, feature_set(set_name))
    return vector_long(model.transform(seen_routes_only(split, train)))


def term_names(columns: list[str], transformed: DataFrame, vector_col: str = "features") -> list[str]:
    """Slot names: a scalar column's own name, ``column_k`` for slot k of a vector."""
    widths = vector_widths(transformed, columns)
    names = []
    for c in columns:
        if c in widths:
            names += [f"{c}_{k}" for k in range(widths[c])]
        else:
            names.append(c)
    return names


def vector_widths(transformed: DataFrame, columns: list[str]) -> dict:
    """Widths of the vector-valued columns in ``columns``, from schema metadata."""
    widths = {}
    for field in transformed.schema.fields:
        if field.name in columns and field.name in ONE_HOT_INPUTS:
            attrs = field.metadata.get("ml_attr", {})
            n = attrs.get("num_attrs")
            if n is None:
                n = sum(len(v) for v in attrs.get("attrs", {}).values())
            widths[field.name] = int(n)
    return widths


def minmax_long(vectors: DataFrame, fit_rows) -> DataFrame:
    """Min-max scale long-form vectors with per-slot ranges from ``fit_rows``.

    ``fit_rows`` is a boolean column choosing the rows that define the
    ranges. A constant slot maps to 0.5; values outside the range are not
    clipped. The per-slot ranges are a small aggregate joined back.
    """
    ranges = vectors.where(fit_rows).groupBy("slot").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    joined = join_small(vectors, ranges, "slot", how="inner", max_rows=1_000_000)
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(span != 0, (F.col("value") - F.col("_lo")) / span).otherwise(F.lit(0.5))
    return joined.withColumn("value", scaled).drop("_lo", "_hi")


def vector_index(clean: DataFrame, columns: list[str] = ("DepDelay", "TaxiOut", "DayOfWeek"),
                 max_categories: int = 20) -> DataFrame:
    """Category codes for the slots with at most ``max_categories`` distinct values.

    A value's code is its position in ascending order, except that 0.0 (when
    present) takes code 0 and the rest follow from 1.
    """
    columns = list(columns)
    entries = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(columns)
    ])
    distinct = clean.select(F.inline(entries)).where(F.col("value").isNotNull()).distinct()
    per_slot = distinct.groupBy("slot").agg(F.count(F.lit(1)).alias("_k"))
    categorical = distinct.join(per_slot.where(F.col("_k") <= int(max_categories)), "slot")
    zero_first = Window.partitionBy("slot").orderBy((F.col("value") != 0).asc(), F.col("value").asc())
    return categorical.select(
        F.col("slot").cast("int").alias("slot"), "value",
        (F.row_number().over(zero_first) - 1).cast("double").alias("code"),
    )
