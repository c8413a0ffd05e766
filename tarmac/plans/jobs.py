"""One job per report or study of on-time data.

Every function takes ``(spark, folder, **parameters)``, where ``folder``
holds the delivered tables as Parquet, and returns a DataFrame. Defaults
are those of the delay study.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.operators import checks, forecast, history, models, profiling, sampling, selection, stats, tuning
from tarmac.operators.cleaning import clean_flights_keeping
from tarmac.operators.cleaning import retention_report as _retention
from tarmac.operators.fixed_effects import absorbed_ols_scan
from tarmac.plans.export import export_features as _export
from tarmac.plans.export import export_sparse_features as _export_sparse
from tarmac.operators.joins import join_small
from tarmac.storage import new_path, reuse_or_write, write_table
from tarmac.plans.study import (
    RULES,
    flights_fingerprint,
    reference_table,
    clean_table,
    persisted_split,
    raw_flights,
    test_rows,
    training_rows,
    typed_flights,
    written_clean_table,
)

# ----------------------------------------------------------- load and clean


def load_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line, numeric columns typed as int, bound by name."""
    return typed_flights(spark, folder)


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The clean modelling table, written to the work folder."""
    return written_clean_table(spark, folder)


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flown rows before and after the completeness filter."""
    return _retention(typed_flights(spark, folder))


def deduplicated_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw lines without those that were loaded twice."""
    return history.deduplicated_flights(typed_flights(spark, folder))


def delivery_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its last flight each delivered file was loaded."""
    return history.delivery_lag_report(typed_flights(spark, folder))


def quarantine_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines that can't be right, with the reasons; they and the sound lines are written to a table each."""
    return checks.quarantine_flights(raw_flights(spark, folder), reference_table(spark, folder, "airports"))


def delay_spread_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport the late flights that began there and the lateness they passed on."""
    return history.delay_spread_report(typed_flights(spark, folder))


# ------------------------------------------------------------- the baseline


def x1_linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """How well departure delay and taxi-out time predict arrival delay.

    One least-squares fit on training rows, scored on every test row:
    ``n_test, intercept, b_dep_delay, b_taxi_out, r2, mae, rmse``.
    """
    split = persisted_split(spark, folder)
    model, terms = models.linear_regression(training_rows(split), "X1")
    est = {r["term"]: r["estimate"] for r in terms.collect()}
    scored = models.score_with_estimates(test_rows(split), est)
    m = stats.regression_metrics(scored)
    return m.select(
        F.col("n").alias("n_test"),
        F.lit(est["intercept"]).alias("intercept"),
        F.lit(est["DepDelay"]).alias("b_dep_delay"),
        F.lit(est["TaxiOut"]).alias("b_taxi_out"),
        "r2", "mae", "rmse",
    )


# ----------------------------------------------------------------- profiles


def input_guard(spark: SparkSession, folder: str, dataset: str = "2004.csv", requested: int = 0) -> DataFrame:
    """The run's input check as one row; raises an error where a check fails."""
    guard = profiling.input_guard(typed_flights(spark, folder), dataset, requested)
    profiling.require_inputs(guard)
    return guard


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Schema of the typed raw table with its row count."""
    return profiling.table_profile(typed_flights(spark, folder))


def null_profile(spark: SparkSession, folder: str, markers: list[str] = ("NA",)) -> DataFrame:
    """Missing values per column of the raw table, as stored."""
    return profiling.null_profile(raw_flights(spark, folder), markers)


def distinct_values(spark: SparkSession, folder: str, column: str = "Origin") -> DataFrame:
    """Distinct stored values of one raw column with their row counts."""
    return profiling.distinct_values(raw_flights(spark, folder), column)


def validate_references(spark: SparkSession, folder: str) -> DataFrame:
    """Airport, carrier and tail-number codes in flights that no reference row knows."""
    tables = {name: reference_table(spark, folder, name) for name in ("airports", "carriers", "planes")}
    return profiling.validate_references(raw_flights(spark, folder), tables)


def origin_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Flown flights and trip distances per origin airport and weekday."""
    return profiling.origin_distance_profile(typed_flights(spark, folder))


def carrier_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Flown flights and delays per carrier, with its name."""
    return history.carrier_delay_profile(typed_flights(spark, folder), reference_table(spark, folder, "carriers"))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per clean-table column."""
    return profiling.approx_distinct_counts(clean_table(spark, folder))


def delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of arrival delay, departure delay and taxi-out time."""
    return profiling.delay_quantiles_approx(clean_table(spark, folder))


def select_by_type(spark: SparkSession, folder: str, types: list[str] = ("int",), invert: bool = False) -> DataFrame:
    """Clean-table columns of the given Spark types."""
    return profiling.select_by_type(clean_table(spark, folder), types, invert)


def select_model_columns(spark: SparkSession, folder: str, predictors: list[str] | None = None,
                         rename: bool = True) -> DataFrame:
    """The label and the predictors of the clean table."""
    return profiling.select_model_columns(clean_table(spark, folder), predictors, rename)


# ------------------------------------------------------- samples and splits


def train_test_split(spark: SparkSession, folder: str, train_pct: int = 75, seed: int = 1234) -> DataFrame:
    """Clean rows marked train/test with folds, persisted to the work folder."""
    return persisted_split(spark, folder, train_pct, seed)


def capped_split(spark: SparkSession, folder: str, size: int = 0, train_pct: int = 75,
                 seed: int = 1234) -> DataFrame:
    """Training and test sets of a requested total size drawn uniformly."""
    return sampling.capped_split(clean_table(spark, folder), size, train_pct, seed)


def fraction_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Clean rows kept independently with probability ``fraction``."""
    return sampling.fraction_sample(clean_table(spark, folder), fraction, seed)


def fixed_size_sample(spark: SparkSession, folder: str, n: int = 5000, seed: int = 1) -> DataFrame:
    """Exactly ``n`` clean rows drawn uniformly without replacement."""
    return sampling.fixed_size_sample(clean_table(spark, folder), n, seed)


def preview_rows(spark: SparkSession, folder: str, n: int = 20, columns: list[str] | None = None) -> DataFrame:
    """The first clean rows in key order."""
    return sampling.preview_rows(clean_table(spark, folder), n, columns)


# --------------------------------------------------------------- statistics


def label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of arrival delay with each int column."""
    return stats.label_correlation(clean_table(spark, folder))


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlations of the clean numeric columns."""
    return stats.pearson_matrix(written_clean_table(spark, folder))


def sample_correlation_matrix(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Pearson correlations estimated on a seeded 10% sample."""
    return stats.pearson_matrix(sampling.fraction_sample(clean_table(spark, folder), fraction, seed))


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Spearman rank correlations of the clean numeric columns."""
    return stats.spearman_matrix(written_clean_table(spark, folder))


def trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares lines of taxi-out and departure delay on arrival delay."""
    return stats.trend_lines(clean_table(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of departure delay taken as a prediction of arrival delay."""
    clean = clean_table(spark, folder)
    return stats.regression_metrics(clean.select("ArrDelay", F.col("DepDelay").alias("prediction")))


# ----------------------------------------------------------------- features


def delay_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Delay record of each clean flight's origin and route up to the day before."""
    return history.delay_history_features(typed_flights(spark, folder))


def inbound_delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay of the flight that brought each flight's aircraft in."""
    return history.inbound_delay_features(typed_flights(spark, folder))


def daypart_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Day parts of the scheduled and actual clock times of clean rows."""
    return feat.daypart_buckets(clean_table(spark, folder))


def route_index(spark: SparkSession, folder: str) -> DataFrame:
    """Routes numbered by falling frequency."""
    return feat.route_index(clean_table(spark, folder))


def unseen_route_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows on routes no training row has."""
    return feat.unseen_route_report(persisted_split(spark, folder))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form one-hot values of every clean row, fitted on training rows."""
    split = persisted_split(spark, folder)
    fit = feat.fit_one_hot(training_rows(split))
    return feat.one_hot_long(feat.apply_one_hot(split, fit), fit.widths)


def encode_categoricals(spark: SparkSession, folder: str, categoricals: list[str] = ("Origin", "Dest"),
                        numerics: list[str] = ("DepDelay", "TaxiOut")) -> DataFrame:
    """Indexed and one-hot encoded airports plus numeric slots, long form."""
    rows = clean_with(spark, folder, list(categoricals))
    return feat.encode_categoricals(rows, categoricals, numerics)


def clean_with(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    """Clean rows with some raw columns (such as Origin and Dest) kept as stored."""
    return clean_flights_keeping(typed_flights(spark, folder), extra)


def label_index(spark: SparkSession, folder: str, column: str = "DepDelay", output: str = "DepDelayIndex") -> DataFrame:
    """Frequency-ranked class numbers of a numeric column, compared as text."""
    return feat.label_index(clean_table(spark, folder), column, output)


def assemble_features(spark: SparkSession, folder: str, set_name: str = "X1") -> DataFrame:
    """Long-form assembled feature vectors of clean rows."""
    return feat.assemble_features(persisted_split(spark, folder), set_name)


def minmax_scale(spark: SparkSession, folder: str, set_name: str = "X1") -> DataFrame:
    """Feature slots scaled with training ranges, long form with the split."""
    split = persisted_split(spark, folder)
    vectors = feat.vector_long(
        feat.fit_features(training_rows(split), feat.feature_set(set_name))
        .transform(feat.seen_routes_only(split, training_rows(split))), extra=["split"]
    )
    return feat.minmax_long(vectors, F.col("split") == "train").select(
        "src_file", "src_line", "split", "slot", "value"
    )


def vector_index(spark: SparkSession, folder: str, max_categories: int = 20) -> DataFrame:
    """Category codes of the low-cardinality slots of DepDelay, TaxiOut, DayOfWeek."""
    return feat.vector_index(clean_table(spark, folder), max_categories=max_categories)


def fit_apply_features(spark: SparkSession, folder: str, set_name: str = "X5", scaled: bool = True) -> DataFrame:
    """Feature steps fitted on training rows and applied to test rows, long form."""
    split = persisted_split(spark, folder)
    columns = feat.feature_set(set_name)
    train, test = training_rows(split), test_rows(split)
    model = feat.fit_features(train, columns, scaled=scaled)
    if "HotIndOrigDest" not in columns:
        test = feat.seen_routes_only(test, train)
    return feat.vector_long(model.transform(test))


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """First two principal components of eleven unscaled predictors."""
    rows = models.pca_rows(typed_flights(spark, folder))
    loadings = models.fit_components(rows)
    return models.project(rows, loadings).select("src_file", "src_line", "ArrDelay", "pc1", "pc2")


# ------------------------------------------------------------------- models


def linear_regression(spark: SparkSession, folder: str, set_name: str = "X1") -> DataFrame:
    """Ordinary least-squares estimates on training rows."""
    _, terms = models.linear_regression(training_rows(persisted_split(spark, folder)), set_name)
    return terms


def regularized_regression(spark: SparkSession, folder: str, set_name: str = "X1", lam: float = 0.1,
                           alpha: float = 0.0, intercept: bool = True) -> DataFrame:
    """Penalized least-squares estimates on training rows."""
    _, terms = models.regularized_regression(training_rows(persisted_split(spark, folder)), set_name,
                                             lam, alpha, intercept)
    return terms


def generalized_linear(spark: SparkSession, folder: str, set_name: str = "X1") -> DataFrame:
    """Gaussian GLM estimates with standard errors and p-values."""
    return models.generalized_linear(training_rows(persisted_split(spark, folder)), set_name)


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the training least-squares fit, with percentage error."""
    split = persisted_split(spark, folder)
    _, terms = models.linear_regression(training_rows(split), "X1")
    est = {r["term"]: r["estimate"] for r in terms.collect()}
    return models.score_with_estimates(test_rows(split), est)


def linear_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates with training RMSE, MAE and R-squared."""
    return models.linear_summary(training_rows(persisted_split(spark, folder)), "X1")


def _tree_job(spark, folder, kind, set_name, **params):
    split = persisted_split(spark, folder)
    model = models.fit_tree(training_rows(split), set_name, kind, **params)
    return models.predictions(model, test_rows(split))


def decision_tree(spark: SparkSession, folder: str, set_name: str = "X1", max_depth: int = 5,
                  max_bins: int = 32, seed: int = 1234) -> DataFrame:
    """Regression-tree predictions for test rows."""
    return _tree_job(spark, folder, "dt", set_name, max_depth=max_depth, max_bins=max_bins, seed=seed)


def random_forest(spark: SparkSession, folder: str, set_name: str = "X1", num_trees: int = 20,
                  max_depth: int = 5, max_bins: int = 32, seed: int = 1234) -> DataFrame:
    """Random-forest predictions for test rows."""
    return _tree_job(spark, folder, "rf", set_name, num_trees=num_trees, max_depth=max_depth,
                     max_bins=max_bins, seed=seed)


def gradient_boosting(spark: SparkSession, folder: str, set_name: str = "X1", rounds: int = 10,
                      step: float = 0.1, max_depth: int = 5, max_bins: int = 32, seed: int = 1234) -> DataFrame:
    """Gradient-boosted tree predictions for test rows."""
    return _tree_job(spark, folder, "gbt", set_name, rounds=rounds, step=step, max_depth=max_depth,
                     max_bins=max_bins, seed=seed)


def component_split(spark: SparkSession, folder: str, train_pct: int = 70, seed: int = 1234) -> DataFrame:
    """Rows of the component studies split by key hash, written once."""
    rows = models.pca_rows(typed_flights(spark, folder))
    return write_table(sampling.train_test_split(rows, train_pct, seed), "component_split")


def factorization_machine(spark: SparkSession, folder: str, factor_size: int = 8, step: float = 0.001,
                          seed: int = 1234) -> DataFrame:
    """Factorization-machine predictions for the 30% test rows."""
    split = component_split(spark, folder)
    model = models.fit_factorization_machine(training_rows(split), factor_size, step, seed)
    return models.predictions(model, test_rows(split))


def pca_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of arrival delay on two components fitted on training rows."""
    split = component_split(spark, folder)
    _, terms = models.fit_pca_regression(training_rows(split))
    return terms


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the default tree fits and the factorization machine's weights."""
    split = persisted_split(spark, folder)
    train = training_rows(split)
    rows = []
    rows += models.tree_summary("decision_tree", models.fit_tree(train, "X1", "dt").stages[-1])
    rows += models.tree_summary("random_forest", models.fit_tree(train, "X1", "rf").stages[-1])
    rows += models.tree_summary("gradient_boosting", models.fit_tree(train, "X1", "gbt").stages[-1])
    fm = models.fit_factorization_machine(training_rows(component_split(spark, folder)))
    rows += models.fm_summary("factorization_machine", fm.stages[-1])
    return spark.createDataFrame(rows, "model string, attribute string, value double")


# ------------------------------------------------------- tuning and comparison


def _cv_job(spark, folder, family, set_name, parallelism, columns):
    split = persisted_split(spark, folder)
    grid, make = tuning.FAMILIES[family]
    rows = tuning.cross_validate(training_rows(split), set_name, grid, make, parallelism=parallelism)
    return spark.createDataFrame([tuple(r[c] for c in [n for n, _ in columns]) for r in rows],
                                 ", ".join(f"{n} {t}" for n, t in columns))


def cv_linear(spark: SparkSession, folder: str, set_name: str = "X1", parallelism: int | None = None) -> DataFrame:
    """3-fold cross-validation of penalized linear regression over eight grid points."""
    cols = [("reg_param", "double"), ("intercept", "boolean"), ("alpha", "double"),
            ("avg_rmse", "double"), ("chosen", "boolean")]
    return _cv_job(spark, folder, "LR", set_name, parallelism, cols)


def cv_decision_tree(spark: SparkSession, folder: str, set_name: str = "X1", parallelism: int | None = None) -> DataFrame:
    """3-fold cross-validation of a regression tree over depth and bins."""
    cols = [("max_depth", "int"), ("max_bins", "int"), ("avg_rmse", "double"), ("chosen", "boolean")]
    return _cv_job(spark, folder, "DT", set_name, parallelism, cols)


def cv_gradient_boosting(spark: SparkSession, folder: str, set_name: str = "X1", parallelism: int | None = None) -> DataFrame:
    """3-fold cross-validation of gradient-boosted trees over depth and bins."""
    cols = [("max_depth", "int"), ("max_bins", "int"), ("avg_rmse", "double"), ("chosen", "boolean")]
    return _cv_job(spark, folder, "GBR", set_name, parallelism, cols)


def cv_random_forest(spark: SparkSession, folder: str, set_name: str = "X1", parallelism: int | None = None) -> DataFrame:
    """3-fold cross-validation of a random forest over depth, bins and tree count."""
    cols = [("max_depth", "int"), ("max_bins", "int"), ("num_trees", "int"), ("avg_rmse", "double"),
            ("chosen", "boolean")]
    return _cv_job(spark, folder, "RF", set_name, parallelism, cols)


def custom_grid_tuning(spark: SparkSession, folder: str, family: str = "GBR", set_name: str = "X1",
                       grid: dict[str, list] | None = None, parallelism: int | None = None) -> DataFrame:
    """Cross-validation of a model family over a grid of the caller's choice.

    ``grid`` maps parameters to values; points are numbered with the last
    parameter varying fastest. Other parameters keep the family's defaults.
    """
    points = tuning.grid_points(family, grid or {"max_depth": [2, 10], "max_bins": [10, 20]})
    rows = tuning.cross_validate(training_rows(persisted_split(spark, folder)), set_name,
                                 [tuning.DEFAULTS[family] | p for p in points], tuning.FAMILIES[family][1],
                                 parallelism=parallelism)
    return spark.createDataFrame(
        [(i, name, float(value), r["avg_rmse"], r["chosen"])
         for i, (p, r) in enumerate(zip(points, rows), 1) for name, value in p.items()],
        "point int, parameter string, value double, avg_rmse double, chosen boolean",
    )


def holdout_tuning(spark: SparkSession, folder: str, set_name: str = "X1", parallelism: int | None = None) -> DataFrame:
    """Linear regression tuned on one 75/25 validation split of the training rows."""
    split = persisted_split(spark, folder)
    rows = tuning.holdout_validate(training_rows(split), set_name, parallelism=parallelism)
    names = ["reg_param", "intercept", "alpha", "max_iter", "validation_rmse", "chosen"]
    return spark.createDataFrame(
        [tuple(r[n] for n in names) for r in rows],
        "reg_param double, intercept boolean, alpha double, max_iter int, validation_rmse double, chosen boolean",
    )


def _comparison(spark, split, sets, models_, parallelism):
    rows = tuning.compare_models(training_rows(split), test_rows(split), feat.resolve_sets(sets),
                                 tuning.resolve_models(models_), parallelism)
    return spark.createDataFrame([tuple(r[c] for c in ("feature_set", "model", "r2", "mae", "rmse")) for r in rows],
                                 tuning.COMPARISON_SCHEMA)


def comparison_table(spark: SparkSession, folder: str, sets="all", models_="all",
                     parallelism: int | None = None) -> DataFrame:
    """The model comparison as a table in the work folder, computed once per input.

    Each feature set and model is written when it is ready, so a stopped
    comparison goes on where it was, and the best-model and metric reports
    read the same tables instead of tuning every family again.
    """
    split, source = persisted_split(spark, folder), flights_fingerprint(spark, folder)

    def part(pick: tuple[str, str]) -> DataFrame:
        key = repr(("comparison", RULES, source, *pick))
        return reuse_or_write(spark, "comparison", key,
                              lambda: _comparison(spark, split, [pick[0]], [pick[1]], parallelism).coalesce(1))

    # Two at a time: while one ends with few fits left, the other keeps the cores busy.
    with ThreadPoolExecutor(2) as pool:
        parts = list(pool.map(part, product(feat.resolve_sets(sets), tuning.resolve_models(models_))))
    return reduce(DataFrame.unionByName, parts)


def compare_models(spark: SparkSession, folder: str, sets: str | list[str] = "all",
                   models_: str | list[str] = "all", parallelism: int | None = None) -> DataFrame:
    """Every family tuned on every feature set, refitted and scored on test rows."""
    return comparison_table(spark, folder, sets, models_, parallelism)


def best_model(spark: SparkSession, folder: str, sets: str | list[str] = "all",
               models_: str | list[str] = "all", parallelism: int | None = None) -> DataFrame:
    """The compared model and feature set with the highest test R-squared."""
    return tuning.best_model(comparison_table(spark, folder, sets, models_, parallelism))


def metric_pivot(spark: SparkSession, folder: str, sets: str | list[str] = "all",
                 models_: str | list[str] = "all", parallelism: int | None = None) -> DataFrame:
    """Comparison results laid out as feature set by model tables."""
    return tuning.metric_pivot(comparison_table(spark, folder, sets, models_, parallelism))


# Feature sets of the plain least-squares scan, route sets included.
SCAN_SETS = ["X1", "X2", "N3", "N4", "N5", "N6"]


def linear_feature_set_scan(spark: SparkSession, folder: str, sets: list[str] = tuple(SCAN_SETS)) -> DataFrame:
    """Exact least squares on each feature set (route sets included), scored on the same test rows.

    Those have a speed, and a route on which a training row has one.
    """
    split = persisted_split(spark, folder)
    routes = training_rows(split).where("Speed IS NOT NULL").select("OrigDest").distinct()
    test = join_small(test_rows(split).where("Speed IS NOT NULL"), routes, "OrigDest", "left_semi")
    rows = absorbed_ols_scan(training_rows(split), test, {s: feat.feature_set(s) for s in sets})
    return spark.createDataFrame(
        [(r["feature_set"], r["n"], r["r2"], r["mae"], r["rmse"]) for r in rows],
        "feature_set string, n_test bigint, r2 double, mae double, rmse double",
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's flights predicted by a fit on all earlier months."""
    return forecast.walk_forward_backtest(typed_flights(spark, folder))


def predeparture_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The latest year's delays predicted before departure, beside a prediction at take-off."""
    return forecast.predeparture_forecast(write_table(forecast.forecast_rows(typed_flights(spark, folder)), "forecast-rows"))


def forecast_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the month-by-month forecasts per carrier, airport, weekday and day part."""
    return forecast.forecast_error_profile(typed_flights(spark, folder))


def late_arrival_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For each flight of the latest year the probability, known before departure, of arriving late."""
    return forecast.late_arrival_risk(write_table(forecast.forecast_rows(typed_flights(spark, folder)), "forecast-rows"))


def select_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """The predictors of arrival delay in the order in which they help most."""
    return selection.select_predictors(selection.selection_rows(typed_flights(spark, folder)))


# ------------------------------------------------------------------ the run


def run_experiment(spark: SparkSession, folder: str, model: str = "linear_regression", variables: str = "X1",
                   split_size_train: int = 75, dataset_size: int = 0, view: bool = False,
                   dataset: str = "2004.csv", parallelism: int | None = None) -> DataFrame:
    """The whole delay study from raw lines: guard, clean, split, tune, compare.

    With ``view`` the exploration tables are also written to the work folder.
    """
    profiling.require_inputs(profiling.input_guard(typed_flights(spark, folder), dataset, dataset_size))
    split = persisted_split(spark, folder, split_size_train, size=dataset_size)
    results = _comparison(spark, split, variables, model, parallelism)
    if view:
        write_table(_exploration(spark, folder, results if model == "all" else None), "exploration")
    return results


def _exploration(spark, folder, comparison):
    clean = clean_table(spark, folder)
    parts = [
        stats.label_correlation(clean).select(F.lit("label_correlation").alias("output"),
                                              F.col("column").alias("row"), F.lit("r").alias("name"),
                                              F.col("r").alias("value")),
        stats.pearson_matrix(sampling.fraction_sample(clean, 0.1, 42)).select(
            F.lit("sample_correlation_matrix").alias("output"), F.col("col_a").alias("row"),
            F.col("col_b").alias("name"), F.col("r").alias("value")),
    ]
    lines = stats.trend_lines(clean)
    for m in ("n", "slope", "intercept", "slope_se", "intercept_se", "r2"):
        parts.append(lines.select(F.lit("trend_lines").alias("output"), F.col("y").alias("row"),
                                  F.lit(m).alias("name"), F.col(m).cast("double").alias("value")))
    if comparison is not None:
        pivot = tuning.metric_pivot(comparison)
        for m in tuning.MODEL_ORDER:
            parts.append(pivot.select(F.concat(F.lit("metric_"), F.col("metric")).alias("output"),
                                      F.col("feature_set").alias("row"), F.lit(m).alias("name"),
                                      F.col(m).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explore_flights(spark: SparkSession, folder: str, model: str = "linear_regression") -> DataFrame:
    """Exploration outputs as one long table ``output, row, name, value``: label
    correlations, the sampled correlation matrix, trend lines and, when every
    model family is compared, the metric tables."""
    comparison = comparison_table(spark, folder, "all", "all") if model == "all" else None
    return _exploration(spark, folder, comparison)


def export_features(spark: SparkSession, folder: str, set_name: str = "X5", scaled: bool = False,
                    path: str | None = None) -> DataFrame:
    """Assembled feature vectors of all clean rows written as CSV, read back."""
    return _export(clean_table(spark, folder), path or new_path(spark, "features_csv"), set_name, scaled)


def export_sparse_features(spark: SparkSession, folder: str, set_name: str = "N3", scaled: bool = False,
                           path: str | None = None) -> DataFrame:
    """Labels and feature vectors of all clean rows, route included, written as LIBSVM text, read back."""
    return _export_sparse(written_clean_table(spark, folder), path or new_path(spark, "features_libsvm"), set_name, scaled)
