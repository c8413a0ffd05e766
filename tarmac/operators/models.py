"""Regression models of arrival delay, on Spark ML.

Each fit is a Spark ML pipeline: the feature stages of
:mod:`tarmac.operators.features` (fitted on training rows only) followed
by the estimator. Results come back as small long tables (terms,
estimates, attributes) or as scored rows; nothing row-sized reaches the
Python driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    FMRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import abs_pct_error
from tarmac.operators.features import KEY, LABEL, feature_set, feature_stages, term_names
from tarmac.operators.stats import metrics_row

SEED = 1234

# Predictors of the principal-component and factorization-machine studies.
PCA_PREDICTORS = [
    "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime", "FlightNum",
    "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut", "Cancelled",
]
# Columns that must be present for a line to enter those studies.
PCA_REQUIRED = [
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiOut", "Cancelled",
]

TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
])


# ------------------------------------------------------------------ linear


def linear_estimator(reg_param: float = 0.0, alpha: float = 0.0, intercept: bool = True,
                     max_iter: int = 100, tol: float = 1e-9) -> LinearRegression:
    """Least squares with standardized ridge / lasso / elastic-net penalties.

    Without an L1 part the normal equations are solved exactly; with one,
    the iterative solver stops at relative change ``tol``.
    """
    return LinearRegression(
        featuresCol="features", labelCol=LABEL, regParam=float(reg_param),
        elasticNetParam=float(alpha), fitIntercept=bool(intercept),
        standardization=True, maxIter=int(max_iter), tol=float(tol),
    )


def fit_pipeline(train: DataFrame, columns: list[str], estimator, scaled: bool = False,
                 route_filter: bool = False) -> PipelineModel:
    """Fit feature stages plus ``estimator`` on training rows."""
    stages = feature_stages(columns, scaled=scaled, route_filter=route_filter) + [estimator]
    return Pipeline(stages=stages).fit(train)


def _terms(model: PipelineModel, columns: list[str], train: DataFrame) -> list[tuple[str, float]]:
    fitted = model.stages[-1]
    schema_probe = model.transform(train.limit(0))
    names = term_names(columns, schema_probe)
    coefs = fitted.coefficients.toArray().tolist()
    return [("intercept", float(fitted.intercept))] + list(zip(names, [float(c) for c in coefs]))


def linear_terms(spark, model: PipelineModel, columns: list[str], train: DataFrame) -> DataFrame:
    """``term, estimate``: intercept first, then one row per slot."""
    return spark.createDataFrame(_terms(model, columns, train), TERM_SCHEMA)


def linear_regression(train: DataFrame, set_name="X1") -> tuple[PipelineModel, DataFrame]:
    """Ordinary least squares with an intercept; returns the model and its terms."""
    columns = feature_set(set_name)
    model = fit_pipeline(train, columns, linear_estimator())
    return model, linear_terms(train.sparkSession, model, columns, train)


def regularized_regression(train: DataFrame, set_name="X1", lam: float = 0.1, alpha: float = 0.0,
                           intercept: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Ridge (alpha 0), lasso (alpha 1) or elastic net with standardized penalties."""
    columns = feature_set(set_name)
    model = fit_pipeline(train, columns, linear_estimator(lam, alpha, intercept))
    return model, linear_terms(train.sparkSession, model, columns, train)


def generalized_linear(train: DataFrame, set_name="X1", reg_param: float = 0.3, max_iter: int = 10) -> DataFrame:
    """Gaussian identity-link GLM; ``term, estimate, std_error, p_value``."""
    columns = feature_set(set_name)
    glm = GeneralizedLinearRegression(
        featuresCol="features", labelCol=LABEL, family="gaussian", link="identity",
        regParam=float(reg_param), maxIter=int(max_iter),
    )
    model = fit_pipeline(train, columns, glm)
    fitted = model.stages[-1]
    summary = fitted.summary
    names = term_names(columns, model.transform(train.limit(0)))
    se = list(summary.coefficientStandardErrors)
    pv = list(summary.pValues)
    rows = [("intercept", float(fitted.intercept), float(se[-1]), float(pv[-1]))]
    rows += [
        (n, float(b), float(s), float(p))
        for n, b, s, p in zip(names, fitted.coefficients.toArray().tolist(), se[:-1], pv[:-1])
    ]
    schema = "term string, estimate double, std_error double, p_value double"
    return train.sparkSession.createDataFrame(rows, schema)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``src_file, src_line, ArrDelay, prediction, abs_pct_error`` for ``rows``."""
    return model.transform(rows).select(
        *KEY, F.col(LABEL), F.col("prediction"), abs_pct_error(LABEL, "prediction").alias("abs_pct_error")
    )


def linear_prediction(estimates: dict[str, float]):
    """Column ``intercept + sum(estimate * predictor)`` for scalar predictors."""
    expr = F.lit(float(estimates.get("intercept", 0.0)))
    for term, b in estimates.items():
        if term != "intercept":
            expr = expr + F.lit(float(b)) * F.col(term).cast("double")
    return expr


def score_with_estimates(rows: DataFrame, estimates: dict[str, float]) -> DataFrame:
    """Score rows with fixed linear estimates as a plain column expression."""
    return rows.select(*KEY, F.col(LABEL), linear_prediction(estimates).alias("prediction")).select(
        *KEY, LABEL, "prediction", abs_pct_error(LABEL, "prediction").alias("abs_pct_error")
    )


def linear_summary(train: DataFrame, set_name="X1") -> DataFrame:
    """Estimates plus training ``rmse``, ``mae`` and ``r2`` as ``name, value`` rows."""
    columns = feature_set(set_name)
    model = fit_pipeline(train, columns, linear_estimator())
    terms = _terms(model, columns, train)
    m = metrics_row(model.transform(train))
    rows = terms + [("rmse", m["rmse"]), ("mae", m["mae"]), ("r2", m["r2"])]
    return train.sparkSession.createDataFrame(
        [(n, None if v is None else float(v)) for n, v in rows], "name string, value double"
    )


# ------------------------------------------------------------------- trees


def tree_estimator(kind: str, max_depth: int = 5, max_bins: int = 32, num_trees: int = 20,
                   rounds: int = 10, step: float = 0.1, seed: int = SEED):
    """A seeded regression-tree estimator: ``dt``, ``rf`` or ``gbt``."""
    common = dict(featuresCol="features", labelCol=LABEL, maxDepth=int(max_depth),
                  maxBins=int(max_bins), seed=int(seed))
    if kind == "dt":
        return DecisionTreeRegressor(**common)
    if kind == "rf":
        return RandomForestRegressor(numTrees=int(num_trees), **common)
    if kind == "gbt":
        return GBTRegressor(maxIter=int(rounds), stepSize=float(step), lossType="squared", **common)
    raise ValueError(f"unknown tree model {kind!r}")


#: Training rows per partition of a tree fit.
ROWS_PER_PARTITION = 200_000


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by key and sorted, in as many partitions as their number asks for.

    Tree learners sample rows by partition. With this layout a fit depends on
    the rows and the seed, not on the files or the number of cores.
    """
    partitions = max(1, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(partitions, *KEY).sortWithinPartitions(*KEY, *(c for c in rows.columns if c not in KEY))


def fit_tree(train: DataFrame, set_name="X1", kind: str = "dt", **params) -> PipelineModel:
    """Tree model on min-max scaled features (ranges from training rows).

    A tree fit reads its rows several times; they are laid out once and kept for it.
    """
    features = Pipeline(stages=feature_stages(feature_set(set_name), scaled=True)).fit(train)
    rows = features.transform(settled(train)).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = tree_estimator(kind, **params).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel([*features.stages, fitted])


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``src_file, src_line, ArrDelay, prediction`` for every scored row."""
    return model.transform(rows).select(*KEY, F.col(LABEL), F.col("prediction"))


def tree_summary(name: str, fitted) -> list[tuple[str, str, float]]:
    """Size attributes of a fitted tree or ensemble."""
    if hasattr(fitted, "trees"):
        trees = fitted.trees
        return [
            (name, "num_trees", float(len(trees))),
            (name, "total_nodes", float(fitted.totalNumNodes)),
            (name, "max_depth", float(max(t.depth for t in trees))),
        ]
    return [(name, "depth", float(fitted.depth)), (name, "num_nodes", float(fitted.numNodes))]


# ------------------------------------------- principal components and FM


def pca_rows(typed: DataFrame) -> DataFrame:
    """Typed lines complete in every column the component studies use."""
    return typed.dropna(how="any", subset=PCA_REQUIRED).select(*KEY, LABEL, *PCA_PREDICTORS)


def fit_components(rows: DataFrame, k: int = 2) -> np.ndarray:
    """Unit eigenvectors of the predictors' covariance for the ``k`` largest
    eigenvalues (columns), each signed so its largest-magnitude loading is positive.

    Spark's PCA computes the covariance in one distributed pass; only the
    11 x k loading matrix reaches the driver.
    """
    assembled = VectorAssembler(inputCols=PCA_PREDICTORS, outputCol="_x").transform(rows)
    pc = np.array(PCA(k=k, inputCol="_x", outputCol="_pc").fit(assembled).pc.toArray(), copy=True)
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(rows: DataFrame, loadings: np.ndarray) -> DataFrame:
    """Add ``pc1, pc2, ...``: dot products of the uncentred predictors with the loadings."""
    cols = []
    for j in range(loadings.shape[1]):
        expr = F.lit(0.0)
        for i, name in enumerate(PCA_PREDICTORS):
            expr = expr + F.lit(float(loadings[i, j])) * F.col(name).cast("double")
        cols.append(expr.alias(f"pc{j + 1}"))
    return rows.select("*", *cols)


def fit_pca_regression(train: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Components fitted on training rows, then OLS of ArrDelay on pc1, pc2."""
    loadings = fit_components(train)
    projected = project(train, loadings)
    assembled = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="features").transform(projected)
    fitted = linear_estimator().fit(assembled)
    rows = [("intercept", float(fitted.intercept))] + list(
        zip(["pc1", "pc2"], [float(b) for b in fitted.coefficients.toArray()])
    )
    return loadings, train.sparkSession.createDataFrame(rows, TERM_SCHEMA)


class FactorizationMachine(Transformer):
    """A fitted factorization machine: ``intercept``, ``linear`` weights and ``factors`` (a row per feature)."""

    def __init__(self, intercept: float, linear: np.ndarray, factors: np.ndarray):
        super().__init__()
        self.intercept = float(intercept)
        self.linear = DenseVector(linear)
        self.factors = DenseMatrix(*factors.shape, factors.ravel(order="F"))

    def _transform(self, rows: DataFrame) -> DataFrame:
        pairs, x = self.factors.toArray() @ self.factors.toArray().T, F.col("_x")
        prediction = F.lit(self.intercept)
        for i, weight in enumerate(self.linear.toArray()):
            slope = F.lit(float(weight))
            for j in range(i + 1, len(self.linear)):
                slope = slope + F.lit(float(pairs[i, j])) * x[j]
            prediction = prediction + slope * x[i]
        return rows.withColumn("_x", vector_to_array("features")).withColumn("prediction", prediction).drop("_x")


def _product_sums(rows: DataFrame, n_features: int) -> np.ndarray:
    """Sums over all rows of the products of every two of: 1, each feature, each product of two features, the label."""
    size = 2 + n_features * (n_features + 1) // 2
    first, second = np.triu_indices(n_features, 1)

    def sums(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
            z = np.column_stack([np.ones(len(x)), x, x[:, first] * x[:, second], batch.column("y").to_numpy(zero_copy_only=False)])
            total += z.T @ z
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size * size), "total": total.ravel()})

    cells = rows.select(vector_to_array("features").alias("x"), F.col(LABEL).cast("double").alias("y")).mapInArrow(
        sums, "cell long, total double"
    )
    found = cells.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    return np.array([r["total"] for r in found]).reshape(size, size)


def fit_factorization_machine(train: DataFrame, factor_size: int = 8, step: float = 0.001,
                              seed: int = SEED, rounds: int = 100) -> PipelineModel:
    """Factorization machine on the min-max scaled component-study predictors.

    Its prediction is linear in the features and their products, so the squared
    error and its gradient follow from sums over all rows. These are taken in one
    pass; the rounds of gradient descent (Adam, from the start that Spark's
    ``FMRegressor`` draws) then read no rows.
    """
    n = len(PCA_PREDICTORS)
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=PCA_PREDICTORS, outputCol="raw_features"),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
    ]).fit(train)
    rows = scaling.transform(train)
    sums = _product_sums(rows, n)
    start = FMRegressor(featuresCol="features", labelCol=LABEL, factorSize=int(factor_size), maxIter=0,
                        seed=int(seed)).fit(rows.limit(1))
    weights = np.concatenate([start.factors.toArray().ravel(), start.linear.toArray(), [start.intercept]])
    first, second = np.triu_indices(n, 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, rounds + 1):
        factors = weights[:n * factor_size].reshape(n, factor_size)
        pairs = (factors @ factors.T)[first, second]
        error = sums[:-1] @ np.concatenate([weights[-1:], weights[-1 - n:-1], pairs, [-1.0]])
        slopes = 2 * error / sums[0, 0]
        by_pair = np.zeros((n, n))
        by_pair[first, second] = by_pair[second, first] = slopes[1 + n:]
        gradient = np.concatenate([(by_pair @ factors).ravel(), slopes[1:1 + n], slopes[:1]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = step * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.999**i)) + 1e-8)
        weights = weights - change
        if np.linalg.norm(change) < 1e-6 * max(np.linalg.norm(weights), 1.0):
            break
    fitted = FactorizationMachine(weights[-1], weights[-1 - n:-1], weights[:n * factor_size].reshape(n, factor_size))
    return PipelineModel([*scaling.stages, fitted])


def fm_summary(name: str, fitted) -> list[tuple[str, str, float]]:
    """Intercept, linear weights and factor matrix of a fitted factorization machine."""
    rows = [(name, "intercept", float(fitted.intercept))]
    rows += [(name, f"linear_{k}", float(w)) for k, w in enumerate(fitted.linear.toArray())]
    factors = fitted.factors.toArray()
    for k in range(factors.shape[0]):
        for f in range(factors.shape[1]):
            rows.append((name, f"factor_{k}_{f}", float(factors[k, f])))
    return rows
