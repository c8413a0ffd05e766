"""Model fits: closed forms where they exist, laws where they do not."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import models
from tarmac.operators.fixed_effects import absorbed_ols_metrics, absorbed_ols_scan, encoded_ols_metrics, solve_normal
from tarmac.plans.study import persisted_split, training_rows, typed_flights
from tarmac.plans.study import test_rows as held_out_rows


@pytest.fixture(scope="module")
def split(spark, small):
    return persisted_split(spark, small).cache()


def _xy(df, cols):
    pdf = df.select("ArrDelay", *cols).toPandas().dropna()
    return pdf[list(cols)].to_numpy(float), pdf["ArrDelay"].to_numpy(float)


def test_ols_matches_numpy(split):
    train = training_rows(split)
    _, terms = models.linear_regression(train, "X1")
    got = {r.term: r.estimate for r in terms.collect()}
    x, y = _xy(train, ["DepDelay", "TaxiOut"])
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert np.allclose([got["intercept"], got["DepDelay"], got["TaxiOut"]], beta, rtol=1e-8, atol=1e-8)


def test_glm_equals_ridge(split):
    train = training_rows(split)
    glm = {r.term: r for r in models.generalized_linear(train, "X1").collect()}
    _, ridge = models.regularized_regression(train, "X1", lam=0.3, alpha=0.0)
    for r in ridge.collect():
        assert abs(glm[r.term].estimate - r.estimate) < 1e-6
        assert 0.0 <= glm[r.term].p_value <= 1.0 and glm[r.term].std_error > 0


def test_tree_laws(split):
    train, test = training_rows(split), held_out_rows(split)
    model = models.fit_tree(train, "X1", "dt")
    preds = models.predictions(model, test)
    p = [r.prediction for r in preds.collect()]
    lo, hi = train.agg(F.min("ArrDelay"), F.max("ArrDelay")).first()
    assert len(set(p)) <= 2 ** 5 and all(lo <= v <= hi for v in p)
    again = [r.prediction for r in models.predictions(models.fit_tree(train, "X1", "dt"), test).collect()]
    assert p == again
    fitted = model.stages[-1]
    assert fitted.depth <= 5 and fitted.numNodes <= 2 ** (fitted.depth + 1) - 1


def test_a_tree_fit_keeps_its_rows(split, monkeypatch):
    train, test, make, kept = training_rows(split), held_out_rows(split), models.tree_estimator, []

    def watched(kind, **params):
        estimator = make(kind, **params)
        fit = estimator.fit
        estimator.fit = lambda rows: kept.append(rows.is_cached) or fit(rows)
        return estimator

    wanted = models.fit_pipeline(models.settled(train), models.feature_set("X2"), make("rf", num_trees=3), scaled=True)
    monkeypatch.setattr(models, "tree_estimator", watched)
    got = models.fit_tree(train, "X2", "rf", num_trees=3)
    assert kept == [True]
    scored = [models.predictions(m, test).orderBy("src_file", "src_line").collect() for m in (got, wanted)]
    assert scored[0] == scored[1]


def test_boosting_beats_mean(split):
    train = training_rows(split)
    model = models.fit_tree(train, "X1", "gbt")
    scored = model.transform(train)
    mean = train.agg(F.avg("ArrDelay")).first()[0]
    mse, base = scored.agg(F.avg((F.col("ArrDelay") - F.col("prediction")) ** 2),
                           F.avg((F.col("ArrDelay") - F.lit(mean)) ** 2)).first()
    assert mse <= base


def test_components_match_numpy(spark, small):
    rows = models.pca_rows(typed_flights(spark, small))
    loadings = models.fit_components(rows)
    x = rows.select(*models.PCA_PREDICTORS).toPandas().to_numpy(float)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        col = top[:, j] * np.sign(top[np.argmax(np.abs(top[:, j])), j])
        assert np.allclose(loadings[:, j], col, atol=1e-6)


def test_fm_prediction_is_the_formula(spark, small):
    from tarmac.operators.sampling import train_test_split
    rows = models.pca_rows(typed_flights(spark, small))
    split = train_test_split(rows, 70)
    model = models.fit_factorization_machine(training_rows(split))
    fm = model.stages[-1]
    scaled = model.transform(held_out_rows(split)).select("features", "prediction").limit(50).collect()
    w0, w, v = fm.intercept, fm.linear.toArray(), fm.factors.toArray()
    for r in scaled:
        x = r.features.toArray()
        pair = 0.5 * (((x @ v) ** 2).sum() - ((x ** 2) @ (v ** 2)).sum())
        assert abs(w0 + w @ x + pair - r.prediction) < 1e-9


def test_fm_fit_equals_sparks_without_a_pass_per_round(spark, small, monkeypatch):
    rows = models.pca_rows(typed_flights(spark, small)).cache()
    estimator, rounds = models.FMRegressor, []
    monkeypatch.setattr(models, "FMRegressor", lambda **given: rounds.append(given["maxIter"]) or estimator(**given))
    model = models.fit_factorization_machine(rows)
    fitted, scaled = model.stages[-1], model.transform(rows).drop("prediction")
    wanted = estimator(featuresCol="features", labelCol="ArrDelay", factorSize=8, stepSize=0.001, seed=models.SEED).fit(scaled)
    assert rounds == [0]
    assert fitted.intercept == pytest.approx(wanted.intercept, rel=1e-7)
    assert np.allclose(fitted.linear.toArray(), wanted.linear.toArray(), rtol=1e-7, atol=1e-9)
    assert np.allclose(fitted.factors.toArray(), wanted.factors.toArray(), rtol=1e-7, atol=1e-9)


def test_solve_normal_rank_deficient():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(50, 3))
    x = np.column_stack([a, a[:, 0] + a[:, 1]])
    y = rng.normal(size=50)
    beta = solve_normal(x.T @ x, x.T @ y)
    expect = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(x @ beta, x @ expect, atol=1e-8)


def test_absorbed_ols_matches_dummy_regression(spark, split):
    train, test = training_rows(split), held_out_rows(split)
    cols = ["DepDelay", "TaxiOut", "HotIndOrigDest"]
    got = absorbed_ols_metrics(train, test, cols).first()
    tr = train.select("ArrDelay", "DepDelay", "TaxiOut", "OrigDest").toPandas()
    te = test.select("ArrDelay", "DepDelay", "TaxiOut", "OrigDest").toPandas()
    te = te[te.OrigDest.isin(set(tr.OrigDest))]
    routes = sorted(set(tr.OrigDest))
    idx = {r: i for i, r in enumerate(routes)}

    def design(df):
        d = np.zeros((len(df), len(routes)))
        d[np.arange(len(df)), df.OrigDest.map(idx).to_numpy()] = 1.0
        return np.column_stack([df[["DepDelay", "TaxiOut"]].to_numpy(float), d])

    beta = np.linalg.lstsq(design(tr), tr.ArrDelay.to_numpy(float), rcond=None)[0]
    pred = design(te) @ beta
    rmse = np.sqrt(np.mean((te.ArrDelay.to_numpy(float) - pred) ** 2))
    assert got.n == len(te) and abs(got.rmse - rmse) < 1e-6


def test_a_scan_equals_the_fits_one_by_one(spark, split):
    train, test = training_rows(split), held_out_rows(split)
    sets = {"a": ["DepDelay"], "b": ["TaxiOut", "Speed", "HotMonth"], "c": ["DepDelay", "Speed", "HotIndOrigDest"]}
    for r in absorbed_ols_scan(train, test, sets):
        alone = absorbed_ols_metrics(train, test, sets[r["feature_set"]]).first()
        assert (r["n"], r["rmse"]) == (alone.n, pytest.approx(alone.rmse, rel=1e-9))


def test_a_constant_predictor_changes_nothing(spark):
    rng = np.random.default_rng(6)
    rows = [(float(a), 0.1, float(2 * a + rng.normal())) for a in rng.normal(size=3000)]
    train, test = (spark.createDataFrame(r, "x double, c double, ArrDelay double") for r in (rows, [(a, c + 5, y) for a, c, y in rows[:200]]))
    with_it, without = (encoded_ols_metrics(train, test, c, {}).first() for c in (["x", "c"], ["x"]))
    assert with_it.r2 == pytest.approx(without.r2, abs=1e-12)
