"""Regression on principal components against NumPy; the rows are made up for the test."""

import numpy as np
import pytest

from tarmac.operators import models


def test_pca_regression_matches_numpy(spark):
    rng = np.random.default_rng(12)
    spread = np.array([1, 3, 2, 400, 300, 900, 60, 30, 500, 8, 1])
    x = np.rint(rng.normal(size=(400, len(spread))) * spread).astype(int)
    y = np.rint(0.02 * x[:, 5] - 0.05 * x[:, 8] + rng.normal(size=400) * 5).astype(int)
    names = [*models.PCA_PREDICTORS, "ArrDelay"]
    rows = spark.createDataFrame(np.column_stack([x, y]).tolist(), ", ".join(f"{n} int" for n in names))
    _, terms = models.fit_pca_regression(rows)
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :2]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    wanted = np.linalg.lstsq(np.column_stack([np.ones(400), x @ axes]), y, rcond=None)[0]
    assert [r.estimate for r in terms.collect()] == pytest.approx(wanted.tolist(), rel=1e-6)
