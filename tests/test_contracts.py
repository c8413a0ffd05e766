"""Laws of the study's jobs on small hand-made rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import models
from tarmac.operators.features import assemble_features
from tarmac.operators.stats import pearson_matrix
from tarmac.plans import jobs
from tarmac.plans.study import persisted_split


def test_rows_on_unseen_routes_are_left_out(spark):
    rows = [("f", 1, "A-B", "train", 5, 1), ("f", 2, "A-B", "test", 6, 2), ("f", 3, "C-D", "test", 7, 3)]
    split = spark.createDataFrame(rows, "src_file string, src_line long, OrigDest string, split string, DepDelay int, TaxiOut int")
    assert {r.src_line for r in assemble_features(split, "X1").collect()} == {1, 2}


def test_correlation_is_null_where_a_column_is_constant_over_the_pair(spark):
    rows = [(0.1, float(i), None) for i in range(7)] + [(float(i), None, float(i * i)) for i in range(5)]
    found = pearson_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    r = {(x.col_a, x.col_b): x.r for x in found.collect()}
    assert r["a", "b"] is None
    assert r["a", "c"] == pytest.approx(np.corrcoef(range(5), [i * i for i in range(5)])[0, 1])


def test_input_guard_raises(spark, small):
    with pytest.raises(ValueError, match="between"):
        jobs.input_guard(spark, small, requested=-1)


@pytest.mark.parametrize("kind", ["dt", "rf", "gbt"])
def test_tree_fits_do_not_depend_on_partitioning(spark, small, kind):
    split = persisted_split(spark, small)
    train, test = (split.where(F.col("split") == s) for s in ("train", "test"))
    sums = [
        models.predictions(models.fit_tree(rows, "X1", kind), test).agg(F.sum("prediction")).first()[0]
        for rows in (train.coalesce(1), train.repartition(7))
    ]
    assert sums[0] == pytest.approx(sums[1], rel=1e-9)
