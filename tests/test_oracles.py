"""Each deterministic job equals its DuckDB statement on the small and odd tables."""

import pytest

from tarmac.plans import jobs
from tarmac.plans.duckdb_sql import BY_QUERY

from .compare import assert_same_rows
from .conftest import duck

# Streaming jobs read a landing folder; they are compared in test_streaming.
BATCH = sorted(n for n in BY_QUERY if not n.startswith(("stream_", "incremental_")))


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql_small(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    sql = BY_QUERY[name]
    if name == "load_raw_flights":
        df = df.drop("loaded_at")
        sql = f"SELECT * EXCLUDE (loaded_at) FROM ({sql})"
    assert_same_rows(df, duck(small).sql(sql), digits=6)


ODD = ["clean_flights", "null_profile", "retention_report", "distinct_values", "validate_references",
       "label_correlation", "pearson_matrix", "spearman_matrix", "one_hot", "train_test_split",
       "fixed_size_sample", "x1_linear_baseline", "origin_distance_profile", "input_guard"]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_odd(spark, odd, name):
    """Tables with nulls, repeated rows and repeated keys."""
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd).sql(BY_QUERY[name]), digits=6)
