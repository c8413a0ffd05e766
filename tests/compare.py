"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v, digits)
                         if not isinstance(v, (list, dict)) else v for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, duck_rel, digits: int = 6, columns=None):
    left = spark_df.toPandas()
    right = duck_rel.fetchdf() if hasattr(duck_rel, "fetchdf") else duck_rel
    if columns is None:
        columns = list(left.columns)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows_of(left[columns], digits), rows_of(right[columns], digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
