"""Typing and cleaning raw on-time lines.

``type_raw_flights`` parses every numeric field by column name;
``clean_flights`` turns typed lines into the modelling table. Both are
narrow transformations (no shuffle): on a cluster they run as one scan
stage, with the column pruning and ``Cancelled = 0`` filter reaching the
Parquet reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    LENIENT_INT_SQL,
    SCHEDULED_SPEED_SQL,
    lenient_int,
    route_key,
    scheduled_speed,
)
from tarmac.sources.flights import LINEAGE_COLUMNS, RAW_COLUMNS, TEXT_COLUMNS

NUMERIC_COLUMNS = [c for c in RAW_COLUMNS if c not in TEXT_COLUMNS]

# Columns that must be present for a row to enter the clean table.
REQUIRED_COLUMNS = [
    "Month", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime",
    "ArrDelay", "DepDelay", "Distance", "TaxiOut", "Origin", "Dest",
]

# The clean table's int columns, in order.
CLEAN_INT_COLUMNS = [
    "Month", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime",
    "ArrDelay", "DepDelay", "Distance", "TaxiOut",
]
CLEAN_COLUMNS = CLEAN_INT_COLUMNS + ["OrigDest", "Speed", "src_file", "src_line"]


def type_raw_flights(raw: DataFrame) -> DataFrame:
    """Every raw line with its numeric columns parsed to int, bound by name.

    Text columns keep their stored value (case and blanks included);
    ``src_file``, ``src_line`` and ``loaded_at`` pass through.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name in RAW_COLUMNS:
        if name not in types:
            raise ValueError(f"raw flights lack column {name!r}")
        if name in TEXT_COLUMNS:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(lenient_int(name, types[name]).alias(name))
    cols += [F.col(c) for c in LINEAGE_COLUMNS if c in types]
    return raw.select(*cols)


def flown(typed: DataFrame) -> DataFrame:
    """Lines of flights that took place: ``Cancelled = 0`` (1 or null is removed)."""
    return typed.where(F.col("Cancelled") == 0)


def clean_flights(typed: DataFrame) -> DataFrame:
    """The clean modelling table from typed lines.

    Keeps flown flights, drops post-departure and identifier columns, removes
    rows with a null in any required column, then adds ``OrigDest`` (directed
    route) and ``Speed`` (miles per scheduled minute; null when the scheduled
    duration is 0, and that row stays). One row per surviving input row.
    """
    return clean_flights_keeping(typed, [])


def clean_flights_keeping(typed: DataFrame, extra: list[str]) -> DataFrame:
    """:func:`clean_flights` with some typed columns (such as Origin, Dest) kept as they are."""
    kept = flown(typed).dropna(how="any", subset=REQUIRED_COLUMNS)
    more = [F.col(c) for c in extra if c not in CLEAN_INT_COLUMNS]
    return kept.select(
        *[F.col(c) for c in CLEAN_INT_COLUMNS],
        route_key().alias("OrigDest"),
        scheduled_speed().alias("Speed"),
        *more,
        F.col("src_file"),
        F.col("src_line"),
    )


def is_complete() -> Column:
    """Whether a typed line has a value in every required column."""
    return reduce(Column.__and__, (F.col(c).isNotNull() for c in REQUIRED_COLUMNS))


def retention_report(typed: DataFrame) -> DataFrame:
    """Flown rows before and after the completeness filter, in one pass.

    ``kept_pct`` is ``100 * n_after / n_before`` rounded half away from zero
    (integer arithmetic), null when nothing was flown.
    """
    counts = flown(typed).agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(is_complete()).alias("n_after"),
    )
    return counts.select(
        "n_before",
        "n_after",
        F.when(
            F.col("n_before") > 0,
            F.expr("(200 * n_after + n_before) div (2 * n_before)").cast("int"),
        ).alias("kept_pct"),
    )


def _typed_select_sql() -> str:
    parts = []
    for name in RAW_COLUMNS:
        if name in TEXT_COLUMNS:
            parts.append(f"CAST({name} AS VARCHAR) AS {name}")
        else:
            parts.append(LENIENT_INT_SQL.format(c=f"CAST({name} AS VARCHAR)") + f" AS {name}")
    parts += LINEAGE_COLUMNS
    return ",\n  ".join(parts)


# DuckDB: every raw line with numbers parsed as type_raw_flights does.
TYPED_FLIGHTS_SQL = f"SELECT\n  {_typed_select_sql()}\nFROM flights"

# DuckDB: the clean modelling table.
CLEAN_FLIGHTS_SQL = (
    "SELECT " + ", ".join(CLEAN_INT_COLUMNS)
    + ", Origin || '_' || Dest AS OrigDest, "
    + SCHEDULED_SPEED_SQL + " AS Speed, src_file, src_line "
    + f"FROM ({TYPED_FLIGHTS_SQL}) t WHERE Cancelled = 0 AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)
)

# DuckDB: retention of the completeness filter.
RETENTION_REPORT_SQL = (
    "SELECT n_before, n_after, CASE WHEN n_before > 0 THEN "
    "CAST((200 * n_after + n_before) // (2 * n_before) AS INTEGER) END AS kept_pct FROM ("
    f"SELECT count(*) AS n_before, count(*) FILTER (WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)
    + f") AS n_after FROM ({TYPED_FLIGHTS_SQL}) t WHERE Cancelled = 0) s"
)
