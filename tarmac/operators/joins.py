"""Joins against small fitted or reference tables.

A table is broadcast only after its size has been checked: its row count
(one small job) times the width of a row as the schema declares it must
stay within a byte bound. Above the bound the join is left to Spark (a
shuffle join, which adaptive execution may still turn into a broadcast
once it has measured both sides, and whose skewed partitions it splits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table broadcast to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes per value used for the size estimate (text and nested values at a
# typical width, as Spark's own planner estimates them).
_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.DecimalType: 16,
    T.StringType: 20,
}


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes per row of ``df`` from its schema."""
    return 8 + sum(_WIDTH.get(type(f.dataType), 100) for f in df.schema.fields)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = 1_000_000,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it has at most
    ``max_rows`` rows and an estimated size within ``max_bytes``."""
    n = small.count()
    fits = n <= max_rows and n * row_bytes(small) <= max_bytes
    side = F.broadcast(small) if fits else small
    return big.join(side, on, how)
