"""Column expressions for on-time data.

Each function returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation. Next to
each one, the equivalent DuckDB expression is kept as a SQL template so the
test oracles compute exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as delivered: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def lenient_int(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """Parse a raw numeric field to int.

    Text is trimmed of blanks; ``NA``, empty or non-numeric text becomes
    null; a decimal value is truncated toward zero (``'12.7'`` -> 12,
    ``'-25.1'`` -> -25); values outside the int range become null.
    Integer-typed input passes through; floating input is truncated.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(source_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("int")
    if isinstance(source_type, T.LongType):
        return col.try_cast("int")
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(~F.isnan(col.cast("double")), col.cast("double").try_cast("int"))
    text = F.trim(col.cast("string"))
    whole = text.try_cast("int")
    # Most values are plain whole numbers. The pattern is for the others only, within a lambda: else the
    # parse of all columns of a line becomes one method, too long for the JVM to compile.
    other = F.get(F.transform(F.array(text), _truncated), F.lit(0))
    return F.when(~text.isin("", "NA"), F.when(whole.cast("string") == text, whole).otherwise(other))


def _truncated(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


# DuckDB form of lenient_int for a text column; {c} is the column name.
LENIENT_INT_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN try_cast(trunc(try_cast(trim({c}) AS DOUBLE)) AS INTEGER) END"
)


def route_key(origin: str = "Origin", dest: str = "Dest") -> Column:
    """Directed route ``Origin_Dest``, exactly as stored (null if either is null)."""
    return F.concat(F.col(origin), F.lit("_"), F.col(dest))


def scheduled_speed(distance: str = "Distance", minutes: str = "CRSElapsedTime") -> Column:
    """Miles per scheduled minute, rounded half away from zero to 2 places.

    Rounds the exact quotient with integer arithmetic (23/40 gives 0.58,
    where floating-point division would give 0.575 minus a hair). Null when
    the duration is 0 or either input is null.
    """
    a = F.col(distance).cast("bigint")
    b = F.col(minutes).cast("bigint")
    hundredths = F.expr(
        f"(200 * abs(cast({distance} as bigint)) + abs(cast({minutes} as bigint))) "
        f"div (2 * abs(cast({minutes} as bigint)))"
    )
    negative = (a < 0) != (b < 0)
    signed = F.when(negative & (a != 0), -hundredths).otherwise(hundredths)
    return F.when(b != 0, signed / F.lit(100.0))


SCHEDULED_SPEED_SQL = (
    "CASE WHEN CRSElapsedTime <> 0 THEN "
    "(CASE WHEN (Distance < 0) <> (CRSElapsedTime < 0) AND Distance <> 0 THEN -1 ELSE 1 END) * "
    "((200 * abs(Distance::BIGINT) + abs(CRSElapsedTime::BIGINT)) // (2 * abs(CRSElapsedTime::BIGINT))) "
    "/ 100.0 END"
)


def abs_pct_error(label: str = "ArrDelay", prediction: str = "prediction") -> Column:
    """``|(y - p) / y| * 100``; null (never an error) when ``y`` is 0."""
    y = F.col(label).cast("double")
    return F.abs(F.try_divide(y - F.col(prediction), y) * 100.0)


def daypart(clock: str) -> Column:
    """Day part of an ``hhmm`` clock value: <500 -> 0, <1200 -> 1, <1700 -> 2, else 3."""
    c = F.col(clock)
    return (
        F.when(c < 500, 0.0).when(c < 1200, 1.0).when(c < 1700, 2.0)
        .when(c.isNotNull(), 3.0)
    )


def _key_text(seed: int | str, cols: list[str]) -> Column:
    return F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])


def key_hash32(seed: int | str, cols: list[str] = ("src_file", "src_line")) -> Column:
    """Seeded 32-bit hash of a row key, uniform on [0, 2^32).

    Taken from the md5 digest of ``seed:col1:col2`` so that it depends only
    on the key (never on partitioning or file order) and DuckDB can compute
    the same value.
    """
    digest = F.md5(_key_text(seed, list(cols)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_hash60(seed: int | str, cols: list[str] = ("src_file", "src_line")) -> Column:
    """Seeded 60-bit hash of a row key, for orderings where ties must be rare."""
    digest = F.md5(_key_text(seed, list(cols)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def key_hash32_sql(seed: int | str) -> str:
    """DuckDB form of :func:`key_hash32` over ``src_file, src_line``."""
    return (
        f"('0x' || substr(md5(concat_ws(':', '{seed}', src_file, CAST(src_line AS VARCHAR))), 1, 8))::BIGINT"
    )


def key_hash60_sql(seed: int | str) -> str:
    """DuckDB form of :func:`key_hash60` over ``src_file, src_line``."""
    return (
        f"('0x' || substr(md5(concat_ws(':', '{seed}', src_file, CAST(src_line AS VARCHAR))), 1, 15))::BIGINT"
    )
