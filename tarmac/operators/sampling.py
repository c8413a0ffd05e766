"""Reproducible splits and samples.

Every random choice here is a seeded hash of the row key
``(src_file, src_line)``: it depends only on the key and the seed, never on
partitioning, file order or executor count, so a recomputed partition after
an executor loss makes exactly the same choice, and repeated copies of a
line always land together. All of it is narrow (no shuffle) except the
sorted samples, which use a hash threshold to shrink their input first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import key_hash32, key_hash32_sql, key_hash60, key_hash60_sql

TWO_32 = 4294967296
TWO_60 = 1 << 60


def train_test_split(clean: DataFrame, train_pct: int = 75, seed: int = 1234) -> DataFrame:
    """Mark each row ``split`` = train/test and, for training rows, ``fold`` 0-2.

    A row trains when ``h % 100 < train_pct`` and its fold is
    ``(h div 100) % 3``, with ``h`` the seeded 32-bit key hash.
    """
    if not 1 <= int(train_pct) <= 99:
        raise ValueError("train_pct must be an integer from 1 to 99")
    h = key_hash32(seed)
    train = (h % 100) < int(train_pct)
    return clean.select(
        "*",
        F.when(train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(train, ((h / 100).cast("bigint") % 3).cast("int")).alias("fold"),
    )


def train_test_split_sql(source_sql: str, train_pct: int = 75, seed: int = 1234) -> str:
    """DuckDB form of :func:`train_test_split` over the rows of ``source_sql``."""
    h = key_hash32_sql(seed)
    return (
        f"SELECT *, CASE WHEN h % 100 < {int(train_pct)} THEN 'train' ELSE 'test' END AS split, "
        f"CASE WHEN h % 100 < {int(train_pct)} THEN CAST((h // 100) % 3 AS INTEGER) END AS fold "
        f"FROM (SELECT *, {h} AS h FROM ({source_sql}) s0) s1"
    )


def fraction_sample(clean: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows kept independently with probability ``fraction``, by seeded key hash."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    return clean.where(key_hash32(seed) < F.lit(fraction * TWO_32))


def fraction_sample_sql(source_sql: str, fraction: float = 0.1, seed: int = 42) -> str:
    return f"SELECT * FROM ({source_sql}) s WHERE {key_hash32_sql(seed)} < {fraction * TWO_32!r}"


def fixed_size_sample(clean: DataFrame, n: int = 5000, seed: int = 1) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    The rows with the ``n`` smallest seeded 60-bit key hashes (ties by key),
    so the sample is the same whatever the partitioning. Row counts per hash
    bucket locate the bucket of the last row; only rows up to it are ordered.
    """
    bucket = F.shiftright(key_hash60(seed), 60 - BUCKET_BITS)
    counts = clean.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).orderBy("b").collect()
    last, held = -1, 0
    for r in counts:
        if held >= int(n):
            break
        last, held = r["b"], held + r["n"]
    order = [key_hash60(seed), F.col("src_file"), F.col("src_line")]
    return clean.where(bucket <= last).orderBy(*order).limit(int(n))


def fixed_size_sample_sql(source_sql: str, n: int = 5000, seed: int = 1) -> str:
    return (
        f"SELECT * EXCLUDE (h) FROM (SELECT *, {key_hash60_sql(seed)} AS h FROM ({source_sql}) s) t "
        f"ORDER BY h, src_file, src_line LIMIT {int(n)}"
    )


BUCKET_BITS = 16


def capped_split(
    clean: DataFrame, size: int = 0, train_pct: int = 75, seed: int = 1234
) -> DataFrame:
    """Training and test sets of a requested total size, drawn uniformly.

    ``size`` 0 means :func:`train_test_split`. Otherwise exactly
    ``size * p // 100`` training and ``size * (100 - p) // 100`` test rows:
    rows are ordered by a seeded 60-bit key hash (ties by key); the first
    ones train and the next ones test.

    The order is never materialised as a whole. Row counts per hash bucket
    (the top 16 bits; at most 65,536 small numbers) locate the bucket of
    each cut; rows in earlier buckets are wholly on one side, and only the
    rows of the (at most two) cut buckets are ranked, each bucket holding
    about 1/65,536 of the rows.
    """
    if int(size) == 0:
        return train_test_split(clean, train_pct, seed)
    size = int(size)
    if size < 0:
        raise ValueError("size must not be negative")
    n_train = size * int(train_pct) // 100
    n_test = size * (100 - int(train_pct)) // 100
    total = n_train + n_test
    order_hash = key_hash60(f"{seed}:capped")
    bucket = F.shiftright(order_hash, 60 - BUCKET_BITS)
    counts = sorted((r["b"], r["n"]) for r in clean.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_rows = sum(n for _, n in counts)
    if size > n_rows:
        raise ValueError(f"requested size {size} exceeds the {n_rows} clean rows")
    before, running = {}, 0
    for b, n in counts:
        before[b] = running
        running += n

    def cut_bucket(cut: int) -> int:
        for b, n in counts:
            if before[b] + n >= cut:
                return b
        return counts[-1][0]

    b_train = cut_bucket(n_train) if n_train > 0 else -1
    b_total = cut_bucket(total)
    offsets = F.create_map(*[x for b in {b_train, b_total} if b >= 0 for x in (F.lit(b), F.lit(before[b]))])
    in_cut = bucket.isin([b for b in {b_train, b_total} if b >= 0])
    ranked = clean.where(in_cut).withColumn(
        "_pos",
        offsets[bucket] + F.row_number().over(
            Window.partitionBy(bucket).orderBy(order_hash, F.col("src_file"), F.col("src_line"))
        ),
    )
    whole = clean.where(~in_cut & (bucket < b_total)).withColumn(
        "_pos", F.when(bucket < b_train, F.lit(0)).otherwise(F.lit(n_train + 1))
    )
    picked = ranked.where(F.col("_pos") <= total).unionByName(whole)
    h = key_hash32(seed)
    is_train = F.col("_pos") <= n_train
    return picked.select(
        *clean.columns,
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(is_train, ((h / 100).cast("bigint") % 3).cast("int")).alias("fold"),
    )


def preview_rows(clean: DataFrame, n: int = 20, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``src_file`` then ``src_line``, chosen columns only."""
    picked = clean.orderBy("src_file", "src_line").limit(int(n))
    return picked.select(*(columns or clean.columns))
