"""Cut documents into shards along a Hilbert curve over their metadata.

Each metadata column is quantised to equally filled steps that keep its order,
and the steps are the coordinates of a point on a Hilbert curve. Neighbours on
the curve are neighbours in every column, so a run of the curve covers a narrow
range of each, and a reader that filters on any of them skips most files by
their minimum and maximum. The runs have equal row counts, at most one apart.

Documents with equal texts take the point of the one with the smallest
doc_id and follow each other on the curve, so they stay together unless a cut
falls among them.

Edge cases: null texts have no bytes and count as equal to empty texts; null
metadata sorts first; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarmac.operators.joins import join_small
from tarmac.operators.ranking import with_rank
from tarmac.storage import write_table


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point (rows; coordinates below 2**bits).

    Works from the highest bit down: undoes the rotation and reflection of
    each enclosing cube, then reads the interleaved bits as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            set_ = (x[i] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, 0) ^ swap
            if i:
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def _ordered_numbers(docs: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """``docs`` with ``values``, a number in the order of each metadata column: its value, or the rank of its whole text."""
    numbers = []
    for i, name in enumerate(dimensions):
        if isinstance(docs.schema[name].dataType, NumericType):
            numbers.append(F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))))
            continue
        text = F.col(name).cast("string").alias(f"text_{i}")
        ranks = with_rank(docs.select(text).where(text.isNotNull()).distinct(), f"text_{i}").withColumnRenamed("rank", f"rank_{i}")
        docs = join_small(docs.withColumn(f"text_{i}", text), ranks, f"text_{i}", "left", max_rows=1_000_000)
        numbers.append(F.coalesce(F.col(f"rank_{i}").cast("double"), F.lit(-1.0)))
    return docs.withColumn("values", F.array(*numbers))


def shard_by_curve(docs: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("source", "lang", "n_chars"), bits: int = 10) -> DataFrame:
    """(doc_id, size, text_crc32, curve, shard, slot), ``slot`` counting from 0 in each shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the id.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    needed = docs.select(*dict.fromkeys(["doc_id", "text", *dimensions]))
    meta = write_table(_ordered_numbers(needed, dimensions).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), "values",
    ), "document-metadata")
    steps = 1 << bits
    quantiles = [k / steps for k in range(1, steps)]
    bounds = meta.agg(*(F.percentile_approx(F.col("values")[i], quantiles, 10 * steps).alias(f"q{i}") for i in range(len(dimensions)))).first()
    edges = [np.array(q or []) for q in bounds]

    @F.pandas_udf("long")
    def curve(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            rows = np.array(values.tolist(), float).reshape(len(values), len(edges))
            # A value that fills several steps stands in their middle.
            points = [(np.searchsorted(e, rows[:, i]) + np.searchsorted(e, rows[:, i], "right")) // 2 for i, e in enumerate(edges)]
            yield pd.Series(hilbert_index(np.column_stack(points), bits))

    first = meta.groupBy("text_hash").agg(F.min(F.struct("doc_id", "values")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    placed = meta.join(first, "text_hash", "left").select(
        "doc_id", "size", "text_crc32", "text_hash", curve(F.coalesce("first.values", "values")).alias("curve")
    )
    ranked = with_rank(placed, "curve", "text_hash", "doc_id")
    total = ranked.count()
    shard = F.floor(F.col("rank") * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    return (
        ranked.withColumn("shard", shard)
        .withColumn("slot", F.col("rank") - F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards).cast("long"))
        .select("doc_id", "size", "text_crc32", "curve", "shard", "slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = 24, dimensions: tuple[str, ...] = ("source", "lang", "n_chars")) -> None:
    """Write ``docs`` as Parquet, a folder ``shard=<n>`` per shard, each in the order of the curve.

    Every row is written once, also those whose ``doc_id`` is null or repeated.
    A column named ``shard`` is left out, as the folders have that name.
    """
    rows = write_table(docs.drop("shard").select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.drop("shard").columns).alias("doc")), "numbered")
    metadata = rows.select(F.col("row").alias("doc_id"), "doc.text", *(f"doc.{d}" for d in dimensions))
    places = shard_by_curve(metadata, shards, dimensions).select(F.col("doc_id").alias("row"), "shard", "slot")
    ordered = rows.join(places, "row").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("doc.*", "shard").write.partitionBy("shard").parquet(folder)
