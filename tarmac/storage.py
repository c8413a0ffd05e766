"""Where intermediate tables live.

Jobs that reuse a table many times (the clean table, a persisted split,
streaming sinks) write it as Parquet under the folder that the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors,
so a lost executor never loses a written table, and reading the table
back cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (or call spark.sparkContext.setCheckpointDir)"
        )
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder."""
    return f"{work_dir(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh work path) and read it back.

    The returned DataFrame scans the written files, so later actions do not
    recompute ``df`` and its lineage is cut.
    """
    spark = df.sparkSession
    target = path or new_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times.

    Listed with Spark's ``binaryFile`` source without reading any content,
    and reduced to one row (count, total size, latest time and an
    order-free XOR of per-file hashes), so it costs a listing, not a scan.
    Changing, adding or removing a file changes the digest.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("latest"),
        F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("mix"),
    ).first()
    key = repr((path, row["n"], row["bytes"], str(row["latest"]), row["mix"]))
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def _kept_path(spark: SparkSession, name: str, key: str) -> str:
    return f"{work_dir(spark)}/tarmac/{name}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def kept_table(spark: SparkSession, name: str, key: str) -> DataFrame | None:
    """The table ``name`` for ``key`` from the work folder, or None if it isn't there.

    A table counts as present only once its writer has committed (Spark's
    ``_SUCCESS`` marker), so an interrupted write is simply redone.
    """
    path = _kept_path(spark, name, key)
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def reuse_or_write(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` for ``key`` from the work folder, written by ``build`` if absent."""
    found = kept_table(spark, name, key)
    if found is None:
        path = _kept_path(spark, name, key)
        build().write.mode("overwrite").parquet(path)
        found = spark.read.parquet(path)
    return found
