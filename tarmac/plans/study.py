"""Shared first steps of every delay study: load, type, clean, split.

The clean table and the split are written once to the shared work folder
(``spark.checkpoint.dir``) and read back, so the many model fits of a
study scan a small Parquet table instead of re-parsing raw lines, and a
lost executor never forces the raw parse to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights, type_raw_flights
from tarmac.operators.sampling import capped_split, train_test_split
from tarmac.sources.flights import read_flights, read_table
from tarmac.storage import input_fingerprint, kept_table, reuse_or_write


#: Version of the cleaning and splitting rules; tables written under another one are not reused.
RULES = 2


def flights_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/flights.parquet"


def raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines as stored, with the declared schema."""
    return read_flights(spark, flights_path(folder))


def typed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with numeric columns parsed by name."""
    return type_raw_flights(raw_flights(spark, folder))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean modelling table (lazy; Spark prunes and pushes into the scan)."""
    return clean_flights(typed_flights(spark, folder))


def flights_fingerprint(spark: SparkSession, folder: str) -> str:
    return input_fingerprint(spark, flights_path(folder))


def written_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table, written once per input to the work folder and read back."""
    return reuse_or_write(spark, "clean_flights", _clean_key(flights_fingerprint(spark, folder)), lambda: clean_table(spark, folder))


def _clean_key(fingerprint: str) -> str:
    return repr(("clean", RULES, fingerprint))


def persisted_split(spark: SparkSession, folder: str, train_pct: int = 75, seed: int = 1234,
                    size: int = 0) -> DataFrame:
    """Clean rows with ``split`` and ``fold``, written once per input and
    parameters; every later job of the study reads the same table.

    Lines are cleaned and split in one pass, unless the clean table is there
    already or the split, having an exact size, reads it several times."""
    fingerprint = flights_fingerprint(spark, folder)
    key = repr(("split", RULES, fingerprint, int(train_pct), int(seed), int(size)))

    def build():
        if size:
            return capped_split(written_clean_table(spark, folder), size, train_pct, seed)
        clean = kept_table(spark, "clean_flights", _clean_key(fingerprint))
        return train_test_split(clean_table(spark, folder) if clean is None else clean, train_pct, seed)

    return reuse_or_write(spark, "split", key, build)


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def reference_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)
