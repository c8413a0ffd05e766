"""CSV files of any column order, each bound to columns by its own header.

One pass over the lines finds every file's header and whether a quoted field
runs over a line break, which leaves a line with an odd number of quotes. Files
with the same header are then read together by Spark's CSV reader. Only those
with such line breaks are read whole by one task; the others can be split.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_small
from tarmac.storage import write_table


def _layouts(spark: SparkSession, path: str | list[str]) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """Files by column names and by whether records run over several lines."""
    lines = spark.read.text(path).where("value != ''").select(
        "value", F.col("_metadata.file_path").alias("file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
    )
    odd_quotes = F.contains("value", F.lit('"')) & ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1)
    files = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max(odd_quotes).alias("long"))
    found = defaultdict(list)
    for file in files.orderBy("file").collect():
        names = next(csv.reader([file.header.lstrip("﻿")]))
        found[tuple(n.strip() for n in names), file.long].append(file.file)
    return found


def read_csv_records(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """The named ``columns`` of every record as text, with ``file``, ``record`` and ``rejected``.

    ``record`` counts a file's records from 1. A column that a file lacks is
    null. Records with more or fewer fields than their header are rejected,
    and ``rejected`` has their text. A file whose header has none of the
    columns is an error. The result is a written table.
    """
    parts = []
    for (names, long), files in _layouts(spark, path).items():
        if not set(columns) & set(names):
            raise ValueError(f"the header of {files[0]} names none of the expected columns")
        # Spark tells paths in URL encoding, and takes them as patterns.
        literal = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(f)) for f in files]
        rows = spark.read.csv(
            literal, schema=", ".join([*(f"c{i} string" for i in range(len(names))), "rejected string"]), header=True, multiLine=long, escape='"',
            columnNameOfCorruptRecord="rejected", mode="PERMISSIVE", maxCharsPerColumn=-1, enforceSchema=True,
        )
        own = [F.col(f"c{names.index(c)}").alias(c) if c in names else F.lit(None).cast("string").alias(c) for c in columns]
        parts.append(rows.select(*own, "rejected", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    if not parts:
        return spark.createDataFrame([], ", ".join([*(f"{c} string" for c in columns), "rejected string", "file string", "record long"]))
    rows = write_table(reduce(DataFrame.union, parts).withColumn("place", F.monotonically_increasing_id()), "csv-records")
    # A task reads a block from start to end, so places within it are consecutive; blocks are few.
    blocks = rows.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = join_small(rows, blocks.select("file", "block", (before - F.col("first") + 1).alias("shift")), ["file", "block"])
    return numbered.withColumn("record", F.col("place") + F.col("shift")).drop("block", "place", "shift")
