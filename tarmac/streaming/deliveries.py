"""Streaming reads of on-time delivery files and the jobs built on them.

Delivered files are processed in the order they landed (file modification
time), so a late ``_resend`` file is simply processed when it arrives; no
watermark is used because cleaning, scoring and counting never need to
drop late lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights, type_raw_flights
from tarmac.operators.models import score_with_estimates
from tarmac.operators.profiling import null_counts, unpivot_counts
from tarmac.sources.flights import FLIGHTS_SCHEMA


def delivery_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """Stream of delivered lines from ``landing`` (any depth of sub-folders).

    Files are taken oldest first, at most ``files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(FLIGHTS_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", int(files_per_trigger))
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def _run(writer, query_name: str):
    query = writer.queryName(query_name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def clean_deliveries(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     files_per_trigger: int = 8) -> DataFrame:
    """Clean every delivered line not yet processed and append it to ``output``.

    Processes what has landed, then stops; run it again (same ``output`` and
    ``checkpoint``) when more files land. Returns the accumulated clean table.
    """
    cleaned = clean_flights(type_raw_flights(delivery_stream(spark, landing, files_per_trigger)))
    writer = (cleaned.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    _run(writer, "clean_deliveries")
    return spark.read.parquet(output)


def score_deliveries(spark: SparkSession, landing: str, estimates: dict[str, float], output: str,
                     checkpoint: str, files_per_trigger: int = 8) -> DataFrame:
    """Clean and score each delivered line with fixed linear estimates, appending to ``output``."""
    cleaned = clean_flights(type_raw_flights(delivery_stream(spark, landing, files_per_trigger)))
    scored = score_with_estimates(cleaned, estimates)
    writer = (scored.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    _run(writer, "score_deliveries")
    return spark.read.parquet(output)


def profile_deliveries(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       markers: list[str] = ("NA",), files_per_trigger: int = 8) -> DataFrame:
    """Running missing-value counts per raw column.

    The counts are streaming aggregation state, kept in ``checkpoint``; after
    each micro-batch the current totals are written to
    ``output/batch_id=N`` (overwritten if the batch is replayed after a
    restart). Returns the latest totals in the null-profile layout.
    """
    stream = delivery_stream(spark, landing, files_per_trigger)
    names = stream.columns
    counts = null_counts(stream, markers)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
              .option("checkpointLocation", checkpoint))
    _run(writer, "profile_deliveries")
    return latest_profile(spark, output, names)


def latest_profile(spark: SparkSession, output: str, names: list[str]) -> DataFrame:
    """The null profile of the newest snapshot written by :func:`profile_deliveries`."""
    snapshots = spark.read.parquet(output)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    latest = snapshots.join(newest, "batch_id").drop("batch_id")
    return unpivot_counts(latest, names)
