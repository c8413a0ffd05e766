"""Raw on-time deliveries.

Every delivered line carries the 29 columns of the public on-time format,
then ``src_file`` and ``src_line`` (which together identify a delivered
line; a line loaded twice repeats exactly) and ``loaded_at``.

Columns are always bound by name. Parquet binds by name natively; CSV lines
are bound by the header of their own file, so files with reordered columns
yield the same table, also when they are read together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.csv_files import read_csv_records
from tarmac.sources.csv_lines import bind_lines

# The 29 columns of an on-time delivery, in the source's order and spelling.
RAW_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
]

# Columns that stay text; all the others are numbers.
TEXT_COLUMNS = ["UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"]

LINEAGE_COLUMNS = ["src_file", "src_line", "loaded_at"]

# Columns that deliveries store as integers; the remaining numeric columns
# may be missing and arrive as text with an "NA" marker.
_STORED_INT = {
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "FlightNum", "Distance", "Cancelled", "Diverted",
}

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in _STORED_INT else T.StringType(), True)
        for name in RAW_COLUMNS
    ]
    + [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_line", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)


def read_flights(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read delivered on-time lines stored as Parquet, with the declared schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(*paths)


def read_csv_flights(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All records of on-time CSV files, every column as text, with ``rejected``.

    ``NA`` markers stay text here; :func:`tarmac.operators.cleaning.type_raw_flights`
    turns them (and any bad number) into nulls. ``src_file`` and ``src_line``
    come from the file's columns of that name or else are its path and the
    record's number. ``rejected`` has the text of a record with more or fewer
    fields than its header, and is null for all others.
    """
    return read_csv_records(spark, path, RAW_COLUMNS + LINEAGE_COLUMNS).select(
        *RAW_COLUMNS,
        F.coalesce("src_file", "file").alias("src_file"),
        F.coalesce(F.col("src_line").try_cast("bigint"), "record").alias("src_line"),
        F.col("loaded_at").try_cast("timestamp").alias("loaded_at"),
        "rejected",
    )


def read_flights_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The sound records of on-time CSV files (see :func:`read_csv_flights`)."""
    return read_csv_flights(spark, path).where("rejected IS NULL").drop("rejected")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder`` (e.g. airports, planes)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flights_from_lines(lines: DataFrame) -> DataFrame:
    """Raw flights from CSV lines that carry their file's header, with ``rejected``.

    ``lines`` has ``line_id``, ``csv_file``, ``header`` and ``text``. Missing
    text values, marked ``NA``, become null; numbers are parsed later.
    """
    text = {c: F.nullif(F.col(c), F.lit("NA")) for c in TEXT_COLUMNS}
    return bind_lines(lines, RAW_COLUMNS).withColumns(text).select(
        *RAW_COLUMNS, F.col("csv_file").alias("src_file"), F.col("line_id").alias("src_line"), "rejected"
    )
