"""Set delivered lines aside whose values contradict each other or can't be true."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import lenient_int
from tarmac.operators.cleaning import NUMERIC_COLUMNS
from tarmac.operators.history import deduplicated_flights
from tarmac.operators.joins import join_small
from tarmac.storage import new_path

CLOCKS = ["DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"]
CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def _calendar_day(number: dict[str, Column]) -> Column:
    return F.format_string("%04d-%02d-%02d", *(number[c] for c in ("Year", "Month", "DayofMonth"))).try_cast("date")


def line_reasons(number: dict[str, Column], day: Column) -> dict[str, Column]:
    """Each reason to doubt a line, but for its codes, with its condition on the parsed ``number`` of each column.

    A comparison that lacks a value is null, which counts as no reason.
    """
    text = lambda c: F.trim(F.col(c).cast("string"))
    long = {c: n.cast("long") for c, n in number.items()}
    dated = number["Year"].isNotNull() & number["Month"].isNotNull() & number["DayofMonth"].isNotNull()
    return {
        "number": _any([number[c].isNull() & ~text(c).isin("", "NA") for c in NUMERIC_COLUMNS]),
        "date": dated & day.isNull(),
        "weekday": dated & (F.weekday(day) + 1 != number["DayOfWeek"]),
        "clock": _any([~number[c].between(0, 2400) | (number[c] % 100 >= 60) for c in CLOCKS]),
        "duration": number["CRSElapsedTime"] <= 0,
        "delay": long["ArrDelay"] - long["DepDelay"] != long["ActualElapsedTime"] - long["CRSElapsedTime"],
        "causes": reduce(Column.__add__, (long[c] for c in CAUSES)) != long["ArrDelay"],
        "cancelled": (number["Cancelled"] == 1) & (number["DepTime"].isNotNull() | number["ArrTime"].isNotNull()),
    }


def quarantine_flights(raw: DataFrame, airports: DataFrame, path: str | None = None) -> DataFrame:
    """Write sound and doubtful lines to a table each; return (src_file, src_line, reason) of the doubtful ones.

    The tables are the folders ``lines=accepted`` and ``lines=quarantined``
    under ``path`` (by default a new one in the work folder), both written in
    one pass. They hold every line once, as delivered, with its ``reasons``.
    A folder is absent if it would have no lines.
    """
    spark, path = raw.sparkSession, path or new_path(raw.sparkSession, "checked-lines")
    types = {f.name: f.dataType for f in raw.schema.fields}
    # Several reasons use the same numbers, so these are parsed first, once.
    numbers = {c: lenient_int(c, types[c]) for c in NUMERIC_COLUMNS}
    found = line_reasons({c: F.col(f"_{c}") for c in NUMERIC_COLUMNS}, F.col("_day"))
    lines = deduplicated_flights(raw)
    codes = airports.where("iata IS NOT NULL").select("iata").distinct()
    for c in ("Origin", "Dest"):
        lines = join_small(lines, codes.select(F.col("iata").alias(c), F.lit(True).alias(f"_known_{c}")), c, "left")
    found["airport"] = _any([F.col(c).isNotNull() & F.col(f"_known_{c}").isNull() for c in ("Origin", "Dest")])
    lines = lines.withColumns({f"_{c}": n for c, n in numbers.items()} | {"_day": _calendar_day(numbers)})
    reasons = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in found.items())))
    checked = lines.withColumn("reasons", reasons).select(
        *raw.columns, "reasons", F.when(F.size("reasons") > 0, "quarantined").otherwise("accepted").alias("lines")
    )
    checked.write.partitionBy("lines").parquet(path)
    written = spark.read.schema(checked.schema).parquet(path)
    return written.where("lines = 'quarantined'").select("src_file", "src_line", F.explode("reasons").alias("reason"))
