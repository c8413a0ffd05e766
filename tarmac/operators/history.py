"""What earlier deliveries and flights say about a flight.

All functions take typed raw lines, in which a line loaded twice repeats with
the same ``(src_file, src_line)``, and count every line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights_keeping, flown
from tarmac.operators.joins import join_small
from tarmac.storage import write_table

# Tail numbers that name no aircraft.
NO_AIRCRAFT = ["0", "UNKNOW"]

#: Delivered lines that a task sorts at most, so that its memory doesn't grow with the table.
LINES_PER_TASK = 500_000


def _dealt(rows: DataFrame, n_lines: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` to as many partitions as ``n_lines`` lines ask for."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_lines // LINES_PER_TASK)), *keys)


def deduplicated_flights(typed: DataFrame) -> DataFrame:
    """One row per delivered line.

    Lines are dealt out before copies are dropped: few have one, so looking for
    copies in each input file first would only sort all of it in memory.
    """
    key = ["src_file", "src_line"]
    return _dealt(typed, typed.count(), *key).dropDuplicates(key)


def carrier_delay_profile(typed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flown flights per carrier with the range and mean of both delays.

    A carrier without a reference row has a null name.
    """
    measures = [
        f(column).alias(f"{name}_{short}_delay")
        for column, short in (("ArrDelay", "arr"), ("DepDelay", "dep"))
        for name, f in (("min", F.min), ("avg", F.avg), ("max", F.max))
    ]
    profile = flown(deduplicated_flights(typed)).groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("n_flights"), *measures)
    names = carriers.groupBy(F.col("code").alias("UniqueCarrier")).agg(F.min("description").alias("carrier_name"))
    return join_small(profile, names, "UniqueCarrier", "left").select(
        "UniqueCarrier", "carrier_name", *[c for c in profile.columns if c != "UniqueCarrier"]
    )


def delivery_lag_report(typed: DataFrame) -> DataFrame:
    """Per delivered file its lines, flight dates and the days until it was loaded.

    Lines whose values form no calendar date only count as lines.
    """
    parts = [F.col(c).cast("string") for c in ("Year", "Month", "DayofMonth")]
    flight_date = F.concat(F.lpad(parts[0], 4, "0"), F.lit("-"), parts[1], F.lit("-"), parts[2]).try_cast("date")
    files = typed.withColumn("_date", flight_date).groupBy("src_file").agg(
        F.count_distinct("src_line").alias("n_lines"), F.min("_date").alias("first_flight_date"),
        F.max("_date").alias("last_flight_date"), F.max("loaded_at").alias("loaded_at"),
    )
    loaded_on = F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone()))
    return files.select(
        "src_file", F.col("src_file").contains("_resend").alias("resend"), "n_lines", "first_flight_date",
        "last_flight_date", "loaded_at", F.datediff(loaded_on, "last_flight_date").alias("lag_days"),
    )


def delay_history_features(typed: DataFrame) -> DataFrame:
    """Number and mean arrival delay of earlier days' flights from the same origin and on the same route.

    Flights are summed per day first; running totals then pass over days, not flights.
    """
    rows = clean_flights_keeping(deduplicated_flights(typed), ["Origin", "Year", "DayofMonth"])
    return with_delay_history(rows).select("src_file", "src_line", "origin_n", "origin_avg_delay", "route_n", "route_avg_delay")


def with_delay_history(rows: DataFrame) -> DataFrame:
    """Clean flights, each line once, with the columns that :func:`delay_history_features` adds."""
    out = rows = rows.withColumn("_day", F.col("Year") * 10_000 + F.col("Month") * 100 + F.col("DayofMonth"))
    # Routes come first: their table is the one that may be too large to broadcast.
    for key, name in (("OrigDest", "route"), ("Origin", "origin")):
        earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        days = rows.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("total"))
        past = days.select(
            key, "_day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{name}_n"),
            (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias(f"{name}_avg_delay"),
        )
        out = join_small(out, write_table(past, f"{name}-days"), [key, "_day"], max_rows=2_000_000)
    return out.drop("_day")


def _minutes(clock: Column) -> Column:
    return F.floor(clock / 100).cast("int") * 60 + clock % 100


def inbound_flights(typed: DataFrame, keep: list[Column] = ()) -> DataFrame:
    """Every flown flight with ``inbound``: the flight that brought its aircraft in on the same day, or null.

    Each flight is a departure at one airport and, if it arrived, an arrival at
    another. Per aircraft, day and airport, a departure takes the last scheduled
    arrival up to its own time. Flights without a known aircraft take none.
    Copies of a line meet there too, and only the first is kept. ``keep`` names
    further columns, which come as the struct ``kept``, with the flight's date.
    """
    key, group = ["src_file", "src_line"], ["TailNum", "Year", "Month", "DayofMonth", "airport"]
    known = F.col("TailNum").isNotNull() & ~F.col("TailNum").isin(NO_AIRCRAFT)
    kept = F.struct(*(keep or [F.lit(0)]))
    departure = F.struct(F.col("Origin").alias("airport"), F.col("CRSDepTime").alias("time"), F.lit(1).alias("leaves"), kept.alias("kept"))
    arrival = F.struct(F.col("Dest").alias("airport"), F.col("CRSArrTime").alias("time"), F.lit(0).alias("leaves"),
                       F.when(F.lit(False), kept).alias("kept"))
    arrived = known & F.col("ArrDelay").isNotNull() & (F.col("CRSArrTime") > F.col("CRSDepTime"))
    events = flown(typed).select(
        *key, *group[:-1], "ArrDelay", F.inline(F.when(arrived, F.array(departure, arrival)).otherwise(F.array(departure))),
    )
    in_order = Window.partitionBy(*group).orderBy("time", "leaves", *key)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    landed, line = F.struct(*key, "ArrDelay", "time"), F.struct("leaves", *key)
    found = _dealt(events, typed.count(), *group).select(
        "*", F.last(F.when(F.col("leaves") == 0, landed), ignorenulls=True).over(so_far).alias("inbound"),
        line.eqNullSafe(F.lag(line).over(in_order)).alias("copy"),
    ).where("leaves = 1 AND NOT copy")
    return found.select(*key, F.col("airport").alias("Origin"), "ArrDelay", "time", "inbound", *([*group[1:-1], "kept"] if keep else []))


def inbound_delay_features(typed: DataFrame) -> DataFrame:
    """Arrival delay of each flight's :func:`inbound_flights` and the minutes from its scheduled arrival to departure."""
    return inbound_flights(typed).select(
        "src_file", "src_line", F.col("inbound.ArrDelay").alias("inbound_delay"),
        (_minutes(F.col("time")) - _minutes(F.col("inbound.time"))).cast("int").alias("ground_minutes"),
    )


def delay_spread_report(typed: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per airport the late flights where lateness began, and what they passed on to later flights of their aircraft.

    A late flight got its lateness from its inbound flight if that was late too.
    Each round doubles the number of flights that a link leads back over, so a
    chain of n flights takes about log2(n) rounds, whatever the number of chains.
    """
    key = F.struct("src_file", "src_line")
    late = write_table(inbound_flights(typed).where(F.col("ArrDelay") >= late_minutes).select(
        key.alias("flight"), "Origin", F.col("ArrDelay").cast("long").alias("minutes"),
        F.when(F.col("inbound.ArrDelay") >= late_minutes, F.struct("inbound.src_file", "inbound.src_line")).alias("cause"),
    ), "late-flights")
    links = late.where("cause IS NOT NULL").select("flight", "minutes", "cause", F.lit(1).alias("steps"), F.lit(True).alias("moved"))
    while not links.where("moved").isEmpty():
        further = links.select(F.col("flight").alias("cause"), F.col("cause").alias("_cause"), F.col("steps").alias("_steps"))
        links = write_table(links.join(further, "cause", "left").select(
            "flight", "minutes", F.coalesce("_cause", "cause").alias("cause"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_cause").isNotNull().alias("moved"),
        ), "late-links")
    passed = links.groupBy(F.col("cause").alias("flight")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("minutes").alias("minutes_on"), F.max("steps").alias("steps")
    )
    return late.where("cause IS NULL").join(passed, "flight", "left").groupBy("Origin").agg(
        F.count(F.lit(1)).alias("n_started"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_passed_on"),
        F.coalesce(F.sum("minutes_on"), F.lit(0)).alias("minutes_passed_on"),
        (F.coalesce(F.max("steps"), F.lit(0)) + 1).alias("longest_chain"),
    )
