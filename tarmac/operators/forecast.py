"""How well delays of earlier flights predict those of later ones.

Both studies train on the past and test on what came after it, as a forecast
in use would.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import route_key
from tarmac.operators.cleaning import clean_flights_keeping, is_complete
from tarmac.operators.features import LABEL, daypart
from tarmac.operators.fixed_effects import design_columns, encoded_ols_metrics, solve_normal
from tarmac.operators.history import deduplicated_flights, inbound_flights, with_delay_history
from tarmac.operators.stats import regression_metrics
from tarmac.storage import write_table

MONTH = ["Year", "Month"]
#: What is known of a flight before it leaves.
BEFORE_DEPARTURE = ["origin_avg_delay", "route_avg_delay", "inbound_delay", "Distance", "HotCRSCatDepTime"]
#: What forecast errors are broken down by.
PROFILED = ["UniqueCarrier", "Origin", "Dest", "DayOfWeek", "CatCRSDepTime"]


def walk_forward_predictions(typed: DataFrame, predictors: list[str] = ("DepDelay", "TaxiOut"), keep: list[str] = ()) -> DataFrame:
    """Clean flights of every month but the first with the ``prediction`` of a least-squares fit on all earlier months.

    Least squares needs only sums of products, so the flights are summed once
    per month and each fit adds up the months before it. The driver holds
    those sums, one row per calendar month. ``keep`` names further columns.
    """
    columns = [*predictors, LABEL]
    clean = clean_flights_keeping(deduplicated_flights(typed), ["Year", "UniqueCarrier", "Origin", "Dest"])
    rows = write_table(clean.select(*dict.fromkeys([*MONTH, *columns, *keep])), "monthly-flights")
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    months = rows.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)],
        *[F.sum(F.col(columns[i]).cast("long") * F.col(columns[j])).alias(f"s{i}_{j}") for i, j in pairs],
    ).orderBy(*MONTH).collect()

    fits, n, sums, products = [], 0, [0] * len(columns), dict.fromkeys(pairs, 0)
    for month in months:
        if n:
            # Whole numbers up to the last division, so large sums lose no digits.
            spread = np.zeros((len(columns), len(columns)))
            for i, j in pairs:
                spread[i, j] = spread[j, i] = (n * products[i, j] - sums[i] * sums[j]) / n**2
            slopes = solve_normal(spread[:-1, :-1], spread[:-1, -1])
            intercept = sums[-1] / n - sum(b * s / n for b, s in zip(slopes, sums))
            fits.append((month["Year"], month["Month"], n, float(intercept), [float(b) for b in slopes]))
        n += month["n"]
        sums = [s + month[f"s{i}"] for i, s in enumerate(sums)]
        products = {(i, j): p + month[f"s{i}_{j}"] for (i, j), p in products.items()}

    fitted = rows.sparkSession.createDataFrame(fits, "Year int, Month int, n_train long, intercept double, slopes array<double>")
    prediction = F.col("intercept")
    for i, c in enumerate(predictors):
        prediction = prediction + F.col("slopes")[i] * F.col(c)
    return rows.join(F.broadcast(fitted), MONTH).withColumn("prediction", prediction)


def walk_forward_backtest(typed: DataFrame, predictors: list[str] = ("DepDelay", "TaxiOut")) -> DataFrame:
    """For every month but the first, the errors of a least-squares fit on all earlier months."""
    return regression_metrics(walk_forward_predictions(typed, predictors), by=[*MONTH, "n_train"]).select(
        *MONTH, "n_train", F.col("n").alias("n_test"), "r2", "mae", "rmse"
    )


def forecast_error_profile(typed: DataFrame) -> DataFrame:
    """Mean delay, bias and errors of :func:`walk_forward_predictions` for each value of each of :data:`PROFILED`."""
    scored = walk_forward_predictions(typed, keep=["UniqueCarrier", "Origin", "Dest", "DayOfWeek", "CRSDepTime"])
    scored = scored.withColumn("CatCRSDepTime", daypart("CRSDepTime").cast("int"))
    groups = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in PROFILED))
    miss = F.col("prediction") - F.col(LABEL)
    return scored.select(F.inline(groups), LABEL, miss.alias("miss")).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("avg_delay"), F.avg("miss").alias("bias"),
        F.avg(F.abs("miss")).alias("mae"), F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse"),
    )


def forecast_rows(typed: DataFrame) -> DataFrame:
    """Clean flights with their year and what is known before departure; unknown delays count as 0.

    The flights are dealt out once to find their inbound flights, and take along what the forecasts use.
    """
    key, used = ["src_file", "src_line"], ["DepDelay", "TaxiOut", "Distance"]
    flights = inbound_flights(typed, [*map(F.col, used), route_key().alias("OrigDest"), is_complete().alias("complete")])
    clean = flights.where("kept.complete").select(
        *key, "Year", "Month", "DayofMonth", "Origin", "kept.OrigDest", LABEL, *(f"kept.{c}" for c in used),
        F.col("time").alias("CRSDepTime"), F.col("inbound.ArrDelay").alias("inbound_delay"),
    )
    delays = ["origin_avg_delay", "route_avg_delay", "inbound_delay"]
    return with_delay_history(write_table(clean, "inbound-delays")).select(
        *key, "Year", LABEL, "DepDelay", "TaxiOut", "Distance",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in delays],
        daypart("CRSDepTime").cast("int").alias("HotCRSCatDepTime"),
    )


def predeparture_forecast(rows: DataFrame) -> DataFrame:
    """Errors on the latest year of fits on all earlier ones, with and without what is known only at take-off.

    ``rows`` are those of :func:`forecast_rows`; with a single year there is no result.
    """
    latest = rows.agg(F.max("Year")).first()[0]
    train, test = rows.where(F.col("Year") < latest), rows.where(F.col("Year") == latest)
    n_train = train.count() if latest is not None else 0
    found = []
    for name, columns in (("before_departure", BEFORE_DEPARTURE), ("X1", ["DepDelay", "TaxiOut"])) if n_train else ():
        m = encoded_ols_metrics(train, test, columns, {"HotCRSCatDepTime": 4}).first()
        found.append((name, n_train, m["n"], m["r2"], m["mae"], m["rmse"]))
    return rows.sparkSession.createDataFrame(
        found, "feature_set string, n_train bigint, n_test bigint, r2 double, mae double, rmse double"
    )


def late_arrival_risk(rows: DataFrame, late_minutes: int = 15) -> DataFrame:
    """The probability that a flight of the latest year arrives late, from a logistic fit on all earlier years.

    ``rows`` are those of :func:`forecast_rows`; only what is known before
    departure is used. Predictors are scaled to unit variance, so the penalty
    treats them alike. With a single year there is no result; if all training
    rows are late, or none is, every probability is 1 or 0.
    """
    key, late = ["src_file", "src_line"], F.col(LABEL) >= late_minutes
    latest = rows.agg(F.max("Year")).first()[0]
    design = design_columns(BEFORE_DEPARTURE, {"HotCRSCatDepTime": 4})
    columns = [e.alias(name) for name, e in design]
    train = rows.where(F.col("Year") < latest).select(late.cast("double").alias("late"), *columns)
    test = rows.where(F.col("Year") == latest).select(*key, late.alias("late"), *columns)
    known = train.agg(F.count(F.lit(1)), F.avg("late"), *(F.stddev_pop(name) for name, _ in design)).first()
    n, share, spread = known[0], known[1], {name: s for (name, _), s in zip(design, known[2:]) if s}
    if not n:
        return test.where("false").select(*key, "late", F.lit(0.0).alias("probability"))
    if share in (0.0, 1.0):
        return test.select(*key, "late", F.lit(share).alias("probability"))
    scaled = lambda df, *kept: VectorAssembler(inputCols=list(spread), outputCol="features").transform(
        df.select(*kept, *((F.col(name) / s).alias(name) for name, s in spread.items()))
    )
    logistic = LogisticRegression(labelCol="late", regParam=0.01, standardization=False, tol=1e-13, maxIter=500)
    model = logistic.fit(scaled(train, "late").select("late", "features"))
    scored = model.transform(scaled(test, *key, "late"))
    return scored.select(*key, "late", vector_to_array("probability")[1].alias("probability"))
