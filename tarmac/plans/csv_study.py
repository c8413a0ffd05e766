"""Studies of flights that arrive as CSV lines, in files of differing column order."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import models, profiling, sampling, tuning
from tarmac.operators.cleaning import clean_flights, flown, type_raw_flights
from tarmac.operators.drift import column_drift
from tarmac.operators.features import feature_set, resolve_sets
from tarmac.operators.history import deduplicated_flights
from tarmac.plans.study import test_rows, training_rows, typed_flights
from tarmac.sources.flights import flights_from_lines, read_csv_flights, read_table
from tarmac.storage import new_path, write_table


def study_csv_deliveries(spark: SparkSession, folder: str, model: str = "linear_regression", variables: str = "X1",
                         split_size_train: int = 75, dataset_size: int = 0, dataset: str = "2004.csv",
                         parallelism: int | None = None) -> DataFrame:
    """The delay study on delivered CSV lines: what was loaded, and each model's test metrics.

    Lines with more or fewer fields than their header are kept in a table of their own.
    """
    lines = read_table(spark, folder, "csv_lines")
    read = write_table(flights_from_lines(lines), "csv-flights")
    rejected = lines.join(read.where("rejected").select(F.col("src_line").alias("line_id")), "line_id", "left_semi")
    return _study(read.where("NOT rejected"), read.count(), rejected, dataset, dataset_size, split_size_train, variables, model, parallelism, "n_lines")


def study_csv_folder(spark: SparkSession, path: str, model: str = "linear_regression", variables: str = "X1",
                     split_size_train: int = 75, dataset_size: int = 0, dataset: str = "2004.csv",
                     parallelism: int | None = None) -> DataFrame:
    """The delay study on a CSV file or a folder of them: what was loaded, and each model's test metrics.

    Records with more or fewer fields than their header are kept in a table of their own.
    """
    read = read_csv_flights(spark, path)
    rejected = read.where("rejected IS NOT NULL").select("src_file", "src_line", "rejected")
    return _study(read.where("rejected IS NULL"), read.count(), rejected, dataset, dataset_size, split_size_train, variables, model, parallelism, "n_records")


def _study(read: DataFrame, n: int, rejected: DataFrame, dataset: str, dataset_size: int, split_size_train: int,
           variables: str, model: str, parallelism: int | None, counted: str) -> DataFrame:
    """Guard, clean, split, tune and compare; ``n`` records were read, ``rejected`` ones among them."""
    spark, typed = read.sparkSession, type_raw_flights(read)
    profiling.require_inputs(profiling.input_guard(typed, dataset, dataset_size))
    rejected = write_table(rejected, "rejected-lines")
    clean = write_table(clean_flights(typed), "csv-clean")
    split = write_table(sampling.capped_split(clean, dataset_size, split_size_train), "csv-split")
    rows = tuning.compare_models(training_rows(split), test_rows(split), resolve_sets(variables),
                                 tuning.resolve_models(model), parallelism)
    counts = (n, rejected.count(), clean.count())
    return spark.createDataFrame(
        [(r["feature_set"], r["model"], *counts, r["r2"], r["mae"], r["rmse"]) for r in rows],
        f"feature_set string, model string, {counted} bigint, n_rejected bigint, n_clean bigint, r2 double, mae double, rmse double",
    )


def score_new_deliveries(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Arrival delays of newly delivered CSV flights, predicted by a saved model.

    The model is fitted on all clean flights, each line once, and saved under
    ``path`` (by default a new one in the work folder).
    """
    path = path or new_path(spark, "delay-model")
    train = write_table(clean_flights(deduplicated_flights(typed_flights(spark, folder))), "model-rows")
    models.fit_pipeline(train, feature_set("X1"), models.linear_estimator()).save(path)
    read = flights_from_lines(read_table(spark, folder, "csv_lines")).where("NOT rejected")
    known = flown(type_raw_flights(read)).dropna(subset=["DepDelay", "TaxiOut"])
    return PipelineModel.load(path).transform(known).select(
        F.col("src_line").alias("line_id"), F.col("src_file").alias("csv_file"), "ArrDelay", "prediction"
    )


def new_delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How newly delivered CSV flights differ, column by column, from the flights known so far."""
    new = flights_from_lines(read_table(spark, folder, "csv_lines")).where("NOT rejected")
    return column_drift(flown(deduplicated_flights(typed_flights(spark, folder))), flown(type_raw_flights(new)))
