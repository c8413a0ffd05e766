"""Whole runs composed from operators.

:mod:`tarmac.plans.jobs` has one function per report or study, each taking
a SparkSession and the folder holding the delivered tables
(``flights.parquet``, ``airports.parquet``, ``carriers.parquet``,
``planes.parquet``) and returning a DataFrame.
"""
