"""Streaming jobs end equal to the batch jobs, across a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights, type_raw_flights
from tarmac.operators.profiling import null_profile
from tarmac.sources.flights import read_flights
from tarmac.streaming import deliveries

from .compare import assert_same_rows


def _land(raw, folder, files):
    for name in files:
        part = raw.where(F.col("src_file") == name)
        part.coalesce(1).write.parquet(os.path.join(folder, name.replace("/", "_")))


def test_clean_and_profile_survive_restart(spark, small):
    raw = read_flights(spark, os.path.join(small, "flights.parquet"))
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    _land(raw, landing, first)
    out, chk = os.path.join(work, "clean"), os.path.join(work, "clean_chk")
    pout, pchk = os.path.join(work, "profile"), os.path.join(work, "profile_chk")
    partial = deliveries.clean_deliveries(spark, landing, out, chk, files_per_trigger=3)
    assert partial.count() == clean_flights(type_raw_flights(raw.where(F.col("src_file").isin(first)))).count()
    deliveries.profile_deliveries(spark, landing, pout, pchk, files_per_trigger=3)
    # restart after more files land; the same input must not be processed twice
    _land(raw, landing, second)
    final = deliveries.clean_deliveries(spark, landing, out, chk, files_per_trigger=3)
    assert_same_rows(final, clean_flights(type_raw_flights(raw)).toPandas())
    profile = deliveries.profile_deliveries(spark, landing, pout, pchk, files_per_trigger=3)
    assert_same_rows(profile, null_profile(raw).toPandas())


def test_scoring_stream(spark, small):
    raw = read_flights(spark, os.path.join(small, "flights.parquet"))
    work = tempfile.mkdtemp(prefix="run-score-", dir="/tmp")
    landing = os.path.join(work, "landing")
    raw.write.parquet(os.path.join(landing, "all"))
    est = {"intercept": -15.0, "DepDelay": 1.0, "TaxiOut": 1.0}
    scored = deliveries.score_deliveries(spark, landing, est, os.path.join(work, "out"), os.path.join(work, "chk"))
    clean = clean_flights(type_raw_flights(raw))
    assert scored.count() == clean.count()
    row = scored.where("ArrDelay = 0").first()
    if row is not None:
        assert row.abs_pct_error is None
