"""Typing and cleaning rules on hand-made delivery lines (made up for the test)."""

import os
import tempfile

from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights, retention_report, type_raw_flights
from tarmac.sources.flights import FLIGHTS_SCHEMA, RAW_COLUMNS, read_flights_csv


def line(**over):
    base = {c: None for c in RAW_COLUMNS}
    base.update(Year=2004, Month=3, DayofMonth=4, DayOfWeek=4, DepTime="905", CRSDepTime=900,
                ArrTime="1010", CRSArrTime=1000, UniqueCarrier="C1", FlightNum=12, TailNum="N1",
                ActualElapsedTime="65", CRSElapsedTime="60", AirTime="50", ArrDelay="10", DepDelay="5",
                Origin="AAA", Dest="BBB", Distance=300, TaxiIn="4", TaxiOut="11", Cancelled=0,
                CancellationCode=None, Diverted=0, CarrierDelay="NA", WeatherDelay="NA", NASDelay="NA",
                SecurityDelay="NA", LateAircraftDelay="NA", src_file="f.csv", src_line=1, loaded_at=None)
    base.update(over)
    return tuple(base[f.name] for f in FLIGHTS_SCHEMA.fields)


def test_clean_edge_rows(spark):
    rows = [
        line(src_line=1),
        line(src_line=2, Cancelled=1),
        line(src_line=3, Cancelled=None),
        line(src_line=4, ArrDelay="NA"),
        line(src_line=5, TailNum=None, CancellationCode=None),
        line(src_line=6, TaxiOut=" 12 "),
        line(src_line=7, TaxiOut="12.7"),
        line(src_line=8, CRSElapsedTime="0"),
        line(src_line=9, Distance=23, CRSElapsedTime="40"),
        line(src_line=10, Dest="bbb"),
        line(src_line=1),
    ]
    raw = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    clean = {r["src_line"]: r for r in clean_flights(type_raw_flights(raw)).collect()}
    assert set(clean) == {1, 5, 6, 7, 8, 9, 10}
    assert clean[6]["TaxiOut"] == 12 and clean[7]["TaxiOut"] == 12
    assert clean[8]["Speed"] is None
    assert clean[9]["Speed"] == 0.58
    assert clean[10]["OrigDest"] == "AAA_bbb"
    assert clean_flights(type_raw_flights(raw)).where(F.col("src_line") == 1).count() == 2
    report = retention_report(type_raw_flights(raw)).first()
    assert (report["n_before"], report["n_after"]) == (9, 8)
    assert report["kept_pct"] == 89


def test_csv_columns_bind_by_name(spark):
    rows = [line(src_line=i, ArrDelay=str(i)) for i in range(1, 6)]
    raw = spark.createDataFrame(rows, FLIGHTS_SCHEMA).drop("loaded_at")
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    straight = os.path.join(folder, "straight")
    shuffled = os.path.join(folder, "shuffled")
    raw.write.option("header", True).csv(straight)
    raw.select(*reversed(raw.columns)).write.option("header", True).csv(shuffled)
    a = clean_flights(type_raw_flights(read_flights_csv(spark, straight)))
    b = clean_flights(type_raw_flights(read_flights_csv(spark, shuffled)))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 5


def test_retention_without_flown_rows(spark):
    raw = spark.createDataFrame([line(src_line=1, Cancelled=1), line(src_line=2, Cancelled=None)], FLIGHTS_SCHEMA)
    report = retention_report(type_raw_flights(raw)).first()
    assert (report["n_before"], report["n_after"], report["kept_pct"]) == (0, 0, None)
