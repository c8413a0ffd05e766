"""CSV files as users bring them: quotes, line breaks, other columns; all records are made up for the test."""

import os
import tempfile

import pytest

from tarmac.plans import csv_study, jobs
from tarmac.sources.flights import read_csv_flights


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")


def test_quoted_fields_and_headers_of_their_own(spark, folder):
    write(folder, "a b%20[1].csv", 'Origin,TailNum,ArrDelay\nAAA,"N1,\n""x""",5\nBBB,,NA\nCCC,N3\nDDD,N4,7,8\n\nEEE," N5 ",9\n')
    write(folder, "plain.csv", "ArrDelay, Dest\n1,AAA\n2,BBB\n")
    write(folder, "empty.csv", "")
    found = {(os.path.basename(r.src_file), r.src_line): r for r in read_csv_flights(spark, folder).collect()}
    quoted = {k[1]: r for k, r in found.items() if k[0] != "plain.csv"}
    assert len(found) == 7 and sorted(quoted) == [1, 2, 3, 4, 5]
    assert [(quoted[i].Origin, quoted[i].TailNum, quoted[i].ArrDelay) for i in (1, 2, 5)] == [("AAA", 'N1,\n"x"', "5"), ("BBB", None, "NA"), ("EEE", " N5 ", "9")]
    assert [quoted[i].rejected is not None for i in range(1, 6)] == [False, False, True, True, False]
    assert [(found["plain.csv", i].ArrDelay, found["plain.csv", i].Dest, found["plain.csv", i].Origin) for i in (1, 2)] == [("1", "AAA", None), ("2", "BBB", None)]


def test_record_numbers_in_a_file_read_in_pieces(spark, folder):
    write(folder, "long.csv", "FlightNum,Origin\n" + "".join(f"{i},AAA\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        rows = read_csv_flights(spark, folder)
        assert rows.count() == 20000 and rows.where("int(FlightNum) != src_line").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_file_without_a_known_header_is_named(spark, folder):
    write(folder, "good.csv", "ArrDelay,Dest\n1,AAA\n")
    write(folder, "other.csv", "1,AAA\n2,BBB\n")
    with pytest.raises(ValueError, match="other.csv"):
        read_csv_flights(spark, folder)


def test_the_study_of_csv_files_equals_that_of_the_table(spark, small, folder):
    flights = spark.read.parquet(f"{small}/flights.parquet")
    flights.where("src_line % 2 = 0").select(*reversed(flights.columns)).write.option("header", True).csv(f"{folder}/csv")
    flights.where("src_line % 2 = 1").write.option("header", True).mode("append").csv(f"{folder}/csv")
    write(f"{folder}/csv", "broken.csv", "Origin,Dest\nAAA\n")
    found, wanted = csv_study.study_csv_folder(spark, f"{folder}/csv").collect(), jobs.run_experiment(spark, small).collect()
    assert len(found) == 1 and (found[0].n_records, found[0].n_rejected) == (flights.count() + 1, 1)
    assert found[0].n_clean == jobs.clean_flights(spark, small).count()
    assert tuple(found[0])[-3:] == pytest.approx(tuple(wanted[0])[-3:])
