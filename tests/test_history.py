"""Jobs on delivery and delay history, and CSV lines of differing layout."""

import pytest

from tarmac.operators import forecast, history
from tarmac.operators.cleaning import type_raw_flights
from tarmac.plans import csv_study, duckdb_sql, jobs
from tarmac.sources.flights import flights_from_lines, read_flights_csv
from tarmac.storage import new_path

from .compare import assert_same_rows
from .conftest import duck

HISTORY = ["deduplicated_flights", "carrier_delay_profile", "delivery_lag_report", "delay_history_features", "inbound_delay_features"]


@pytest.mark.parametrize("name", HISTORY)
def test_history_matches_sql(spark, small, name):
    found, stated = getattr(jobs, name)(spark, small), getattr(duckdb_sql, f"{name.upper()}_SQL")
    if "loaded_at" in found.columns:
        found, stated = found.drop("loaded_at"), f"SELECT * EXCLUDE (loaded_at) FROM ({stated})"
    assert_same_rows(found, duck(small).sql(stated), digits=6)


def test_history_keys_are_unique_in_odd_tables(spark, odd):
    lines = jobs.deduplicated_flights(spark, odd).where("Cancelled = 0").count()
    assert jobs.inbound_delay_features(spark, odd).count() == lines
    history = jobs.delay_history_features(spark, odd)
    assert history.count() == history.select("src_file", "src_line").distinct().count()
    assert history.where("route_n > origin_n").count() == 0


def test_lines_are_dealt_out_by_their_number_before_copies_are_dropped(spark, small, monkeypatch):
    monkeypatch.setattr(history, "LINES_PER_TASK", 100)
    typed = jobs.load_raw_flights(spark, small)
    found = history.deduplicated_flights(typed.union(typed))
    assert found.rdd.getNumPartitions() >= 2 * typed.count() // 100
    assert found.count() == typed.select("src_file", "src_line").distinct().count()


def test_copies_have_one_inbound_flight(spark, small):
    typed = jobs.load_raw_flights(spark, small)
    once, twice = (sorted(map(str, history.inbound_flights(t).collect())) for t in (typed, typed.union(typed)))
    assert once == twice


def test_forecasts_do_not_join_flights_by_line(spark, small, capsys):
    forecast.forecast_rows(jobs.load_raw_flights(spark, small)).explain()
    assert "hashpartitioning(src_file" not in capsys.readouterr().out


def test_lines_bind_by_their_own_header(spark):
    """Lines made up for the test: two layouts, a quoted comma, a short line and a long one."""
    rows = [
        (1, "a", "Year,Origin,TailNum,ArrDelay", '2003,AAA,"N1,2",5'),
        (2, "b", "ArrDelay,TailNum,Origin,Year", "-7,NA,BBB,2004"),
        (3, "a", "Year,Origin,TailNum,ArrDelay", "2003,AAA"),
        (4, "b", "ArrDelay,TailNum,Origin,Year", "1,2,3,4,5"),
        (5, "b", "ArrDelay,TailNum,Origin,Year", None),
    ]
    lines = spark.createDataFrame(rows, "line_id long, csv_file string, header string, text string")
    read = flights_from_lines(lines)
    assert [r.src_line for r in read.where("rejected").orderBy("src_line").collect()] == [3, 4, 5]
    typed = type_raw_flights(read.where("NOT rejected")).orderBy("src_line").collect()
    assert [(r.Year, r.Origin, r.TailNum, r.ArrDelay, r.Dest) for r in typed] == [
        (2003, "AAA", "N1,2", 5, None), (2004, "BBB", None, -7, None)]


def test_files_of_differing_column_order_read_together(spark, small):
    flights = spark.read.parquet(f"{small}/flights.parquet").drop("loaded_at").limit(400).cache()
    folder = new_path(spark, "csv-layouts")
    flights.where("src_line % 2 = 0").write.option("header", True).csv(folder)
    flights.where("src_line % 2 = 1").select(*reversed(flights.columns)).write.mode("append").option("header", True).csv(folder)
    found = type_raw_flights(read_flights_csv(spark, folder)).drop("loaded_at")
    assert sorted(map(str, found.collect())) == sorted(map(str, type_raw_flights(flights).collect()))


def test_new_deliveries_are_scored_without_arrival(spark, small):
    scored = csv_study.score_new_deliveries(spark, small)
    assert scored.where("prediction IS NULL").count() == 0
    assert scored.where("ArrDelay IS NULL").count() > 0


def test_feature_sets_share_test_rows(spark, small):
    found = jobs.linear_feature_set_scan(spark, small, sets=["X1", "N4"])
    assert found.select("n_test").distinct().count() == 1
