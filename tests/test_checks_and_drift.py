"""Quarantined lines, lateness passed on, and drift of new deliveries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import checks, history
from tarmac.operators.cleaning import flown, type_raw_flights
from tarmac.operators.drift import column_drift
from tarmac.plans import csv_study, duckdb_sql, jobs
from tarmac.sources.flights import FLIGHTS_SCHEMA
from tarmac.storage import new_path

from .compare import assert_same_rows
from .conftest import duck

SOUND = dict(
    Year=2004, Month=2, DayofMonth=2, DayOfWeek=1, DepTime="905", CRSDepTime=900, ArrTime="1010", CRSArrTime=1000, UniqueCarrier="XX",
    FlightNum=1, TailNum="N1", ActualElapsedTime="65", CRSElapsedTime="60", ArrDelay="10", DepDelay="5", Origin="AAA", Dest="BBB",
    Distance=300, TaxiIn="5", TaxiOut="9", Cancelled=0, Diverted=0, src_file="f",
)


def lines(spark, changes):
    """One made-up line for each set of changes to a sound one, numbered from 0."""
    rows = [{**SOUND, "src_line": i, **c} for i, c in enumerate(changes)]
    return spark.createDataFrame([tuple(r.get(n) for n in FLIGHTS_SCHEMA.names) for r in rows], FLIGHTS_SCHEMA)


@pytest.mark.parametrize("name", ["quarantine_flights", "delay_spread_report"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_jobs_match_sql(spark, request, name, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder).sql(getattr(duckdb_sql, f"{name.upper()}_SQL")))


def test_each_reason_and_both_tables(spark):
    expected = {
        0: ({}, []), 1: ({"TaxiIn": "soon"}, ["number"]), 2: ({"TaxiIn": " NA "}, []), 3: ({"DayofMonth": 31}, ["date"]),
        4: ({"DayOfWeek": 2}, ["weekday"]), 5: ({"ArrTime": "1060"}, ["clock"]), 6: ({"DepTime": None, "CRSDepTime": 2401}, ["clock"]),
        7: ({"CRSElapsedTime": "0", "ActualElapsedTime": None}, ["duration"]), 8: ({"ArrDelay": "11"}, ["delay"]),
        9: ({c: "3" for c in checks.CAUSES}, ["causes"]), 10: ({**{c: "3" for c in checks.CAUSES}, "NASDelay": "NA"}, []),
        11: ({"Cancelled": 1, "ArrTime": "NA"}, ["cancelled"]), 12: ({"Dest": "bbb"}, ["airport"]), 13: ({"Origin": None}, []),
        14: ({"Dest": "", "DayOfWeek": 9, "Month": None}, ["airport"]),
    }
    raw = lines(spark, [change for change, _ in expected.values()])
    airports = spark.createDataFrame([("AAA",), ("BBB",), (None,)], "iata string")
    path = new_path(spark, "checked")
    found = checks.quarantine_flights(raw.unionByName(raw), airports, path).groupBy("src_line").agg(F.sort_array(F.collect_list("reason")))
    assert dict(map(tuple, found.collect())) == {i: r for i, (_, r) in expected.items() if r}
    for table, wanted in (("accepted", False), ("quarantined", True)):
        assert sorted(r.src_line for r in spark.read.parquet(f"{path}/lines={table}").collect()) == [i for i, (_, r) in expected.items() if bool(r) == wanted]


def test_long_chains_lead_to_their_start(spark):
    """An aircraft made up for the test shuttles all day, late from its third flight to its twelfth, and forks once."""
    changes = [
        {"Origin": "AB"[i % 2], "Dest": "BA"[i % 2], "CRSDepTime": 100 + 100 * i, "CRSArrTime": 150 + 100 * i, "ArrDelay": "20" if 2 <= i < 12 else "3"}
        for i in range(14)
    ]
    changes += [{**changes[5], "ArrDelay": "100", "Dest": "C"}, {**changes[3], "TailNum": "0", "ArrDelay": "50"}, {**changes[4], "TailNum": None, "ArrDelay": "NA"}]
    found = history.delay_spread_report(type_raw_flights(lines(spark, changes))).collect()
    assert {tuple(r) for r in found} == {("A", 1, 10, 9 * 20 + 100, 10), ("B", 1, 0, 0, 1)}
    assert history.delay_spread_report(type_raw_flights(lines(spark, changes[:1]))).count() == 0


def test_drift_equals_brute_force(spark, small):
    found = {r.column: r for r in csv_study.new_delivery_drift(spark, small).collect()}
    known = flown(jobs.deduplicated_flights(spark, small)).toPandas()
    new = flown(type_raw_flights(csv_study.flights_from_lines(csv_study.read_table(spark, small, "csv_lines")).where("NOT rejected"))).toPandas()
    assert len(found) == 12
    for c, r in found.items():
        a, b = known[c].dropna(), new[c].dropna()
        values = np.union1d(a, b)
        if c in ("Origin", "Dest"):
            distance = sum(abs((a == v).mean() - (b == v).mean()) for v in values) / 2
        else:
            distance = max(abs((a <= v).mean() - (b <= v).mean()) for v in values)
        assert tuple(r)[1:] == pytest.approx((known[c].isna().mean(), new[c].isna().mean(), (~b.isin(a)).mean(), distance), abs=1e-12)


def test_drift_without_values(spark):
    rows = lambda values: spark.createDataFrame([(v, w) for v, w in values], "x int, code string")
    drift = lambda a, b: {r.column: tuple(r)[1:] for r in column_drift(rows(a), rows(b), ["x", "code"], ["code"]).collect()}
    assert drift([], []) == {"x": (None,) * 4, "code": (None,) * 4}
    assert drift([(1, "a")], [(None, "b"), (None, "b")]) == {"x": (0, 1, None, None), "code": (0, 0, 1, 1)}
    assert drift([(None, "a")], [(1, "a"), (2, "A")]) == {"x": (1, 0, None, None), "code": (0, 0, 0.5, 0.5)}
