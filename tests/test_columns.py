"""Column expressions on hand-made edge values."""


from tarmac.functions.columns import abs_pct_error, daypart, key_hash32, lenient_int, scheduled_speed
from tarmac.operators.cleaning import type_raw_flights
from tarmac.sources.flights import RAW_COLUMNS


def test_lenient_int(spark):
    values = ["NA", " 12 ", "12.7", "-25.1", "", "abc", None, "7", "+3", ".5", "99999999999", "na"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(lenient_int("x", df.schema["x"].dataType)).collect()]
    assert got == [None, 12, 12, -25, None, None, None, 7, 3, 0, None, None]


def test_lines_are_parsed_by_methods_that_the_jvm_compiles(spark, small):
    """The JVM compiles no method of over 8,000 bytes; Spark tells the size of those it generates for a whole stage."""
    typed = type_raw_flights(spark.read.schema(", ".join(f"{c} string" for c in RAW_COLUMNS)).parquet(f"{small}/flights.parquet"))
    plan = typed._jdf.queryExecution().debug().codegenToSeq()
    assert all(plan.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(plan.size()))


def test_scheduled_speed(spark):
    rows = [(23, 40), (100, 0), (100, -50), (0, 10), (1, 3), (2, 3), (None, 5)]
    df = spark.createDataFrame(rows, "Distance int, CRSElapsedTime int")
    got = [r[0] for r in df.select(scheduled_speed()).collect()]
    assert got == [0.58, None, -2.0, 0.0, 0.33, 0.67, None]


def test_dayparts_edges(spark):
    times = [0, 499, 500, 1199, 1200, 1699, 1700, 2400, -5]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = [r[0] for r in df.select(daypart("t")).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 0.0]


def test_abs_pct_error_zero_label(spark):
    df = spark.createDataFrame([(0, 3.0), (10, 8.0), (-4, -2.0)], "ArrDelay int, prediction double")
    got = [r[0] for r in df.select(abs_pct_error()).collect()]
    assert got[0] is None and abs(got[1] - 20.0) < 1e-12 and abs(got[2] - 50.0) < 1e-12


def test_key_hash_depends_only_on_key(spark):
    df = spark.createDataFrame([("f.csv", 1), ("f.csv", 1), ("f.csv", 2)], "src_file string, src_line long")
    a = [r[0] for r in df.select(key_hash32(1234)).collect()]
    b = [r[0] for r in df.repartition(3).orderBy("src_line").select(key_hash32(1234)).collect()]
    assert a[0] == a[1] and sorted(a) == sorted(b)
    assert all(0 <= h < 2 ** 32 for h in a)
