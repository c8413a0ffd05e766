"""DuckDB SQL stating the results of the deterministic jobs.

Each constant computes, over the delivered tables registered as views
under their own names (``flights``, ``airports``, ``carriers``,
``planes``), the same rows as the job of the same name in
:mod:`tarmac.plans.jobs` -- written independently of the Spark code, so
the tests can compare the two. Splits and samples use the same md5 key
hashes as the Spark jobs, so they pick the same rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from tarmac.operators.cleaning import (
    CLEAN_FLIGHTS_SQL,
    CLEAN_INT_COLUMNS,
    REQUIRED_COLUMNS,
    RETENTION_REPORT_SQL,
    TYPED_FLIGHTS_SQL,
)
from tarmac.operators.sampling import (
    fixed_size_sample_sql,
    fraction_sample_sql,
    train_test_split_sql,
)
from tarmac.sources.flights import FLIGHTS_SCHEMA, RAW_COLUMNS, TEXT_COLUMNS

CORRELATION_COLUMNS = CLEAN_INT_COLUMNS + ["Speed"]
COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)
SPLIT = train_test_split_sql(CLEAN_FLIGHTS_SQL)


def _daypart(c: str) -> str:
    return (f"CAST(CASE WHEN {c} < 500 THEN 0 WHEN {c} < 1200 THEN 1 WHEN {c} < 1700 THEN 2 "
            f"WHEN {c} IS NOT NULL THEN 3 END AS DOUBLE)")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


INPUT_GUARD_SQL = (
    "SELECT '2004.csv' AS dataset, CAST(0 AS BIGINT) AS requested, n_raw, n_clean, true AS name_ok, "
    "n_raw >= 0 AS size_ok, n_raw >= 0 AS ok FROM ("
    f"SELECT count(*) AS n_raw, count(*) FILTER (WHERE Cancelled = 0 AND {COMPLETE}) AS n_clean "
    f"FROM ({TYPED_FLIGHTS_SQL}) t) s"
)

_TYPED_TYPES = [
    (name, "string" if name in TEXT_COLUMNS else "int") for name in RAW_COLUMNS
] + [("src_file", "string"), ("src_line", "bigint"), ("loaded_at", "timestamp")]

TABLE_PROFILE_SQL = (
    "SELECT CAST(position AS INTEGER) AS position, \"column\", type, n_rows FROM (VALUES "
    + ", ".join(f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(_TYPED_TYPES))
    + ") v(position, \"column\", type), (SELECT count(*) AS n_rows FROM flights) c"
)


def _missing_sql(field) -> str:
    if field.dataType.simpleString() == "string":
        return f"{field.name} IS NULL OR trim({field.name}) = 'NA'"
    return f"{field.name} IS NULL"


NULL_PROFILE_SQL = _union([
    f"SELECT '{f.name}' AS \"column\", count(*) FILTER (WHERE {_missing_sql(f)}) AS n_missing, "
    f"count(*) AS n_rows, count(*) FILTER (WHERE {_missing_sql(f)}) / count(*) AS share FROM flights"
    for f in FLIGHTS_SCHEMA.fields
])

DISTINCT_VALUES_SQL = "SELECT CAST(Origin AS VARCHAR) AS value, count(*) AS n_rows FROM flights GROUP BY 1"

VALIDATE_REFERENCES_SQL = _union([
    f"SELECT '{col}' AS \"column\", {col} AS value, count(*) AS n_rows FROM flights "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL) GROUP BY 2"
    for col, table, key in [("Origin", "airports", "iata"), ("Dest", "airports", "iata"),
                            ("UniqueCarrier", "carriers", "code"), ("TailNum", "planes", "tailnum")]
])

ORIGIN_DISTANCE_PROFILE_SQL = (
    "SELECT Origin, DayOfWeek, count(*) AS n_flights, min(Distance) AS min_distance, "
    "avg(Distance) AS avg_distance, max(Distance) AS max_distance "
    f"FROM ({TYPED_FLIGHTS_SQL}) t WHERE Cancelled = 0 AND DayOfWeek IS NOT NULL GROUP BY 1, 2"
)

SELECT_BY_TYPE_SQL = f"SELECT {', '.join(CLEAN_INT_COLUMNS)} FROM ({CLEAN_FLIGHTS_SQL}) c"

SELECT_MODEL_COLUMNS_SQL = (
    "SELECT ArrDelay AS label, Month, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, CRSElapsedTime, "
    f"DepDelay, Distance, TaxiOut, Speed FROM ({CLEAN_FLIGHTS_SQL}) c"
)

TRAIN_TEST_SPLIT_SQL = f"SELECT * EXCLUDE (h) FROM ({SPLIT}) s"
FRACTION_SAMPLE_SQL = fraction_sample_sql(CLEAN_FLIGHTS_SQL)
FIXED_SIZE_SAMPLE_SQL = fixed_size_sample_sql(CLEAN_FLIGHTS_SQL)
PREVIEW_ROWS_SQL = f"SELECT * FROM ({CLEAN_FLIGHTS_SQL}) c ORDER BY src_file, src_line LIMIT 20"


def _pearson_sql(a: str, b: str, source: str) -> str:
    r = ("1.0" if a == b else
         "greatest(-1.0, least(1.0, sxy / (sqrt(sxx) * sqrt(syy))))")
    guard = "sxx > 0" if a == b else "sxx > 0 AND syy > 0"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN n >= 2 AND {guard} THEN {r} END AS r, n FROM ("
        f"SELECT CAST(regr_count({b}, {a}) AS BIGINT) AS n, regr_sxx({b}, {a}) AS sxx, regr_syy({b}, {a}) AS syy, "
        f"regr_sxy({b}, {a}) AS sxy FROM ({source}) c) m"
    )


def pearson_matrix_sql(source: str) -> str:
    return _union([_pearson_sql(a, b, source) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS])


PEARSON_MATRIX_SQL = pearson_matrix_sql(CLEAN_FLIGHTS_SQL)
SAMPLE_CORRELATION_MATRIX_SQL = pearson_matrix_sql(FRACTION_SAMPLE_SQL)

LABEL_CORRELATION_SQL = _union([
    f"SELECT '{c}' AS \"column\", r, n FROM ({_pearson_sql(c, 'ArrDelay', CLEAN_FLIGHTS_SQL)}) p"
    for c in CLEAN_INT_COLUMNS
])


def _spearman_pair(a: str, b: str) -> str:
    rho = "1.0" if a == b else "greatest(-1.0, least(1.0, sab / (sqrt(saa) * sqrt(sbb))))"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN n >= 2 AND saa > 0 AND sbb > 0 THEN {rho} END AS rho, n "
        "FROM (SELECT count(*) AS n, sum((ra - (m + 1) / 2.0) * (rb - (m + 1) / 2.0)) AS sab, "
        "sum((ra - (m + 1) / 2.0) ^ 2) AS saa, sum((rb - (m + 1) / 2.0) ^ 2) AS sbb FROM ("
        f"SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra, "
        f"rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb, "
        f"count(*) OVER () AS m FROM ({CLEAN_FLIGHTS_SQL}) c WHERE {a} IS NOT NULL AND {b} IS NOT NULL) r) s"
    )


SPEARMAN_MATRIX_SQL = (
    "WITH p AS (" + _union([_spearman_pair(CORRELATION_COLUMNS[i], CORRELATION_COLUMNS[j])
                            for i, j in combinations_with_replacement(range(len(CORRELATION_COLUMNS)), 2)])
    + ") SELECT col_a, col_b, rho, n FROM p UNION ALL SELECT col_b, col_a, rho, n FROM p WHERE col_a <> col_b"
)

TREND_LINES_SQL = _union([
    f"SELECT '{y}' AS y, 'ArrDelay' AS x, n, "
    "CASE WHEN ok THEN sxy / sxx END AS slope, CASE WHEN ok THEN my - sxy / sxx * mx END AS intercept, "
    "CASE WHEN ok THEN sqrt(greatest(syy - sxy / sxx * sxy, 0) / (n - 2) / sxx) END AS slope_se, "
    "CASE WHEN ok THEN sqrt(greatest(syy - sxy / sxx * sxy, 0) / (n - 2) * (1.0 / n + mx * mx / sxx)) END AS intercept_se, "
    "CASE WHEN ok THEN least(1.0, sxy * sxy / (sxx * syy)) END AS r2 FROM ("
    f"SELECT CAST(regr_count({y}, ArrDelay) AS BIGINT) AS n, regr_sxx({y}, ArrDelay) AS sxx, regr_syy({y}, ArrDelay) AS syy, "
    f"regr_sxy({y}, ArrDelay) AS sxy, regr_avgx({y}, ArrDelay) AS mx, regr_avgy({y}, ArrDelay) AS my, "
    f"regr_count({y}, ArrDelay) >= 3 AND regr_sxx({y}, ArrDelay) > 0 AS ok FROM ({CLEAN_FLIGHTS_SQL}) c) m"
    for y in ("TaxiOut", "DepDelay")
])


def metrics_sql(source: str, y: str = "y", p: str = "p") -> str:
    """n, r2, mae, rmse, mse of predictions ``p`` of ``y`` in ``source``."""
    return (
        f"SELECT count(*) AS n, CASE WHEN var_pop({y}) > 0 THEN 1 - avg(({y} - {p}) ^ 2) / var_pop({y}) END AS r2, "
        f"avg(abs({y} - {p})) AS mae, sqrt(avg(({y} - {p}) ^ 2)) AS rmse, avg(({y} - {p}) ^ 2) AS mse "
        f"FROM ({source}) q WHERE {y} IS NOT NULL AND {p} IS NOT NULL"
    )


REGRESSION_METRICS_SQL = metrics_sql(f"SELECT ArrDelay AS y, DepDelay AS p FROM ({CLEAN_FLIGHTS_SQL}) c")

DAYPART_BUCKETS_SQL = (
    f"SELECT src_file, src_line, {_daypart('CRSDepTime')} AS CatCRSDepTime, "
    f"{_daypart('CRSArrTime')} AS CatCRSArrTime, {_daypart('DepTime')} AS CatDepTime FROM ({CLEAN_FLIGHTS_SQL}) c"
)


def _frequency_rank(source: str, col: str, out: str) -> str:
    return (f"SELECT {col}, n AS n_rows, CAST(row_number() OVER (ORDER BY n DESC, {col}) - 1 AS DOUBLE) AS {out} "
            f"FROM (SELECT {col}, count(*) AS n FROM ({source}) s WHERE {col} IS NOT NULL GROUP BY 1) g")


ROUTE_INDEX_SQL = _frequency_rank(CLEAN_FLIGHTS_SQL, "OrigDest", "IndOrigDest")

UNSEEN_ROUTE_REPORT_SQL = (
    f"WITH s AS ({SPLIT}) SELECT OrigDest, count(*) AS n_test_rows FROM s WHERE split = 'test' "
    "AND OrigDest NOT IN (SELECT OrigDest FROM s WHERE split = 'train') GROUP BY 1"
)

LABEL_INDEX_SQL = (
    "SELECT CAST(v AS INTEGER) AS value, n AS n_rows, "
    "CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS idx "
    f"FROM (SELECT CAST(DepDelay AS VARCHAR) AS v, count(*) AS n FROM ({CLEAN_FLIGHTS_SQL}) c GROUP BY 1) g"
)

_ONE_HOT_PARTS = [
    ("HotMonth", "Month", "wm"), ("HotDayOfWeek", "DayOfWeek", "wd"),
    ("HotCRSCatDepTime", "cd", "4"), ("HotCRSCatArrTime", "ca", "4"),
    ("HotIndOrigDest", "ri", "wr"), ("HotDepTime", "dt", "4"),
]
ONE_HOT_SQL = (
    f"WITH s AS ({SPLIT}), tr AS (SELECT * FROM s WHERE split = 'train'), "
    "w AS (SELECT max(Month) + 1 AS wm, max(DayOfWeek) + 1 AS wd, count(DISTINCT OrigDest) AS wr FROM tr), "
    "r AS (SELECT OrigDest, row_number() OVER (ORDER BY n DESC, OrigDest) - 1 AS ri "
    "FROM (SELECT OrigDest, count(*) AS n FROM tr GROUP BY 1) g), "
    "e AS (SELECT src_file, src_line, Month, DayOfWeek, "
    f"CAST({_daypart('CRSDepTime')} AS INTEGER) AS cd, CAST({_daypart('CRSArrTime')} AS INTEGER) AS ca, "
    f"CAST({_daypart('DepTime')} AS INTEGER) AS dt, r.ri FROM s JOIN r USING (OrigDest)) "
    + _union([
        f"SELECT src_file, src_line, '{vec}' AS vector, CAST({w} AS INTEGER) AS width, "
        f"CAST(CASE WHEN {v} >= 0 AND {v} < {w} THEN {v} END AS INTEGER) AS hot FROM e, w"
        for vec, v, w in _ONE_HOT_PARTS
    ])
)

_CLEAN_WITH_AIRPORTS = (
    f"SELECT Origin, Dest, DepDelay, TaxiOut, src_file, src_line FROM ({TYPED_FLIGHTS_SQL}) t "
    f"WHERE Cancelled = 0 AND {COMPLETE}"
)
ENCODE_CATEGORICALS_SQL = (
    f"WITH c AS ({_CLEAN_WITH_AIRPORTS}), "
    "o AS (SELECT Origin, row_number() OVER (ORDER BY n DESC, Origin) - 1 AS io, count(*) OVER () - 1 AS wo "
    "FROM (SELECT Origin, count(*) AS n FROM c GROUP BY 1) g), "
    "d AS (SELECT Dest, row_number() OVER (ORDER BY n DESC, Dest) - 1 AS id, count(*) OVER () - 1 AS wd "
    "FROM (SELECT Dest, count(*) AS n FROM c GROUP BY 1) g), "
    "e AS (SELECT c.*, io, wo, id, wd FROM c JOIN o USING (Origin) JOIN d USING (Dest)) "
    "SELECT src_file, src_line, CAST(io AS INTEGER) AS slot, 1.0 AS value FROM e WHERE io < wo UNION ALL "
    "SELECT src_file, src_line, CAST(wo + id AS INTEGER), 1.0 FROM e WHERE id < wd UNION ALL "
    "SELECT src_file, src_line, CAST(wo + wd AS INTEGER), CAST(DepDelay AS DOUBLE) FROM e WHERE DepDelay <> 0 UNION ALL "
    "SELECT src_file, src_line, CAST(wo + wd + 1 AS INTEGER), CAST(TaxiOut AS DOUBLE) FROM e WHERE TaxiOut <> 0"
)

VECTOR_INDEX_SQL = (
    f"WITH v AS (SELECT DISTINCT slot, value FROM ("
    f"SELECT 0 AS slot, CAST(DepDelay AS DOUBLE) AS value FROM ({CLEAN_FLIGHTS_SQL}) c UNION ALL "
    f"SELECT 1, CAST(TaxiOut AS DOUBLE) FROM ({CLEAN_FLIGHTS_SQL}) c UNION ALL "
    f"SELECT 2, CAST(DayOfWeek AS DOUBLE) FROM ({CLEAN_FLIGHTS_SQL}) c) u WHERE value IS NOT NULL), "
    "k AS (SELECT slot FROM v GROUP BY slot HAVING count(*) <= 20) "
    "SELECT CAST(slot AS INTEGER) AS slot, value, "
    "CAST(row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS DOUBLE) AS code "
    "FROM v WHERE slot IN (SELECT slot FROM k)"
)

# Rows on routes that occur among training rows.
_SEEN = f"s AS (SELECT * FROM ({SPLIT}) a WHERE OrigDest IN (SELECT OrigDest FROM ({SPLIT}) b WHERE split = 'train'))"

ASSEMBLE_FEATURES_SQL = (
    f"WITH {_SEEN} SELECT src_file, src_line, 0 AS slot, CAST(DepDelay AS DOUBLE) AS value FROM s "
    "UNION ALL SELECT src_file, src_line, 1, CAST(TaxiOut AS DOUBLE) FROM s"
)

MINMAX_SCALE_SQL = (
    f"WITH {_SEEN}, l AS ("
    "SELECT src_file, src_line, split, 0 AS slot, CAST(DepDelay AS DOUBLE) AS value FROM s UNION ALL "
    "SELECT src_file, src_line, split, 1, CAST(TaxiOut AS DOUBLE) FROM s), "
    "r AS (SELECT slot, min(value) AS lo, max(value) AS hi FROM l WHERE split = 'train' GROUP BY slot) "
    "SELECT src_file, src_line, split, CAST(slot AS INTEGER) AS slot, "
    "CASE WHEN hi <> lo THEN (value - lo) / (hi - lo) ELSE 0.5 END AS value FROM l JOIN r USING (slot)"
)

# Least-squares estimates of arrival delay on DepDelay and TaxiOut over
# training rows: the 2 x 2 normal equations on population covariances,
# with an optional ridge term lam * var(x_j) / sd(y) on the diagonal.
def _x1_estimates(lam: float = 0.0) -> str:
    return (
        f"m AS (SELECT covar_pop(DepDelay, DepDelay) + {lam} * var_pop(DepDelay) / stddev_pop(ArrDelay) AS c11, "
        "covar_pop(DepDelay, TaxiOut) AS c12, "
        f"covar_pop(TaxiOut, TaxiOut) + {lam} * var_pop(TaxiOut) / stddev_pop(ArrDelay) AS c22, "
        "covar_pop(DepDelay, ArrDelay) AS y1, covar_pop(TaxiOut, ArrDelay) AS y2, "
        "avg(DepDelay) AS m1, avg(TaxiOut) AS m2, avg(ArrDelay) AS my FROM s WHERE split = 'train'), "
        "b AS (SELECT (c22 * y1 - c12 * y2) / (c11 * c22 - c12 * c12) AS b1, "
        "(c11 * y2 - c12 * y1) / (c11 * c22 - c12 * c12) AS b2, m1, m2, my FROM m), "
        "e AS (SELECT my - b1 * m1 - b2 * m2 AS b0, b1, b2 FROM b)"
    )


_X1 = f"WITH s AS ({SPLIT}), {_x1_estimates()}"

LINEAR_REGRESSION_SQL = (
    f"{_X1} SELECT 'intercept' AS term, b0 AS estimate FROM e UNION ALL "
    "SELECT 'DepDelay', b1 FROM e UNION ALL SELECT 'TaxiOut', b2 FROM e"
)

REGULARIZED_REGRESSION_SQL = (
    f"WITH s AS ({SPLIT}), {_x1_estimates(0.1)} SELECT 'intercept' AS term, b0 AS estimate FROM e UNION ALL "
    "SELECT 'DepDelay', b1 FROM e UNION ALL SELECT 'TaxiOut', b2 FROM e"
)

_SCORED_TEST = (
    "SELECT src_file, src_line, ArrDelay, b0 + b1 * DepDelay + b2 * TaxiOut AS prediction FROM s, e "
    "WHERE split = 'test'"
)

SCORE_ROWS_SQL = (
    f"{_X1} SELECT src_file, src_line, ArrDelay, prediction, "
    "CASE WHEN ArrDelay <> 0 THEN abs((ArrDelay - prediction) / ArrDelay * 100) END AS abs_pct_error "
    f"FROM ({_SCORED_TEST}) t"
)

X1_LINEAR_BASELINE_SQL = (
    f"{_X1}, q AS ({metrics_sql(_SCORED_TEST, 'ArrDelay', 'prediction')}) "
    "SELECT q.n AS n_test, b0 AS intercept, b1 AS b_dep_delay, b2 AS b_taxi_out, r2, mae, rmse FROM q, e"
)

LINEAR_SUMMARY_SQL = (
    f"{_X1}, q AS ({metrics_sql('SELECT ArrDelay, b0 + b1 * DepDelay + b2 * TaxiOut AS prediction FROM s, e WHERE split = ' + chr(39) + 'train' + chr(39), 'ArrDelay', 'prediction')}) "
    "SELECT 'intercept' AS name, b0 AS value FROM e UNION ALL SELECT 'DepDelay', b1 FROM e UNION ALL "
    "SELECT 'TaxiOut', b2 FROM e UNION ALL SELECT 'rmse', rmse FROM q UNION ALL "
    "SELECT 'mae', mae FROM q UNION ALL SELECT 'r2', r2 FROM q"
)

STREAM_SCORE_FLIGHTS_SQL = (
    f"{_X1} SELECT src_file, src_line, ArrDelay, b0 + b1 * DepDelay + b2 * TaxiOut AS prediction, "
    "CASE WHEN ArrDelay <> 0 THEN abs((ArrDelay - (b0 + b1 * DepDelay + b2 * TaxiOut)) / ArrDelay * 100) END "
    "AS abs_pct_error FROM s, e"
)

_PARTS = [f"CAST(CASE WHEN {_daypart('DepTime')} = {k} THEN 1 ELSE 0 END AS DOUBLE) AS s{3 + k}" for k in range(4)] + [
    f"CAST(CASE WHEN {_daypart('CRSArrTime')} = {k} THEN 1 ELSE 0 END AS DOUBLE) AS s{7 + k}" for k in range(4)]
EXPORT_FEATURES_SQL = (
    "SELECT src_file, src_line, CAST(DepDelay AS DOUBLE) AS s0, CAST(TaxiOut AS DOUBLE) AS s1, Speed AS s2, "
    + ", ".join(_PARTS) + f" FROM ({CLEAN_FLIGHTS_SQL}) c WHERE Speed IS NOT NULL"
)

# X5 slots: DepDelay, TaxiOut, Speed, then the departure and scheduled-arrival
# day parts as four 0/1 slots each.
_X5_SLOTS = (
    ["CAST(DepDelay AS DOUBLE)", "CAST(TaxiOut AS DOUBLE)", "Speed"]
    + [f"CASE WHEN {_daypart('DepTime')} = {k} THEN 1.0 ELSE 0.0 END" for k in range(4)]
    + [f"CASE WHEN {_daypart('CRSArrTime')} = {k} THEN 1.0 ELSE 0.0 END" for k in range(4)]
)
FIT_APPLY_FEATURES_SQL = (
    f"WITH s AS ({SPLIT}), l AS ("
    + _union([f"SELECT src_file, src_line, split, OrigDest, {i} AS slot, {e} AS value FROM s WHERE Speed IS NOT NULL"
              for i, e in enumerate(_X5_SLOTS)])
    + "), r AS (SELECT slot, min(value) AS lo, max(value) AS hi FROM l WHERE split = 'train' GROUP BY slot) "
    "SELECT src_file, src_line, CAST(slot AS INTEGER) AS slot, "
    "CASE WHEN hi <> lo THEN (value - lo) / (hi - lo) ELSE 0.5 END AS value FROM l JOIN r USING (slot) "
    "WHERE split = 'test' AND OrigDest IN (SELECT OrigDest FROM s WHERE split = 'train')"
)

# Query name -> SQL stating its result with default parameters.
BY_QUERY = {
    "load_raw_flights": TYPED_FLIGHTS_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "incremental_clean_flights": CLEAN_FLIGHTS_SQL,
    "retention_report": RETENTION_REPORT_SQL,
    "input_guard": INPUT_GUARD_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "stream_null_profile": NULL_PROFILE_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "validate_references": VALIDATE_REFERENCES_SQL,
    "origin_distance_profile": ORIGIN_DISTANCE_PROFILE_SQL,
    "select_by_type": SELECT_BY_TYPE_SQL,
    "select_model_columns": SELECT_MODEL_COLUMNS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "capped_split": TRAIN_TEST_SPLIT_SQL,
    "fraction_sample": FRACTION_SAMPLE_SQL,
    "fixed_size_sample": FIXED_SIZE_SAMPLE_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "label_correlation": LABEL_CORRELATION_SQL,
    "pearson_matrix": PEARSON_MATRIX_SQL,
    "sample_correlation_matrix": SAMPLE_CORRELATION_MATRIX_SQL,
    "spearman_matrix": SPEARMAN_MATRIX_SQL,
    "trend_lines": TREND_LINES_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "daypart_buckets": DAYPART_BUCKETS_SQL,
    "route_index": ROUTE_INDEX_SQL,
    "unseen_route_report": UNSEEN_ROUTE_REPORT_SQL,
    "one_hot": ONE_HOT_SQL,
    "encode_categoricals": ENCODE_CATEGORICALS_SQL,
    "label_index": LABEL_INDEX_SQL,
    "vector_index": VECTOR_INDEX_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "linear_regression": LINEAR_REGRESSION_SQL,
    "regularized_regression": REGULARIZED_REGRESSION_SQL,
    "score_rows": SCORE_ROWS_SQL,
    "linear_summary": LINEAR_SUMMARY_SQL,
    "x1_linear_baseline": X1_LINEAR_BASELINE_SQL,
    "stream_score_flights": STREAM_SCORE_FLIGHTS_SQL,
    "export_features": EXPORT_FEATURES_SQL,
    "fit_apply_features": FIT_APPLY_FEATURES_SQL,
}

# Delivered lines, each once.
DEDUPLICATED_FLIGHTS_SQL = f"SELECT DISTINCT ON (src_file, src_line) * FROM ({TYPED_FLIGHTS_SQL}) lines"

CARRIER_DELAY_PROFILE_SQL = f"""
SELECT UniqueCarrier, any_value(description) AS carrier_name, count(*) AS n_flights,
  min(ArrDelay) AS min_arr_delay, avg(ArrDelay) AS avg_arr_delay, max(ArrDelay) AS max_arr_delay,
  min(DepDelay) AS min_dep_delay, avg(DepDelay) AS avg_dep_delay, max(DepDelay) AS max_dep_delay
FROM ({DEDUPLICATED_FLIGHTS_SQL}) d LEFT JOIN carriers ON code = UniqueCarrier
WHERE Cancelled = 0 GROUP BY UniqueCarrier
"""

DELIVERY_LAG_REPORT_SQL = """
SELECT *, date_diff('day', last_flight_date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE))::INTEGER AS lag_days FROM (
  SELECT src_file, contains(src_file, '_resend') AS resend, count(DISTINCT src_line) AS n_lines,
    min(try_cast(Year || '-' || Month || '-' || DayofMonth AS DATE)) AS first_flight_date,
    max(try_cast(Year || '-' || Month || '-' || DayofMonth AS DATE)) AS last_flight_date,
    max(loaded_at) AS loaded_at
  FROM flights GROUP BY src_file) files
"""

# Each flight with the flights of earlier days from the same origin.
DELAY_HISTORY_FEATURES_SQL = f"""
WITH clean AS (
  SELECT src_file, src_line, Origin, Origin || '_' || Dest AS route, ArrDelay, make_date(Year, Month, DayofMonth) AS day
  FROM ({DEDUPLICATED_FLIGHTS_SQL}) d SEMI JOIN ({CLEAN_FLIGHTS_SQL}) c USING (src_file, src_line))
SELECT a.src_file, a.src_line, count(b.day) AS origin_n, avg(b.ArrDelay) AS origin_avg_delay,
  count(b.day) FILTER (b.route = a.route) AS route_n, avg(b.ArrDelay) FILTER (b.route = a.route) AS route_avg_delay
FROM clean a LEFT JOIN clean b ON b.Origin = a.Origin AND b.day < a.day
GROUP BY a.src_file, a.src_line
"""

# Each flight with the last flight that brought its aircraft in.
INBOUND_DELAY_FEATURES_SQL = f"""
WITH flown AS (SELECT * FROM ({DEDUPLICATED_FLIGHTS_SQL}) d WHERE Cancelled = 0)
SELECT a.src_file, a.src_line,
  arg_max(b.ArrDelay, (b.CRSArrTime, b.src_file, b.src_line)) AS inbound_delay,
  ((a.CRSDepTime // 100) * 60 + a.CRSDepTime % 100
    - max((b.CRSArrTime // 100) * 60 + b.CRSArrTime % 100))::INTEGER AS ground_minutes
FROM flown a LEFT JOIN flown b ON a.TailNum = b.TailNum AND a.TailNum NOT IN ('0', 'UNKNOW')
  AND a.Year = b.Year AND a.Month = b.Month AND a.DayofMonth = b.DayofMonth AND b.Dest = a.Origin
  AND b.ArrDelay IS NOT NULL AND b.CRSArrTime > b.CRSDepTime AND b.CRSArrTime <= a.CRSDepTime
GROUP BY a.src_file, a.src_line, a.CRSDepTime
"""

_RAW_TEXT = {c: f"trim(CAST(r.{c} AS VARCHAR))" for c in RAW_COLUMNS if c not in TEXT_COLUMNS}
_DAY = "try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, DayofMonth) AS DATE)"
_DOUBTS = {
    "number": " OR ".join(f"(t.{c} IS NULL AND {text} NOT IN ('', 'NA'))" for c, text in _RAW_TEXT.items()),
    "date": f"Year + Month + DayofMonth IS NOT NULL AND {_DAY} IS NULL",
    "weekday": f"isodow({_DAY}) <> DayOfWeek",
    "clock": " OR ".join(f"{c} < 0 OR {c} > 2400 OR {c} % 100 >= 60" for c in ("DepTime", "CRSDepTime", "ArrTime", "CRSArrTime")),
    "duration": "CRSElapsedTime <= 0",
    "delay": "ArrDelay::BIGINT - DepDelay <> ActualElapsedTime::BIGINT - CRSElapsedTime",
    "causes": "CarrierDelay::BIGINT + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay <> ArrDelay",
    "cancelled": "Cancelled = 1 AND (DepTime IS NOT NULL OR ArrTime IS NOT NULL)",
    "airport": " OR ".join(f"NOT EXISTS (FROM airports WHERE iata = t.{c}) AND t.{c} IS NOT NULL" for c in ("Origin", "Dest")),
}
# Lines whose values contradict each other, one row per reason.
QUARANTINE_FLIGHTS_SQL = _union([
    f"SELECT DISTINCT src_file, src_line, '{reason}' AS reason FROM ({TYPED_FLIGHTS_SQL}) t "
    + ("JOIN flights r USING (src_file, src_line) " if reason == "number" else "") + f"WHERE {doubt}"
    for reason, doubt in _DOUBTS.items()
])

# Each late flight followed back, one flight at a time, to the one where its lateness began.
DELAY_SPREAD_REPORT_SQL = f"""
WITH RECURSIVE late AS (SELECT * FROM ({DEDUPLICATED_FLIGHTS_SQL}) d WHERE Cancelled = 0 AND ArrDelay >= 15),
flown AS (SELECT * FROM ({DEDUPLICATED_FLIGHTS_SQL}) d WHERE Cancelled = 0),
caused AS (
  SELECT a.src_file, a.src_line, a.Origin, a.ArrDelay,
    max_by({{'f': b.src_file, 'l': b.src_line, 'late': b.ArrDelay >= 15}}, (b.CRSArrTime, b.src_file, b.src_line)) AS inbound
  FROM late a LEFT JOIN flown b ON a.TailNum = b.TailNum AND a.TailNum NOT IN ('0', 'UNKNOW')
    AND a.Year = b.Year AND a.Month = b.Month AND a.DayofMonth = b.DayofMonth AND b.Dest = a.Origin
    AND b.ArrDelay IS NOT NULL AND b.CRSArrTime > b.CRSDepTime AND b.CRSArrTime <= a.CRSDepTime
  GROUP BY ALL),
chains AS (
  SELECT src_file, src_line, Origin, 0 AS minutes, 1 AS flights FROM caused WHERE NOT coalesce(inbound.late, false)
  UNION ALL
  SELECT c.src_file, c.src_line, h.Origin, c.ArrDelay, flights + 1
  FROM chains h JOIN caused c ON c.inbound.late AND c.inbound.f = h.src_file AND c.inbound.l = h.src_line)
SELECT Origin, count(*) FILTER (flights = 1) AS n_started, count(*) FILTER (flights > 1) AS n_passed_on,
  sum(minutes)::BIGINT AS minutes_passed_on, max(flights)::INTEGER AS longest_chain
FROM chains GROUP BY Origin
"""
