"""Forecasts against NumPy's least squares on the same rows."""

import numpy as np
import pytest

from tarmac.operators import forecast, selection
from tarmac.operators.cleaning import clean_flights_keeping
from tarmac.plans import jobs


def errors(x, y, test_x, test_y):
    with_one = np.column_stack([np.ones(len(x)), x])
    beta = np.linalg.lstsq(with_one, y, rcond=None)[0]
    e = test_y - np.column_stack([np.ones(len(test_x)), test_x]) @ beta
    return 1 - (e**2).sum() / ((test_y - test_y.mean()) ** 2).sum(), np.abs(e).mean(), np.sqrt((e**2).mean())


def test_each_month_is_predicted_from_earlier_ones(spark, small):
    rows = clean_flights_keeping(jobs.deduplicated_flights(spark, small), ["Year"]).toPandas()
    month = rows.Year * 12 + rows.Month
    found = jobs.walk_forward_backtest(spark, small).orderBy("Year", "Month").collect()
    assert [r.Year * 12 + r.Month for r in found] == sorted(month.unique())[1:]
    for r in found:
        past, own = rows[month < r.Year * 12 + r.Month], rows[month == r.Year * 12 + r.Month]
        assert (r.n_train, r.n_test) == (len(past), len(own))
        if len(past) > 10 and len(own) > 1:
            x = ["DepDelay", "TaxiOut"]
            assert (r.r2, r.mae, r.rmse) == pytest.approx(errors(past[x], past.ArrDelay, own[x], own.ArrDelay), rel=1e-6)


def test_forecast_before_departure(spark, small):
    found = {r.feature_set: r for r in jobs.predeparture_forecast(spark, small).collect()}
    rows = forecast.forecast_rows(jobs.load_raw_flights(spark, small)).toPandas()
    assert len(rows) == clean_flights_keeping(jobs.deduplicated_flights(spark, small), []).count()
    past, own = rows[rows.Year < rows.Year.max()], rows[rows.Year == rows.Year.max()]
    assert set(found) == ({"before_departure", "X1"} if len(past) else set())
    for name, r in found.items():
        def x(part):
            if name == "X1":
                return part[["DepDelay", "TaxiOut"]]
            return np.column_stack([part[forecast.BEFORE_DEPARTURE[:-1]], *[part.HotCRSCatDepTime == k for k in range(4)]])
        assert (r.n_train, r.n_test) == (len(past), len(own))
        assert (r.r2, r.mae, r.rmse) == pytest.approx(errors(x(past), past.ArrDelay, x(own), own.ArrDelay), rel=1e-6)


def test_error_profile_adds_up(spark, small):
    scored = forecast.walk_forward_predictions(jobs.load_raw_flights(spark, small), keep=forecast.PROFILED[:-1] + ["CRSDepTime"]).toPandas()
    scored["CatCRSDepTime"] = np.digitize(scored.CRSDepTime, [500, 1200, 1700])
    found = {(r.dimension, r.value): tuple(r)[2:] for r in jobs.forecast_error_profile(spark, small).collect()}
    assert len(scored) == sum(r.n_test for r in jobs.walk_forward_backtest(spark, small).collect())
    assert len(found) == sum(scored[c].nunique() for c in forecast.PROFILED)
    for c in forecast.PROFILED:
        for value, own in scored.groupby(c):
            e = own.prediction - own.ArrDelay
            assert found[c, str(value)] == pytest.approx((len(own), own.ArrDelay.mean(), e.mean(), e.abs().mean(), np.sqrt((e**2).mean())), rel=1e-9, abs=1e-9)


def test_late_risk_equals_newton_steps(spark, small):
    typed = jobs.load_raw_flights(spark, small)
    rows = forecast.forecast_rows(typed).toPandas().sort_values(["src_file", "src_line"])
    x = np.column_stack([rows[forecast.BEFORE_DEPARTURE[:-1]], *[rows.HotCRSCatDepTime == k for k in range(4)]]).astype(float)
    late, past = (rows.ArrDelay >= 15).to_numpy(), (rows.Year < rows.Year.max()).to_numpy()
    x = x[:, x[past].std(0) > 0]
    x = np.column_stack([np.ones(len(x)), x / x[past].std(0)])
    penalty, beta = np.diag([0.0] + [0.01] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[past] @ beta))
        slope = x[past].T @ (p - late[past]) / past.sum() + penalty @ beta
        beta -= np.linalg.solve((x[past].T * (p * (1 - p))) @ x[past] / past.sum() + penalty, slope)
    found = jobs.late_arrival_risk(spark, small).toPandas().sort_values(["src_file", "src_line"])
    assert list(found.late) == list(late[~past])
    assert found.probability.to_numpy() == pytest.approx(1 / (1 + np.exp(-x[~past] @ beta)), abs=1e-6)


def test_late_risk_without_a_choice(spark, odd):
    rows = forecast.forecast_rows(jobs.load_raw_flights(spark, odd))
    assert forecast.late_arrival_risk(rows.where("Year = 2003")).count() == 0
    for kept, only in (("ArrDelay < 15", 0.0), ("ArrDelay >= 15", 1.0)):
        found = forecast.late_arrival_risk(rows.where(f"Year = 2004 OR {kept}"))
        assert found.count() and found.where(f"probability <> {only}").count() == 0


def test_predictors_are_chosen_by_their_error(spark, small):
    """Against NumPy's least squares on the same folds."""
    rows = selection.selection_rows(jobs.load_raw_flights(spark, small))
    data = rows.toPandas()
    columns = {c: data[[c]].to_numpy(float) for c in selection.NUMBERS}
    columns |= {v: (data[v].to_numpy()[:, None] == np.unique(data[v])).astype(float) for v in selection.VECTORS}

    def error(names):
        found = []
        for f in range(3):
            own = (data.fold == f).to_numpy()
            known = np.all([data[v].isin(data[v][~own]) for v in selection.VECTORS], axis=0)
            x = np.hstack([np.ones((len(data), 1)), *(columns[c] for c in names)])
            beta = np.linalg.lstsq(x[~own], data.ArrDelay[~own], rcond=None)[0]
            found.append(np.sqrt(((data.ArrDelay - x @ beta)[own & known] ** 2).mean()))
        return np.mean(found)

    steps, left, chosen = jobs.select_predictors(spark, small).orderBy("step").collect(), list(columns), []
    for r in steps:
        errors = {c: error([*chosen, c]) for c in left}
        assert r.added == min(errors, key=errors.get) and r.avg_rmse == pytest.approx(errors[r.added], rel=1e-8)
        chosen.append(r.added)
        left.remove(r.added)
    lowest = min(range(len(steps)), key=lambda i: steps[i].avg_rmse)
    assert not left and [r.selected for r in steps] == [i <= lowest for i in range(len(steps))]
    assert selection.select_predictors(rows.where("false")).count() == 0


def test_forecasts_of_odd_and_single_year_tables(spark, odd):
    typed = jobs.load_raw_flights(spark, odd)
    assert forecast.walk_forward_backtest(typed).where("mae > rmse + 1e-9 OR r2 > 1").count() == 0
    first = typed.where("Year = 2003 AND Month = 1")
    assert forecast.walk_forward_backtest(first).count() == 0
    assert forecast.predeparture_forecast(forecast.forecast_rows(first)).count() == 0
