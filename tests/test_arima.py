"""ARIMA models per series against a day by day recursion and known processes."""

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import arima, panel
from panelcast.plans import training

START = dt.date(2024, 1, 1)


def test_errors_equal_a_recursion_over_days():
    values = np.random.default_rng(1).normal(size=300).cumsum()
    got = arima.one_step_errors(values, arima.Orders(1, 1, 1, 0, 0, 1), np.array([0.5, -0.4, 0.6]))
    change, errors = np.diff(values, prepend=0), np.zeros(300)
    past = lambda i, back: errors[i - back] if i >= back else 0
    for i in range(2, 300):
        # (1 + 0.4 B)(1 - 0.6 B^7) on the right: its terms at lags 1, 7 and 8.
        forecast = 0.5 * change[i - 1] + 0.4 * past(i, 1) - 0.6 * past(i, 7) - 0.24 * past(i, 8)
        errors[i] = change[i] - forecast
    assert got == pytest.approx(errors, abs=1e-9)


def test_fit_finds_the_coefficients_of_a_process():
    noise = np.random.default_rng(2).normal(size=6000)
    values = np.zeros(6000)
    for i in range(1, 6000):
        values[i] = 0.7 * values[i - 1] + noise[i] - 0.4 * noise[i - 1]
    assert arima.fit(values, arima.Orders(1, 0, 1)) == pytest.approx([0.7, 0.4], abs=0.06)


def test_scores_of_weekly_constant_and_nearly_empty_series(spark):
    noise = np.random.default_rng(3).integers(0, 4, 400)
    series = {"weekly": [20 * (t % 7 == 0) + int(noise[t]) for t in range(400)], "constant": [5] * 400,
              "nearly empty": [int(t == 9) for t in range(400)], "short": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]}
    rows = [(START + dt.timedelta(t), area, n, t >= 0.9 * len(v)) for area, v in series.items() for t, n in enumerate(v)]
    frame = spark.createDataFrame(rows, "day date, area string, n long, is_test boolean")
    got = {(r.area, r.model): r for r in arima.area_scores(frame).collect()}
    assert len(got) == 8 and all(np.isfinite([r.test_mae, r.base_mae]).all() for r in got.values())
    assert all(got["weekly", model].test_mae < 1.5 < got["weekly", model].base_mae for model in ("arima", "sarima"))
    assert got["constant", "arima"].test_mae == pytest.approx(0, abs=1e-9)
    assert (got["short", "arima"].n_test, got["short", "arima"].test_mae, got["short", "arima"].base_mae) == (1, 1, 1)
    # One area's rows depend on no other area, and its forecasts on no later day.
    alone = arima.area_scores(frame.where("area = 'weekly'")).collect()
    assert sorted(alone) == sorted(r for (area, _), r in got.items() if area == "weekly")


def test_whole_periods(spark):
    rows = [(START + dt.timedelta(t), "1", 1) for t in range(2, 65)]
    frame = spark.createDataFrame(rows, "day date, area string, n long")
    got = lambda unit: [(r.day.isoformat(), r.n) for r in panel.whole_periods(frame, unit).orderBy("day").collect()]
    assert got("month") == [("2024-02-01", 29)]
    assert got("week") == [(f"{START + dt.timedelta(7 * w)}", 7) for w in range(1, 9)]
    assert len(got("day")) == 63


def test_time_units_and_area_models_on_the_panel(spark, sf001):
    units = {r.time_unit: r for r in training.time_unit_comparison(spark, sf001).collect()}
    assert set(units) == {"day", "week", "month"} and units["day"].n_test > units["week"].n_test > 0
    assert all(r.relative_mae == pytest.approx(r.test_mae / r.mean_count) for r in units.values() if r.mean_count)
    scores = training.area_arima(spark, sf001).collect()
    base = training.naive_mae(spark, sf001).first()
    plain = [r for r in scores if r.model == "arima"]
    assert 2 * len(plain) == len(scores) and sum(r.n_test for r in plain) == base.n_test
    assert np.mean([r.base_mae for r in plain]) == pytest.approx(base.naive_mae)
    assert np.isfinite([r.test_mae for r in scores]).all()
