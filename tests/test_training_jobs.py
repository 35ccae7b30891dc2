"""Train, register, promote, reload and forecast, starting from an empty
run table, on the smallest data folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import runs
from panelcast.plans import training


def test_train_register_reload_forecast(spark, sf001, tmp_dir):
    table = f"{tmp_dir}/runs"
    first = training.train_and_register_into(spark, sf001, table, "exp", 7)
    assert first["stage"] == "production"
    assert first["test_mae"] >= 0 and first["base_mae"] >= 0 and first["train_seconds"] > 0
    logged = runs.read_runs_table(spark, table).collect()
    assert [r["run_id"] for r in logged] == [first["run_id"]]
    assert len(logged[0]["run_id"]) == 32 and logged[0]["status"] == "FINISHED"

    cutoff = first["train_max_date"]
    ahead = training.forecast_from_run_table(spark, sf001, table, "exp",
                                             cutoff + dt.timedelta(days=3))
    rows = ahead.collect()
    n_areas = len({r["area"] for r in rows})
    assert len(rows) == 3 * n_areas and n_areas > 0
    assert {r["horizon"] for r in rows} == {1, 2, 3}
    assert all(r["day"] == cutoff + dt.timedelta(days=r["horizon"]) for r in rows)

    longer = training.forecast_from_run_table(spark, sf001, table, "exp",
                                              cutoff + dt.timedelta(days=5))
    five = {(r["area"], r["day"]): r["prediction"] for r in longer.collect()}
    for r in rows:
        assert five[(r["area"], r["day"])] == pytest.approx(r["prediction"])

    none = training.forecast_from_run_table(spark, sf001, table, "exp", cutoff)
    assert none.count() == 0
    with pytest.raises(runs.NoProductionRunError):
        training.forecast_from_run_table(spark, sf001, table, "missing")


def test_fit_report_and_history(spark, sf001):
    report = training.fit_forecaster(spark, sf001).first()
    assert report["n_train"] > report["n_validation"] > report["n_test"] > 0
    assert 1 <= report["n_iterations"] <= 10
    hist = training.loss_history(spark, sf001).collect()
    assert [r["iteration"] for r in hist] == list(range(1, report["n_iterations"] + 1))
    assert all(r["loss"] >= 0 and r["val_loss"] >= 0 for r in hist)
    scores = training.forecast_mae(spark, sf001)
    overall = scores.where(F.col("area").isNull()).first()
    assert overall["mae"] == pytest.approx(report["test_mae"])
    assert overall["n_test"] == report["n_test"]
