"""Windows, splits, scaling and the recursive mean on small hand-made series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import windows

SERIES = [0, 2, 4, 3, 5, 1, 6, 8, 10, 7, 12, 9, 11]
START = dt.date(2024, 1, 1)


def panel_of(spark, series_by_area, shuffle=True):
    rows = [(START + dt.timedelta(days=i), a, v)
            for a, s in series_by_area.items() for i, v in enumerate(s)]
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "day date, area string, n bigint").repartition(3)


def test_windows_splits_and_scaler(spark):
    p = panel_of(spark, {"1": SERIES, "2": [5] * 13})
    samples, scaler = windows.training_set(p, 3)
    rows = {(r["area"], r["idx"]): r for r in samples.collect()}
    ones = [rows[("1", i)] for i in range(10)]
    assert [r["split"] for r in ones] == ["train"] * 7 + ["validation"] * 2 + ["test"]
    assert ones[0]["x"] == [0.0, 2.0, 4.0] and ones[0]["y"] == 3.0
    assert ones[0]["day"] == START + dt.timedelta(days=3)
    sc = {(r["area"], r["pos"]): (r["lo"], r["hi"]) for r in scaler.collect()}
    assert [sc[("1", p)] for p in range(3)] == [(0, 6), (1, 8), (1, 10)]
    test = ones[9]
    assert test["x"] == [7.0, 12.0, 9.0] and test["y"] == 11.0
    assert test["x_scaled"] == pytest.approx([7 / 6, 11 / 7, 8 / 9])
    assert rows[("2", 0)]["x_scaled"] == [0.0, 0.0, 0.0]
    naive = windows.naive_mae(samples.where(F.col("area") == "1")).first()
    assert naive["naive_mae"] == pytest.approx(2.0) and naive["n_test"] == 1


def test_scaler_ignores_test_values(spark):
    changed = SERIES[:-1] + [1000]
    a = windows.training_set(panel_of(spark, {"1": SERIES}), 3)[1].collect()
    b = windows.training_set(panel_of(spark, {"1": changed}), 3)[1].collect()
    assert sorted(a) == sorted(b)


def test_short_series_gives_no_samples(spark):
    samples = windows.lookback_windows(panel_of(spark, {"1": [1, 2, 3]}), 3)
    assert samples.count() == 0


def test_latest_window_and_history_scaling(spark):
    p = panel_of(spark, {"1": SERIES, "2": [5] * 13})
    end = START + dt.timedelta(days=12)
    w = windows.latest_window(p, 3, end)
    ranges = p.groupBy("area").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    got = {r["area"]: r["scaled"] for r in windows.scale_by_history(w, ranges).collect()}
    assert got["1"] == pytest.approx([1, 3 / 4, 11 / 12])
    assert got["2"] == [0.0, 0.0, 0.0]
    assert windows.latest_window(p, 20, end).count() == 0


def test_recursive_mean(spark):
    p = panel_of(spark, {"1": SERIES, "10": [x * 3 for x in SERIES], "2": [1] * 13})
    end = START + dt.timedelta(days=12)
    out = windows.recursive_mean_forecast(windows.latest_window(p, 3, end), 3)
    got = {(r["area"], r["horizon"]): (r["day"], r["prediction"]) for r in out.collect()}
    assert [got[("1", h)][1] for h in (1, 2, 3)] == pytest.approx([10.666667, 10.222222, 10.629630], abs=1e-6)
    assert [got[("10", h)][1] for h in (1, 2, 3)] == pytest.approx([32.0, 30.666667, 31.888889], abs=1e-6)
    assert got[("2", 1)] == (end + dt.timedelta(days=1), 1.0)
    assert windows.recursive_mean_forecast(windows.latest_window(p, 3, end), 0).count() == 0


def test_stack_series(spark):
    p = panel_of(spark, {"1": SERIES, "10": [x * 3 for x in SERIES], "2": [1] * 13})
    samples = windows.lookback_windows(p, 3)
    rows = {r["day"]: r for r in windows.stack_series(samples, p, 3).collect()}
    first = rows[START + dt.timedelta(days=3)]
    assert first["areas"] == ["1", "2", "10"]
    assert first["x"] == [[0.0, 1.0, 0.0], [2.0, 1.0, 6.0], [4.0, 1.0, 12.0]]
    assert first["y"] == [3.0, 1.0, 9.0]
    short = panel_of(spark, {"1": SERIES, "2": [1] * 12})
    with pytest.raises(windows.UnalignedSeriesError):
        windows.stack_series(windows.lookback_windows(short, 3), short, 3)


@pytest.mark.parametrize("length", [1, 3, 7, 12, 40])
def test_scaler_equals_ranges_over_all_train_windows(spark, length):
    draw = random.Random(length)
    series = {str(a): [draw.randrange(99) for _ in range(days)] for a, days in enumerate((9, 14, 43, 60, 160), 1)}
    p = panel_of(spark, series)
    samples, scaler = windows.training_set(p, length)
    ranges = {}
    for r in samples.where("split = 'train'").collect():
        for pos, v in enumerate(r["x"]):
            lo, hi = ranges.get((r["area"], pos), (v, v))
            ranges[r["area"], pos] = min(lo, v), max(hi, v)
    assert ranges and {(r["area"], r["pos"]): (r["lo"], r["hi"]) for r in scaler.collect()} == ranges
    assert "Generate" not in scaler._jdf.queryExecution().toString()
