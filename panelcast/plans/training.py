"""Jobs that cut the panel into samples, fit and score the next-day model,
register runs and forecast.

Within one session the samples and the fitted model of a (data folder,
look-back) pair are kept, so jobs that only read the fit (loss history,
test predictions, scores, forecasts) do not fit again.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import GRAINS
from panelcast.operators import arima, features, forecaster, levels, panel, runs, windows
from panelcast.plans.panel import PANEL_CTES, build_panel, panel_table
from panelcast.session import checkpoint_dir, scratch_path
from panelcast.sources import store
from panelcast.sources.tables import read_runs

log = logging.getLogger("panelcast")

DEFAULT_EXPERIMENT = "panel_next_day"

_FITS: dict[tuple, dict] = {}


def _key(spark: SparkSession, data_dir: str, length: int) -> tuple:
    return (spark.sparkContext.applicationId, panel_table(spark, data_dir), length)


def _warn_of_skipped(valid: DataFrame, scaler: DataFrame, length: int) -> None:
    skipped = [r["area"] for r in windows.skipped_areas(valid, scaler, length).collect()]
    if skipped:
        log.warning("areas without train samples are skipped: %s", ", ".join(sorted(skipped)))


def samples_of(spark: SparkSession, data_dir: str, length: int = 7) -> dict:
    """Panel, samples (with splits and scaled windows) and scaler of a folder."""
    key = _key(spark, data_dir, length)
    entry = _FITS.get(key)
    if entry is None:
        checkpoint_dir(spark)
        p = build_panel(spark, data_dir)
        valid = panel.valid_panel(p)
        scaler = windows.fit_scaler(valid, length).checkpoint()
        _warn_of_skipped(valid, scaler, length)
        samples = windows.scale_windows(windows.assign_splits(windows.lookback_windows(valid, length)), scaler).select(
            "area", "day", "idx", "x", "x_scaled", "y", "split")
        entry = {"panel": p, "samples": samples, "scaler": scaler}
        _FITS[key] = entry
    return entry


def fitted_of(spark: SparkSession, data_dir: str, length: int = 7) -> dict:
    """The fitted model of a folder and look-back, with its split
    sizes, test predictions and the stored panel it was fitted on."""
    key = (*_key(spark, data_dir, length), "fit")
    entry = _FITS.get(key)
    if entry is None:
        checkpoint_dir(spark)
        p = build_panel(spark, data_dir)
        spec = features.Spec(length)
        valid = panel.valid_panel(p)
        fit, rows = forecaster.fit(features.split_frame(valid, spec), features.fit_scale(valid, spec), spec)
        _warn_of_skipped(valid, fit.scale, length)
        sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
        entry = {"panel": p, "fit": fit, "sizes": sizes,
                 "predictions": forecaster.predict_test(fit, rows).checkpoint()}
        rows.unpersist()
        _FITS[key] = entry
    return entry


# Samples, splits and scaling.

def lookback_windows(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Look-back windows of every area's series with the next day as target."""
    return windows.lookback_windows(panel.valid_panel(build_panel(spark, data_dir)), length)


def holdout_split(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Each sample marked 'fit' (first 90% of its area's samples) or 'test'."""
    samples = windows.lookback_windows(panel.valid_panel(build_panel(spark, data_dir)), length)
    return windows.holdout_split(samples).select("area", "day", "idx", "split")


def validation_split(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Each sample marked train, validation or test in time order."""
    samples = windows.lookback_windows(panel.valid_panel(build_panel(spark, data_dir)), length)
    return windows.assign_splits(samples).select("area", "day", "idx", "split")


def fit_scaler(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Per-area, per-position min and max over train windows."""
    return samples_of(spark, data_dir, length)["scaler"]


def scale_windows(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Every sample's window scaled by its area's train-only range."""
    return samples_of(spark, data_dir, length)["samples"].select(
        "area", "day", "split", "x_scaled", "y")


def training_set(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """The full sample table; the scaler is stored beside it."""
    entry = samples_of(spark, data_dir, length)
    entry["scaler"].write.mode("errorifexists").parquet(scratch_path(spark, "scaler"))
    return entry["samples"]


def naive_mae(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Error of 'tomorrow equals today' on the test samples."""
    with_split = windows.assign_splits(
        windows.lookback_windows(panel.valid_panel(build_panel(spark, data_dir)), length))
    return windows.naive_mae(with_split)


def latest_window(spark: SparkSession, data_dir: str, length: int = 365,
                  end: dt.date | None = None) -> DataFrame:
    """Each area's last ``length`` values up to the cut-off (default: last day)."""
    p = build_panel(spark, data_dir)
    end = end or panel.last_day(p)
    return windows.latest_window(p, length, end)


def scale_by_history(spark: SparkSession, data_dir: str, length: int = 365) -> DataFrame:
    """The latest windows scaled by each area's all-history range."""
    p = build_panel(spark, data_dir)
    end = panel.last_day(p)
    return windows.scale_by_history(windows.latest_window(p, length, end), panel.area_minmax(p))


def stack_series(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Per target day, all areas' windows and targets in numeric area order."""
    p = build_panel(spark, data_dir)
    samples = windows.lookback_windows(panel.valid_panel(p), length)
    return windows.stack_series(samples, p, length)


def recursive_mean_forecast(spark: SparkSession, data_dir: str, length: int = 7,
                            horizon: int = 14) -> DataFrame:
    """Multi-day forecast with the window mean standing in for the model."""
    p = build_panel(spark, data_dir)
    end = panel.last_day(p)
    return windows.recursive_mean_forecast(windows.latest_window(p, length, end), horizon)


# Fitting and scoring.

def fit_forecaster(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Fit the next-day model, save it with its scaler, and report split
    sizes, iterations used and the test errors of the model and of naive."""
    entry = fitted_of(spark, data_dir, length)
    fit = entry["fit"]
    forecaster.save(fit, spark, scratch_path(spark, "model"))
    sizes = entry["sizes"]
    mae, naive = forecaster.test_scores(entry["predictions"])
    row = (sizes.get("train", 0), sizes.get("validation", 0), sizes.get("test", 0),
           fit.n_iterations, mae, naive)
    return spark.createDataFrame(
        [row], "n_train bigint, n_validation bigint, n_test bigint, n_iterations int, "
               "test_mae double, base_mae double")


def loss_history(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Training and validation MAE after each boosting iteration of the fit."""
    fit = fitted_of(spark, data_dir, length)["fit"]
    return spark.createDataFrame([(i, loss, val) for i, loss, val in fit.history],
                                 "iteration int, loss double, val_loss double")


def batch_predict(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """The model's next-day prediction for every test window."""
    return fitted_of(spark, data_dir, length)["predictions"].select("area", "day", "y", "prediction")


def forecast_mae(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Test MAE of the model and of naive per area, plus the overall row."""
    return forecaster.errors_by_area(fitted_of(spark, data_dir, length)["predictions"]).select(
        "area", "n_test", "mae", "naive")


def recursive_forecast(spark: SparkSession, data_dir: str, length: int = 7,
                       horizon: int = 14) -> DataFrame:
    """Forecast ``horizon`` days past the last panel day with the fitted model,
    feeding predictions back."""
    entry = fitted_of(spark, data_dir, length)
    end = panel.last_day(entry["panel"])
    return forecaster.recursive_forecast(
        entry["fit"], windows.latest_window(entry["panel"], length, end), horizon)


def append_forecast(spark: SparkSession, data_dir: str, length: int = 7,
                    horizon: int = 14) -> DataFrame:
    """The last L observed days followed by the forecast days, one series per area."""
    entry = fitted_of(spark, data_dir, length)
    p = entry["panel"]
    end = panel.last_day(p)
    history = panel.trailing_days(p, end, length).select(
        "area", "day", F.col("n").cast("double").alias("value"), F.lit("observed").alias("source"))
    ahead = forecaster.recursive_forecast(
        entry["fit"], windows.latest_window(p, length, end), horizon)
    future = ahead.select("area", "day", F.col("prediction").alias("value"),
                          F.lit("forecast").alias("source"))
    return history.unionByName(future)


def forecast_backtest(spark: SparkSession, data_dir: str, length: int = 7,
                      horizon: int = 14) -> DataFrame:
    """Replay the serving path on the test period: forecast recursively from
    the day before the first test day and compare every horizon with what
    happened, beside the naive forecast that holds the last observed value."""
    entry = fitted_of(spark, data_dir, length)
    first_test = entry["predictions"].agg(F.min("day").alias("d")).first()["d"]
    if first_test is None:
        return spark.createDataFrame([], "horizon int, n_areas bigint, mae double, naive_mae double")
    cutoff = first_test - dt.timedelta(days=1)
    p = entry["panel"]
    start = windows.latest_window(p, length, cutoff)
    ahead = forecaster.recursive_forecast(entry["fit"], start, horizon)
    return forecaster.horizon_errors(ahead, start, panel.valid_panel(p))


def forecast_intervals(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Next-day forecasts of the validation and test days and of the day after
    the panel, each with a range that held on 90 % of its area's validation days."""
    entry = fitted_of(spark, data_dir, length)
    fit, p = entry["fit"], entry["panel"]
    rows = features.with_features(features.split_frame(panel.valid_panel(p), fit.spec), fit.scale, fit.spec)
    seen = fit.predict(rows.where(F.col("split").isin("validation", "test"))).select("area", "day", "split", "y", "prediction")
    ahead = forecaster.recursive_forecast(fit, windows.latest_window(p, length, panel.last_day(p)), 1).select(
        "area", "day", F.lit("next").alias("split"), F.lit(None).cast("double").alias("y"), "prediction")
    return forecaster.with_intervals(seen.unionByName(ahead).checkpoint())


# Other models and other time units.

def level_shifts(spark: SparkSession, data_dir: str, periods: int = 4, shortest: int = 365) -> DataFrame:
    """Each area's history in periods of steady level, which tell how far back
    training data still resembles the present."""
    return levels.level_shifts(panel.valid_panel(build_panel(spark, data_dir)), periods, shortest)


def area_arima(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """An ARIMA and a seasonal ARIMA model of each area's own series, scored on
    the test days of the training set beside the naive forecast."""
    valid = panel.valid_panel(build_panel(spark, data_dir))
    m = F.count(F.lit(1)).over(Window.partitionBy("area")) - length
    place = F.row_number().over(Window.partitionBy("area").orderBy("day")) - 1
    marked = valid.select("area", "day", "n", (place - length >= windows.fit_count(m)).alias("is_test"), m.alias("m"))
    return arima.area_scores(marked.where("m > 0").drop("m"))


UNIT_SCORES = ("time_unit string, n_test bigint, test_mae double, base_mae double, "
               "mean_count double, relative_mae double")


def time_unit_comparison(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """The next-period model trained on daily, weekly and monthly counts.

    Errors grow with the length of a period, so ``relative_mae`` divides them by
    the mean count of the test periods. A unit whose series are too short for
    training and testing has no scores."""
    checkpoint_dir(spark)
    spec, rows = features.Spec(length), []
    valid = panel.valid_panel(build_panel(spark, data_dir))
    for unit in GRAINS:
        periods = panel.whole_periods(valid, unit).checkpoint()
        frame = features.split_frame(periods, spec)
        splits = {r["split"] for r in frame.select("split").distinct().collect()}
        if not {"train", "test"} <= splits:
            rows.append((unit, 0, None, None, None, None))
            continue
        fit, samples = forecaster.fit(frame, features.fit_scale(periods, spec), spec)
        per_area = forecaster.predict_test(fit, samples).groupBy("area").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("y") - F.col("prediction"))).alias("mae"),
            F.avg(F.abs(F.col("y") - F.col("x_last"))).alias("base"), F.avg("y").alias("count"))
        n, mae, base, count = per_area.agg(F.sum("n"), F.avg("mae"), F.avg("base"), F.avg("count")).first()
        samples.unpersist()
        rows.append((unit, n or 0, mae, base, count, mae / count if count else None))
    return spark.createDataFrame(rows, UNIT_SCORES)


def calendar_factor_comparison(spark: SparkSession, data_dir: str, length: int = 7, recent: int = 365) -> DataFrame:
    """Whether weekday, season and holidays improve the next-day model, with all
    train samples and with each area's last ``recent`` ones only. All four models
    get the same validation and test samples."""
    checkpoint_dir(spark)
    frame = features.split_frame(panel.valid_panel(build_panel(spark, data_dir)), features.Spec(length))
    n_train = F.count(F.when(F.col("split") == "train", 1)).over(Window.partitionBy("area"))
    frame = frame.withColumn("age", n_train - F.col("idx")).checkpoint()
    results = []
    for history, used in (("full", frame), ("short", frame.where((F.col("split") != "train") | (F.col("age") <= recent)))):
        for factors in ("none", "calendar"):
            spec = features.Spec(length, calendar=factors == "calendar")
            fit, rows = forecaster.fit(used.drop("age"), features.scale_of_samples(used, spec), spec)
            scores = forecaster.errors_by_area(forecaster.predict_test(fit, rows)).where("area is null").first()
            results.append((history, factors, rows.where(F.col("split") == "train").count(), scores["n_test"], scores["mae"],
                            results[0][-1] if results else scores["naive"]))
            rows.unpersist()
    return spark.createDataFrame(results, "history string, factors string, n_train long, n_test long, test_mae double, base_mae double")


# Runs: training, registering and serving.

def new_run_table(spark: SparkSession, data_dir: str) -> str:
    """A fresh append-only run table whose first part is the given runs."""
    table = scratch_path(spark, "runs")
    store.append(read_runs(spark, data_dir), table)
    return table


def train_and_register_into(spark: SparkSession, data_dir: str, run_table: str,
                            experiment: str = DEFAULT_EXPERIMENT, length: int = 7) -> dict:
    """Fit, score, save model + scaler + history, then append the run row last."""
    started = time.perf_counter()
    entry = fitted_of(spark, data_dir, length)
    fit = entry["fit"]
    mae, naive = forecaster.test_scores(entry["predictions"])
    cutoff = panel.last_day(entry["panel"])
    run_id = uuid.uuid4().hex
    run_dir = f"{run_table.rstrip('/')}_artifacts/{run_id}"
    model_path = forecaster.save(fit, spark, run_dir)
    forecaster.history_frame(spark, fit, run_id).write.mode("errorifexists").parquet(f"{run_dir}/history")
    seconds = max(fit.train_seconds, time.perf_counter() - started)
    runs.log_run(spark, run_table, experiment=experiment, sequence_length=length,
                 train_max_date=cutoff, test_mae=mae, base_mae=naive, train_seconds=seconds,
                 model_path=model_path, run_id=run_id)
    table = runs.read_runs_table(spark, run_table)
    stage = (runs.promote_runs(table).where(F.col("run_id") == run_id)
             .select("stage_at_log").first()["stage_at_log"])
    return {"run_id": run_id, "experiment": experiment, "sequence_length": length,
            "train_max_date": cutoff, "test_mae": mae, "base_mae": naive,
            "train_seconds": seconds, "stage": stage, "model_path": model_path}


RUN_RESULT = ("run_id string, experiment string, sequence_length int, train_max_date date, "
              "test_mae double, base_mae double, train_seconds double, stage string")


def train_and_register(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                       length: int = 7) -> DataFrame:
    """Train on the panel, score against naive, register the run; one row."""
    result = train_and_register_into(spark, data_dir, new_run_table(spark, data_dir), experiment, length)
    cols = [c.split()[0] for c in RUN_RESULT.split(", ")]
    return spark.createDataFrame([tuple(result[c] for c in cols)], RUN_RESULT)


def sequence_length_sweep(spark: SparkSession, data_dir: str,
                          lengths: tuple[int, ...] = (7, 365),
                          experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """One registered run per look-back length, logged in order of length."""
    table = new_run_table(spark, data_dir)
    rows = []
    for length in sorted(lengths):
        r = train_and_register_into(spark, data_dir, table, experiment, length)
        rows.append((length, r["run_id"], r["test_mae"], r["base_mae"], r["stage"]))
    return spark.createDataFrame(
        rows, "sequence_length int, run_id string, test_mae double, base_mae double, stage string")


def forecast_from_run_table(spark: SparkSession, data_dir: str, run_table: str,
                            experiment: str, target: dt.date | None = None,
                            horizon: int = 14) -> DataFrame:
    """Serve the experiment's production run: load its model and scaler, take
    its look-back and cut-off, and forecast every area up to ``target``
    (default: ``horizon`` days past the cut-off)."""
    run = runs.production_run(runs.read_runs_table(spark, run_table), experiment)
    if run["sequence_length"] is None or run["train_max_date"] is None:
        raise runs.NoProductionRunError(
            f"production run {run['run_id']} lacks a look-back length or cut-off date")
    fit = forecaster.load(spark, run["model_path"])
    length, cutoff = int(run["sequence_length"]), run["train_max_date"]
    target = target or cutoff + dt.timedelta(days=horizon)
    p = build_panel(spark, data_dir)
    return forecaster.recursive_forecast(
        fit, windows.latest_window(p, length, cutoff), forecaster.horizon_to(cutoff, target))


def forecast_to_date(spark: SparkSession, data_dir: str, target: dt.date | None = None,
                     experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Register a run on the panel, then forecast from its production run
    day by day to ``target`` (default: 14 days past the cut-off)."""
    table = new_run_table(spark, data_dir)
    train_and_register_into(spark, data_dir, table, experiment, 7)
    return forecast_from_run_table(spark, data_dir, table, experiment, target)


# The same sample table in DuckDB SQL, for a look-back of 7 days.
SAMPLES_CTES = """
smp AS (
  SELECT area, day, row_number() OVER w - 1 AS i, CAST(n AS DOUBLE) AS y,
         list(CAST(n AS DOUBLE)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS x
  FROM vpanel WINDOW w AS (PARTITION BY area ORDER BY day)),
smp7 AS (SELECT area, day, CAST(i - 7 AS BIGINT) AS idx, x, y,
                COUNT(*) OVER (PARTITION BY area) AS m FROM smp WHERE i >= 7),
spl AS (SELECT *, FLOOR(m * 0.9::DOUBLE) AS f, CEIL(0.2::DOUBLE * FLOOR(m * 0.9::DOUBLE)) AS nval FROM smp7),
splits AS (SELECT area, day, idx, x, y,
                  CASE WHEN idx < f - nval THEN 'train' WHEN idx < f THEN 'validation' ELSE 'test' END AS split,
                  CASE WHEN idx < f THEN 'fit' ELSE 'test' END AS holdout
           FROM spl),
scaler AS (SELECT area, CAST(pos - 1 AS INTEGER) AS pos, MIN(v) AS lo, MAX(v) AS hi
           FROM (SELECT area, unnest(x) AS v, generate_subscripts(x, 1) AS pos FROM splits WHERE split = 'train')
           GROUP BY area, pos)
"""

LOOKBACK_WINDOWS_SQL = f"""WITH {PANEL_CTES}, {SAMPLES_CTES}
SELECT area, day, idx, x, y FROM smp7"""

HOLDOUT_SPLIT_SQL = f"""WITH {PANEL_CTES}, {SAMPLES_CTES}
SELECT area, day, idx, holdout AS split FROM splits"""

VALIDATION_SPLIT_SQL = f"""WITH {PANEL_CTES}, {SAMPLES_CTES}
SELECT area, day, idx, split FROM splits"""

FIT_SCALER_SQL = f"""WITH {PANEL_CTES}, {SAMPLES_CTES}
SELECT area, pos, lo, hi FROM scaler"""

NAIVE_MAE_SQL = f"""WITH {PANEL_CTES}, {SAMPLES_CTES}
SELECT AVG(e) AS naive_mae, CAST(SUM(k) AS BIGINT) AS n_test
FROM (SELECT area, AVG(ABS(y - x[7])) AS e, COUNT(*) AS k FROM splits WHERE split = 'test' GROUP BY area)"""

LATEST_WINDOW_SQL = f"""WITH {PANEL_CTES}
SELECT area, MAX(day) AS end_day, list(CAST(n AS DOUBLE) ORDER BY day) AS window
FROM vpanel WHERE day > (SELECT MAX(day) FROM panel) - INTERVAL 365 DAY
GROUP BY area HAVING COUNT(*) = 365"""

SCALE_BY_HISTORY_SQL = f"""WITH {PANEL_CTES}, mm AS (SELECT area, MIN(n) AS lo, MAX(n) AS hi FROM vpanel GROUP BY area)
SELECT v.area, MAX(v.day) AS end_day,
       list((v.n - mm.lo) / CASE WHEN mm.hi = mm.lo THEN 1 ELSE mm.hi - mm.lo END ORDER BY v.day) AS scaled
FROM vpanel v JOIN mm USING (area)
WHERE v.day > (SELECT MAX(day) FROM panel) - INTERVAL 365 DAY
GROUP BY v.area HAVING COUNT(*) = 365"""
