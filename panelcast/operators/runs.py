"""The run table: stages derived on reading, never stored.

A run competes when its test MAE is neither NULL nor NaN. Runs of one
experiment are ordered by (logged_at, run_id). A run was production when
logged if it beat every earlier competing run strictly; the production run
now is the competing run with the least test MAE, ties to the earliest.
Deriving the stage on reading means a failure while logging can never leave
an experiment without a production run or with two.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import finite
from panelcast.sources import schemas, store


def competes() -> F.Column:
    return F.col("test_mae").isNotNull() & ~F.isnan("test_mae")


def promote_runs(runs: DataFrame) -> DataFrame:
    """Every run with ``stage_at_log`` and ``stage_now``."""
    order = Window.partitionBy("experiment").orderBy("logged_at", "run_id")
    competing_mae = F.when(competes(), F.col("test_mae"))
    earlier_best = F.min(competing_mae).over(order.rowsBetween(Window.unboundedPreceding, -1))
    at_log = F.when(competes() & (earlier_best.isNull() | (F.col("test_mae") < earlier_best)),
                    "production").otherwise("staging")
    best_first = Window.partitionBy("experiment").orderBy(
        F.asc_nulls_last(competing_mae), "logged_at", "run_id")
    now = F.when(competes() & (F.row_number().over(best_first) == 1),
                 "production").otherwise("staging")
    return runs.select("run_id", "experiment", "test_mae",
                       at_log.alias("stage_at_log"), now.alias("stage_now"))


class NoProductionRunError(LookupError):
    """An experiment has no competing run, so nothing can be served."""


def production_runs(runs: DataFrame) -> DataFrame:
    """Each experiment's production run with the settings needed to serve it."""
    stages = promote_runs(runs).where(F.col("stage_now") == "production").select("run_id")
    return runs.join(stages, "run_id").select(
        "experiment", "run_id",
        F.col("sequence_length").try_cast("int").alias("sequence_length"),
        F.try_to_date(F.col("train_max_date"), "yyyy-MM-dd").alias("train_max_date"),
        "test_mae", "model_path")


def production_run(runs: DataFrame, experiment: str) -> dict:
    """The production run of one experiment as a dict; raises when there is none."""
    rows = production_runs(runs.where(F.col("experiment") == experiment)).collect()
    if not rows:
        raise NoProductionRunError(
            f"experiment {experiment!r} has no run with a test MAE, so none is in production")
    return rows[0].asDict()


def runs_vs_naive(runs: DataFrame) -> DataFrame:
    scored = runs.where(finite(F.col("test_mae")) & finite(F.col("base_mae")))
    skill = F.when(F.col("base_mae") == 0, F.lit(None).cast("double")).otherwise(
        1 - F.col("test_mae") / F.col("base_mae"))
    return scored.select("run_id", "experiment", "test_mae", "base_mae", skill.alias("skill"),
                         (F.col("test_mae") < F.col("base_mae")).alias("beats_naive"))


def experiment_summary(runs: DataFrame) -> DataFrame:
    best = F.min(F.when(competes(), F.struct("test_mae", "logged_at", "run_id")))
    return runs.groupBy("experiment").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.count_if(F.col("status") == "FINISHED").cast("long").alias("n_finished"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("n_failed"),
        best.alias("_best"),
        F.max("logged_at").alias("last_logged"),
    ).select("experiment", "n_runs", "n_finished", "n_failed",
             F.col("_best.run_id").alias("best_run_id"),
             F.col("_best.test_mae").alias("best_test_mae"), "last_logged")


def early_stop(history: DataFrame, patience: int = 5) -> DataFrame:
    """Per run: where training stops when validation loss has not improved
    strictly for ``patience`` iterations, and the best iteration up to there.

    Repeated rows of one iteration count once (the least val_loss). The best
    so far is the running minimum of earlier usable losses, so an iteration
    improves when its loss is below it; the wait is the number of iterations
    since the last improvement. Each run's window holds one row per iteration.
    """
    usable = F.when(F.col("val_loss") < float("inf"), F.col("val_loss"))  # NaN sorts above infinity
    per_iter = history.groupBy("run_id", "iteration").agg(F.min(usable).alias("v"))
    order = Window.partitionBy("run_id").orderBy("iteration")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    k = F.row_number().over(order)
    steps = per_iter.withColumn("k", k).withColumn(
        "improved", F.col("v").isNotNull() & (F.min("v").over(before).isNull()
                                              | (F.col("v") < F.min("v").over(before))))
    steps = steps.withColumn(
        "wait", F.col("k") - F.coalesce(F.max(F.when(F.col("improved"), F.col("k"))).over(upto),
                                        F.lit(0)))
    stop = steps.groupBy("run_id").agg(
        F.min(F.when(F.col("wait") >= patience, F.col("k"))).alias("stop_k"),
        F.max("k").alias("last_k"))
    marked = steps.join(stop, "run_id").where(
        F.col("k") <= F.coalesce(F.col("stop_k"), F.col("last_k")))
    return marked.groupBy("run_id").agg(
        F.max("iteration").cast("int").alias("stop_iteration"),
        F.first(F.col("stop_k").isNotNull()).alias("stopped_early"),
        F.min(F.when(F.col("v").isNotNull(), F.struct("v", "iteration"))).alias("_best"),
    ).select("run_id", "stop_iteration", "stopped_early",
             F.col("_best.iteration").cast("int").alias("best_iteration"),
             F.col("_best.v").alias("best_val_loss"))


def stop_point(val_losses: list[float], patience: int) -> int:
    """Iteration (1-based) where training stops, for a short list of
    validation losses: the first iteration whose wait reaches ``patience``,
    else the last one. Same rule as :func:`early_stop`."""
    best = math.inf
    wait = 0
    for i, v in enumerate(val_losses, start=1):
        if v is not None and not math.isnan(v) and v < best:
            best, wait = v, 0
        else:
            wait += 1
            if wait >= patience:
                return i
    return len(val_losses)


def new_run_row(spark: SparkSession, earlier: DataFrame, experiment: str,
                sequence_length: int | None, train_max_date: dt.date | str | None,
                test_mae: float | None, base_mae: float | None,
                train_seconds: float | None, model_path: str | None,
                run_id: str | None = None) -> DataFrame:
    """One finished run row with a fresh 32-hex id and a logging time no
    earlier than any earlier run's."""
    taken = earlier.agg(F.max("logged_at").alias("t")).first()["t"]
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    logged_at = max(now, taken) if taken else now
    rid = run_id or uuid.uuid4().hex
    while earlier.where(F.col("run_id") == rid).limit(1).count():
        if run_id:
            raise ValueError(f"run id {run_id} is already in the run table")
        rid = uuid.uuid4().hex
    if isinstance(train_max_date, dt.date):
        train_max_date = train_max_date.isoformat()
    row = (rid, experiment, logged_at, "FINISHED",
           None if sequence_length is None else str(sequence_length),
           train_max_date, test_mae, base_mae, train_seconds, model_path)
    return spark.createDataFrame([row], schemas.RUNS)


def log_run(spark: SparkSession, run_table: str, **values) -> str:
    """Append one finished run to an append-only run table; returns its id.
    Earlier parts of the table are never rewritten."""
    earlier = store.read_appended(spark, run_table, schemas.RUNS)
    row = new_run_row(spark, earlier, **values)
    rid = row.first()["run_id"]
    store.append(row, run_table)
    return rid


def read_runs_table(spark: SparkSession, run_table: str) -> DataFrame:
    return store.read_appended(spark, run_table, schemas.RUNS)
