"""Jobs over the run table and the per-iteration loss history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import runs
from panelcast.session import scratch_path
from panelcast.sources import store
from panelcast.sources.tables import read_run_history, read_runs


def promote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stage when it was logged and now."""
    return runs.promote_runs(read_runs(spark, data_dir))


def production_run(spark: SparkSession, data_dir: str, experiment: str | None = None) -> DataFrame:
    """Each experiment's production run and its serving settings; asked for
    one experiment without a competing run, the job fails."""
    table = read_runs(spark, data_dir)
    if experiment is not None:
        runs.production_run(table, experiment)
        table = table.where(table["experiment"] == experiment)
    return runs.production_runs(table)


def runs_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored runs with their skill over the naive forecast."""
    return runs.runs_vs_naive(read_runs(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counts, best test error and last logging time per experiment."""
    return runs.experiment_summary(read_runs(spark, data_dir))


def early_stop(spark: SparkSession, data_dir: str, patience: int = 5) -> DataFrame:
    """Stopping and best iteration of every logged run's loss history."""
    return runs.early_stop(read_run_history(spark, data_dir), patience)


def log_run(spark: SparkSession, data_dir: str, experiment: str = "panel_next_day",
            sequence_length: int = 7, train_max_date: str = "2024-12-31",
            test_mae: float = 1.0, base_mae: float = 1.2, train_seconds: float = 60.0,
            model_path: str | None = None) -> DataFrame:
    """Append one finished run to a copy of the run table and read it back."""
    table = scratch_path(spark, "runs")
    store.append(read_runs(spark, data_dir), table)
    runs.log_run(spark, table, experiment=experiment, sequence_length=sequence_length,
                 train_max_date=train_max_date, test_mae=test_mae, base_mae=base_mae,
                 train_seconds=train_seconds, model_path=model_path)
    return runs.read_runs_table(spark, table)


PROMOTE_RUNS_SQL = """
SELECT run_id, experiment, test_mae,
       CASE WHEN test_mae IS NOT NULL AND NOT isnan(test_mae)
             AND (prev IS NULL OR test_mae < prev) THEN 'production' ELSE 'staging' END AS stage_at_log,
       CASE WHEN test_mae IS NOT NULL AND NOT isnan(test_mae) AND best_rank = 1
            THEN 'production' ELSE 'staging' END AS stage_now
FROM (
  SELECT *,
    MIN(CASE WHEN test_mae IS NOT NULL AND NOT isnan(test_mae) THEN test_mae END)
      OVER (PARTITION BY experiment ORDER BY logged_at, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    row_number() OVER (PARTITION BY experiment ORDER BY
      CASE WHEN test_mae IS NOT NULL AND NOT isnan(test_mae) THEN test_mae END ASC NULLS LAST,
      logged_at, run_id) AS best_rank
  FROM runs)
"""

PRODUCTION_RUN_SQL = """
SELECT experiment, run_id, TRY_CAST(sequence_length AS INTEGER) AS sequence_length,
       TRY_CAST(train_max_date AS DATE) AS train_max_date, test_mae, model_path
FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY test_mae, logged_at, run_id) AS r
  FROM runs WHERE test_mae IS NOT NULL AND NOT isnan(test_mae))
WHERE r = 1
"""

RUNS_VS_NAIVE_SQL = """
SELECT run_id, experiment, test_mae, base_mae,
       CASE WHEN base_mae = 0 THEN NULL ELSE 1 - test_mae / base_mae END AS skill,
       test_mae < base_mae AS beats_naive
FROM runs
WHERE test_mae IS NOT NULL AND NOT isnan(test_mae) AND NOT isinf(test_mae)
  AND base_mae IS NOT NULL AND NOT isnan(base_mae) AND NOT isinf(base_mae)
"""

EXPERIMENT_SUMMARY_SQL = """
SELECT experiment, COUNT(*) AS n_runs,
       COUNT(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       arg_min(run_id, (test_mae, logged_at, run_id))
         FILTER (WHERE test_mae IS NOT NULL AND NOT isnan(test_mae)) AS best_run_id,
       MIN(test_mae) FILTER (WHERE test_mae IS NOT NULL AND NOT isnan(test_mae)) AS best_test_mae,
       MAX(logged_at) AS last_logged
FROM runs GROUP BY experiment
"""

EARLY_STOP_SQL = """
WITH it AS (
  SELECT run_id, iteration,
         MIN(CASE WHEN val_loss IS NOT NULL AND NOT isnan(val_loss) THEN val_loss END) AS v
  FROM run_history GROUP BY run_id, iteration),
k AS (
  SELECT *, row_number() OVER w AS k,
         MIN(v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM it WINDOW w AS (PARTITION BY run_id ORDER BY iteration)),
imp AS (
  SELECT *, v IS NOT NULL AND (prev IS NULL OR v < prev) AS improved FROM k),
wt AS (
  SELECT *, k - COALESCE(MAX(CASE WHEN improved THEN k END)
        OVER (PARTITION BY run_id ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
        AS wait
  FROM imp),
st AS (
  SELECT run_id, MIN(CASE WHEN wait >= 5 THEN k END) AS stop_k, MAX(k) AS last_k FROM wt GROUP BY run_id)
SELECT wt.run_id, CAST(MAX(iteration) AS INTEGER) AS stop_iteration,
       any_value(st.stop_k IS NOT NULL) AS stopped_early,
       CAST(arg_min(iteration, (v, iteration)) FILTER (WHERE v IS NOT NULL) AS INTEGER) AS best_iteration,
       MIN(v) AS best_val_loss
FROM wt JOIN st USING (run_id)
WHERE k <= COALESCE(st.stop_k, st.last_k)
GROUP BY wt.run_id
"""
