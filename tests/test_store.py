"""Stored panels: validation before writing, atomic replacement, and the
append-only run table."""

import datetime as dt

import pytest

from panelcast.operators import runs
from panelcast.plans import panel as panel_jobs
from panelcast.sources import schemas, store


def rows(spark, data):
    return spark.createDataFrame(data, "day date, area string, n bigint")


def test_bad_panel_leaves_stored_one(spark, tmp_dir):
    table = f"{tmp_dir}/panel"
    d = dt.date(2024, 1, 1)
    good, count = panel_jobs.store_panel(spark, rows(spark, [(d, "1", 2), (d, "2", 0)]), table)
    assert count == 2
    for bad in ([(d, "1", 2), (d, "1", 3)],          # repeated (day, area)
                [(d, "1", -1)],                       # negative count
                [(d, None, 1)]):                      # missing area
        with pytest.raises(panel_jobs.PanelError):
            panel_jobs.store_panel(spark, rows(spark, bad), table)
    assert sorted(store.read(spark, table, schemas.PANEL).collect()) == sorted(good.collect())
    assert len(store.complete_versions(spark, table)) == 1


def test_log_run_appends_without_touching_earlier_rows(spark, tmp_dir):
    table = f"{tmp_dir}/runs"
    first = spark.createDataFrame(
        [("a" * 32, "e", dt.datetime(2030, 1, 1), "FINISHED", "7", "2024-12-31", 1.0, 2.0, 3.0, "m")],
        schemas.RUNS)
    store.append(first, table)
    rid = runs.log_run(spark, table, experiment="e", sequence_length=7, train_max_date="2024-12-31",
                       test_mae=0.5, base_mae=1.0, train_seconds=2.0, model_path="p")
    table_rows = {r["run_id"]: r for r in runs.read_runs_table(spark, table).collect()}
    assert set(table_rows) == {"a" * 32, rid} and len(rid) == 32
    assert table_rows["a" * 32] == first.first()
    assert table_rows[rid]["logged_at"] >= dt.datetime(2030, 1, 1)
    with pytest.raises(ValueError):
        runs.log_run(spark, table, experiment="e", sequence_length=7, train_max_date=None,
                     test_mae=None, base_mae=None, train_seconds=None, model_path=None, run_id=rid)
