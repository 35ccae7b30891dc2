"""Run stages, early stopping, densify, dedupe, revisions and updates on
small hand-made tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from panelcast.operators import feed, panel, quality, runs
from panelcast.sources import schemas

T0 = dt.datetime(2025, 1, 1)


def run_rows(spark, maes, experiment="e"):
    rows = [(f"{i:032x}", experiment, T0 + dt.timedelta(hours=i), "FINISHED", "7", "2024-12-31",
             m, 1.0, 10.0, f"m{i}") for i, m in enumerate(maes)]
    return spark.createDataFrame(rows, schemas.RUNS)


def test_promotion_example(spark):
    out = {r["run_id"]: r for r in runs.promote_runs(run_rows(spark, [2.0, 2.5, 1.8, 1.8, 1.9])).collect()}
    at_log = [out[f"{i:032x}"]["stage_at_log"] for i in range(5)]
    now = [out[f"{i:032x}"]["stage_now"] for i in range(5)]
    assert at_log == ["production", "staging", "production", "staging", "staging"]
    assert now == ["staging", "staging", "production", "staging", "staging"]


def test_nan_and_null_never_win(spark):
    out = runs.promote_runs(run_rows(spark, [float("nan"), None, 3.0])).collect()
    prod = [r["run_id"] for r in out if r["stage_now"] == "production"]
    assert prod == [f"{2:032x}"]
    with pytest.raises(runs.NoProductionRunError):
        runs.production_run(run_rows(spark, [None], "empty"), "empty")


def test_early_stop_example(spark):
    losses = [5, 4, 4, 4.5, 4.2, 3]
    rows = [("r", i + 1, 1.0, float(v)) for i, v in enumerate(losses)]
    rows.append(("r", 2, 1.0, 4.0))  # a repeated row for iteration 2
    rows += [("q", 1, 1.0, None), ("q", 2, 1.0, float("nan")), ("q", 3, 1.0, 2.0)]
    hist = spark.createDataFrame(rows, schemas.RUN_HISTORY)
    got = {r["run_id"]: r for r in runs.early_stop(hist, patience=3).collect()}
    assert (got["r"]["stop_iteration"], got["r"]["stopped_early"]) == (5, True)
    assert (got["r"]["best_iteration"], got["r"]["best_val_loss"]) == (2, 4.0)
    assert (got["q"]["stop_iteration"], got["q"]["stopped_early"], got["q"]["best_iteration"]) == (3, False, 3)


def test_densify_worked_case(spark):
    rows = [(dt.date(2024, 1, 1), "1", 2), (dt.date(2024, 1, 2), "10", 4),
            (dt.date(2024, 1, 2), "0", 1), (dt.date(2024, 1, 3), "1", 1),
            (dt.date(2024, 1, 4), None, 3)]
    counts = spark.createDataFrame(rows, "day date, area string, n bigint")
    dense = panel.densify(counts)
    assert dense.count() == 12 and dense.agg(F.sum("n")).first()[0] == 8
    valid = panel.valid_panel(dense)
    assert valid.count() == 8 and valid.agg(F.sum("n")).first()[0] == 7
    again = panel.densify(dense)
    assert sorted(again.collect()) == sorted(dense.collect())


def incident(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in schemas.INCIDENT_COLUMNS}
        d.update(arrest=False, domestic=False, primary_type="THEFT", year=2024)
        d.update(r)
        full.append(tuple(d[c] for c in schemas.INCIDENT_COLUMNS))
    return spark.createDataFrame(full, schemas.INCIDENTS)


def test_dedupe_keeps_latest_version(spark):
    t = dt.datetime(2024, 1, 1)
    inc = incident(spark, [
        dict(id=1, ts=t, updated_on=t, area=None),
        dict(id=1, ts=t, updated_on=t + dt.timedelta(days=3), area="5"),
        dict(id=1, ts=t, updated_on=t + dt.timedelta(days=3), area="5"),
        dict(id=2, ts=t, updated_on=t, area="7"),
    ])
    out = {r["id"]: r for r in feed.dedupe_incidents(inc).collect()}
    assert len(out) == 2 and out[1]["area"] == "5"
    dup = feed.duplicate_ids(inc).collect()
    assert [(r["id"], r["n_rows"], r["n_versions"], r["n_areas"]) for r in dup] == [(1, 3, 2, 1)]


def test_duplicate_ids_shuffles_no_whole_rows(spark, capsys):
    t = dt.datetime(2024, 1, 1)
    places = [("1", None), (None, "1"), ("1", ""), ("", "1"), ("1,", None), (None, None), (None, None)]
    inc = incident(spark, [dict(id=1, ts=t, updated_on=t, area="", lat=lat, lon=lon) for lat, lon in places]
                   + [dict(id=2, ts=t + dt.timedelta(microseconds=i), updated_on=t + dt.timedelta(days=i)) for i in range(2)]
                   + [dict(id=None, ts=t, updated_on=t, area="3")] * 2 + [dict(id=3, ts=t, updated_on=t, area="3")])
    out = feed.duplicate_ids(inc)
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, 7, 6, 1, t, t), (2, 2, 2, 0, t, t + dt.timedelta(days=1)), (None, 2, 1, 1, t, t)]
    feed.duplicate_ids(inc).explain()
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    assert set(re.findall(r"(\w+)#", " ".join(keys))) == {"id", "area", "updated_on", "rest"}


def test_null_profile_holds_one_column_in_a_task(spark, tmp_dir, capsys):
    rows = [(1, "a", None), (1, "", None), (2, None, None), (2, "NaN", None), (2, "a", None)]
    spark.createDataFrame(rows, "id long, lat string, ward int").write.parquet(f"{tmp_dir}/t")
    stored = spark.read.parquet(f"{tmp_dir}/t")
    assert sorted(map(tuple, quality.null_profile(stored).collect())) == [("id", 5, 0, 2), ("lat", 5, 1, 3), ("ward", 5, 5, 0)]
    assert quality.null_profile(stored.limit(0)).collect() == []
    quality.null_profile(stored).explain()
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", capsys.readouterr().out)) == ["id:bigint", "lat:string", "ward:int"]


def revision_rows(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in schemas.REVISIONS.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in schemas.REVISIONS.fields))
    return spark.createDataFrame(full, schemas.REVISIONS)


def test_revisions_upsert_delete_and_stale(spark):
    t = dt.datetime(2024, 1, 1)
    inc = incident(spark, [dict(id=1, ts=t, updated_on=t + dt.timedelta(days=5), area="1"),
                           dict(id=2, ts=t, updated_on=t, area="2"),
                           dict(id=3, ts=t, updated_on=t, area="3")])
    rev = revision_rows(spark, [
        dict(id=1, change="upsert", updated_on=t + dt.timedelta(days=1), ts=t, area="9"),   # stale
        dict(id=2, change="upsert", updated_on=t + dt.timedelta(days=2), ts=t, area=None),  # update
        dict(id=3, change="upsert", updated_on=t + dt.timedelta(days=2), ts=t, area="8"),
        dict(id=3, change="delete", updated_on=t + dt.timedelta(days=2)),                   # delete wins tie
        dict(id=4, change="upsert", updated_on=t, ts=t, area="4"),                          # insert
        dict(id=4, change="upsert", updated_on=t, ts=t, area="4"),                          # exact repeat
    ])
    current, summary = feed.apply_revisions(inc, rev)
    got = {r["id"]: r["area"] for r in current.collect()}
    assert got == {1: "1", 2: None, 4: "4"}
    kinds = {r["change"]: r["n"] for r in summary.collect()}
    assert kinds == {"inserted": 1, "updated": 1, "deleted": 1, "stale_ignored": 1}
    # Applying the same feed again changes nothing.
    again, _ = feed.apply_revisions(current, rev)
    assert sorted(again.collect()) == sorted(current.collect())


def test_update_from_takes_null_and_refuses_ambiguity(spark):
    t = dt.datetime(2024, 1, 1)
    target = incident(spark, [dict(id=1, ts=t, updated_on=t, area=None),
                              dict(id=2, ts=t, updated_on=t, area="2"),
                              dict(id=3, ts=t, updated_on=t, area="3")])
    src = spark.createDataFrame([(1, "5"), (2, None)], "id bigint, area string")
    got = {r["id"]: r["area"] for r in feed.update_from(target, src).collect()}
    assert got == {1: "5", 2: None, 3: "3"}
    twice = spark.createDataFrame([(1, "5"), (1, "5")], "id bigint, area string")
    with pytest.raises(feed.AmbiguousUpdateError):
        feed.update_from(target, twice)
