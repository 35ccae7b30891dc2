"""Jobs on small inputs that the tests write, with odd and changing rows."""

import datetime as dt
import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast.operators import feed, quality, runs, spatial
from panelcast.plans import panel, zones
from panelcast.sources import schemas, store

T = dt.datetime(2024, 3, 1, 10)


def table(spark, schema, rows, path):
    """Store rows given as dicts; columns left out are null."""
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.mode("append").parquet(path)


def square(key, x0, x1, ring=None):
    ring = ring or [[x0, 0], [x1, 0], [x1, 2], [x0, 2], [x0, 0]]
    return {"area_num_1": key, "community": f"Z{key}", "geometry": json.dumps({"type": "Polygon", "coordinates": [ring]})}


def incident(i, day=0, area=None, x=None, **more):
    return {"id": i, "ts": T + dt.timedelta(days=day), "updated_on": T + dt.timedelta(days=day), "area": area,
            "lat": None if x is None else "1.0", "lon": None if x is None else str(x)} | more


def counts(df):
    return {(r.day.day, r.area): r.n for r in df.collect() if r.n}


def test_stored_panel_follows_its_inputs(spark, tmp_dir):
    table(spark, schemas.BOUNDARIES, [square("1", 0, 2), square("2", 2, 4)], f"{tmp_dir}/boundaries.parquet")
    table(spark, schemas.INCIDENTS, [incident(1, 0, x=1), incident(2, 2, "2")], f"{tmp_dir}/incidents.parquet")
    first = panel.build_panel(spark, tmp_dir)
    assert counts(first) == {(1, "1"): 1, (3, "2"): 1} and first.count() == 6
    assert "incidents" not in panel.year_slice(spark, tmp_dir)._jdf.queryExecution().toString()
    stored = panel.panel_table(spark, tmp_dir)
    panel.valid_panel(spark, tmp_dir).count()
    assert len(store.complete_versions(spark, stored)) == 1
    table(spark, schemas.INCIDENTS, [incident(3, 2, "2")], f"{tmp_dir}/incidents.parquet")
    assert counts(panel.build_panel(spark, tmp_dir)) == {(1, "1"): 1, (3, "2"): 2}


def test_revised_panel(spark, tmp_dir):
    late = {"updated_on": T + dt.timedelta(days=9)}
    table(spark, schemas.BOUNDARIES, [square("1", 0, 2), square("2", 2, 4)], f"{tmp_dir}/boundaries.parquet")
    table(spark, schemas.INCIDENTS, [incident(1, 0, "1"), incident(1, 0, "1"), incident(2, 1, "1"), incident(3, 1, "2")],
          f"{tmp_dir}/incidents.parquet")
    table(spark, schemas.REVISIONS, [
        incident(1, 0, x=3, change="upsert") | late, {"id": 2, "change": "delete"} | late,
        incident(3, 5, "9", change="upsert", updated_on=T)], f"{tmp_dir}/incident_revisions.parquet")
    assert counts(panel.revised_panel(spark, tmp_dir)) == {(1, "2"): 1, (2, "2"): 1}


def test_overlapping_zones_stop_the_backfill_but_not_the_joins(spark, tmp_dir):
    table(spark, schemas.BOUNDARIES, [square("1", 0, 2), square("2", 1, 4)], f"{tmp_dir}/boundaries.parquet")
    table(spark, schemas.INCIDENTS, [incident(1, 0, x=1.5), incident(2, 0, x=9), incident(3, 0, "1", x=3), incident(4, 0, "9", x=1.5)],
          f"{tmp_dir}/incidents.parquet")
    joined = sorted((r.id, r.area or "") for r in zones.spatial_join_left(spark, tmp_dir).collect())
    assert joined == [(1, "1"), (1, "2"), (2, "")]
    assert [(r.id, r.zone) for r in zones.area_conflicts(spark, tmp_dir).collect()] == [(3, "2")]
    assert sorted((r.id, r.area or "") for r in zones.replace_table(spark, tmp_dir, "located_in_test").collect()) == joined
    zones.drop_scratch_table(spark, "located_in_test")
    with pytest.raises(zones.BoundaryError):
        zones.backfill_areas(spark, tmp_dir)


def test_overlaps_of_random_rectangles_and_of_a_hole(spark):
    draw = random.Random(5)
    boxes = {}
    for i in range(40):
        x, y = draw.randrange(12), draw.randrange(12)
        boxes[str(i)] = (x, y, x + draw.randint(1, 3), y + draw.randint(1, 3))
    ring = lambda x0, y0, x1, y1: [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    shapes = {k: [ring(*b)] for k, b in boxes.items()}
    # A ring-shaped zone, one that fills its hole and one that is larger than the hole.
    shapes |= {"ring": [ring(50, 0, 60, 9), ring(52, 2, 55, 5)], "fills": [ring(52, 2, 55, 5)], "larger": [ring(53, 3, 56, 4)]}
    rows = [(k, k, json.dumps({"type": "Polygon", "coordinates": rings})) for k, rings in shapes.items()]
    parsed = spatial.zones(spark.createDataFrame(rows, "area_num_1 string, community string, geometry string"))
    meet = lambda a, b: a[0] < b[2] and b[0] < a[2] and a[1] < b[3] and b[1] < a[3]
    expected = {(i, j) for i, a in boxes.items() for j, b in boxes.items() if i != j and meet(a, b)}
    expected |= {("ring", "larger"), ("larger", "ring"), ("fills", "larger"), ("larger", "fills")}
    assert {(r.area, r.other) for r in quality.overlaps(parsed).collect()} == expected


def test_only_new_files_are_counted(spark, tmp_dir):
    folder = f"{tmp_dir}/some data"
    table(spark, schemas.BOUNDARIES, [square("1", 0, 2), square("2", 2, 4)], f"{folder}/boundaries.parquet")
    files = lambda: {f for f, *_ in store.fingerprint(spark, f"{folder}/incidents.parquet")}
    read, seen = [], set()
    for rows in ([incident(1, 0, x=1), incident(2, 2, "2")], [incident(3, 1, x=3), incident(3, 1, x=3)], []):
        table(spark, schemas.INCIDENTS, rows, f"{folder}/incidents.parquet")
        read.append(len(panel.count_new_files(spark, folder)))
        assert read[-1] and not panel.count_new_files(spark, folder)
        fresh, seen = files() - seen, files()
        assert read[-1] <= len(fresh)
    built = counts(panel.build_panel(spark, folder))
    assert built == {(1, "1"): 1, (2, "2"): 2, (3, "2"): 1}
    # Two jobs that count the same file at once store its counts twice.
    store.append(spark.read.parquet(*store.committed_folders(spark, panel.ledger_of(spark, folder), "part=")), panel.ledger_of(spark, folder))
    assert counts(panel.panel_from_counts(panel.counted_days(spark, folder))) == built
    # A replaced file no longer counts.
    make = spark.createDataFrame([tuple(incident(9, 0, "1").get(f.name) for f in schemas.INCIDENTS.fields)], schemas.INCIDENTS)
    make.write.mode("overwrite").parquet(f"{folder}/incidents.parquet")
    assert counts(panel.build_panel(spark, folder)) == {(1, "1"): 1}


def test_unreadable_coordinates_are_a_bad_type(spark):
    rows = [square("1", 0, 2), square("2", 3, 4, [[3, 0], ["x", 0], [4, 1], [3, 0]])]
    full = [tuple(r.get(f.name) for f in schemas.BOUNDARIES.fields) for r in rows]
    found = zones.boundary_problems(spark.createDataFrame(full, schemas.BOUNDARIES)).collect()
    assert [(r.area, r.problem) for r in found] == [("2", "bad_type")]


@pytest.mark.parametrize("text", ["Infinity", "1.5d", "nan", "x", ""])
def test_only_decimal_text_is_a_coordinate(spark, tmp_dir, text):
    from panelcast.functions.columns import coord_strict
    frame = spark.createDataFrame([(text,)], "lat string")
    with pytest.raises(PySparkException):
        frame.select(coord_strict("lat")).collect()
    keys = spark.createDataFrame([("1",)], "area_num_1 string")
    rows = spark.createDataFrame([tuple((incident(1, 0, "1", x=1) | {"lat": text}).get(f.name) for f in schemas.INCIDENTS.fields)], schemas.INCIDENTS)
    assert quality.incident_problems(rows, keys).first()["reason"] == "bad_number"


@pytest.mark.parametrize("text", ["1.0d", "1f", "nan", "Infinity", "1e999", "one"])
def test_other_text_is_no_point(spark, tmp_dir, text):
    table(spark, schemas.BOUNDARIES, [square("1", 0, 2)], f"{tmp_dir}/boundaries.parquet")
    table(spark, schemas.INCIDENTS, [incident(1, 0, x=1), incident(2, 0, x=1, lat=text)], f"{tmp_dir}/incidents.parquet")
    assert [(r.id, r.area) for r in zones.backfill_areas(spark, tmp_dir).orderBy("id").collect()] == [(1, "1"), (2, None)]
    assert [r.id for r in zones.spatial_join_inner(spark, tmp_dir).collect()] == [1]


def test_infinite_losses_are_no_improvement(spark):
    rows = [("a", i + 1, 1.0, v) for i, v in enumerate([float("inf")] * 3 + [2.0])]
    got = runs.early_stop(spark.createDataFrame(rows, "run_id string, iteration int, loss double, val_loss double"), 3).first()
    assert (got.stop_iteration, got.stopped_early) == (3, True)


def test_a_stale_revision_counts_once_however_often_it_comes(spark):
    make = lambda schema, rows: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    stale = incident(1, -3, "1", change="upsert")
    _, summary = feed.apply_revisions(make(schemas.INCIDENTS, [incident(1, 0, "1")]), make(schemas.REVISIONS, [stale] * 3))
    assert {r.change: r.n for r in summary.collect()} == {"stale_ignored": 1}
