"""Strict point-in-polygon on hand-made zones: holes, edges, vertices,
concave notches and detached parts."""

import json

from pyspark.sql import functions as F

from panelcast.operators import spatial
from panelcast.sources.schemas import INCIDENTS

HOLED = {"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
    [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
CONCAVE = {"type": "MultiPolygon", "coordinates": [
    [[[4, 0], [8, 0], [8, 4], [6, 2], [4, 4], [4, 0]]],
    [[[10, 0], [12, 0], [11, 2], [10, 0]]]]}

POINTS = [  # (x, y, expected area)
    (3.0, 3.0, "1"),        # interior
    (1.5, 1.5, None),       # in the hole
    (1.0, 1.5, None),       # on the hole's edge
    (4.0, 2.0, None),       # on the shared edge
    (0.0, 0.0, None),       # on a vertex
    (5.0, 2.0, "2"),        # ray passes through a vertex
    (6.0, 3.0, None),       # in the notch, inside the bounding box
    (11.0, 1.0, "2"),       # in the detached part
    (20.0, 20.0, None),     # outside
    (None, None, None),     # no coordinates
]


def boundaries(spark):
    rows = [("1", "ONE", json.dumps(HOLED)), ("2", "TWO", json.dumps(CONCAVE))]
    return spark.createDataFrame(rows, "area_num_1 string, community string, geometry string")


def incidents(spark):
    rows = []
    for i, (x, y, _) in enumerate(POINTS):
        row = {c: None for c in INCIDENTS.fieldNames()}
        row.update(id=i, lat=None if y is None else str(y), lon=None if x is None else str(x))
        rows.append(tuple(row[c] for c in INCIDENTS.fieldNames()))
    return spark.createDataFrame(rows, INCIDENTS)


def test_zone_shape(spark):
    z = {r["area"]: r for r in spatial.zones(boundaries(spark)).collect()}
    assert (z["1"]["n_parts"], z["1"]["n_holes"], z["1"]["n_vertices"]) == (1, 1, 10)
    assert (z["2"]["n_parts"], z["2"]["n_holes"], z["2"]["n_vertices"]) == (2, 0, 10)
    assert (z["2"]["xmin"], z["2"]["xmax"], z["2"]["ymin"], z["2"]["ymax"]) == (4, 12, 0, 4)


def test_left_and_inner_join(spark):
    for cell_size in (None, 0.5, 3.0, 100.0):
        index = spatial.build_zone_index(spatial.zones(boundaries(spark)), cell_size)
        left = spatial.spatial_join(incidents(spark), index, "left").collect()
        assert len(left) == 10
        got = {r["id"]: r["area"] for r in left}
        assert got == {i: p[2] for i, p in enumerate(POINTS)}, cell_size
        inner = spatial.spatial_join(incidents(spark), index, "inner").collect()
        assert sorted((r["id"], r["area"], r["community"]) for r in inner) == [
            (0, "1", "ONE"), (5, "2", "TWO"), (7, "2", "TWO")]


def test_backfill_keeps_known_areas(spark):
    index = spatial.build_zone_index(spatial.zones(boundaries(spark)))
    df = incidents(spark).withColumn(
        "area", F.when(F.col("id") == 0, F.lit("0")).when(F.col("id") == 7, F.lit("9")))
    out = {r["id"]: r["area"] for r in spatial.backfill_areas(df, index).collect()}
    assert out[0] == "0" and out[7] == "9" and out[5] == "2" and out[1] is None


def test_repeated_ids_are_located_once(spark):
    day = "timestamp_ntz'2024-01-0%d 00:00:00'"
    # id, version, area, x, y: made-up deliveries of six incidents
    rows = [(1, 1, None, 3, 3), (1, 1, None, 3, 3),          # exact repeat
            (2, 1, None, 3, 3), (2, 2, None, 5, 2),          # moved later
            (3, 2, None, 5, 2), (3, 2, None, 3, 3),          # two zones at once: the least key
            (4, 1, None, 3, 3), (4, 2, None, 20, 20),        # the newest version lies nowhere
            (5, 1, None, 3, 3), (5, 2, "7", 5, 2),           # only rows without an area are located
            (6, 1, "7", 3, 3)]
    sent = " union all ".join(
        f"select {i}L as id, {day % v} as updated_on, {'null' if a is None else repr(a)} as area, '{y}' as lat, '{x}' as lon"
        for i, v, a, x, y in rows)
    index = spatial.build_zone_index(spatial.zones(boundaries(spark)))
    got = [tuple(r) for r in spatial.located_ids(spark.sql(sent), index).collect()]
    assert sorted(got) == [(1, "1"), (2, "2"), (3, "1"), (4, None), (5, "1")]


def test_bad_geometry_type_fails(spark):
    import pytest
    bad = spark.createDataFrame([("1", "X", json.dumps({"type": "Point", "coordinates": [0, 0]}))],
                                "area_num_1 string, community string, geometry string")
    with pytest.raises(Exception, match="Polygon or MultiPolygon"):
        spatial.zones(bad).collect()


def write_geojson(path, crs_name):
    doc = {"type": "FeatureCollection",
           "crs": {"type": "name", "properties": {"name": crs_name}},
           "features": [
               {"type": "Feature", "properties": {"area_num_1": "1", "community": "ONE", "shape_area": 12.5},
                "geometry": HOLED},
               {"type": "Feature", "properties": {"area_num_1": "2", "community": "TWO"},
                "geometry": CONCAVE}]}
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)


def test_geojson_file_feeds_the_same_join(spark, tmp_dir):
    import pytest
    from panelcast.sources.geojson import CoordinateSystemError, read_geojson_boundaries
    path = f"{tmp_dir}/zones.geojson"
    write_geojson(path, "urn:ogc:def:crs:OGC:1.3:CRS84")
    b = read_geojson_boundaries(spark, path)
    rows = {r["area_num_1"]: r for r in b.collect()}
    assert rows["1"]["community"] == "ONE" and rows["1"]["shape_area"] == "12.5"
    index = spatial.build_zone_index(spatial.zones(b))
    got = {r["id"]: r["area"] for r in spatial.spatial_join(incidents(spark), index, "left").collect()}
    assert got == {i: p[2] for i, p in enumerate(POINTS)}
    write_geojson(f"{tmp_dir}/planar.geojson", "urn:ogc:def:crs:EPSG::3435")
    with pytest.raises(CoordinateSystemError):
        read_geojson_boundaries(spark, f"{tmp_dir}/planar.geojson")


def test_boundary_problems(spark):
    from panelcast.plans.zones import boundary_problems

    def sq(x0, y0, x1, y1):
        return {"type": "Polygon", "coordinates": [[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]}
    rows = [
        ("1", json.dumps(sq(0, 0, 2, 1))),
        ("2", json.dumps(sq(1, 0, 3, 1))),          # overlaps 1 with no vertex strictly inside
        ("3", json.dumps(sq(3, 0, 4, 1))),          # shares an edge with 2 only
        ("4", json.dumps(sq(3, 0, 4, 1))),          # identical to 3
        ("5", json.dumps({"type": "Point", "coordinates": [0, 0]})),
        ("6", json.dumps({"type": "Polygon", "coordinates": [[[10, 10], [11, 10], [11, 11], [10, 11]]]})),
        ("7", json.dumps({"type": "Polygon", "coordinates": [[[20, 20], [21, 20], [20, 20]]]})),
        ("8", json.dumps(sq(200, 0, 201, 1))),
        ("9", json.dumps(sq(30, 30, 31, 31))),
        ("9", json.dumps(sq(40, 40, 41, 41))),
        ("A", json.dumps(sq(50, 0, 51, 1))),
        # The region of A from another corner on, with one more position on an edge.
        ("B", json.dumps({"type": "Polygon", "coordinates": [[[51, 1], [50, 1], [50, 0], [50.3, 0], [51, 0], [51, 1]]]})),
        ("C", json.dumps(sq(51, 0, 52, 1))),        # shares an edge with A and B only
    ]
    b = spark.createDataFrame([(k, "Z", g) for k, g in rows],
                              "area_num_1 string, community string, geometry string")
    got = {(r["area"], r["problem"], r["other"]) for r in boundary_problems(b).collect()}
    assert got == {
        ("1", "overlap", "2"), ("2", "overlap", "1"),
        ("3", "overlap", "4"), ("4", "overlap", "3"),
        ("5", "bad_type", None), ("6", "ring_not_closed", None),
        ("7", "too_few_positions", None), ("8", "not_lonlat", None),
        ("9", "duplicate_key", None),
        ("A", "overlap", "B"), ("B", "overlap", "A"),
    }


def test_rows_with_an_area_need_no_readable_coordinates(spark):
    square = '{"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}'
    index = spatial.build_zone_index(spatial.zones(spark.createDataFrame(
        [("4", "SQUARE", square)], "area_num_1 string, community string, geometry string")))
    rows = spark.createDataFrame([(1, "9", 1.0), (2, None, 1.0), (3, None, 2.0), (4, None, None)], "id int, area string, at double")
    read = F.when(F.col("area").isNull(), F.col("at")).otherwise(F.raise_error(F.lit("read in vain")).cast("double"))
    found = spatial.locate(rows, index, read, read, when=F.col("area").isNull()).select("id", "zones.area").collect()
    assert sorted(map(tuple, found)) == [(1, []), (2, ["4"]), (3, []), (4, [])]
