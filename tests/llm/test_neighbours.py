import numpy as np
import pytest
from panelcast.llm.neighbours import hilbert_keys, nearest
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, key int, block string"


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_against_brute_force(spark, clustered):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(4000, 24))
    if clustered:
        points = draw.normal(size=(40, 24))[draw.integers(0, 40, 4000)] + 0.2 * points
    points = points.astype(np.float32)
    points[100:130] = points[0]
    odd = [(-1, None), (-2, [0.0] * 24), (-3, [None] + [1.0] * 23), (-4, [float("inf")] + [1.0] * 23), (-5, [1.0]), (None, [9.0] * 24)]
    rows = [(i, p, 1, "x") for i, p in [*enumerate(points.tolist()), *odd]]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, rows_per_block=200).collect()
    found: dict = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 4000, 20)) and all(len(f) == 20 for f in found.values())
    wide, right = points.astype(float), 0
    for q, hits in found.items():
        scores = wide @ wide[q]
        assert np.allclose([s for _, s in hits], scores[[v for v, _ in hits]])
        assert hits == sorted(hits, key=lambda h: (-h[1], h[0]))
        scores[q] = -np.inf
        right += len({v for v, _ in hits} & set(np.lexsort((np.arange(4000), -scores.round(9)))[:20].tolist()))
    assert right / (20 * len(found)) >= 0.93


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0, ""), (1, [2.0, 1.0], 0, ""), (2, [-1.0, 0.0], 0, "")], SCHEMA)
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("n", [60, 500])
def test_every_query_gets_k_neighbours(spark, n):
    points = np.random.default_rng(8).normal(size=(n, 16)).tolist()
    got = nearest(spark.createDataFrame([(i, p, 1, "x") for i, p in enumerate(points)], SCHEMA), F.col("vec_id") % 20 == 0)
    assert {r["query_id"]: r["count"] for r in got.groupBy("query_id").count().collect()} == {q: 20 for q in range(0, n, 20)}
