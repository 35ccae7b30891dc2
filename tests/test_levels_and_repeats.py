"""Steady periods, near repeats, forecast ranges and holidays against plain recounts."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from panelcast.operators import  levels, repeats


def test_periods_have_the_least_error():
    draw = np.random.default_rng(4)
    error = lambda values, edges: sum(((p - p.mean()) ** 2).sum() for p in np.split(values, edges))
    for n in (12, 13, 25):
        values = draw.integers(0, 6, n).astype(float)
        edges = levels.best_periods(values, 4, 3)
        assert edges[0] == 0 and edges[-1] == n and min(np.diff(edges)) >= 3
        divisions = [e for e in itertools.combinations(range(n), 3) if min(np.diff([0, *e, n])) >= 3]
        assert error(values, edges[1:-1]) == pytest.approx(min(error(values, e) for e in divisions))


def test_level_shifts_of_steady_and_short_series(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]
    rows = [("1", d, 5) for d in days] + [("2", d, 9 if i >= 25 else i // 10) for i, d in enumerate(days)] + [("3", d, 1) for d in days[:39]]
    got = levels.level_shifts(spark.createDataFrame(rows, "area string, day date, n long"), 4, 5).orderBy("area", "period").collect()
    assert [r.total_error for r in got if r.area in "12"] == [0] * 8 and len(got) == 12
    assert [(r.first_day, r.mean_n) for r in got if r.area == "2"] == [(days[0], 0), (days[10], 1), (days[20], 2), (days[25], 9)]
    assert levels.level_shifts(spark.createDataFrame(rows, "area string, day date, n long"), 4, 11).count() == 0


def test_near_repeats_equal_a_comparison_of_all_pairs(spark):
    draw, start, rows = random.Random(6), dt.datetime(2024, 1, 1), []
    for i in range(1500):
        ts = start + dt.timedelta(hours=draw.randrange(24 * 90)) if draw.random() > 0.02 else None
        x, y = ((draw.randrange(-9000, 9000), draw.randrange(0, 18_000, 250)) if draw.random() > 0.1 else (1000, 1000))
        rows.append((i, start, ts, draw.choice(["THEFT", " theft\t", "FRAUD", None]), x if draw.random() > 0.02 else None, y))
    # Limits, one time, and a later row of an id that moves it away.
    rows += [(9000, start, start, "A", 0, 0), (9001, start, start + dt.timedelta(14), "A", 600, 800), (9002, start, start + dt.timedelta(14), "A", 600, 1801),
             (9003, start, start, "B", 0, 0), (9004, start, start, "B", 0, 0), (9005, start, start, "C", 0, 0), (9006, start, start, "C", 1, 0),
             (9006, start + dt.timedelta(1), start, "C", 5000, 0)]
    newest = {r[0]: r for r in rows}
    kinds = {r[0]: (r[3] or "").strip().upper() or None for r in rows}
    located = sorted((r for r in newest.values() if r[4] is not None), key=lambda r: (r[2] or start, r[0]))
    want = {}
    for i, b in enumerate(located):
        near = any(kinds[a[0]] == kinds[b[0]] and a[2] and b[2] and b[2] - a[2] <= dt.timedelta(14) and (a[4] - b[4]) ** 2 + (a[5] - b[5]) ** 2 <= 10**6
                   for a in located[:i])
        n, k = want.get(kinds[b[0]], (0, 0))
        want[kinds[b[0]]] = (n + 1, k + near)
    incidents = spark.createDataFrame(rows + rows[:50], "id long, updated_on timestamp_ntz, ts timestamp_ntz, primary_type string, x_coordinate long, y_coordinate long")
    assert {r.category: (r.n_incidents, r.n_repeats) for r in repeats.near_repeats(incidents).collect()} == want
    assert want["A"] == (3, 1) and want["B"] == (2, 1) and want["C"] == (2, 0)
    assert repeats.near_repeats(incidents.limit(0)).count() == 0


def test_incidents_are_looked_up_in_few_tiles(spark):
    rows = spark.range(4000).selectExpr("id", "id * 7919 % 600 as span", "id * 104729 % 150000 as x", "id * 15485863 % 180000 as y")
    reached = repeats.reached_tiles(rows, 1000)
    assert 4000 < reached.count() < 4 * 4000
    assert reached.select("id").distinct().count() == 4000
