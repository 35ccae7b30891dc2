"""Approximate queries against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from panelcast.plans import feed, panel


def test_count_quantiles_within_rank_error(spark, sf001):
    got = {r["area"]: r for r in panel.approx_count_quantiles(spark, sf001).collect()}
    series = {}
    for r in panel.valid_panel(spark, sf001).collect():
        series.setdefault(r["area"], []).append(r["n"])
    assert set(got) == set(series)
    for area, values in series.items():
        s = sorted(values)
        t = len(s)
        slack = math.ceil(0.01 * t)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            k = math.ceil(q * t)
            allowed = set(s[max(0, k - 1 - slack):min(t, k + slack)])
            assert got[area][col] in allowed, (area, q)


def test_distinct_ids_within_five_percent(spark, sf001):
    from panelcast.sources.tables import read_incidents
    exact = {r["area"]: (r["rows"], r["ids"]) for r in read_incidents(spark, sf001)
             .groupBy("area").agg(F.count(F.lit(1)).alias("rows"),
                                  F.countDistinct("id").alias("ids")).collect()}
    got = {r["area"]: r for r in feed.approx_distinct_ids(spark, sf001).collect()}
    assert set(got) == set(exact)
    for area, (rows, ids) in exact.items():
        assert got[area]["n_rows"] == rows
        assert abs(got[area]["n_ids"] - ids) <= 0.05 * ids
