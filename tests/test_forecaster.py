"""The pooled next-day model on a weekly pattern, and the recursive forecast."""

import datetime as dt

import pytest

from panelcast.operators import  runs

START = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def weekly(spark):
    rows = [(START + dt.timedelta(days=t), str(a), 10 * a + 5 * (t % 7))
            for a in range(1, 6) for t in range(400)]
    return spark.createDataFrame(rows, "day date, area string, n bigint")


def test_stop_point_matches_rule():
    assert runs.stop_point([5, 4, 4, 4.5, 4.2, 3], 3) == 5
    assert runs.stop_point([5, 4, 3], 3) == 3
    assert runs.stop_point([float("nan"), None, 1.0, 2.0], 2) == 2
