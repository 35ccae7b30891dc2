"""Copies of the feed, scratch tables, the wide panel and appended forecasts."""

import datetime as dt
from collections import Counter

from panelcast.operators import panel as operators
from panelcast.plans import feed, panel, training, zones
from panelcast.sources.tables import read_incidents


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_staging_and_preview_hold_incident_rows(spark, sf001):
    raw = rows_of(read_incidents(spark, sf001))
    assert rows_of(panel.refresh_staging(spark, sf001)) == raw
    seen = rows_of(feed.preview(spark, sf001, 30))
    assert sum(seen.values()) == 30 and not seen - raw


def test_a_scratch_table_is_replaced_and_dropped(spark, tmp_dir):
    zones.replace_scratch_table(spark, spark.range(5), "scratch_in_test", f"{tmp_dir}/a")
    again = zones.replace_scratch_table(spark, spark.createDataFrame([("x",)], "area string"), "scratch_in_test", f"{tmp_dir}/a")
    assert [tuple(r) for r in again.collect()] == [("x",)]
    zones.drop_scratch_table(spark, "scratch_in_test")
    assert not spark.catalog.tableExists("scratch_in_test")
    zones.drop_scratch_table(spark, "scratch_in_test")


def test_wide_panel_has_a_column_per_area_in_numeric_order(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(day, area, 10 * i + int(area)) for i, day in enumerate(days) for area in ("10", "2", "1")]
    wide = operators.pivot_wide(spark.createDataFrame(rows, "day date, area string, n long"))
    assert wide.columns == ["day", "1", "2", "10"]
    assert [tuple(r) for r in wide.collect()] == [(days[0], 1, 2, 10), (days[1], 11, 12, 20)]


def test_forecast_days_follow_the_observed_ones(spark, sf001):
    rows = training.append_forecast(spark, sf001, 7, 3).collect()
    observed = {(r.area, r.day): float(r.n) for r in panel.trailing_days(spark, sf001, 7).collect()}
    assert {(r.area, r.day): r.value for r in rows if r.source == "observed"} == observed
    last = max(day for _, day in observed)
    ahead = Counter(r.day for r in rows if r.source == "forecast")
    areas = len({area for area, _ in observed})
    assert ahead == {last + dt.timedelta(days=h): areas for h in (1, 2, 3)}
