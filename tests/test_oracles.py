"""Jobs against their DuckDB statements on the small data folders."""

import pytest

from panelcast.plans import feed, panel, zones
from tests.oracle import assert_same, duck

CASES = [
    (feed.daily_counts, feed.DAILY_COUNTS_SQL),
    (feed.weekly_counts, feed.WEEKLY_COUNTS_SQL),
    (feed.monthly_counts, feed.MONTHLY_COUNTS_SQL),
    (feed.area_counts, feed.AREA_COUNTS_SQL),
    (feed.top_areas, feed.TOP_AREAS_SQL),
    (feed.distinct_areas, feed.DISTINCT_AREAS_SQL),
    (feed.date_bounds, feed.DATE_BOUNDS_SQL),
    (feed.calendar_grid, feed.CALENDAR_GRID_SQL),
    (feed.densify, feed.DENSIFY_SQL),
    (feed.sorted_counts, feed.SORTED_COUNTS_SQL),
    (feed.null_profile, feed.NULL_PROFILE_SQL),
    (feed.arrival_lag_profile, feed.ARRIVAL_LAG_PROFILE_SQL),
    (feed.duplicate_ids, feed.DUPLICATE_IDS_SQL),
    (feed.near_repeats, feed.NEAR_REPEATS_SQL),
    (feed.missing_area_points, feed.MISSING_AREA_POINTS_SQL),
    (zones.read_zones, zones.READ_BOUNDARIES_SQL),
    (zones.spatial_join_left, zones.SPATIAL_JOIN_LEFT_SQL),
    (zones.spatial_join_inner, zones.SPATIAL_JOIN_INNER_SQL),
    (zones.unlocated_incidents, zones.UNLOCATED_INCIDENTS_SQL),
    (zones.update_from, zones.UPDATE_FROM_SQL),
    (panel.prepare_panel, panel.PREPARE_PANEL_SQL),
    (panel.valid_panel, panel.VALID_PANEL_SQL),
    (panel.drop_null_area, panel.DROP_NULL_AREA_SQL),
    (panel.series_count, panel.SERIES_COUNT_SQL),
    (panel.area_index, panel.AREA_INDEX_SQL),
    (panel.area_minmax, panel.AREA_MINMAX_SQL),
    (panel.zero_day_share, panel.ZERO_DAY_SHARE_SQL),
    (panel.trailing_days, panel.TRAILING_DAYS_SQL),
    (panel.year_slice, panel.YEAR_SLICE_SQL),
    (panel.one_series, panel.ONE_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, job.__name__)
