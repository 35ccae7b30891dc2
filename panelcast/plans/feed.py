"""Jobs over the raw incident feed: counts, orderings, profiles and re-deliveries.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` under their declared schemas, and returns a lazy DataFrame.
The SQL constants state the same results over tables registered under their
own names; the test suite checks the jobs against them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import counts, feed, panel, quality, repeats
from panelcast.session import checkpoint_dir
from panelcast.sources.tables import read_incidents

log = logging.getLogger("panelcast")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar day of ts and reported area (NULL and '0' are groups)."""
    return counts.period_counts(read_incidents(spark, data_dir), "day")


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ISO week (Monday start) and reported area."""
    return counts.period_counts(read_incidents(spark, data_dir), "week")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar month and reported area."""
    return counts.period_counts(read_incidents(spark, data_dir), "month")


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per reported area over the whole history."""
    return counts.area_counts(read_incidents(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """The k reported areas with the most rows; the NULL group competes."""
    return counts.top_areas(counts.area_counts(read_incidents(spark, data_dir)), k)


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reported area values, exact text, NULL once."""
    return counts.distinct_areas(read_incidents(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last incident day and the number of days between them."""
    return counts.date_bounds(read_incidents(spark, data_dir))


def near_repeats(spark: SparkSession, data_dir: str, distance: int = 1000, days: int = 14) -> DataFrame:
    """Per offense category, how many incidents follow another one close by
    within two weeks, a pattern that counts per area can't show."""
    checkpoint_dir(spark)
    return repeats.near_repeats(read_incidents(spark, data_dir), distance, days)


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last incident day crossed with every
    reported area value, NULL and '0' included."""
    inc = read_incidents(spark, data_dir)
    bounds = counts.date_bounds(inc).first()
    if bounds is None or bounds["first_day"] is None:
        return spark.createDataFrame([], "day date, area string")
    return panel.calendar_grid(counts.distinct_areas(inc), bounds["first_day"], bounds["last_day"])


def densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily counts per reported (not backfilled) area."""
    checkpoint_dir(spark)
    daily = counts.daily_counts(read_incidents(spark, data_dir)).checkpoint()
    return panel.densify(daily)


def sorted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts with their position by day, then area as text."""
    checkpoint_dir(spark)  # The counts are used twice, for ranks and for offsets.
    return counts.sorted_counts(counts.daily_counts(read_incidents(spark, data_dir)).checkpoint())


def preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any n raw incident rows, unchanged."""
    return read_incidents(spark, data_dir).limit(n)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values for each incident column."""
    return quality.null_profile(read_incidents(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of ts, how late rows arrive after they happened."""
    return quality.arrival_lag_profile(read_incidents(spark, data_dir))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct ids per reported area."""
    return quality.approx_distinct_ids(read_incidents(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident numbers delivered more than once."""
    return feed.duplicate_ids(read_incidents(spark, data_dir))


def dedupe_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each incident number."""
    return feed.dedupe_incidents(read_incidents(spark, data_dir))


def missing_area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents without an area with their coordinates as numbers; text
    that is neither a decimal number nor 'NaN' fails the job."""
    from panelcast.functions.columns import coord_strict
    inc = read_incidents(spark, data_dir)
    return inc.where(F.col("area").isNull()).select(
        "id", "ts", coord_strict("lat").alias("lat"), coord_strict("lon").alias("lon"))


DAILY_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS day, area, COUNT(*) AS n
FROM incidents GROUP BY ALL
"""

WEEKLY_COUNTS_SQL = """
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week_start, area, COUNT(*) AS n
FROM incidents GROUP BY ALL
"""

MONTHLY_COUNTS_SQL = """
SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month_start, area, COUNT(*) AS n
FROM incidents GROUP BY ALL
"""

AREA_COUNTS_SQL = "SELECT area, COUNT(*) AS n FROM incidents GROUP BY area"

TOP_AREAS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, area ASC NULLS FIRST) AS INTEGER) AS rank, area, n
FROM (SELECT area, COUNT(*) AS n FROM incidents GROUP BY area)
ORDER BY n DESC, area ASC NULLS FIRST LIMIT 11
"""

DISTINCT_AREAS_SQL = "SELECT DISTINCT area FROM incidents"

DATE_BOUNDS_SQL = """
SELECT MIN(CAST(ts AS DATE)) AS first_day, MAX(CAST(ts AS DATE)) AS last_day,
       CAST(date_diff('day', MIN(CAST(ts AS DATE)), MAX(CAST(ts AS DATE))) + 1 AS INTEGER) AS n_days
FROM incidents
"""

CALENDAR_GRID_SQL = """
WITH b AS (SELECT MIN(CAST(ts AS DATE)) AS lo, MAX(CAST(ts AS DATE)) AS hi FROM incidents),
     d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
     a AS (SELECT DISTINCT area FROM incidents)
SELECT day, area FROM d, a
"""

DENSIFY_SQL = """
WITH c AS (SELECT CAST(ts AS DATE) AS day, area, COUNT(*) AS n FROM incidents GROUP BY ALL),
     b AS (SELECT MIN(day) AS lo, MAX(day) AS hi FROM c),
     d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
     a AS (SELECT DISTINCT area FROM c WHERE area IS NOT NULL)
SELECT d.day, a.area, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM d CROSS JOIN a LEFT JOIN c ON c.day = d.day AND c.area = a.area
"""

SORTED_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY day, area COLLATE "C" ASC NULLS FIRST) AS BIGINT) AS pos, day, area, n
FROM (SELECT CAST(ts AS DATE) AS day, area, COUNT(*) AS n FROM incidents GROUP BY ALL)
"""

ARRIVAL_LAG_PROFILE_SQL = """
SELECT CAST(year(ts) AS INTEGER) AS year, COUNT(*) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(updated_on) - epoch_us(ts) > 7 * 86400000000) AS BIGINT) AS n_late,
       CAST(COUNT(*) FILTER (WHERE epoch_us(updated_on) - epoch_us(ts) < 0) AS BIGINT) AS n_negative,
       CAST(FLOOR(MAX(epoch_us(updated_on) - epoch_us(ts)) / 86400000000.0) AS BIGINT) AS max_lag_days
FROM incidents GROUP BY 1
"""

DUPLICATE_IDS_SQL = """
SELECT id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (case_number, ts, block, iucr, primary_type, description, location_description,
                       arrest, domestic, beat, district, ward, area, fbi_code, x_coordinate,
                       y_coordinate, year, updated_on, lat, lon, location)) AS n_versions,
       COUNT(DISTINCT area) AS n_areas, MIN(updated_on) AS first_update, MAX(updated_on) AS last_update
FROM incidents GROUP BY id HAVING COUNT(*) >= 2
"""

MISSING_AREA_POINTS_SQL = """
SELECT id, ts, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
FROM incidents WHERE area IS NULL
"""


def _null_profile_sql() -> str:
    from panelcast.sources.schemas import INCIDENT_COLUMNS
    parts = [
        f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
        f"COUNT(DISTINCT {c}) AS n_distinct FROM incidents"
        for c in INCIDENT_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def apply_incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revision feed into the incidents by id and store the current
    table as a new version; the change counts go to the log."""
    from panelcast.session import scratch_path
    from panelcast.sources import store
    from panelcast.sources.tables import read_revisions
    current, summary = feed.apply_revisions(read_incidents(spark, data_dir),
                                            read_revisions(spark, data_dir))
    table = scratch_path(spark, "incidents_current")
    store.replace(current, table)
    log.info("revisions applied: %s", {r["change"]: r["n"] for r in summary.collect()})
    return store.read(spark, table, current.schema)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per reported area and normalised offense category."""
    return counts.category_counts(read_incidents(spark, data_dir))


CATEGORY_COUNTS_SQL = """
SELECT area, upper(trim(primary_type)) AS category, COUNT(*) AS n
FROM incidents GROUP BY ALL
"""

NEAR_REPEATS_SQL = r"""
WITH newest AS (
  SELECT id, ts, upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS category, x_coordinate AS x, y_coordinate AS y
  FROM incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, ts NULLS LAST, category NULLS LAST, x NULLS LAST, y NULLS LAST) = 1),
located AS (SELECT * FROM newest WHERE x IS NOT NULL AND y IS NOT NULL),
repeated AS (
  SELECT DISTINCT b.id FROM located a JOIN located b
  ON a.category IS NOT DISTINCT FROM b.category AND a.ts <= b.ts AND a.ts >= b.ts - INTERVAL 14 DAY AND (a.ts < b.ts OR a.id < b.id)
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000)
SELECT category, COUNT(*) AS n_incidents, COUNT(r.id) AS n_repeats
FROM located l LEFT JOIN repeated r ON l.id = r.id GROUP BY category"""
