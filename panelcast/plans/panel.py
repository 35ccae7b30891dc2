"""Jobs that build, store and read the daily panel.

A build scans the four columns the panel needs, fills missing areas through the
zone index and counts per (file, day, area) with map-side partial aggregation.
Those sparse counts are kept in a ledger, so a new incident file leads to a scan
of that file only. A calendar generated per area is left-joined to their sums. The calendar runs from the first to the last counted day,
rows that stay without an area included. The result is stored once per state
of the inputs, and every job here reads it from there.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import counts, panel, spatial
from panelcast.plans.zones import POINTS_SQL, ZONES_SQL, zone_index
from panelcast.session import checkpoint_dir, scratch_path, shared_path
from panelcast.sources import schemas, store
from panelcast.sources.tables import read_incidents, read_revisions, table_path

log = logging.getLogger("panelcast")

PANEL_COLUMNS = ["ts", "area", "lat", "lon"]


class PanelError(ValueError):
    """A panel failed validation and was not stored."""


def panel_from_counts(daily: DataFrame) -> DataFrame:
    """The gap-free panel of sparse counts per day and area. The counts (at most
    days x areas rows) are checkpointed, so that they are made once and not once
    per use."""
    checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    return panel.densify(daily, None if bounds["first"] is None else tuple(bounds))


def _digest(found: object) -> str:
    return hashlib.sha256(repr(found).encode()).hexdigest()[:32]


def _incident_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The incident files as they are now: a name that changes with the contents,
    and the path."""
    found = store.fingerprint(spark, table_path(data_dir, "incidents"))
    return {f"{store.uri(spark, path)} {size} {changed}": path for path, size, changed in found
            if not path.rsplit("/", 1)[-1].startswith(("_", "."))}


def ledger_of(spark: SparkSession, data_dir: str) -> str:
    """Where the counts per incident file are kept, for the zones as they are now."""
    return shared_path(spark, f"daily-counts/{_digest(store.fingerprint(spark, table_path(data_dir, 'boundaries')))}")


def count_new_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Locate and count the incidents of files that have no stored counts yet,
    and return those files. All other files stay unread.

    Every file also leaves a row with n = 0, which says that it was counted, even
    if it holds no incidents."""
    files, ledger = _incident_files(spark, data_dir), ledger_of(spark, data_dir)
    known = {r["file"] for r in store.read_appended(spark, ledger, schemas.FILE_COUNTS).where("n = 0").select("file").collect()}
    new = sorted(files.keys() - known)
    if new:
        meta = F.col("_metadata")
        file = F.concat_ws(" ", meta["file_path"], meta["file_size"], F.unix_millis(meta["file_modification_time"]))
        rows = spark.read.schema(schemas.INCIDENTS).parquet(*[files[f] for f in new]).select(*PANEL_COLUMNS, file.alias("file"))
        located = spatial.backfill_areas(rows, zone_index(spark, data_dir))
        counted = located.groupBy("file", F.to_date("ts").alias("day"), "area").agg(F.count(F.lit(1)).alias("n"))
        marks = spark.createDataFrame([(f, None, None, 0) for f in new], schemas.FILE_COUNTS)
        store.append(counted.unionByName(marks), ledger)
        log.info("counted %d of %d incident files", len(new), len(files))
    return [files[f] for f in new]


def counted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse counts per day and area over the incident files as they are now.
    A file that two jobs counted at once is in the ledger twice and counts once."""
    files = spark.createDataFrame([(f,) for f in _incident_files(spark, data_dir)], "file string")
    stored = store.read_appended(spark, ledger_of(spark, data_dir), schemas.FILE_COUNTS).where("n > 0")
    return (stored.join(files, "file", "left_semi").groupBy("file", "day", "area").agg(F.max("n").alias("n"))
            .groupBy("day", "area").agg(F.sum("n").alias("n")))


def panel_table(spark: SparkSession, data_dir: str) -> str:
    """Where the panel of the inputs as they are now is stored. The name holds a
    digest of both tables' files, their sizes and times, so a changed input has
    another table and panels of different inputs never mix."""
    inputs = [store.fingerprint(spark, table_path(data_dir, t)) for t in ("incidents", "boundaries")]
    return shared_path(spark, f"daily-panel/{_digest(inputs)}")


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily panel, built first if these inputs have none yet.

    Later calls, also of other sessions, read the stored rows and never the
    incidents. A build itself reads only incident files that no earlier build
    counted. A version counts only when it is complete, so a build that was
    stopped is done again. Tables of earlier inputs are left for the operator's
    retention policy."""
    table = panel_table(spark, data_dir)
    if store.current_version(spark, table) is None:
        count_new_files(spark, data_dir)
        store_panel(spark, panel_from_counts(counted_days(spark, data_dir)), table)
    return store.read(spark, table, schemas.PANEL)


def store_panel(spark: SparkSession, rows: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Validate a panel and store it as the new version of ``table``.

    Any problem raises before a byte is written, so the stored panel stays as
    it was. The rows are cached for the check and the write (a panel has days
    x areas rows, not one per incident); the written count is observed during
    the write itself. Returns the stored table read back and its row count.
    """
    rows = rows.select(F.col("day").cast("date"), F.col("area").cast("string"), "n")
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        problems = panel.check_panel(rows).collect()
        if problems:
            raise PanelError("panel not stored: " + ", ".join(
                f"{p['problem']} ({p['rows']} rows)" for p in problems))
        typed = rows.select("day", "area", F.col("n").cast("long").alias("n"))
        obs = Observation("panel_write")
        store.replace(typed.observe(obs, F.count(F.lit(1)).alias("rows")), table)
        written = int(obs.get["rows"])
    finally:
        rows.unpersist()
    log.info("stored panel %s: %d rows", table, written)
    return store.read(spark, table, schemas.PANEL), written


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incidents to the stored gap-free panel (backfill, count, densify,
    validate, replace atomically), read back. Unchanged inputs keep their panel."""
    return build_panel(spark, data_dir)


def revised_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel after corrections, moves between areas and deletions.

    Of each incident number only the newest version counts, and it counts once,
    however often it was delivered. A deletion wins over other versions of the
    same time; among different versions of one time the latest day wins, then
    the least area. The panel is stored and read back."""
    columns = ["id", "updated_on", *PANEL_COLUMNS]
    versions = (read_incidents(spark, data_dir).select(*columns, F.lit(False).alias("gone"))
                .unionByName(read_revisions(spark, data_dir).select(*columns, (F.col("change") == "delete").alias("gone"))))
    filled = spatial.backfill_areas(versions, zone_index(spark, data_dir))
    newest = (filled.groupBy("id", "updated_on", "gone", F.to_date("ts").alias("day")).agg(F.min("area").alias("area"))
              .groupBy("id").agg(F.max(F.struct("updated_on", "gone", "day", "area")).alias("v")).select("v.*"))
    daily = newest.where(~F.col("gone") & F.col("day").isNotNull()).groupBy("day", "area").agg(F.count(F.lit(1)).alias("n"))
    return store_panel(spark, panel_from_counts(daily), scratch_path(spark, "revised-panel"))[0]


def write_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prepared panel rows and replace the stored panel, read back."""
    stored, _ = store_panel(spark, build_panel(spark, data_dir), scratch_path(spark, "panel"))
    return stored


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw incidents into a new version of the staging table (the
    raw table is never touched) and return the staging table."""
    table = scratch_path(spark, "staging_incidents")
    store.replace(read_incidents(spark, data_dir), table)
    return store.read(spark, table, schemas.INCIDENTS)


def valid_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel without area '0'."""
    return panel.valid_panel(build_panel(spark, data_dir))


def drop_null_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts over backfilled incidents, rows still without an area dropped."""
    inc = read_incidents(spark, data_dir).select(*PANEL_COLUMNS)
    filled = spatial.backfill_areas(inc, zone_index(spark, data_dir))
    return counts.daily_counts(filled).dropna(subset=["area"])


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of modelled series (areas other than '0') and of panel days."""
    return panel.series_count(build_panel(spark, data_dir))


def area_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas other than '0' numbered 0.. in numeric order."""
    return panel.area_index(build_panel(spark, data_dir))


def area_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest daily count per area over all history."""
    return panel.area_minmax(build_panel(spark, data_dir))


def zero_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, quiet days, total and mean daily count per area."""
    return panel.zero_day_share(build_panel(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per area."""
    return panel.count_quantiles(build_panel(spark, data_dir))


def trailing_days(spark: SparkSession, data_dir: str, length: int = 365,
                  end: dt.date | None = None) -> DataFrame:
    """The last ``length`` days of the panel up to ``end`` (default: the last
    panel day), area '0' left out."""
    p = build_panel(spark, data_dir)
    end = end or panel.last_day(p)
    if end is None:
        return p.limit(0)
    return panel.trailing_days(p, end, length)


def year_slice(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One calendar year of the panel, area '0' included."""
    return panel.year_slice(build_panel(spark, data_dir), year)


def one_series(spark: SparkSession, data_dir: str, area: str = "25") -> DataFrame:
    """One area's daily series with each day's position."""
    return panel.one_series(build_panel(spark, data_dir), area)


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as one row per day and one column per area."""
    return panel.pivot_wide(build_panel(spark, data_dir))


# The backfilled panel in DuckDB SQL: NULL areas take the least zone key (in
# numeric order) among the zones strictly holding the point.
PANEL_CTES = f"""{ZONES_SQL}, {POINTS_SQL},
best AS (SELECT rid, first(zone ORDER BY TRY_CAST(zone AS BIGINT) NULLS LAST, zone) AS zone
         FROM hits GROUP BY rid),
filled AS (SELECT ts, area FROM incidents WHERE area IS NOT NULL
           UNION ALL
           SELECT p.ts, b.zone FROM pts p LEFT JOIN best b ON b.rid = p.rid),
fc AS (SELECT CAST(ts AS DATE) AS day, area, COUNT(*) AS n FROM filled GROUP BY ALL),
fb AS (SELECT MIN(day) AS lo, MAX(day) AS hi FROM fc),
fd AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM fb),
fa AS (SELECT DISTINCT area FROM fc WHERE area IS NOT NULL),
panel AS (SELECT fd.day, fa.area, CAST(COALESCE(fc.n, 0) AS BIGINT) AS n
          FROM fd CROSS JOIN fa LEFT JOIN fc ON fc.day = fd.day AND fc.area = fa.area),
vpanel AS (SELECT * FROM panel WHERE area <> '0')
"""

PREPARE_PANEL_SQL = f"WITH {PANEL_CTES} SELECT day, area, n FROM panel"

VALID_PANEL_SQL = f"WITH {PANEL_CTES} SELECT day, area, n FROM vpanel"

DROP_NULL_AREA_SQL = f"WITH {PANEL_CTES} SELECT day, area, n FROM fc WHERE area IS NOT NULL"

SERIES_COUNT_SQL = f"""WITH {PANEL_CTES}
SELECT CAST(COUNT(DISTINCT area) AS BIGINT) AS n_series, CAST(COUNT(DISTINCT day) AS BIGINT) AS n_days
FROM vpanel"""

AREA_INDEX_SQL = f"""WITH {PANEL_CTES}
SELECT area, CAST(row_number() OVER (ORDER BY TRY_CAST(area AS BIGINT) NULLS LAST, area) - 1 AS INTEGER)
       AS area_idx
FROM (SELECT DISTINCT area FROM vpanel)"""

AREA_MINMAX_SQL = f"""WITH {PANEL_CTES}
SELECT area, CAST(MIN(n) AS BIGINT) AS lo, CAST(MAX(n) AS BIGINT) AS hi FROM vpanel GROUP BY area"""

ZERO_DAY_SHARE_SQL = f"""WITH {PANEL_CTES}
SELECT area, CAST(COUNT(*) AS BIGINT) AS n_days, CAST(COUNT(*) FILTER (WHERE n = 0) AS BIGINT) AS zero_days,
       CAST(SUM(n) AS BIGINT) AS total, SUM(n) / COUNT(*) AS mean_n
FROM vpanel GROUP BY area"""

TRAILING_DAYS_SQL = f"""WITH {PANEL_CTES}
SELECT day, area, n FROM vpanel
WHERE day BETWEEN (SELECT MAX(day) FROM panel) - INTERVAL 364 DAY AND (SELECT MAX(day) FROM panel)"""

YEAR_SLICE_SQL = f"""WITH {PANEL_CTES}
SELECT day, area, n FROM panel WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

ONE_SERIES_SQL = f"""WITH {PANEL_CTES}
SELECT day, n, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS pos
FROM panel WHERE area = '25'"""
