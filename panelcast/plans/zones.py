"""Jobs that locate incidents in zones and repair missing areas.

The zone index is built once per (session, data folder): the zone table does
not grow with the incidents, and building it also validates the file, so the
backfill stops before any point is located when the zones are unfit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import coord_or_null
from panelcast.operators import feed, quality, spatial
from panelcast.session import checkpoint_dir, scratch_path
from panelcast.sources import store
from panelcast.sources.tables import read_boundaries, read_incidents

log = logging.getLogger("panelcast")

_INDEXES: dict[tuple, spatial.ZoneIndex] = {}


class BoundaryError(ValueError):
    """The zone file failed validation; no point is located against it."""


def boundary_problems(boundaries: DataFrame, parsed: DataFrame | None = None,
                      cell_size: float | None = None) -> DataFrame:
    if parsed is None:
        parsed = spatial.zones(boundaries, strict=False)
    return quality.boundary_problems(boundaries, parsed, cell_size)


def checked_zone_index(spark: SparkSession, boundaries: DataFrame,
                       cache_key: tuple | None = None, strict: bool = True) -> spatial.ZoneIndex:
    """Validate the zones, then build their grid index (memoized by key).

    Without ``strict`` the zones are taken as they are: joins have a defined
    result for overlapping zones, and a zone without a region holds no point.

    The zone table is parsed once and checkpointed (it has one row per zone
    and does not grow with the incidents); validation and the index share
    that parse and one cell size.
    """
    key = None
    if cache_key is not None:
        key = (spark.sparkContext.applicationId, strict, *cache_key)
        if key in _INDEXES:
            return _INDEXES[key]
    checkpoint_dir(spark)
    parsed = spatial.zones(boundaries, strict=False).checkpoint()
    cell_size = spatial.choose_cell_size(parsed.where(F.col("parts").isNotNull()))
    problems = boundary_problems(boundaries, parsed, cell_size).limit(20).collect() if strict else []
    if problems:
        listed = ", ".join(f"{r['area']}:{r['problem']}" + (f"/{r['other']}" if r["other"] else "")
                           for r in problems)
        raise BoundaryError(f"zone file has problems, backfill stopped: {listed}")
    index = spatial.build_zone_index(parsed.where(F.col("parts").isNotNull()), cell_size)
    if key is not None:
        _INDEXES[key] = index
    return index


def zone_index(spark: SparkSession, data_dir: str, strict: bool = True) -> spatial.ZoneIndex:
    """The zone index of a folder, rebuilt when its zone file changes."""
    from panelcast.sources.tables import table_path
    stamp = store.fingerprint(spark, table_path(data_dir, "boundaries"))
    return checked_zone_index(spark, read_boundaries(spark, data_dir), ("dir", data_dir, stamp), strict)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone: key, name, parts, holes, vertices and bounding box.
    Geometry other than Polygon or MultiPolygon fails the job."""
    z = spatial.zones(read_boundaries(spark, data_dir))
    return z.select("area", "community", "n_parts", "n_holes", "n_vertices",
                    "xmin", "xmax", "ymin", "ymax")


def validate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the zone file: repeated keys, geometry types, ring closure
    and length, coordinate ranges and overlaps; empty for a clean file."""
    return boundary_problems(read_boundaries(spark, data_dir))


def spatial_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents without an area with the zone strictly holding their point,
    or area NULL when none does."""
    return spatial.spatial_join(read_incidents(spark, data_dir), zone_index(spark, data_dir, strict=False), "left")


def spatial_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents without an area that lie strictly inside a zone, with the
    zone's number and name."""
    return spatial.spatial_join(read_incidents(spark, data_dir), zone_index(spark, data_dir, strict=False), "inner")


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incident rows, NULL areas filled from coordinates (lazy)."""
    return spatial.backfill_areas(read_incidents(spark, data_dir), zone_index(spark, data_dir))


def backfill_report(incidents: DataFrame, filled: DataFrame) -> dict:
    """Rows without an area before and after the backfill, and of those left,
    the rows lacking coordinates."""
    before = incidents.agg(F.count_if(F.col("area").isNull()).alias("k")).first()["k"]
    x, y = coord_or_null("lon"), coord_or_null("lat")
    after = filled.agg(
        F.count_if(F.col("area").isNull()).alias("k"),
        F.count_if(F.col("area").isNull() & (x.isNull() | y.isNull())).alias("no_xy"),
    ).first()
    return {"missing_before": before, "missing_after": after["k"],
            "missing_without_coordinates": after["no_xy"]}


def write_staging(spark: SparkSession, incidents: DataFrame, index: spatial.ZoneIndex,
                  staging_table: str) -> DataFrame:
    """Write the backfilled copy as a new version of ``staging_table`` (never
    over the raw table) and return the stored copy."""
    filled = spatial.backfill_areas(incidents, index)
    store.replace(filled, staging_table)
    stored = store.read(spark, staging_table, incidents.schema)
    log.info("backfill %s", backfill_report(incidents, stored))
    return stored


def backfill_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging copy of the incidents with missing areas filled in."""
    return write_staging(spark, read_incidents(spark, data_dir), zone_index(spark, data_dir),
                         scratch_path(spark, "staging_incidents"))


def unlocated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents still without an area after the backfill, with the reason."""
    return spatial.unlocated(read_incidents(spark, data_dir), zone_index(spark, data_dir, strict=False))


def area_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose reported area differs from the zone holding the point."""
    return spatial.area_conflicts(read_incidents(spark, data_dir), zone_index(spark, data_dir, strict=False))


def replace_scratch_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Overwrite the named table at ``location``, schema taken from the data,
    and return it read back."""
    (df.write.mode("overwrite").format("parquet").option("path", location)
     .saveAsTable(name))
    return spark.table(name)


def drop_scratch_table(spark: SparkSession, name: str) -> None:
    """Drop the scratch table's name; its files stay in the scratch folder
    for the operator's retention policy."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_table(spark: SparkSession, data_dir: str, name: str = "located_areas") -> DataFrame:
    """The (id, area) rows of the left spatial join stored as a scratch table
    that replaces any earlier contents, read back."""
    located = spatial_join_left(spark, data_dir).select("id", "area")
    return replace_scratch_table(spark, located, name, scratch_path(spark, name))


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the located areas to a copy of the incidents by id.

    Ids delivered several times without an area get the zone of their newest
    version. The located ids go to a scratch table; the update reads it,
    refuses ids with several rows there, writes the result to a new location
    and drops the scratch table.
    """
    incidents = read_incidents(spark, data_dir)
    name = "located_areas_for_update"
    location = scratch_path(spark, name)
    located = replace_scratch_table(
        spark, spatial.located_ids(incidents, zone_index(spark, data_dir, strict=False)), name, location)
    try:
        updated = feed.update_from(incidents, located)
        target = scratch_path(spark, "updated_incidents")
        store.replace(updated, target)
    finally:
        drop_scratch_table(spark, name)
    return store.read(spark, target, incidents.schema)


# Zones parsed from GeoJSON text, the edges of every ring, and the strict
# even-odd point-in-polygon test, stated in DuckDB SQL.
ZONES_SQL = """
zgeo AS (
  SELECT area_num_1 AS zone, community,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM boundaries),
zrings AS (SELECT zone, community, unnest(parts) AS part FROM zgeo),
zring AS (SELECT zone, community, unnest(part) AS ring FROM zrings),
zidx AS (SELECT zone, community, ring, unnest(range(1, len(ring) + 1)) AS i FROM zring),
zedges AS (
  SELECT zone, community, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zidx)
"""

# Points are NULL-area incident rows numbered so repeats stay apart.
POINTS_SQL = """
pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, id, ts, updated_on, lat AS lat_text, lon AS lon_text,
         TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon,
         CASE WHEN isnan(TRY_CAST(lon AS DOUBLE)) OR isinf(TRY_CAST(lon AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(lon AS DOUBLE) END AS x,
         CASE WHEN isnan(TRY_CAST(lat AS DOUBLE)) OR isinf(TRY_CAST(lat AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(lat AS DOUBLE) END AS y
  FROM incidents WHERE area IS NULL),
hits AS (
  SELECT p.rid, e.zone, any_value(e.community) AS community
  FROM pts p JOIN zedges e ON p.x IS NOT NULL AND p.y IS NOT NULL
  GROUP BY p.rid, e.zone
  HAVING NOT bool_or((e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1) = 0
                     AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
     AND SUM(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                   AND (((e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1)) > 0) = (e.y2 > e.y1)
                  THEN 1 ELSE 0 END) % 2 = 1)
"""

SPATIAL_JOIN_LEFT_SQL = f"""
WITH {ZONES_SQL}, {POINTS_SQL}
SELECT p.id, p.ts, p.lat, p.lon, h.zone AS area
FROM pts p LEFT JOIN hits h ON h.rid = p.rid
"""

SPATIAL_JOIN_INNER_SQL = f"""
WITH {ZONES_SQL}, {POINTS_SQL}
SELECT p.id, p.ts, p.lat, p.lon, h.community, h.zone AS area
FROM pts p JOIN hits h ON h.rid = p.rid
"""

UNLOCATED_INCIDENTS_SQL = f"""
WITH {ZONES_SQL}, {POINTS_SQL}
SELECT p.id, p.ts, p.lat_text AS lat, p.lon_text AS lon,
       CASE WHEN p.x IS NULL OR p.y IS NULL THEN 'no_coordinates' ELSE 'no_zone' END AS reason
FROM pts p WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.rid = p.rid)
"""

UPDATE_FROM_SQL = f"""
WITH {ZONES_SQL}, {POINTS_SQL},
newest AS (SELECT * FROM pts QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1),
source AS (
  SELECT n.id, arg_min(h.zone, CAST(h.zone AS BIGINT)) AS area
  FROM newest n LEFT JOIN hits h ON h.rid = n.rid
  GROUP BY n.id)
SELECT i.* REPLACE (CASE WHEN s.id IS NULL THEN i.area ELSE s.area END AS area)
FROM incidents i LEFT JOIN source s ON s.id = i.id
"""

READ_BOUNDARIES_SQL = """
WITH g AS (
  SELECT area_num_1 AS area, community,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM boundaries),
r AS (SELECT area, unnest(parts) AS part FROM g),
rr AS (SELECT area, unnest(part) AS ring FROM r),
pp AS (SELECT area, unnest(ring) AS p FROM rr)
SELECT g.area, g.community, CAST(len(g.parts) AS INTEGER) AS n_parts,
       CAST((SELECT COUNT(*) FROM rr WHERE rr.area = g.area) - len(g.parts) AS INTEGER) AS n_holes,
       CAST((SELECT COUNT(*) FROM pp WHERE pp.area = g.area) AS INTEGER) AS n_vertices,
       (SELECT MIN(p[1]) FROM pp WHERE pp.area = g.area) AS xmin,
       (SELECT MAX(p[1]) FROM pp WHERE pp.area = g.area) AS xmax,
       (SELECT MIN(p[2]) FROM pp WHERE pp.area = g.area) AS ymin,
       (SELECT MAX(p[2]) FROM pp WHERE pp.area = g.area) AS ymax
FROM g
"""


def validate_incidents_into(spark: SparkSession, incidents: DataFrame, boundaries: DataFrame,
                            table: str) -> tuple[DataFrame, dict]:
    """Check every incident row once and write it to ``table`` under
    ``status=clean`` or ``status=quarantine`` (with its reason) in a single
    pass; the per-reason counts are observed during that write. Returns the
    quarantined rows and the counts."""
    from pyspark.sql import Observation
    flagged = quality.incident_problems(incidents, boundaries)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    obs = Observation("incident_checks")
    observed = flagged.withColumn("status", status).observe(
        obs, F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in quality.INCIDENT_REASONS])
    store.replace(observed, table, partition_by=["status"])
    report = obs.get
    log.info("incident checks: %s", report)
    version = store.current_version(spark, table)
    quarantine = spark.read.parquet(f"{version}/status=quarantine") \
        if store.exists(spark, f"{version}/status=quarantine") else flagged.limit(0)
    return quarantine.select("id", "ts", "area", "lat", "lon", "reason"), report


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows breaking a rule, each with the first rule it breaks;
    valid rows go to the clean table beside them."""
    quarantine, _ = validate_incidents_into(
        spark, read_incidents(spark, data_dir), read_boundaries(spark, data_dir),
        scratch_path(spark, "checked_incidents"))
    return quarantine


VALIDATE_INCIDENTS_SQL = """
SELECT * FROM (
  SELECT id, ts, area, lat, lon,
    CASE
      WHEN ts IS NULL THEN 'no_time'
      WHEN (lat IS NULL) <> (lon IS NULL) THEN 'half_point'
      WHEN lat IS NOT NULL AND lon IS NOT NULL
           AND (TRY_CAST(lat AS DOUBLE) IS NULL OR TRY_CAST(lon AS DOUBLE) IS NULL
                OR isnan(TRY_CAST(lat AS DOUBLE)) OR isnan(TRY_CAST(lon AS DOUBLE))
                OR isinf(TRY_CAST(lat AS DOUBLE)) OR isinf(TRY_CAST(lon AS DOUBLE))) THEN 'bad_number'
      WHEN lat IS NOT NULL AND lon IS NOT NULL
           AND (abs(TRY_CAST(lat AS DOUBLE)) > 90 OR abs(TRY_CAST(lon AS DOUBLE)) > 180) THEN 'out_of_range'
      WHEN area IS NOT NULL AND area <> '0'
           AND area NOT IN (SELECT area_num_1 FROM boundaries) THEN 'unknown_area'
      WHEN updated_on < ts THEN 'updated_before_event'
    END AS reason
  FROM incidents)
WHERE reason IS NOT NULL
"""
