"""Point-in-polygon joins of incidents to zones.

Spark has no spatial predicate join, and a bare point-in-polygon condition
plans as a nested-loop join. Instead the zones are cut into a grid index:

* every part of every zone covers the grid cells of its bounding box;
* each (cell, zone) keeps only the edges that can matter to a point of that
  cell (the edges spanning the cell's rows and reaching its left side);
* the zones of one cell are gathered into one row.

Each point computes its single cell and joins that one row by equality, which
plans as a broadcast hash join while the index is small and as an ordinary
shuffle join when it is not. The exact strict test then runs per candidate
zone with higher-order functions on the point's own row, so no point row is
ever grouped, paired with other points, or sent through Python. Because each
point has one cell and each cell row holds each zone once, no (point, zone)
pair can appear twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import coord_or_null, number_or_null, numeric_key_order
from panelcast.functions.geometry import (
    edge_may_matter, parse_geometry, region_edges, strictly_inside,
)

# Index rows below this count are broadcast; above it the join shuffles.
MAX_BROADCAST_CELLS = 250_000
# Grid resolution: roughly this many cells per zone part along each axis.
CELLS_PER_SIDE = 4


def zones(boundaries: DataFrame, key: str = "area_num_1",
          name: str = "community", strict: bool = True) -> DataFrame:
    """One row per zone with its parsed region, edges and bounding box.

    With ``strict`` a geometry that is not a Polygon or MultiPolygon fails the
    job; otherwise its ``parts`` are NULL (for validation).
    Columns: area, community, parts, edges, n_parts, n_holes, n_vertices,
    xmin, xmax, ymin, ymax.
    """
    g = parse_geometry(F.col("geometry"))
    parts = g["parts"]
    if strict:
        parts = F.when(parts.isNull(), F.raise_error(F.concat(
            F.lit("zone geometry must be a Polygon or MultiPolygon: "),
            F.coalesce(F.col(key), F.lit("NULL")), F.lit(" has "),
            F.coalesce(g["type"], F.lit("unreadable geometry"))))).otherwise(parts)
    base = boundaries.select(F.col(key).alias("area"), F.col(name).alias("community"),
                             parts.alias("parts"))
    positions = F.flatten(F.flatten(F.col("parts")))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return base.select(
        "area", "community", "parts",
        region_edges(F.col("parts")).alias("edges"),
        F.size("parts").alias("n_parts"),
        F.aggregate(F.col("parts"), F.lit(0), lambda acc, p: acc + F.size(p) - 1).alias("n_holes"),
        F.size(positions).alias("n_vertices"),
        F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"),
    )


@dataclass(frozen=True)
class ZoneIndex:
    """Grid index of zones: ``cells`` has one row per (cx, cy) with the
    candidate zones of that cell; ``cell_size`` is in coordinate units."""

    cells: DataFrame
    cell_size: float
    n_cells: int

    @property
    def broadcastable(self) -> bool:
        return self.n_cells <= MAX_BROADCAST_CELLS


def _part_boxes(zone_df: DataFrame) -> DataFrame:
    part = F.explode("parts").alias("part")
    exploded = zone_df.select("area", "community", "edges", part)
    positions = F.flatten(F.col("part"))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return exploded.select(
        "area", "community", "edges",
        F.array_min(xs).alias("pxmin"), F.array_max(xs).alias("pxmax"),
        F.array_min(ys).alias("pymin"), F.array_max(ys).alias("pymax"),
    )


def choose_cell_size(zone_df: DataFrame) -> float:
    """Cell size from the mean extent of the zone parts (one small aggregate
    over the zone table, whose size does not grow with the incidents)."""
    boxes = _part_boxes(zone_df)
    row = boxes.agg(F.avg(F.greatest(F.col("pxmax") - F.col("pxmin"),
                                     F.col("pymax") - F.col("pymin"))).alias("extent")).first()
    extent = row["extent"] if row and row["extent"] else 0.0
    if not extent or not math.isfinite(extent) or extent <= 0:
        return 1.0
    return extent / CELLS_PER_SIDE


def build_zone_index(zone_df: DataFrame, cell_size: float | None = None) -> ZoneIndex:
    """Build the grid index of ``zones(...)`` output (needs the session's
    checkpoint folder)."""
    from panelcast.session import checkpoint_dir
    checkpoint_dir(zone_df.sparkSession)
    cs = float(cell_size) if cell_size else choose_cell_size(zone_df)
    boxes = _part_boxes(zone_df)
    cells = (
        boxes
        .withColumn("cx", F.explode(F.sequence(F.floor(F.col("pxmin") / cs),
                                               F.floor(F.col("pxmax") / cs))))
        .withColumn("cy", F.explode(F.sequence(F.floor(F.col("pymin") / cs),
                                               F.floor(F.col("pymax") / cs))))
        .dropDuplicates(["area", "cx", "cy"])
    )
    # A one-cell margin around the cell keeps the edge filter safe from
    # rounding in floor(x / cs).
    cx0 = (F.col("cx") - 1) * F.lit(cs)
    cy0 = (F.col("cy") - 1) * F.lit(cs)
    cy1 = (F.col("cy") + 2) * F.lit(cs)
    candidates = (
        cells.select(
            "cx", "cy",
            F.struct(
                numeric_key_order(F.col("area")).alias("order"),
                F.col("area"), F.col("community"),
                F.filter("edges", lambda e: edge_may_matter(e, cx0, cy0, cy1)).alias("edges"),
            ).alias("zone"))
        .where(F.size("zone.edges") > 0)
        .groupBy("cx", "cy")
        .agg(F.collect_list("zone").alias("zones"))
    )
    # Materialised once (one row per occupied cell) so that every join that
    # broadcasts it reads the finished index instead of parsing zones again.
    candidates = candidates.checkpoint()
    n_cells = candidates.count()
    return ZoneIndex(candidates, cs, n_cells)


def locate(points: DataFrame, index: ZoneIndex, x: Column, y: Column,
           when: Column | None = None, out: str = "zones") -> DataFrame:
    """Add ``out``: the zones strictly containing (x, y), in numeric key order,
    as ``ARRAY<STRUCT<area, community>>`` (empty when none or no point).

    Rows where ``when`` is false are not located and get an empty array.
    Every input row comes out exactly once.
    """
    cs = F.lit(index.cell_size)
    if when is not None:
        # Rows that are not located don't have their coordinates read either.
        x, y = F.when(when, x), F.when(when, y)
    has_point = x.isNotNull() & y.isNotNull()
    # Rows that are not located match no cell. A broadcast leaves them where they
    # are; a hash of their own keeps them from meeting in one partition when the
    # join shuffles.
    no_cell = F.lit(None).cast("long") if index.broadcastable else F.xxhash64(*points.columns)
    keyed = points.withColumn("_px", x).withColumn("_py", y).withColumns({
        "_cx": F.when(has_point, F.floor(F.col("_px") / cs)).otherwise(no_cell),
        "_cy": F.when(has_point, F.floor(F.col("_py") / cs)),
    })
    cells = index.cells.withColumnsRenamed({"cx": "_cx", "cy": "_cy", "zones": "_cand"})
    if index.broadcastable:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, ["_cx", "_cy"], "left")
    px, py = F.col("_px"), F.col("_py")
    hits = F.filter("_cand", lambda z: strictly_inside(z["edges"], px, py))
    ordered = F.transform(F.array_sort(hits),
                          lambda z: F.struct(z["area"].alias("area"),
                                             z["community"].alias("community")))
    none = F.array().cast("array<struct<area:string,community:string>>")
    return joined.select(*points.columns, F.when(F.col("_cand").isNotNull(), ordered).otherwise(none).alias(out))


def point_columns(df: DataFrame, lat: str = "lat", lon: str = "lon") -> tuple[Column, Column]:
    """(x, y) = (lon, lat) parsed for locating; bad text means no point."""
    return coord_or_null(F.col(lon)), coord_or_null(F.col(lat))


def backfill_areas(incidents: DataFrame, index: ZoneIndex, area: str = "area",
                   lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Fill NULL areas with the least (numeric order) zone strictly holding
    the point. Known areas, '0' included, never change; row count and column
    order are kept. Only NULL-area rows are tested, in the same scan."""
    x, y = point_columns(incidents, lat, lon)
    located = locate(incidents, index, x, y, when=F.col(area).isNull(), out="_zones")
    filled = F.coalesce(F.col(area), F.get(F.col("_zones"), 0)["area"])
    return located.select(*[filled.alias(c) if c == area else F.col(c)
                            for c in incidents.columns])


def spatial_join(incidents: DataFrame, index: ZoneIndex, how: str = "left") -> DataFrame:
    """Rows lacking an area joined to the zones strictly holding their point.

    ``how='left'``: one row per (row, zone), or one row with area NULL when no
    zone holds it. ``how='inner'``: matches only, with the zone's community.
    """
    pts = incidents.where(F.col("area").isNull()).select(
        "id", "ts", number_or_null("lat").alias("lat"), number_or_null("lon").alias("lon"),
        coord_or_null("lon").alias("_x"), coord_or_null("lat").alias("_y"))
    located = locate(pts, index, F.col("_x"), F.col("_y"))
    if how == "left":
        return located.select("id", "ts", "lat", "lon",
                              F.explode_outer("zones").alias("z")).select(
            "id", "ts", "lat", "lon", F.col("z.area").alias("area"))
    if how == "inner":
        return located.select("id", "ts", "lat", "lon",
                              F.explode("zones").alias("z")).select(
            "id", "ts", "lat", "lon", F.col("z.community").alias("community"),
            F.col("z.area").alias("area"))
    raise ValueError(f"how must be 'left' or 'inner', not {how!r}")


def located_ids(incidents: DataFrame, index: ZoneIndex) -> DataFrame:
    """``id, area``: one row per id that has a row lacking an area.

    Of an id's rows without an area those of the newest version count. If they
    lie in several zones, the least key in numeric order wins; if in none, the
    area is NULL."""
    x, y = point_columns(incidents)
    missing = incidents.where(F.col("area").isNull()).select("id", "updated_on", "lat", "lon")
    zone = F.get(F.col("zones"), 0)["area"]
    found = F.when(zone.isNotNull(), F.struct(numeric_key_order(zone).alias("order"), zone.alias("area")))
    versions = (locate(missing, index, x, y).groupBy("id", "updated_on")
                .agg(F.min(found).alias("zone")))
    newest = versions.groupBy("id").agg(F.max(F.struct("updated_on", "zone")).alias("newest"))
    return newest.select("id", F.col("newest.zone.area").alias("area"))


def unlocated(incidents: DataFrame, index: ZoneIndex) -> DataFrame:
    """Rows lacking an area that no zone strictly holds, with the reason."""
    x, y = point_columns(incidents)
    pts = incidents.where(F.col("area").isNull()).select("id", "ts", "lat", "lon")
    located = locate(pts, index, x, y)
    reason = F.when(x.isNull() | y.isNull(), "no_coordinates").otherwise("no_zone")
    return located.where(F.size("zones") == 0).select(
        "id", "ts", "lat", "lon", reason.alias("reason"))


def area_conflicts(incidents: DataFrame, index: ZoneIndex) -> DataFrame:
    """Rows whose reported area differs from the one zone holding the point."""
    x, y = point_columns(incidents)
    known = incidents.where(F.col("area").isNotNull() & (F.col("area") != "0"))
    located = locate(known.select("id", "ts", "area", "lat", "lon"), index, x, y)
    return located.where(
        (F.size("zones") == 1) & (F.get(F.col("zones"), 0)["area"] != F.col("area"))
    ).select("id", "ts", "area", F.get(F.col("zones"), 0)["area"].alias("zone"))
