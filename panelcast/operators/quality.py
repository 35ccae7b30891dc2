"""Profiles and checks of the raw incident feed and of the zone file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import decimal_or_null, finite
from panelcast.functions.geometry import crosses_right

MICROS_PER_DAY = 86_400 * 1_000_000


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values per column.

    Every column is read in tasks of its own, so a task holds the distinct
    values of one column and not those of the whole table. Equal values are
    counted together, partially on the map side, before columns are summed up,
    so no column's values are gathered in one task. Until then a number stands
    for the column's name, which would take room beside every value.
    """
    values = reduce(DataFrame.union, [
        df.select(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)])
    counted = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    ).select(F.get(F.array(*map(F.lit, df.columns)), F.col("column")).alias("column_name"), "n_rows", "n_null", "n_distinct")


def arrival_lag_profile(incidents: DataFrame, late_days: int = 7) -> DataFrame:
    """Per calendar year of ts: rows, rows arriving more than ``late_days``
    after they happened, rows updated before they happened, and the longest
    lag in whole days (rounded down)."""
    lag = F.expr("timestampdiff(MICROSECOND, ts, updated_on)")
    return (incidents.select(F.year("ts").alias("year"), lag.alias("lag"))
            .groupBy("year").agg(
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                F.count_if(F.col("lag") > late_days * MICROS_PER_DAY).cast("long").alias("n_late"),
                F.count_if(F.col("lag") < 0).cast("long").alias("n_negative"),
                F.floor(F.max("lag") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_lag_days")))


def approx_distinct_ids(incidents: DataFrame, log2_size: int = 14) -> DataFrame:
    """Exact rows and an estimate of the distinct ids per reported area.

    One sketch per area, merged partially, so a hot area costs no more than any
    other. At 2**14 buckets its standard error is below one percent, and small
    groups are close to exact.
    """
    return incidents.groupBy("area").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(log2_size))).cast("long").alias("n_ids"))


INCIDENT_REASONS = ("no_time", "half_point", "bad_number", "out_of_range",
                    "unknown_area", "updated_before_event")


def incident_problems(incidents: DataFrame, zone_keys: DataFrame) -> DataFrame:
    """Every incident row with ``reason``: the first rule it breaks, or NULL.

    ``zone_keys`` has one column ``area_num_1``; it is the zone table, whose
    size does not grow with the feed, so the planner broadcasts it from its
    file size (and shuffles it when it is large).
    """
    keys = zone_keys.select(F.col("area_num_1").alias("_zone")).distinct()
    lat_v, lon_v = decimal_or_null(F.col("lat")), decimal_or_null(F.col("lon"))
    present = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    flagged = incidents.join(keys, incidents["area"] == keys["_zone"], "left")
    reason = (
        F.when(F.col("ts").isNull(), "no_time")
        .when(F.col("lat").isNull() != F.col("lon").isNull(), "half_point")
        .when(present & ~(finite(lat_v) & finite(lon_v)), "bad_number")
        .when(present & ((F.abs(lat_v) > 90) | (F.abs(lon_v) > 180)), "out_of_range")
        .when(F.col("area").isNotNull() & (F.col("area") != "0") & F.col("_zone").isNull(),
              "unknown_area")
        .when(F.col("updated_on") < F.col("ts"), "updated_before_event")
    )
    return flagged.select(*incidents.columns, reason.alias("reason"))


def boundary_problems(zone_rows: DataFrame, parsed: DataFrame,
                      cell_size: float | None = None) -> DataFrame:
    """Problems of a zone file, one row per (area, problem[, other]).

    ``zone_rows`` is the raw boundaries table; ``parsed`` is the same table
    with ``area`` and ``parts`` (NULL when the geometry is not a Polygon or
    MultiPolygon) and ``edges``. For overlaps see :func:`overlaps`.
    """
    dup = (zone_rows.groupBy(F.col("area_num_1").alias("area"))
           .agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
           .select("area", F.lit("duplicate_key").alias("problem")))
    bad_type = parsed.where(F.col("parts").isNull()).select(
        "area", F.lit("bad_type").alias("problem"))
    rings = parsed.where(F.col("parts").isNotNull()).select(
        "area", F.explode(F.flatten("parts")).alias("ring"))
    not_closed = rings.where(
        (F.size("ring") > 0)
        & ~F.coalesce(F.get(F.col("ring"), 0) == F.element_at("ring", -1), F.lit(False))
    ).select("area", F.lit("ring_not_closed").alias("problem")).distinct()
    few = rings.where(F.size("ring") < 4).select(
        "area", F.lit("too_few_positions").alias("problem")).distinct()
    positions = rings.select("area", F.explode("ring").alias("p"))
    lon, lat = F.get(F.col("p"), 0), F.get(F.col("p"), 1)
    not_lonlat = positions.where(
        lon.isNull() | lat.isNull() | (F.abs(lon) > 180) | (F.abs(lat) > 90)
    ).select("area", F.lit("not_lonlat").alias("problem")).distinct()
    single = dup.unionByName(bad_type).unionByName(not_closed).unionByName(few) \
        .unionByName(not_lonlat).withColumn("other", F.lit(None).cast("string"))
    return single.unionByName(overlaps(parsed.where(F.col("parts").isNotNull()), cell_size))


# Validation works to a tolerance in coordinate units: shared edges that are
# meant to coincide may differ by rounding, which must not count as overlap.
OVERLAP_TOLERANCE = 1e-9

EDGE = ["area", "x1", "y1", "x2", "y2"]


def _strips(lo: Column, hi: Column, height: float) -> Column:
    return F.explode(F.sequence(F.floor(lo / height), F.floor(hi / height))).alias("strip")


def _cuts(eps: float) -> Column:
    """Where along edge ``a`` (0 to 1) edge ``b`` crosses it or ends on it."""
    ax, ay, bx, by = (F.col(f"a.{c}2") - F.col(f"a.{c}1") if e == "a" else F.col(f"b.{c}2") - F.col(f"b.{c}1")
                      for e in "ab" for c in "xy")
    size = ax * ax + ay * ay
    turn = F.nullif(ax * by - ay * bx, F.lit(0.0))
    dx, dy = F.col("b.x1") - F.col("a.x1"), F.col("b.y1") - F.col("a.y1")
    cross, along_b = (dx * by - dy * bx) / turn, (dx * ay - dy * ax) / turn
    found = [F.when(along_b.between(0, 1), cross)]
    for end in "12":
        dx, dy = F.col(f"b.x{end}") - F.col("a.x1"), F.col(f"b.y{end}") - F.col("a.y1")
        found.append(F.when(F.abs(dx * ay - dy * ax) <= eps * F.sqrt(size), (dx * ax + dy * ay) / size))
    return F.filter(F.array(*found), lambda t: (t > 0) & (t < 1))


def overlaps(parsed: DataFrame, cell_size: float | None = None,
             tolerance: float = OVERLAP_TOLERANCE) -> DataFrame:
    """Pairs of zones sharing an area greater than zero, both sides listed.

    Every edge is split where edges of other zones meet it. A piece then runs
    wholly inside, outside or along each other zone, so one point close beside
    its middle, on the side of its own zone, tells whether the zones share an
    area there. Where two regions overlap, the common part is bounded by such
    pieces, so every overlap is found, equal outlines included.

    Edges meet edges and points by horizontal strips: equality joins, in which
    an edge is compared only with those at its own height.
    """
    if not cell_size:
        cell_size = parsed.agg(F.avg(F.col("ymax") - F.col("ymin")).alias("e")).first()["e"] or 4.0
        cell_size = cell_size / 4
    edges = (parsed.select("area", F.explode("edges").alias("e")).select("area", "e.*")
             .where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2"))))
    low, high = F.least("y1", "y2") - 3 * tolerance, F.greatest("y1", "y2") + 3 * tolerance
    by_strip = edges.select(*EDGE, _strips(low, high, cell_size))
    meets = [F.col("a.strip") == F.col("b.strip"), F.col("a.area") != F.col("b.area")] + [
        F.greatest(f"{p}.{c}1", f"{p}.{c}2") + tolerance >= F.least(f"{q}.{c}1", f"{q}.{c}2")
        for c in "xy" for p, q in ("ab", "ba")]
    cuts = by_strip.alias("a").join(by_strip.alias("b"), meets).select(*[f"a.{c}" for c in EDGE], _cuts(tolerance).alias("t"))
    split = (edges.select(*EDGE, F.array(F.lit(0.0), F.lit(1.0)).alias("t")).unionByName(cuts).groupBy(*EDGE)
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("t")))).alias("t")))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    length = F.sqrt(dx * dx + dy * dy)
    pieces = (split.select(*EDGE, F.explode(F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("begin"),
                                                         F.expr("slice(t, 2, size(t) - 1)").alias("end"))).alias("p"))
              .where((F.col("p.end") - F.col("p.begin")) * length > 4 * tolerance))
    middle = (F.col("p.begin") + F.col("p.end")) / 2
    beside = [F.struct((F.col("x1") + middle * dx - side * dy / length).alias("x"),
                       (F.col("y1") + middle * dy + side * dx / length).alias("y")) for side in (2 * tolerance, -2 * tolerance)]
    points = pieces.select(F.col("area").alias("own"), F.explode(F.array(*beside)).alias("q")).select(
        "own", "q.*", F.floor(F.col("q.y") / cell_size).alias("strip"))
    edge = F.struct(*EDGE[1:])
    holding = (points.join(by_strip, "strip").where(crosses_right(edge, F.col("x"), F.col("y")))
               .groupBy("own", "x", "y", "area").agg(F.count(F.lit(1)).alias("crossed")).where(F.col("crossed") % 2 == 1)
               .groupBy("own", "x", "y").agg(F.collect_set("area").alias("zones")))
    shared = (holding.where(F.array_contains("zones", F.col("own"))).select("own", F.explode("zones").alias("other"))
              .where(F.col("own") != F.col("other")))
    both = F.explode(F.array(F.struct(F.col("own").alias("area"), "other"),
                             F.struct(F.col("other").alias("area"), F.col("own").alias("other")))).alias("pair")
    return shared.select(both).select("pair.area", F.lit("overlap").alias("problem"), "pair.other").distinct()
