"""Incidents that follow another of their kind close by and soon after.

Space is cut into cells small enough that any two incidents in one are near each
other, and time into spans of the given length. So all incidents of a category
in one cell and span are repeats but the first. Only those first ones are looked
up among the incidents around them, where those of one place and span are a
single row. Both meet in tiles of many cells, so that few first ones lie near
an edge and are sent to more than one tile. A tile holds a fixed number of cells,
hence each place is compared with a fixed number of first ones, however many
incidents share a cell, a place or a day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import scratch_path

DAY_MICROS = 86_400_000_000
#: A tile's edge, in distances within which incidents are near, and its length in spans.
TILE_EDGE, TILE_SPANS = 6, 2


def _micros(column: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


def newest_located(incidents: DataFrame) -> DataFrame:
    """``id, at, category, x, y``: each id's newest row, if it has a point.

    ``at`` is in microseconds. Of several newest rows the one with the least time,
    category and point counts, missing values last."""
    category = F.upper(F.regexp_replace("primary_type", r"^\s+|\s+$", ""))
    rows = incidents.select("id", (-_micros("updated_on")).alias("age"), _micros("ts").alias("at"), category.alias("category"),
                            F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    order = [c for name in ("age", "at", "category", "x", "y") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    newest = rows.groupBy("id").agg(F.min(F.struct(*order)).alias("newest"))
    return newest.select("id", *(f"newest.{c}" for c in ("at", "category", "x", "y"))).where("x is not null and y is not null")


def reached_tiles(firsts: DataFrame, distance: int) -> DataFrame:
    """A row for each tile that may hold an incident near one of ``firsts``, at
    most one span before it: ``x_tile, y_tile, span_tile``."""
    edge = TILE_EDGE * max(1, distance)
    for c in "xy":
        tiles = F.sequence(F.floor((F.col(c) - distance) / edge), F.floor((F.col(c) + distance) / edge))
        firsts = firsts.withColumn(f"{c}_tile", F.explode(tiles))
    spans = F.sequence(F.floor((F.col("span") - 1) / TILE_SPANS), F.floor(F.col("span") / TILE_SPANS))
    return firsts.withColumn("span_tile", F.explode(spans))


def near_repeats(incidents: DataFrame, distance: int = 1000, days: int = 14) -> DataFrame:
    """``category, n_incidents, n_repeats``: how many incidents have another of
    their category before them, at most ``days`` earlier and ``distance`` away,
    limits included. Incidents of one time come in the order of their ids; those
    without a time are no repeats."""
    side, span, edge = max(1, math.isqrt(distance * distance // 2)), days * DAY_MICROS, TILE_EDGE * max(1, distance)
    spark, path = incidents.sparkSession, scratch_path(incidents.sparkSession, "near-repeats")
    grouped = (newest_located(incidents).withColumn("span", F.floor(F.col("at") / span)).groupBy("category", "x", "y", "span")
               .agg(F.min(F.struct("at", "id")).alias("earliest"), F.max("at").alias("latest"), F.count(F.lit(1)).alias("n")))
    # Stored once, as three reads follow.
    grouped.write.parquet(path)
    places = spark.read.schema(grouped.schema).parquet(path)
    timed = places.where("span is not null")
    firsts = (timed.groupBy("category", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"), "span")
              .agg(F.min(F.struct("earliest", "x", "y")).alias("first"))
              .select("category", "span", "first.earliest", "first.x", "first.y"))

    around = reached_tiles(firsts, distance)
    inside = timed.drop("n").withColumns({"x_tile": F.floor(F.col("x") / edge), "y_tile": F.floor(F.col("y") / edge),
                                          "span_tile": F.floor(F.col("span") / TILE_SPANS)})
    a, p = around.alias("a"), inside.alias("p")
    same = F.col("a.category").eqNullSafe(F.col("p.category"))
    for name in ("x_tile", "y_tile", "span_tile"):
        same = same & (F.col(f"a.{name}") == F.col(f"p.{name}"))
    near = sum((F.col(f"a.{c}") - F.col(f"p.{c}")) * (F.col(f"a.{c}") - F.col(f"p.{c}")) for c in "xy") <= distance * distance
    before = (((F.col("p.span") == F.col("a.span")) & (F.col("p.earliest") < F.col("a.earliest")))
              | ((F.col("p.span") == F.col("a.span") - 1) & (F.col("a.earliest.at") - F.col("p.latest") <= span)))
    followers = a.join(p, same & before & near, "left_semi").select("category", F.col("earliest.id").alias("id")).distinct()

    # All incidents with a time are repeats but the first ones that follow none.
    none = F.lit(0).cast("long")
    parts = (places.groupBy("category").agg(F.sum("n").alias("n_incidents"), F.coalesce(F.sum(F.when(F.col("span").isNotNull(), F.col("n"))), none).alias("n_repeats"))
             .unionByName(firsts.groupBy("category").agg(none.alias("n_incidents"), (-F.count(F.lit(1))).alias("n_repeats")))
             .unionByName(followers.groupBy("category").agg(none.alias("n_incidents"), F.count(F.lit(1)).alias("n_repeats"))))
    return parts.groupBy("category").agg(F.sum("n_incidents").alias("n_incidents"), F.sum("n_repeats").alias("n_repeats"))
