"""Geometry as plain Spark columns: GeoJSON parsing, edges and the strict
point-in-polygon test.

A zone's region is a MultiPolygon (a Polygon is a MultiPolygon of one part),
held as ``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: parts, rings, positions,
``[lon, lat]``. For locating, every ring is flattened into straight edges
``STRUCT<x1, y1, x2, y2>``. A point is strictly inside when a horizontal ray
to its right crosses an odd number of edges and the point lies on no edge.
The tests use cross products only, so nothing is divided and a point exactly
on an edge or a vertex is always classed as outside. Holes and detached parts
need no special case: the even-odd rule over all rings handles both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"
GEOMETRY_HEAD = "type STRING, coordinates STRING"


def parse_geometry(text: Column) -> Column:
    """GeoJSON geometry text to ``STRUCT<type, parts>``; ``parts`` is NULL for
    any type other than Polygon and MultiPolygon and for unreadable coordinates."""
    head = F.from_json(text, GEOMETRY_HEAD)
    gtype = head["type"]
    coords = head["coordinates"]
    parts = (
        F.when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_TYPE))
        .when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON_TYPE)))
    )
    position = lambda p: p.isNotNull() & (F.size(p) >= 2) & F.forall(p, lambda v: v.isNotNull())
    ring = lambda r: r.isNotNull() & F.forall(r, position)
    readable = F.forall(parts, lambda part: part.isNotNull() & F.forall(part, ring))
    return F.struct(gtype.alias("type"), F.when(readable, parts).alias("parts"))


def ring_edges(ring: Column) -> Column:
    """Edges of one ring, wrapping from the last position to the first.

    For a closed ring the wrap edge has zero length: it never counts as a
    crossing, and it touches only a vertex that is already an edge end, so
    closed and unclosed rings give the same answer.
    """
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i][0].alias("x1"), ring[i][1].alias("y1"),
            ring[(i + 1) % n][0].alias("x2"), ring[(i + 1) % n][1].alias("y2"),
        ),
    )


def region_edges(parts: Column) -> Column:
    """All edges of all rings of all parts, as one flat array."""
    return F.flatten(F.flatten(
        F.transform(parts, lambda part: F.transform(part, ring_edges))))


def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """The point lies on the edge. Few edges span the point's y, so that is tested
    first and the cross product last."""
    return (((e["y1"] >= y) | (e["y2"] >= y)) & ((e["y1"] <= y) | (e["y2"] <= y))
            & ((e["x1"] >= x) | (e["x2"] >= x)) & ((e["x1"] <= x) | (e["x2"] <= x))
            & (_cross(e, x, y) == 0))


def crosses_right(e: Column, x: Column, y: Column) -> Column:
    """The edge crosses the horizontal ray from (x, y) towards +x.

    The half-open test on y counts a ray through a vertex once, and the sign
    of the cross product tells on which side the crossing lies.
    """
    return (((e["y1"] > y) != (e["y2"] > y))
            & ((_cross(e, x, y) > 0) == (e["y2"] > e["y1"])))


def strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    """Point strictly inside the region bounded by ``edges`` (even-odd rule)."""
    return (~F.exists(edges, lambda e: on_edge(e, x, y))
            & (F.size(F.filter(edges, lambda e: crosses_right(e, x, y))) % 2 == 1))


def edge_may_matter(e: Column, cx0: Column, cy0: Column, cy1: Column) -> Column:
    """Whether an edge can affect a point inside the cell
    ``[cx0, +inf) x [cy0, cy1]``: an edge that can be crossed by a rightward
    ray from the cell, or touched by a point of it, spans the cell's rows and
    reaches its left side or beyond."""
    return ((F.greatest(e["y1"], e["y2"]) >= cy0) & (F.least(e["y1"], e["y2"]) <= cy1)
            & (F.greatest(e["x1"], e["x2"]) >= cx0))
