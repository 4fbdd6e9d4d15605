"""Polygon tests on boundary rings stored as ``array<struct<lat, lng>>``.

All tests are Spark higher-order functions (``aggregate``/``exists`` over the
ring), evaluated inside the JVM; x is longitude and y latitude, planar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_VERTICES = 64


def _ring(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertex_count(ring) -> Column:
    """Vertices of a ring, not counting a last vertex equal to the first; null -> 0."""
    r = _ring(ring)
    n = F.size(r)
    closed = (n > 1) & (r[0] == F.element_at(r, -1))
    return F.when(r.isNull(), F.lit(0)).otherwise(
        F.when(closed, n - 1).otherwise(n)).cast("int")


def _edge_sum(ring, term) -> Column:
    """Sum of term(a, b) over consecutive vertices, wrapping back to the first."""
    r = _ring(ring)
    n = F.size(r)
    return F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0).cast("double"),
        lambda acc, i: acc + term(r[i], r[(i + 1) % n]))


def shoelace_twice_area(ring) -> Column:
    """Twice the signed planar area over (lng, lat)."""
    return _edge_sum(ring, lambda a, b: a["lng"] * b["lat"] - b["lng"] * a["lat"])


def has_invalid_vertex(ring) -> Column:
    return F.exists(_ring(ring), lambda v: v["lat"].isNull() | v["lng"].isNull()
                    | ~v["lat"].between(-90.0, 90.0) | ~v["lng"].between(-180.0, 180.0))


def has_open_vertex(ring) -> Column:
    """A vertex without a finite latitude and longitude: nothing can be said to lie inside such a ring."""
    known = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.exists(_ring(ring), lambda v: ~known(v["lat"]) | ~known(v["lng"]))


def boundary_failure(ring, max_vertices: int = MAX_VERTICES) -> Column:
    """First failed export check of a boundary, or null when it passes."""
    r = _ring(ring)
    n = vertex_count(r)
    return (F.when(r.isNull(), "missing")
            .when(n < 3, "too_few_vertices")
            .when(n > max_vertices, "too_many_vertices")
            .when(has_invalid_vertex(r), "invalid_vertex")
            .when(shoelace_twice_area(r) == 0.0, "zero_area"))


def close_ring(ring) -> Column:
    """Append the first vertex when the last one differs; empty stays empty."""
    r = _ring(ring)
    return F.when(F.size(r) == 0, r).when(
        r[0] != F.element_at(r, -1), F.concat(r, F.array(r[0]))).otherwise(r)


def contains_point(ring, lat, lng) -> Column:
    """Even-odd rule: a horizontal ray from the point crosses the ring an odd
    number of times.  A repeated closing vertex adds a zero-length edge that
    never crosses."""
    r = _ring(ring)
    n = F.size(r)
    y = F.col(lat) if isinstance(lat, str) else lat
    x = F.col(lng) if isinstance(lng, str) else lng

    def crossing(a, b):
        straddles = (a["lat"] > y) != (b["lat"] > y)
        x_at = (b["lng"] - a["lng"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lng"]
        return F.when(straddles & (x < x_at), 1).otherwise(0)

    crossings = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0),
                            lambda acc, i: acc + crossing(r[i], r[(i + 1) % n]))
    return F.coalesce((crossings % 2) == 1, F.lit(False))


def ring_bbox(ring) -> tuple[Column, Column, Column, Column]:
    r = _ring(ring)
    lats = F.transform(r, lambda v: v["lat"])
    lngs = F.transform(r, lambda v: v["lng"])
    return (F.array_min(lats), F.array_max(lats), F.array_min(lngs), F.array_max(lngs))


def cover_cells(ring, cell_deg: Column) -> Column:
    """Array of (cy, cx) grid cells covering the ring's bounding box."""
    lat_lo, lat_hi, lng_lo, lng_hi = ring_bbox(ring)
    cy_lo = F.floor(lat_lo / cell_deg).cast("long")
    cy_hi = F.floor(lat_hi / cell_deg).cast("long")
    cx_lo = F.floor(lng_lo / cell_deg).cast("long")
    cx_hi = F.floor(lng_hi / cell_deg).cast("long")
    return F.flatten(F.transform(
        F.sequence(cy_lo, cy_hi),
        lambda cy: F.transform(F.sequence(cx_lo, cx_hi),
                               lambda cx: F.struct(cy.alias("cy"), cx.alias("cx")))))


def points_in_polygons(points: DataFrame, polygons: DataFrame, point_id: str,
                       polygon_id: str, ring_col: str = "boundary",
                       lat: str = "lat", lng: str = "lng",
                       cell_deg: float = 0.0005) -> DataFrame:
    """(point_id, polygon_id) for every polygon containing the point.

    Polygons are exploded into the grid cells of their bounding box, points are
    placed in their own cell, the two meet in an equi-join on the cell, and only
    those candidate pairs run the ray-casting test.  Cells of ``cell_deg`` grow
    fourfold until a polygon is at most 16 cells high and wide; a point has one
    cell for each size in use, nine at most for boundaries on the globe.
    """
    polys = (polygons.filter(F.col(ring_col).isNotNull() & (F.size(ring_col) >= 3)
                             & ~has_open_vertex(ring_col))
             .select(polygon_id, F.col(ring_col).alias("_ring")))
    lat_lo, lat_hi, lng_lo, lng_hi = ring_bbox("_ring")
    extent = F.greatest(lat_hi - lat_lo, lng_hi - lng_lo) / (16 * cell_deg)
    polys = polys.withColumn("_size", F.when(extent <= 1, 0).otherwise(F.ceil(F.log(4.0, extent))).cast("int"))
    sizes = [r[0] for r in polys.select("_size").distinct().collect()]
    width = F.lit(cell_deg) * F.pow(F.lit(4.0), F.col("_size"))
    polys = (polys.withColumn("_cell", F.explode(cover_cells("_ring", width)))
             .select(polygon_id, "_ring", "_size", F.col("_cell.cy").alias("_cy"),
                     F.col("_cell.cx").alias("_cx")))
    pts = (points.filter(F.col(lat).isNotNull() & F.col(lng).isNotNull())
           .select(point_id, lat, lng, F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("_size"))
           .withColumns({"_cy": F.floor(F.col(lat) / width).cast("long"),
                         "_cx": F.floor(F.col(lng) / width).cast("long")}))
    return (pts.join(polys, ["_size", "_cy", "_cx"])
            .filter(contains_point("_ring", lat, lng))
            .select(point_id, polygon_id))
