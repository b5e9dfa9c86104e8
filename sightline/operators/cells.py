"""Polygons as grid cells, so that points meet a polygon by an equi-join on their cell.

The cover of a polygon lists the cells it touches. Most lie wholly inside and
need no geometry at all. A cell that edges pass through carries those edges, and
whether its middle is inside. A point there is inside if the way from the middle
to it (first along the latitude, then along the longitude) crosses the edges an
even number of times when the middle is inside, or an odd number when it isn't.
So a point only ever meets the few edges of its own cell.

Rings are closed, in degrees on a flat plane, without holes (even-odd rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.geo import grid_cell

CELL = 0.01
#: How far beyond their edges cells are searched, in degrees, to be safe from rounding.
MARGIN = 1e-9


def ring_edges(areas: DataFrame) -> DataFrame:
    """``boundary_id, x1, y1, x2, y2``: the edges of every ring."""
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, n - 1).alias("p"), F.slice("ring", 2, n - 1).alias("q"))
    return areas.filter(n > 1).select("boundary_id", F.explode(pairs).alias("e")).select(
        "boundary_id", F.col("e.p.lon").alias("x1"), F.col("e.p.lat").alias("y1"), F.col("e.q.lon").alias("x2"), F.col("e.q.lat").alias("y2"))


def _index(value: Column, size: float) -> Column:
    return F.floor(value / size).cast("bigint")


def _middle(index: Column, size: float) -> Column:
    return (index + 0.5) * F.lit(size)


def _along(at: Column, a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    """The b of a line through (a1, b1) and (a2, b2) where its a is ``at``; null if a never changes."""
    return (b2 - b1) * (at - a1) / F.nullif(a2 - a1, F.lit(0.0)) + b1


def middles_inside(areas: DataFrame, size: float = CELL) -> DataFrame:
    """``boundary_id, lat_cell, lon_cell`` of every cell whose middle lies inside the ring.

    Each row of cells is filled between the points where its middle line meets the ring.
    """
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    rows = F.explode(F.sequence(_index(F.least(y1, y2), size) - 1, _index(F.greatest(y1, y2), size) + 1))
    middle = _middle(F.col("lat_cell"), size)
    crossings = ring_edges(areas).filter(y1 != y2).withColumn("lat_cell", rows).filter((y1 > middle) != (y2 > middle))
    lines = crossings.groupBy("boundary_id", "lat_cell").agg(F.array_sort(F.collect_list(_along(middle, y1, x1, y2, x2))).alias("xs"))
    stretches = F.transform(F.sequence(F.lit(1), F.size("xs") - 1, F.lit(2)), lambda k: F.struct(F.get("xs", k - 1).alias("a"), F.get("xs", k).alias("b")))
    spans = lines.select("boundary_id", "lat_cell", F.inline(stretches))
    cells = spans.withColumn("lon_cell", F.explode(F.sequence(_index(F.col("a"), size) - 1, _index(F.col("b"), size) + 1)))
    at = _middle(F.col("lon_cell"), size)
    return cells.filter((at >= F.col("a")) & (at < F.col("b"))).select("boundary_id", "lat_cell", "lon_cell")


def edge_cells(areas: DataFrame, size: float = CELL, reach: float = MARGIN, reach_lon: Column | None = None) -> DataFrame:
    """Every edge with each cell it passes through or comes as near to as ``reach`` degrees.

    ``reach_lon`` is the reach along the longitude, an expression that may use ``lat_cell``.
    """
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    low, high = F.least(y1, y2), F.greatest(y1, y2)
    rows = F.explode(F.sequence(_index(low - reach, size), _index(high + reach, size)))
    edges = ring_edges(areas).withColumn("lat_cell", rows)
    # The part of the edge that matters to this row of cells, and how far it goes east and west.
    bottom = F.greatest(low, F.col("lat_cell") * F.lit(size) - reach)
    top = F.least(high, (F.col("lat_cell") + 1) * F.lit(size) + reach)
    ends = [F.coalesce(_along(bottom, y1, x1, y2, x2), x1), F.coalesce(_along(top, y1, x1, y2, x2), x2)]
    wide = F.lit(reach) if reach_lon is None else reach_lon
    columns = F.explode(F.sequence(_index(F.least(*ends) - wide, size), _index(F.greatest(*ends) + wide, size)))
    return edges.withColumn("lon_cell", columns)


def cover(areas: DataFrame, size: float = CELL) -> DataFrame:
    """``boundary_id, lat_cell, lon_cell, middle_inside, edges`` of every cell that a polygon touches."""
    edge = F.struct("x1", "y1", "x2", "y2")
    keys = ["boundary_id", "lat_cell", "lon_cell"]
    touched = edge_cells(areas, size).select(*keys, F.lit(False).alias("inside"), edge.alias("edge"))
    filled = middles_inside(areas, size).select(*keys, F.lit(True).alias("inside"), F.lit(None).cast(touched.schema["edge"].dataType).alias("edge"))
    return touched.unionByName(filled).groupBy(*keys).agg(F.bool_or("inside").alias("middle_inside"), F.collect_list("edge").alias("edges"))


def in_areas(points: DataFrame, areas: DataFrame, lat: str = "decimalLatitude", lon: str = "decimalLongitude", size: float = CELL) -> DataFrame:
    """``points`` once for every polygon they lie in, with its ``boundary_id``.

    Coordinates must be valid. The cover grows with the polygons' area, not with
    the points; Spark broadcasts it while it is small.
    """
    px, py = F.col(lon), F.col(lat)
    xm, ym = _middle(F.col("lon_cell"), size), _middle(F.col("lat_cell"), size)

    def crossed(e: Column) -> Column:
        north = F.coalesce(((e.x1 > xm) != (e.x2 > xm)) & ((_along(xm, e.x1, e.y1, e.x2, e.y2) > ym) != (_along(xm, e.x1, e.y1, e.x2, e.y2) > py)), F.lit(False))
        east = F.coalesce(((e.y1 > py) != (e.y2 > py)) & ((_along(py, e.y1, e.x1, e.y2, e.x2) > xm) != (_along(py, e.y1, e.x1, e.y2, e.x2) > px)), F.lit(False))
        return north != east

    odd = F.size(F.filter("edges", crossed)) % 2 == 1
    placed = points.withColumn("lat_cell", grid_cell(lat, size)).withColumn("lon_cell", grid_cell(lon, size))
    return placed.join(cover(areas, size), ["lat_cell", "lon_cell"]).filter(F.col("middle_inside") != odd).select(
        *[F.col(f"`{c}`") for c in points.columns], "boundary_id")
