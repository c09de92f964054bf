"""Planar geometry on nested arrays.

A shape's `polygons` column is an array of polygons. A polygon is an array of rings, the first being
its shell and the others its holes. A ring is an array of positions (`x` = lon, `y` = lat) and is
implicitly closed. Parameters of type `str` are SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of a degree at the city's latitude.
METRES_PER_DEGREE_LON = 78_000.0
METRES_PER_DEGREE_LAT = 111_000.0

POLYGONS_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def squared_distance_m2(delta_lon: Column, delta_lat: Column) -> Column:
    """Return the squared distance, in square metres, for an offset given in degrees."""
    dx = delta_lon * METRES_PER_DEGREE_LON
    dy = delta_lat * METRES_PER_DEGREE_LAT
    return dx * dx + dy * dy


def distance_to_range(value: Column, low: Column, high: Column) -> Column:
    """Return the distance from `value` to the interval [low, high], or 0 if it is inside."""
    return F.greatest(low - value, value - high, F.lit(0.0))


def bounding_box_columns(positions: str) -> dict[str, Column]:
    """Return `min_lon`, `min_lat`, `max_lon` and `max_lat` for an array of positions; null if empty."""
    return {
        "min_lon": F.expr(f"array_min({positions}.x)"),
        "min_lat": F.expr(f"array_min({positions}.y)"),
        "max_lon": F.expr(f"array_max({positions}.x)"),
        "max_lat": F.expr(f"array_max({positions}.y)"),
    }


def explode_rings(shapes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode shapes into one row per ring, with `passthrough_cols`, `polygon_no`, `ring_no` and `ring`."""
    polygons = shapes.select(
        *passthrough_cols, F.posexplode("polygons").alias("polygon_no", "polygon")
    )
    return polygons.select(
        *passthrough_cols,
        "polygon_no",
        F.posexplode("polygon").alias("ring_no", "ring"),
    )


def ring_edges(ring: str = "ring") -> Column:
    """Return a ring's edges (`x1`, `y1`, `x2`, `y2`), including the closing edge."""
    return F.expr(_ring_edges_sql(ring))


def polygon_edges() -> Column:
    """Return the edges of all rings in a row's `polygons` as one flat array."""
    return F.expr(
        f"flatten(transform(flatten(polygons), ring -> {_ring_edges_sql('ring')}))"
    )


def _ring_edges_sql(ring: str) -> str:
    next_vertex = f"{ring}[(i + 1) % size({ring})]"
    edge = f"struct(p.x AS x1, p.y AS y1, {next_vertex}.x AS x2, {next_vertex}.y AS y2)"
    return f"transform({ring}, (p, i) -> {edge})"


def ring_moments(ring: str = "ring") -> Column:
    """Compute a ring's signed `area` in square degrees and its first moments `x` and `y`.

    All three change sign with the winding order, and the centroid is (x, y) / area. The sum uses a
    fan triangulation from the first vertex, because products of absolute coordinates would cause
    catastrophic cancellation for small rings.
    """
    origin = f"{ring}[0]"
    vertex = f"{ring}[i]"
    next_vertex = f"{ring}[(i + 1) % size({ring})]"
    return F.expr(f"""
        aggregate(
            transform({ring}, (p, i) -> struct(
                (({vertex}.x - {origin}.x) * ({next_vertex}.y - {origin}.y)
                    - ({next_vertex}.x - {origin}.x) * ({vertex}.y - {origin}.y)) / 2 AS area,
                ({origin}.x + {vertex}.x + {next_vertex}.x) / 3 AS x,
                ({origin}.y + {vertex}.y + {next_vertex}.y) / 3 AS y)),
            struct(0D AS area, 0D AS x, 0D AS y),
            (sum, part) -> struct(
                sum.area + part.area AS area,
                sum.x + part.area * part.x AS x,
                sum.y + part.area * part.y AS y))
    """)


def ring_sign(signed_area: Column) -> Column:
    """Return the factor that makes shell areas positive and hole areas negative, for either winding order."""
    return F.signum(signed_area) * F.when(F.col("ring_no") == 0, 1).otherwise(-1)
