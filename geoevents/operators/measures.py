"""Shape areas and centroids, and the share of each shape's area per grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import with_columns_once
from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    explode_rings,
    ring_edges,
    ring_moments,
    ring_sign,
)
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.workspace import materialize


def _compute_ring_moments(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per ring with its `moments` and the `sign` of their contribution to the shape."""
    rings = with_columns_once(explode_rings(shapes, key), moments=ring_moments())
    return rings.withColumn("sign", ring_sign(F.col("moments.area")))


def compute_area_and_centroid(shapes: DataFrame, key: str) -> DataFrame:
    """Compute `area_m2` (shells minus holes) and the centroid for each `key` with at least one ring.

    `centroid_lon` and `centroid_lat` are null unless the area is positive.
    """
    moment_sums = [
        F.expr(f"sum(sign * moments.{name}) AS {name}") for name in ("area", "x", "y")
    ]
    return (
        _compute_ring_moments(shapes, key)
        .groupBy(key)
        .agg(*moment_sums)
        .select(
            key,
            (F.col("area") * (METRES_PER_DEGREE_LON * METRES_PER_DEGREE_LAT)).alias(
                "area_m2"
            ),
            F.expr("if(area > 0, x / area, NULL) AS centroid_lon"),
            F.expr("if(area > 0, y / area, NULL) AS centroid_lat"),
        )
    )


def compute_cell_shares(
    shapes: DataFrame, key: str, min_share: float, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return the cells (`bin_x`, `bin_y`) whose `share` of a shape's area is at least `min_share`."""
    cell_area_m2 = grid.size**2 * METRES_PER_DEGREE_LON * METRES_PER_DEGREE_LAT
    total_areas = compute_area_and_centroid(shapes, key).select(
        key, (F.col("area_m2") / cell_area_m2).alias("whole")
    )
    # Each polygon covers a cell at most once, so very large shapes cannot reach `min_share` and are skipped.
    can_reach_min_share = F.col("whole") * min_share <= F.size("polygons") + 1
    eligible_shapes = materialize(
        shapes.join(total_areas.filter("whole > 0"), key).filter(can_reach_min_share)
    )
    return (
        _compute_cell_areas(eligible_shapes, key, grid)
        .join(eligible_shapes.select(key, "whole"), key)
        .selectExpr(key, "bin_x", "bin_y", "part / whole AS share")
        .filter(F.col("share") >= min_share)
    )


def _compute_cell_areas(shapes: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Compute each shape's area in each cell (`part`), as a fraction of the cell area.

    This avoids polygon clipping. By Green's theorem, a ring's area in a cell is the signed sum, over
    its edges, of the cell area south of the edge. That area is a trapezoid in cells the edge passes
    through, and a full-height band in every cell below them. Bands are aggregated per cell before being
    propagated downwards, so the cost scales with the outline length plus the number of covered cells.
    """
    ring_in_cell_units = f"""transform(ring, p -> struct(
        (p.x + 180D) / {grid.size!r}D AS x, (p.y + 90D) / {grid.size!r}D AS y)) AS ring"""
    edges = (
        _compute_ring_moments(shapes, key)
        .selectExpr(key, "sign", ring_in_cell_units)
        .withColumn("bottom", F.floor(F.array_min("ring.y")))
        .select(key, "sign", "bottom", F.inline(ring_edges()))
        .filter("x1 != x2")
    )
    edges_by_column = (
        edges.selectExpr("*", "explode(sequence(floor(x1), floor(x2))) AS bin_x")
        .selectExpr(
            "*",
            "least(greatest(x1, bin_x), bin_x + 1) AS entry",
            "least(greatest(x2, bin_x), bin_x + 1) AS exit",
            "(y2 - y1) / (x2 - x1) AS slope",
        )
        .selectExpr(
            key,
            "bin_x",
            "bottom",
            "sign * (entry - exit) AS width",
            "y1 + least(slope * (entry - x1), slope * (exit - x1)) AS low",
            "y1 + greatest(slope * (entry - x1), slope * (exit - x1)) AS high",
        )
    )
    # Mean height of the edge above the cell's south boundary, with heights clamped to the cell height.
    mean_height = """coalesce(
        try_divide((upper - lower) * ((upper + lower) / 2 - bin_y) + (high - upper), high - low),
        low - bin_y)"""
    boundary_cells = (
        edges_by_column.selectExpr(
            "*", "explode(sequence(floor(low), floor(high))) AS bin_y"
        )
        .selectExpr(
            "*", "greatest(low, bin_y) AS lower", "least(high, bin_y + 1) AS upper"
        )
        .groupBy(key, "bin_x", "bottom", F.col("bin_y").alias("top"))
        .agg(
            F.expr(f"sum(width * {mean_height}) AS trapezoids"),
            F.expr("sum(if(bin_y = floor(low), width, 0)) AS bands"),
        )
    )
    return (
        boundary_cells.selectExpr(
            "*", "explode(sequence(least(bottom, top), top)) AS bin_y"
        )
        .groupBy(key, "bin_x", "bin_y")
        .agg(F.expr("sum(if(bin_y = top, trapezoids, bands)) AS part"))
    )
