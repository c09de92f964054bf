"""Nearest-neighbour join from locations to shape boundaries, with no limit on the search radius."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    explode_rings,
    ring_edges,
)
from geoevents.workspace import materialize_with_metrics

EDGES_PER_CHAIN = 12
SPLITS_PER_SIDE = 6
FINEST_CELL_M = 1_000.0
TIE_TOLERANCE_M = 0.001


def find_nearest_shapes(locations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the nearest `shape` and the `distance_m` to its closest edge to each distinct location.

    `shapes` has the columns `shape` and `polygons`. Shapes within `TIE_TOLERANCE_M` of the minimum
    distance are tied, and the lowest `shape` value is chosen. Both added columns are null if no shape
    has any vertices.

    Boundaries are split into short edge chains. Starting from a single cell covering all locations,
    each occupied cell is repeatedly subdivided, keeping only the chains that could be nearest to some
    point in it. Each location is then compared only with the few chains left in its own cell.
    """
    projected_columns = {
        "_x": F.col("lon") * METRES_PER_DEGREE_LON,
        "_y": F.col("lat") * METRES_PER_DEGREE_LAT,
    }
    points, extent = materialize_with_metrics(
        locations.withColumns(projected_columns),
        west=F.expr("coalesce(min(_x), 0D)"),
        south=F.expr("coalesce(min(_y), 0D)"),
        side=F.expr("coalesce(greatest(max(_x) - min(_x), max(_y) - min(_y)), 0D) + 1"),
    )
    origin = (extent["west"], extent["south"])
    root_cell_size = extent["side"]
    depth = max(math.ceil(math.log(root_cell_size / FINEST_CELL_M, SPLITS_PER_SIDE)), 0)
    leaf_cell_size = root_cell_size / SPLITS_PER_SIDE**depth
    points = points.withColumns(
        {"_x": F.col("_x") - origin[0], "_y": F.col("_y") - origin[1]}
    )
    points = points.withColumns(
        {
            "cell_x": F.floor(F.col("_x") / leaf_cell_size),
            "cell_y": F.floor(F.col("_y") / leaf_cell_size),
        }
    )

    candidates = _build_edge_chains(shapes, origin).selectExpr(
        "*", "0 AS cell_x", "0 AS cell_y", "start AS landmark"
    )
    for remaining_levels in reversed(range(depth)):
        scale = SPLITS_PER_SIDE**remaining_levels
        occupied_cells = points.selectExpr(
            f"cell_x div {scale} AS sub_x", f"cell_y div {scale} AS sub_y"
        )
        candidates = _prune_candidates(
            candidates, occupied_cells.distinct(), leaf_cell_size * scale
        )

    distances = (
        points.join(candidates, ["cell_x", "cell_y"], "left")
        .filter(f"shape IS NULL OR {_may_be_nearest_sql('_x', '_y', 0.0)}")
        .select(*locations.columns, "shape", _distance_to_chain().alias("_gap"))
    )
    min_distance = F.min("_gap").over(Window.partitionBy(*locations.columns))
    return (
        distances.withColumn("_tied", F.col("_gap") <= min_distance + TIE_TOLERANCE_M)
        .groupBy(*locations.columns)
        .agg(
            F.expr("min(shape) FILTER (WHERE _tied) AS shape"),
            F.min("_gap").alias("distance_m"),
        )
    )


def _build_edge_chains(shapes: DataFrame, origin: tuple[float, float]) -> DataFrame:
    """Split rings into chains of consecutive `edges` with bounding boxes, in metres from `origin`."""
    x = f"p.x * {METRES_PER_DEGREE_LON}D - {origin[0]!r}D"
    y = f"p.y * {METRES_PER_DEGREE_LAT}D - {origin[1]!r}D"
    rings = explode_rings(shapes, "shape").filter(F.size("ring") > 0)
    return (
        rings.selectExpr(
            "shape", f"transform(ring, p -> struct({x} AS x, {y} AS y)) AS ring"
        )
        .select("shape", ring_edges().alias("edges"))
        .selectExpr(
            "shape",
            f"""explode(transform(sequence(1, size(edges), {EDGES_PER_CHAIN}),
                                  start -> slice(edges, start, {EDGES_PER_CHAIN}))) AS edges""",
        )
        .selectExpr(
            "*",
            "(edges[0].x1 AS x, edges[0].y1 AS y) AS start",
            "least(edges[0].x1, array_min(edges.x2)) AS west",
            "least(edges[0].y1, array_min(edges.y2)) AS south",
            "greatest(edges[0].x1, array_max(edges.x2)) AS east",
            "greatest(edges[0].y1, array_max(edges.y2)) AS north",
        )
    )


def _prune_candidates(
    candidates: DataFrame, subcells: DataFrame, cell_size: float
) -> DataFrame:
    """Propagate each cell's candidate chains to its subcells, dropping those that cannot be nearest.

    A subcell's `landmark` is the chain start point closest to its centre. It gives an upper bound on
    the distance to the nearest chain.
    """
    subcells_with_parent = subcells.selectExpr(
        "*",
        f"sub_x div {SPLITS_PER_SIDE} AS cell_x",
        f"sub_y div {SPLITS_PER_SIDE} AS cell_y",
    )
    centre_x = f"(cell_x + 0.5D) * {cell_size!r}D"
    centre_y = f"(cell_y + 0.5D) * {cell_size!r}D"
    closest_start = F.min_by(
        "start", F.expr(_hypot_sql(f"start.x - {centre_x}", f"start.y - {centre_y}"))
    )
    return (
        candidates.join(subcells_with_parent, ["cell_x", "cell_y"])
        .withColumns({"cell_x": F.col("sub_x"), "cell_y": F.col("sub_y")})
        .withColumn(
            "landmark", closest_start.over(Window.partitionBy("cell_x", "cell_y"))
        )
        # Allow a full diagonal: moving from the centre to a corner changes each distance by at most half.
        .filter(_may_be_nearest_sql(centre_x, centre_y, cell_size * math.sqrt(2)))
        .select(*candidates.columns)
    )


def _may_be_nearest_sql(x: str, y: str, margin: float) -> str:
    """Return SQL testing that a chain's bounding box is no farther from (x, y) than `landmark`.

    The comparison allows for `margin` and the tie tolerance.
    """
    box_distance = _hypot_sql(
        f"greatest(west - {x}, {x} - east, 0D)",
        f"greatest(south - {y}, {y} - north, 0D)",
    )
    landmark_distance = _hypot_sql(f"landmark.x - {x}", f"landmark.y - {y}")
    return f"{box_distance} <= {landmark_distance} + {margin + 2 * TIE_TOLERANCE_M!r}D"


def _distance_to_chain() -> Column:
    dx = "(e.x2 - e.x1)"
    dy = "(e.y2 - e.y1)"
    px = "(_x - e.x1)"
    py = "(_y - e.y1)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped_projections = (
        f"transform(edges, e -> least(greatest({projection}, 0D), 1D))"
    )
    distance = _hypot_sql(f"{px} - along * {dx}", f"{py} - along * {dy}")
    return F.expr(
        f"array_min(zip_with(edges, {clamped_projections}, (e, along) -> {distance}))"
    )


def _hypot_sql(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"
