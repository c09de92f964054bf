"""Edge intersection detection, using a grid index to avoid comparing every pair of edges in a shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import bounding_box_columns, ring_edges

EDGES_PER_STRIP = 16
# Cells with more edges than this are subdivided into a finer grid.
DENSE_CELL_EDGES = 64
# Edges within this many degrees of a cell are assigned to it, so that intersecting edges still
# share a cell despite floating-point rounding.
TOLERANCE = 1e-12

BOXES_OVERLAP = """
    least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2) AND
    least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
"""


def orientation_sql(edge: str, x: str, y: str) -> str:
    """Return SQL that is positive if (x, y) is left of the edge, negative if right, and 0 if collinear."""
    e = edge
    return f"(({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1))"


def _straddles_sql(edge: str, other_edge: str) -> str:
    orientations = [
        orientation_sql(edge, f"{other_edge}.x{endpoint}", f"{other_edge}.y{endpoint}")
        for endpoint in (1, 2)
    ]
    return f"sign({orientations[0]}) * sign({orientations[1]}) < 0"


# Proper intersection: edges `a` and `b` share a single point that is not an endpoint of either.
EDGES_CROSS = f"{_straddles_sql('a', 'b')} AND {_straddles_sql('b', 'a')}"


def find_candidate_edge_pairs(outlines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return edge pairs (`a`, `b`) of the same outline whose bounding boxes overlap, in both orders.

    Only edges that `assign_edges_to_cells` puts in the same cell are compared. A pair that shares
    several cells is returned once per cell.
    """
    cells = (
        assign_edges_to_cells(outlines, key)
        .groupBy(*key, "coarse_cell", "cell")
        .agg(F.collect_list("edge").alias("edges"))
    )
    pairs = cells.withColumn("a", F.explode("edges")).withColumn(
        "b", F.explode("edges")
    )
    return pairs.filter(BOXES_OVERLAP).select(*key, "a", "b")


def assign_edges_to_cells(outlines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per `edge` and `cell` it passes through, so that intersecting edges share a cell.

    Each row of `outlines` has the `key` columns, `edges` and bounding box columns. The grid resolution
    grows with the outline's edge count. An outlier vertex or a distant island stretches the grid and
    concentrates most edges in a few cells, so those dense cells are subdivided a second time.
    """
    edges = outlines.selectExpr(
        *key,
        "0L AS cell",
        f"ceil(size(edges) / {EDGES_PER_STRIP}) AS splits",
        "min_lon AS west",
        "min_lat AS south",
        "max_lon - min_lon AS width",
        "max_lat - min_lat AS height",
        "edges",
    ).select("*", F.inline("edges"))
    coarse_cells = _split_cells(
        edges.drop("edges").filter("x1 != x2 OR y1 != y2")
    ).withColumn("coarse_cell", F.col("cell"))
    edge_count = F.count("*").over(Window.partitionBy(*key, "coarse_cell"))
    splits = F.expr(
        f"if(splits > {DENSE_CELL_EDGES}, ceil(splits / {EDGES_PER_STRIP}), 1)"
    )
    fine_cells = _split_cells(
        coarse_cells.withColumn("splits", edge_count).withColumn("splits", splits)
    )
    return fine_cells.selectExpr(
        *key, "coarse_cell", "cell", "struct(x1, y1, x2, y2) AS edge"
    )


def _split_cells(edges: DataFrame) -> DataFrame:
    """Subdivide each row's cell into a `splits` by `splits` grid, keeping the subcells its edge touches."""

    def explode_cell_range(low: str, high: str, origin: str, cell_size: str) -> Column:
        first = f"greatest(floor(({low} - {origin} - {TOLERANCE}) / {cell_size}), 0)"
        last = (
            f"least(floor(({high} - {origin} + {TOLERANCE}) / {cell_size}), splits - 1)"
        )
        return F.expr(
            f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"
        )

    def interpolate_y_sql(grid_x: str, fraction_if_vertical: int) -> str:
        fraction = f"coalesce(try_divide(west + {grid_x} * width - x1, x2 - x1), {fraction_if_vertical})"
        return f"y1 + (y2 - y1) * least(greatest({fraction}, 0), 1)"

    # Clip the edge to each grid column, so a diagonal edge gets only the cells it passes through.
    y_bounds = f"{interpolate_y_sql('(cell_x - 0.001)', 0)}, {interpolate_y_sql('(cell_x + 1.001)', 1)}"
    subcell_columns = {
        "cell": F.xxhash64("cell", "cell_x", "cell_y"),
        "west": F.expr("west + cell_x * width"),
        "south": F.expr("south + cell_y * height"),
    }
    return (
        edges.withColumns(
            {
                dimension: F.expr(f"{dimension} / splits + 1e-9")
                for dimension in ("width", "height")
            }
        )
        .withColumn(
            "cell_x",
            explode_cell_range("least(x1, x2)", "greatest(x1, x2)", "west", "width"),
        )
        .withColumn(
            "cell_y",
            explode_cell_range(
                f"least({y_bounds})", f"greatest({y_bounds})", "south", "height"
            ),
        )
        .withColumns(subcell_columns)
        .drop("cell_x", "cell_y")
    )


def find_self_intersecting_shapes(rings: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct IDs of shapes that have a ring in which two edges cross."""
    outlines = rings.filter(F.size("ring") > 3).withColumns(
        {"edges": ring_edges(), **bounding_box_columns("ring")}
    )
    pairs = find_candidate_edge_pairs(outlines, [id_column, "polygon_no", "ring_no"])
    return pairs.filter(EDGES_CROSS).select(id_column).distinct()
