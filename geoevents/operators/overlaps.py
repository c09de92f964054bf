"""Pairwise intersection areas of the shapes in a layer, computed without polygon clipping.

A shape is the signed sum of the regions below its edges: positive for westward edges and negative for
eastward edges. The intersection area of two shapes is therefore a sum over pairs of their edges, which
reduces to the vertical distances between them. The sum is continuous in every vertex, so shared
boundaries and touching corners need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    bounding_box_columns,
    polygon_edges,
)
from geoevents.operators.crossings import EDGES_PER_STRIP
from geoevents.operators.keys import HotKeySalter
from geoevents.workspace import materialize, materialize_with_metrics

BOXES_PER_SALT = 2_000


def compute_overlap_areas(shapes: DataFrame, key: str) -> DataFrame:
    """Compute `overlap_m2` for pairs of shapes whose bounding boxes overlap.

    Each pair is identified by `key` and `other`, where `other` is the greater key. The shapes must be
    valid, as returned by `repair_shapes`. Floating-point rounding may give shapes that only touch a
    tiny positive or negative overlap.
    """
    outlines = shapes.withColumn("positions", F.flatten(F.flatten("polygons"))).filter(
        "size(positions) > 2"
    )
    box = F.struct(
        F.col(key).alias("id"),
        F.size("positions").alias("vertices"),
        *bounding_box_columns("positions"),
    )
    grid_level = F.expr(
        "ceil(log2(greatest(max_lon - min_lon, max_lat - min_lat))) AS level"
    )
    outlines, metrics = materialize_with_metrics(
        outlines.withColumns(bounding_box_columns("positions")).select(
            box.alias("box"), grid_level, polygon_edges().alias("edges")
        ),
        levels=F.collect_set("level"),
    )
    pairs = materialize(
        _find_overlapping_boxes(outlines.drop("edges"), sorted(metrics["levels"]))
    )
    left_edges, right_edges = (
        _explode_edges_by_strip(pairs, outlines, id_column)
        for id_column in ("one", "other")
    )
    return (
        left_edges.withColumnRenamed("edge", "a")
        .join(
            right_edges.withColumnRenamed("edge", "b").hint("merge"),
            ["one", "other", "strip"],
        )
        .selectExpr(
            "*", "greatest(a.west, b.west) AS west", "least(a.east, b.east) AS east"
        )
        .filter("west < east")
        .groupBy(F.col("one").alias(key), "other")
        .agg(
            (
                F.sum(_signed_area_between_edges())
                * (METRES_PER_DEGREE_LON * METRES_PER_DEGREE_LAT / 2)
            ).alias("overlap_m2")
        )
    )


def _find_overlapping_boxes(boxes: DataFrame, levels: list[int]) -> DataFrame:
    """Return each pair of overlapping bounding boxes once, as `one` and `other`.

    `west` and `east` bound the pair's shared longitude range, and `strips` is the number of vertical
    strips to divide it into. Each box is indexed at the grid level whose cells are just larger than
    the box, and probes that level and all coarser ones.
    """

    def cell_index_sql(coordinate: str) -> str:
        return f"floor({coordinate} / pow(2, level))"

    def explode_cells(df: DataFrame, box_column: str) -> DataFrame:
        for axis in ("lon", "lat"):
            first = cell_index_sql(f"{box_column}.min_{axis}")
            last = cell_index_sql(f"{box_column}.max_{axis}")
            df = df.withColumn(
                f"cell_{axis}", F.expr(f"explode(sequence({first}, {last}))")
            )
        return df

    exploded_levels = F.explode(F.lit(levels).cast("array<bigint>")).alias("level")
    probe_boxes = boxes.select(
        F.col("box").alias("a"), F.col("level").alias("own"), exploded_levels
    ).filter("level >= own")
    indexed_boxes = explode_cells(boxes.withColumnRenamed("box", "b"), "b")
    pairs = HotKeySalter(
        explode_cells(probe_boxes, "a"),
        ["level", "cell_lon", "cell_lat"],
        BOXES_PER_SALT,
    ).join(indexed_boxes)
    for axis in ("lon", "lat"):
        overlap_start = f"greatest(a.min_{axis}, b.min_{axis})"
        pairs = pairs.filter(
            f"{overlap_start} < least(a.max_{axis}, b.max_{axis}) AND cell_{axis} = {cell_index_sql(overlap_start)}"
        )
    return pairs.filter("own < level OR a.id < b.id").selectExpr(
        "least(a.id, b.id) AS one",
        "greatest(a.id, b.id) AS other",
        "greatest(a.min_lon, b.min_lon) AS west",
        "least(a.max_lon, b.max_lon) AS east",
        f"ceil(least(a.vertices, b.vertices) / {EDGES_PER_STRIP}) AS strips",
    )


def _explode_edges_by_strip(
    pairs: DataFrame, outlines: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per pair, edge and strip, for the shape identified by `id_column`.

    Each edge's `west` and `east` bounds are clipped to the strip.
    """

    def strip_index_sql(x: str) -> str:
        return f"least(greatest(floor(({x} - west) / (east - west) * strips), 0), strips - 1)"

    def strip_start_sql(strip: str) -> str:
        return f"west + (east - west) * ({strip}) / strips"

    return (
        pairs.join(outlines, F.col(id_column) == F.col("box.id"))
        .select(*pairs.columns, F.inline("edges"))
        .filter("least(x1, x2) < east AND greatest(x1, x2) > west AND x1 != x2")
        .withColumn(
            "strip",
            F.expr(
                f"explode(sequence({strip_index_sql('x1')}, {strip_index_sql('x2')}))"
            ),
        )
        .selectExpr(
            "one",
            "other",
            "strip",
            f"""struct(x1, y1, x2, y2, greatest(least(x1, x2), {strip_start_sql("strip")}) AS west,
                       least(greatest(x1, x2), {strip_start_sql("strip + 1")}) AS east) AS edge""",
        )
    )


def _signed_area_between_edges() -> Column:
    """Compute the area between edges `a` and `b` from `west` to `east`, positive if their directions oppose."""

    def vertical_gap_at(x: str) -> Column:
        rise_a, rise_b = (
            f"({e}.y2 - {e}.y1) * ({x} - {e}.x1) / ({e}.x2 - {e}.x1)" for e in "ab"
        )
        return F.expr(f"a.y1 - b.y1 + {rise_a} - {rise_b}")

    west_gap = vertical_gap_at("west")
    east_gap = vertical_gap_at("east")
    abs_gap_sum = F.abs(west_gap) + F.abs(east_gap)
    mean_gap = (
        F.when(
            west_gap * east_gap < 0,
            (west_gap * west_gap + east_gap * east_gap) / abs_gap_sum,
        ).otherwise(abs_gap_sum)
        / 2
    )
    return mean_gap * F.expr("(east - west) * sign(a.x2 - a.x1) * sign(b.x1 - b.x2)")
