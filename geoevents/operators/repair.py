"""Repair arbitrary shapes into valid polygons that contain the same points.

In the result, no ring crosses itself or another, no two polygons overlap, every hole lies inside its
shell, shells are counter-clockwise and holes clockwise. Spikes and zero-area rings are removed.

Spark splits the edges at every intersection and keeps the segments that have the interior on exactly
one side. Only the last step, linking those segments into rings, runs in Python, and only for shapes
that are not already a single simple ring.
"""

from __future__ import annotations

import cmath
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import (
    POLYGONS_TYPE,
    bounding_box_columns,
    explode_rings,
    ring_edges,
    ring_moments,
    polygon_edges,
)
from geoevents.operators.crossings import (
    EDGES_CROSS,
    EDGES_PER_STRIP,
    find_candidate_edge_pairs,
    orientation_sql,
)
from geoevents.workers import register_pickle_by_value
from geoevents.workspace import materialize

register_pickle_by_value(__name__)

# Intersections are rounded to about 0.01 mm so that three edges through one point get the same coordinates.
INTERSECTION_DIGITS = 10

_DEDUPLICATED_POLYGONS = """transform(polygons, polygon -> transform(polygon, ring ->
    filter(ring, (p, i) -> p != ring[(i + 1) % size(ring)])))"""
_IS_SINGLE_LOOP = """size(flatten(polygons)) = 1
    AND size(array_distinct(transform(positions, p -> xxhash64(p)))) = size(positions)"""


def repair_shapes(shapes: DataFrame, key: str) -> DataFrame:
    """Return `key`, the valid `polygons` and a `rebuilt` flag for each shape with non-zero area."""
    cleaned = shapes.select(key, F.expr(_DEDUPLICATED_POLYGONS).alias("polygons"))
    cleaned = cleaned.withColumn("positions", F.flatten(F.flatten("polygons"))).filter(
        "size(positions) > 2"
    )
    cleaned = materialize(cleaned.withColumns(bounding_box_columns("positions")))
    intersections = materialize(_cuts(cleaned, key))

    classified = cleaned.join(
        intersections.select(key, F.lit(True).alias("is_cut")).distinct(), key, "left"
    )
    classified = classified.withColumn(
        "is_simple", F.expr(f"is_cut IS NULL AND {_IS_SINGLE_LOOP}")
    )

    is_clockwise = ring_moments("positions")["area"] < 0
    shell = F.when(is_clockwise, F.reverse("positions")).otherwise(F.col("positions"))
    simple = classified.filter("is_simple").select(
        key, F.array(F.array(shell)).alias("polygons")
    )

    boundary_edges = _extract_boundary_edges(
        _split_at_intersections(classified.filter("NOT is_simple"), intersections, key),
        key,
    )
    rebuilt = boundary_edges.groupBy(key).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )
    return simple.withColumn("rebuilt", F.lit(False)).unionByName(
        rebuilt.select(
            key,
            _link_edges(F.col("edges")).alias("polygons"),
            F.lit(True).alias("rebuilt"),
        )
    )


def _cuts(shapes: DataFrame, key: str) -> DataFrame:
    """Find the `points` where other edges cross or touch each `edge` between its endpoints."""
    pairs = find_candidate_edge_pairs(
        shapes.withColumn("edges", polygon_edges()), [key]
    )

    # Both edges of a pair must get an identical point, so always interpolate along the one that sorts first.
    start_side = orientation_sql("other", "one.x1", "one.y1")
    end_side = orientation_sql("other", "one.x2", "one.y2")
    x, y = (
        f"round(one.{axis}1 + (one.{axis}2 - one.{axis}1) * {start_side} / ({start_side} - {end_side}), "
        f"{INTERSECTION_DIGITS})"
        for axis in "xy"
    )
    starts_on_edge = f"""{orientation_sql("a", "b.x1", "b.y1")} = 0
        AND (b.x1 - a.x1) * (b.x1 - a.x2) + (b.y1 - a.y1) * (b.y1 - a.y2) < 0"""
    point = f"""CASE WHEN {EDGES_CROSS} THEN ({x} AS x, {y} AS y)
                     WHEN {starts_on_edge} THEN (b.x1 AS x, b.y1 AS y) END"""
    return (
        pairs.filter(f"({EDGES_CROSS}) OR ({starts_on_edge})")
        .selectExpr("*", "least(a, b) AS one", "greatest(a, b) AS other")
        .groupBy(key, F.col("a").alias("edge"))
        .agg(F.expr(f"collect_set({point}) AS points"))
    )


def _split_at_intersections(
    shapes: DataFrame, intersections: DataFrame, key: str
) -> DataFrame:
    """Split every ring's edges at their intersection points. Each `segment` is oriented northwards."""
    rings = explode_rings(shapes, key)
    split_points = """array_distinct(concat(
        array((edge.x1 AS x, edge.y1 AS y)),
        array_sort(transform(coalesce(points, array()),
                             p -> (hypot(p.x - edge.x1, p.y - edge.y1) AS along, p AS stop))).stop,
        array((edge.x2 AS x, edge.y2 AS y))))"""
    return (
        rings.withColumn("edge", F.explode(ring_edges()))
        .drop("ring")
        .join(intersections, [key, "edge"], "left")
        .withColumn("stops", F.expr(split_points))
        .select("*", F.inline(F.slice(ring_edges("stops"), 1, F.size("stops") - 1)))
        .selectExpr(
            key,
            "polygon_no",
            "ring_no",
            f"if(y1 < y2 OR (y1 = y2 AND x1 > x2), (x1, y1, x2, y2), {_reverse_edge_sql('')}) AS segment",
        )
    )


def _extract_boundary_edges(segments: DataFrame, key: str) -> DataFrame:
    """Return the shape's boundary segments, each as an `edge` with the interior on its left.

    A ray cast east from a segment's midpoint determines which rings enclose its right side. The rings
    that include the segment itself determine how its left side differs.
    """
    with_strips = _assign_strips(segments, key)
    midpoints = with_strips.selectExpr(
        key,
        "segment",
        "(segment.x1 + segment.x2) / 2 AS x",
        "(segment.y1 + segment.y2) / 2 AS y",
        "middle_strip AS strip",
    ).distinct()
    strip_edges = with_strips.selectExpr(
        key,
        "polygon_no",
        "ring_no",
        "segment AS e",
        "explode(sequence(first_strip, last_strip)) AS strip",
    )
    ray_crosses_edge = "if(e.y1 <= y AND y < e.y2, x < (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1) + e.x1, false)"
    sides = ("to_left", "to_right")
    segment_key = [key, "strip", "segment"]
    return (
        midpoints.join(strip_edges.hint("merge"), [key, "strip"])
        .filter(f"e = segment OR {ray_crosses_edge}")
        .groupBy(*segment_key, "polygon_no", "ring_no")
        .agg(
            F.expr("count(*) % 2 = 1 AS to_left"),
            F.expr("count_if(e != segment) % 2 = 1 AS to_right"),
        )
        .groupBy(*segment_key, "polygon_no")
        .agg(*[F.expr(f"max(if({side}, ring_no, -1)) = 0 AS {side}") for side in sides])
        .groupBy(segment_key)
        .agg(*[F.bool_or(side).alias(side) for side in sides])
        .filter("to_left != to_right")
        .selectExpr(
            key, f"if(to_left, segment, {_reverse_edge_sql('segment.')}) AS edge"
        )
    )


def _assign_strips(segments: DataFrame, key: str) -> DataFrame:
    """Add the horizontal strip indexes of each segment's endpoints and midpoint.

    Strip boundaries are quantiles of a shape's y coordinates, so outlier vertices do not cause skew.
    If a ring traverses a segment twice, the two occurrences cancel out.
    """
    y_coords = "posexplode(array(segment.y1, (segment.y1 + segment.y2) / 2, segment.y2)) AS (along, y)"
    strip = F.floor(
        F.dense_rank().over(Window.partitionBy(key).orderBy("y"))
        / (2 * EDGES_PER_STRIP)
    )
    return materialize(
        segments.selectExpr("*", y_coords)
        .withColumn("strip", strip)
        .groupBy(*segments.columns)
        .agg(
            F.min("strip").alias("first_strip"),
            F.expr("max(strip) FILTER (WHERE along = 1) AS middle_strip"),
            F.max("strip").alias("last_strip"),
            F.expr("count_if(along = 1) AS passes"),
        )
        .filter("passes % 2 = 1")
    )


def _reverse_edge_sql(prefix: str) -> str:
    return f"({prefix}x2 AS x1, {prefix}y2 AS y1, {prefix}x1 AS x2, {prefix}y1 AS y2)"


def _link_edges(edges: Column) -> Column:
    @F.arrow_udf(POLYGONS_TYPE)
    def build_polygons(boundaries: pa.Array) -> pa.Array:
        point_type = pa.struct({"x": pa.float64(), "y": pa.float64()})
        shapes = [
            [
                [[(p.real, p.imag) for p in ring] for ring in polygon]
                for polygon in _group_rings_into_polygons(_rings(edges))
            ]
            for edges in boundaries.to_pylist()
        ]
        return pa.array(shapes, pa.list_(pa.list_(pa.list_(point_type))))

    return build_polygons(edges)


def _rings(edges: list[dict]) -> Iterator[list[complex]]:
    """Traverse the edges, taking the leftmost turn at each junction, and yield each cycle as a ring."""
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[complex(edge["x1"], edge["y1"])].append(
            complex(edge["x2"], edge["y2"])
        )
    unvisited = {
        (start, end): None for start, ends in adjacency.items() for end in ends
    }
    for start, end in list(unvisited):
        path = {start: 0}
        while (start, end) in unvisited:
            del unvisited[start, end]
            if end in path:
                cycle = [path.popitem()[0] for _ in range(len(path) - path[end])]
                yield cycle[::-1]
            path[end] = len(path)
            next_by_angle = {
                cmath.phase((vertex - end) / (end - start)): vertex
                for vertex in adjacency[end]
            }
            start, end = end, next_by_angle.get(max(next_by_angle, default=None))


def _group_rings_into_polygons(
    rings: Iterator[list[complex]],
) -> list[list[list[complex]]]:
    """Group rings into polygons, assigning each hole to the smallest shell that contains it.

    Only rounding can leave a hole without a shell. Such a hole removes no area, so it is dropped.
    """
    rings_by_area = sorted(
        ((_area(ring), ring) for ring in rings), key=lambda pair: pair[0]
    )
    polygons = [[ring] for area, ring in rings_by_area if area > 0]
    for hole in (ring for area, ring in rings_by_area if area < 0):
        test_point = (hole[0] + hole[1]) / 2
        next(
            (
                polygon
                for polygon in polygons
                if _ring_contains_point(polygon[0], test_point)
            ),
            [],
        ).append(hole)
    return polygons[::-1]


def _area(ring: list[complex]) -> float:
    return (
        sum(
            ((p - ring[0]).conjugate() * (q - ring[0])).imag
            for p, q in zip(ring, ring[1:])
        )
        / 2
    )


def _ring_contains_point(ring: list[complex], point: complex) -> bool:
    edges = zip(ring, [*ring[1:], ring[0]])
    return (
        sum(cmath.phase((p - point).conjugate() * (q - point)) for p, q in edges)
        > cmath.pi
    )
