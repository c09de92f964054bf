"""Build Web Mercator vector tiles from shapes and points.

A *tile feature* is a row of `zoom`, `tile_x`, `tile_y`, `layer`, its geometry `commands`,
and any additional columns, which become its properties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.binding import bind, with_columns_once
from geoevents.functions.vector_tile import (
    EXTENT,
    encode_feature,
    encode_geometry,
    encode_layer,
    encode_value,
    concat_bytes,
    point_commands,
    polygon_commands,
)
from geoevents.operators.scoring import event_counts, summed_counts
from geoevents.workspace import repartition_for_parallelism

TILE_KEY = ("zoom", "tile_x", "tile_y")

# Shapes extend this far beyond the tile edges so that rendered outlines show no seams.
TILE_BUFFER = 64
# Events are aggregated into one marker per square of this many tile units, two pixels on a typical screen.
MARKER_SPACING = 32
# Entries in a layer's value table are deduplicated within batches of this many features.
FEATURES_PER_BATCH = 128

MAX_MERCATOR_LAT = 85.0511


def build_shape_features(
    shapes: DataFrame, layer: str, zooms: Sequence[int]
) -> DataFrame:
    """Return one tile feature per polygon, zoom level and overlapping tile, clipped to that tile.

    A polygon that collapses to zero area at a zoom level becomes a point at that level.
    """
    properties = shapes.drop("polygons").columns
    x, y = _project_mercator_sql("p.x", "p.y")
    polygons = shapes.withColumn("polygon", F.explode("polygons")).filter(
        "size(get(polygon, 0)) > 0"
    )
    per_zoom = polygons.select(
        *properties, "polygon", F.explode(F.lit(list(zooms))).alias("zoom")
    )
    projected = with_columns_once(
        per_zoom,
        polygon=F.expr(
            f"transform(polygon, r -> transform(r, p -> (rint({x}) AS x, rint({y}) AS y)))"
        ),
    )
    projected = with_columns_once(
        projected, is_speck=F.expr(f"{_shoelace_sql('polygon[0]')} = 0")
    )
    geometries = projected.withColumn(
        "polygon", F.expr("if(is_speck, array(array(polygon[0][0])), polygon)")
    )
    # Repartition so that the tile columns of a large polygon are clipped in different tasks.
    x_strips = repartition_for_parallelism(
        _explode_tile_strips(geometries, "x"), "tile_x", "polygon"
    )
    clipped = _clip_to_strip(
        _explode_tile_strips(_clip_to_strip(x_strips, "x"), "y"), "y"
    )

    point_fallback = point_commands(
        f"polygon[0][0].x % {EXTENT}", f"polygon[0][0].y % {EXTENT}"
    )
    commands = F.when(F.col("is_speck"), point_fallback).otherwise(
        polygon_commands("rings")
    )
    return (
        with_columns_once(clipped, rings=_tile_rings())
        .filter("is_speck OR rings IS NOT NULL")
        .select(
            *TILE_KEY,
            F.lit(layer).alias("layer"),
            commands.alias("commands"),
            *properties,
        )
    )


def build_event_features(
    events: DataFrame, layer: str, zooms: Sequence[int]
) -> DataFrame:
    """Return markers with `crimes` and `accidents` counts. Each event is counted once per zoom level."""
    x, y = _project_mercator_sql("lon", "lat")
    max_zoom_counts = (
        events.withColumn("zoom", F.lit(max(zooms)))
        .groupBy(
            F.expr(f"floor({x} / {MARKER_SPACING}) AS x"),
            F.expr(f"floor({y} / {MARKER_SPACING}) AS y"),
        )
        .agg(*event_counts())
    )
    marker_centres = [
        F.expr(
            f"(shiftright({axis}, {max(zooms)} - zoom) * 2 + 1) * {MARKER_SPACING // 2} AS {axis}"
        )
        for axis in "xy"
    ]
    return (
        max_zoom_counts.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", *marker_centres)
        .agg(*summed_counts())
        .withColumns({f"tile_{axis}": F.expr(f"{axis} div {EXTENT}") for axis in "xy"})
        .withColumn("commands", point_commands(f"x % {EXTENT}", f"y % {EXTENT}"))
        .select(
            *TILE_KEY, F.lit(layer).alias("layer"), "commands", "crimes", "accidents"
        )
    )


def assemble_tiles(features: DataFrame) -> DataFrame:
    """Return one row per tile key, with its feature count (`features`) and the encoded `tile`.

    Geometries and values are encoded map-side, so the single shuffle only moves the bytes that
    a client downloads as one file.
    """
    property_types = dict(features.drop(*TILE_KEY, "layer", "commands").dtypes)
    values = F.array(
        *[
            encode_value(F.col(name), dtype == "string")
            for name, dtype in property_types.items()
        ]
    )
    feature = F.struct(
        values.alias("values"), encode_geometry(F.col("commands")).alias("geometry")
    )
    layer_window = Window.partitionBy(*TILE_KEY, "layer")
    batches = (
        repartition_for_parallelism(
            features.select(*TILE_KEY, "layer", feature.alias("feature")), *TILE_KEY
        )
        .withColumn(
            "batch",
            F.floor(
                F.row_number().over(layer_window.orderBy("feature"))
                / FEATURES_PER_BATCH
            ),
        )
        .groupBy(*TILE_KEY, "layer", "batch")
        .agg(
            F.count("*").alias("features"),
            F.sort_array(F.collect_list("feature")).alias("members"),
        )
        .withColumn(
            "values",
            F.expr(
                "array_distinct(array_compact(cast(flatten(members.values) AS array<string>)))"
            ),
        )
        .withColumn(
            "earlier_values",
            F.sum(F.size("values")).over(layer_window.orderBy("batch"))
            - F.size("values"),
        )
    )

    def encode_with_tags(member: Column) -> Column:
        def build_tag(value: Column, key_index: Column) -> Column:
            value_index = (
                F.col("earlier_values")
                + F.array_position("values", value.cast("string"))
                - 1
            )
            return F.when(value.isNotNull(), F.array(key_index, value_index))

        return encode_feature(
            member["geometry"],
            F.flatten(F.array_compact(F.transform(member["values"], build_tag))),
        )

    def concat_parts(order_col: str, part: Column) -> list[Column]:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(order_col, part.alias("part")))
        )
        return [
            F.sum("features").alias("features"),
            concat_bytes(sorted_parts["part"]).alias("tile"),
        ]

    batch = F.concat(
        concat_bytes(F.transform("members", encode_with_tags)),
        concat_bytes(F.col("values")),
    )
    layer = encode_layer(F.col("layer"), list(property_types), F.col("tile"))
    return (
        batches.groupBy(*TILE_KEY, "layer")
        .agg(*concat_parts("batch", batch))
        .groupBy(*TILE_KEY)
        .agg(*concat_parts("layer", layer))
    )


def _project_mercator_sql(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL for a position in tile units from the map's north-west corner, at the row's `zoom`."""
    world_size = f"shiftleft({EXTENT}L, zoom)"
    clamped_lat = f"least(greatest({lat}, -{MAX_MERCATOR_LAT}D), {MAX_MERCATOR_LAT}D)"
    return (
        f"least(({lon} + 180) / 360 * {world_size}, {world_size} - 1)",
        f"((1 - asinh(tan(radians({clamped_lat}))) / pi()) / 2 * {world_size})",
    )


def _tile_rings() -> Column:
    """Return a clipped `polygon`'s rings with non-zero area, in tile units; null if its shell has zero area."""
    local_rings = f"""transform(polygon, r -> transform(r, p -> (
        int(rint(p.x) - tile_x * {EXTENT}) AS x, int(rint(p.y) - tile_y * {EXTENT}) AS y)))"""
    deduplicated = (
        f"transform({local_rings}, r -> filter(r, (p, i) -> p != r[(i + 1) % size(r)]))"
    )
    # The vector tile format distinguishes shells from holes by winding order (the sign of their area).
    oriented = F.expr(
        f"""transform({deduplicated}, (r, ring_no) ->
        CASE sign({_shoelace_sql("r")}) * if(ring_no = 0, 1, -1) WHEN 1 THEN r WHEN -1 THEN reverse(r) END)"""
    )
    return bind(
        oriented, lambda rings: F.when(rings[0].isNotNull(), F.array_compact(rings))
    )


def _shoelace_sql(ring: str) -> str:
    next_vertex = f"{ring}[(n + 1) % size({ring})]"
    terms = f"transform({ring}, (v, n) -> (v.x + {next_vertex}.x - 2 * {ring}[0].x) * ({next_vertex}.y - v.y))"
    return f"aggregate({terms}, 0D, (sum, term) -> sum + term)"


def _explode_tile_strips(polygons: DataFrame, axis: str) -> DataFrame:
    """Explode each `polygon` into one row per tile column or tile row that it spans."""
    first, last = (
        f"floor(array_{bound}(polygon[0].{axis}) / {EXTENT})"
        for bound in ("min", "max")
    )
    return polygons.withColumn(
        f"tile_{axis}", F.expr(f"explode(sequence({first}, {last}))")
    )


def _clip_to_strip(strips: DataFrame, axis: str) -> DataFrame:
    """Clip each `polygon` that extends beyond its strip, using the Sutherland-Hodgman algorithm."""
    tile_col = f"tile_{axis}"
    low = f"({tile_col} * {EXTENT} - {TILE_BUFFER})"
    high = f"({tile_col} * {EXTENT} + {EXTENT + TILE_BUFFER})"
    start, end = f"p.{axis}", f"q.{axis}"
    fraction = f"(side - {start}) / ({end} - {start})"
    # Each edge emits its start vertex if it is inside the strip, then its intersections with the strip bounds.
    clipped = f"""transform(polygon, r -> flatten(zip_with(
        r, concat(slice(r, 2, size(r)), slice(r, 1, 1)), (p, q) -> concat(
            if({start} BETWEEN {low} AND {high}, array(p), array()),
            transform(
                filter(if({start} < {end}, array({low}, {high}), array({high}, {low})),
                       side -> ({start} - side) * ({end} - side) < 0),
                side -> (p.x + (q.x - p.x) * {fraction} AS x, p.y + (q.y - p.y) * {fraction} AS y))))))"""
    is_within_strip = f"array_min(polygon[0].{axis}) >= {low} AND array_max(polygon[0].{axis}) <= {high}"
    return with_columns_once(
        strips, polygon=F.expr(f"if({is_within_strip}, polygon, {clipped})")
    )
