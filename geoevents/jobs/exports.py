"""Export the data model tables and the files used by maps and dashboards.

Each export returns the rows it wrote without recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.analytics import layers
from geoevents.analytics.areas import build_area_dimension, repaired_zones
from geoevents.functions.geojson import to_multi_polygon
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.operators.cleaning import to_event_schema
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.tiling import (
    assemble_tiles,
    build_event_features,
    build_shape_features,
)
from geoevents.profiles import ACCIDENTS, CRIME, EventProfile
from geoevents.sinks.served import write_feature_collection, write_features, write_json
from geoevents.sinks.tables import Table
from geoevents.workspace import materialize

# Maps each dataset to its data model table and that table's name for the `kind` column.
MODEL_TABLES = {
    CRIME.name: ("incidents", "category"),
    ACCIDENTS.name: ("accidents", "severity"),
}

# Zoom levels, from city-wide to street level.
MAP_ZOOMS = (10, 12, 14)


def export_events(enriched: DataFrame, profile: EventProfile, output: str) -> DataFrame:
    """Overwrite the dataset's monthly table under `output` with its canonical events."""
    table_name, kind_column = MODEL_TABLES[profile.name]
    table = Table(enriched.sparkSession, f"{output}/{table_name}")
    table.replace(
        layers.to_canonical_events(
            to_event_schema(enriched, profile)
        ).withColumnRenamed("kind", kind_column)
    )
    return table.read().withColumnRenamed(kind_column, "kind")


def export_areas(boroughs: ShapeLayer, output: str) -> DataFrame:
    """Overwrite `output` with the area dimension table, storing `geometry` as a GeoJSON string."""
    geometry_columns = {
        "geometry": F.to_json(to_multi_polygon()),
        "polygons": F.size("polygons").cast("bigint"),
    }
    table = Table(boroughs.shapes.sparkSession, output, partition_by=())
    table.replace(build_area_dimension(boroughs).withColumns(geometry_columns))
    return table.read()


def export_area_layer(
    scores: DataFrame, boroughs: ShapeLayer, folder: str
) -> DataFrame:
    """Overwrite `folder` with a single FeatureCollection of the boroughs and their latest scores."""
    layer = materialize(layers.area_layer(scores, build_area_dimension(boroughs)))
    write_feature_collection(layer, folder)
    return layer


def export_grid_layer(
    events: DataFrame, folder: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Overwrite `folder` with newline-delimited heat map features, partitioned by year."""
    layer = materialize(layers.grid_layer(events, grid))
    write_features(layer, folder, partition_by=["year"])
    return layer


def export_weekly_series(
    events: DataFrame, boroughs: ShapeLayer, folder: str
) -> DataFrame:
    """Overwrite `folder` with one JSON document {areaId, weeks} per area."""
    series = materialize(layers.weekly_series(events, boroughs))
    weeks = F.expr(
        "sort_array(collect_list((week_start AS weekStart, crimes, accidents))) AS weeks"
    )
    write_json(series.groupBy(F.col("area_id").alias("areaId")).agg(weeks), folder)
    return series


def export_map_tiles(
    events: DataFrame,
    boroughs: ShapeLayer,
    zones: DataFrame,
    output: str,
    zooms: Sequence[int] = MAP_ZOOMS,
) -> DataFrame:
    """Overwrite `output` with a table of vector tiles containing the boroughs, zones and events layers.

    `zones` holds parsed zones, whose geometries are repaired before tiling.
    """
    borough_shapes = boroughs.shapes.selectExpr(
        "borough_code AS code", "borough_name AS name", "polygons"
    )
    zone_shapes = repaired_zones(materialize(zones)).selectExpr(
        "zone_id AS id", "zone_code AS code", "zone_name AS name", "polygons"
    )
    features = build_event_features(events, "events", zooms)
    for layer_name, shapes in (("boroughs", borough_shapes), ("zones", zone_shapes)):
        features = features.unionByName(
            build_shape_features(shapes, layer_name, zooms), allowMissingColumns=True
        )
    table = Table(events.sparkSession, output, partition_by=("zoom",))
    table.replace(assemble_tiles(features))
    return table.read()


def export_history(history: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with one JSON document {areaId, items} per row of `score_history`."""
    materialized_history = materialize(history)
    write_json(
        materialized_history.select(F.col("area_id").alias("areaId"), "items"), folder
    )
    return materialized_history
