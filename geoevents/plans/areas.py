"""Queries on the borough and zone layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics import areas
from geoevents.functions.calendar import MONTH_COLUMNS
from geoevents.functions.geojson import to_multi_polygon
from geoevents.jobs.exports import export_areas
from geoevents.operators.enrichment import build_borough_index
from geoevents.operators.measures import compute_cell_shares
from geoevents.operators.simplify import simplify_rings
from geoevents.plans.inputs import InputTables
from geoevents.profiles import CRIME
from geoevents.sinks.tables import Table
from geoevents.sources.zones import check_zones, parse_zones
from geoevents.workspace import materialize, new_scratch_path


def load_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the areas from the current boundary files, in order, with their labels and bounds."""
    return areas.summarize_areas(InputTables(spark, data_dir).boroughs)


def area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the area dimension and return each area code's name, parent, provenance and event totals."""
    inputs = InputTables(spark, data_dir)
    dimension = export_areas(inputs.boroughs, new_scratch_path(spark, "areas"))
    return areas.with_event_totals(dimension.drop("geometry"), inputs.enriched_events())


def boundary_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign all events using the revised boundaries and count reassignments between boroughs."""
    inputs = InputTables(spark, data_dir)
    table = Table(
        spark, new_scratch_path(spark, "relabelled"), ("dataset", *MONTH_COLUMNS)
    )
    table.replace(
        areas.reassign_boroughs(
            inputs.enriched_events(), build_borough_index(inputs.layer("revised"))
        )
    )
    return areas.count_reassignments(table.read())


def points_within_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event location to every area that contains it, revealing where areas overlap."""
    inputs = InputTables(spark, data_dir)
    return areas.find_containing_areas(
        areas.count_events_by_location(inputs.events()), inputs.boroughs
    )


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest borough and its distance for each event location outside all boroughs."""
    inputs = InputTables(spark, data_dir)
    return areas.find_nearest_areas(
        areas.count_events_by_location(inputs.events()), inputs.boroughs
    )


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's labels, geometry validation status, and whether it is usable in joins."""
    vertex_count = F.expr(
        "if(usable, bigint(size(flatten(flatten(polygons)))), NULL) AS vertices"
    )
    zones = check_zones(InputTables(spark, data_dir).zone_features())
    return zones.select(
        "zone_id", "zone_code", "zone_name", "status", "usable", vertex_count
    )


def repair_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone as a valid GeoJSON MultiPolygon covering the same area, with the repair applied."""
    zones = materialize(parse_zones(InputTables(spark, data_dir).zone_features()))
    geometry = F.when(F.col("polygons").isNotNull(), F.to_json(to_multi_polygon()))
    geometry_columns = {
        "geometry": geometry,
        "polygons": F.array_size("polygons").cast("bigint"),
    }
    return areas.repaired_zones(zones).withColumns(geometry_columns)


def zone_overlaps(
    spark: SparkSession, data_dir: str, min_m2: float = 0.01
) -> DataFrame:
    """Find overlapping zones and their intersection area, where `assign_zones` picks the first zone."""
    return areas.find_zone_overlaps(
        parse_zones(InputTables(spark, data_dir).zone_features()), min_m2
    )


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crime to its zone, using a zone layer whose size scales with the data."""
    inputs = InputTables(spark, data_dir)
    crimes = inputs.curated(CRIME).select(CRIME.key)
    return areas.assign_zones(crimes, parse_zones(inputs.zone_features()))


def zone_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid zone's area and centroid, and the borough that contains the centroid."""
    inputs = InputTables(spark, data_dir)
    return areas.assign_parent_boroughs(inputs.sound_zones(), inputs.index)


def zone_cell_weights(
    spark: SparkSession, data_dir: str, min_share: float = 1e-4
) -> DataFrame:
    """Compute the share of each valid zone in each grid cell, for areal interpolation of counts."""
    zones = materialize(
        InputTables(spark, data_dir).sound_zones().select("zone_id", "polygons")
    )
    return compute_cell_shares(zones, "zone_id", min_share).withColumnRenamed(
        "share", "zone_share"
    )


def simplify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each valid zone for web maps with a 10 m tolerance and return the retained vertices."""
    return simplify_rings(InputTables(spark, data_dir).sound_zones(), "zone_id")
