"""Spatial reports on boroughs and zones: size, adjacency, overlap and event assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import explode_rings, ring_edges
from geoevents.operators.containment import ShapeLayer, ShapeIndex
from geoevents.operators.enrichment import (
    MATCHED_COLUMN,
    build_borough_index,
    enrich_with_match_flag,
)
from geoevents.operators.measures import compute_area_and_centroid
from geoevents.operators.nearest import find_nearest_shapes
from geoevents.operators.overlaps import compute_overlap_areas
from geoevents.operators.repair import repair_shapes
from geoevents.operators.scoring import event_counts
from geoevents.sources.boundaries import compute_area_ordinals
from geoevents.workspace import materialize

# Distances to a border below this tolerance are reported as zero.
BORDER_TOLERANCE_M = 0.01


def summarize_areas(boroughs: ShapeLayer) -> DataFrame:
    """Return each area's ordinal, code, name, polygon, ring and vertex counts, and bounding box."""
    return boroughs.shapes.join(
        compute_area_ordinals(boroughs), ["source", "position"]
    ).selectExpr(
        "area_ord",
        "borough_code",
        "borough_name",
        "bigint(size(polygons)) AS polygons",
        "bigint(size(flatten(polygons))) AS rings",
        "bigint(vertices) AS vertices",
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
    )


def build_area_dimension(boroughs: ShapeLayer) -> DataFrame:
    """Return one row per code, with its first feature's attributes and all its features' `polygons`."""
    feature = F.struct("source", "position", "borough_name", "parent", "polygons")
    return (
        boroughs.shapes.filter("borough_code IS NOT NULL")
        .groupBy(F.col("borough_code").alias("area_id"))
        .agg(F.sort_array(F.collect_list(feature)).alias("listed"))
        .selectExpr(
            "area_id",
            "listed[0].borough_name AS name",
            "listed[0].parent AS parent",
            "listed[0].source AS source",
            "bigint(size(listed)) AS features",
            "flatten(listed.polygons) AS polygons",
        )
    )


def with_event_totals(areas: DataFrame, events: DataFrame) -> DataFrame:
    """Add each area's `crimes` and `accidents` counts. Events are aggregated before the join."""
    totals = events.groupBy(F.col("borough_code").alias("area_id")).agg(*event_counts())
    return areas.join(totals, "area_id", "left").fillna(0, ["crimes", "accidents"])


def find_adjacent_areas(boroughs: ShapeLayer) -> DataFrame:
    """Return the (`area_id`, `neighbor_id`) pairs of areas that share an edge, in both directions."""
    shapes_with_code = boroughs.shapes.filter("borough_code IS NOT NULL")
    endpoints = [F.expr(f"struct(x{i} AS x, y{i} AS y)") for i in (1, 2)]
    codes_by_edge = (
        explode_rings(shapes_with_code, "borough_code")
        .select("borough_code", F.inline(ring_edges()))
        .filter(endpoints[0] != endpoints[1])
        .groupBy(F.least(*endpoints), F.greatest(*endpoints))
        .agg(F.sort_array(F.collect_set("borough_code")).alias("codes"))
    )
    return (
        codes_by_edge.select("codes")
        .filter(F.size("codes") > 1)
        .distinct()
        .withColumn("area_id", F.explode("codes"))
        .selectExpr("area_id", "explode(array_remove(codes, area_id)) AS neighbor_id")
        .distinct()
    )


def count_events_by_location(events: DataFrame) -> DataFrame:
    """Return each distinct event location with its `event_count`."""
    return events.groupBy("lat", "lon").agg(F.count("*").alias("event_count"))


def find_containing_areas(locations: DataFrame, boroughs: ShapeLayer) -> DataFrame:
    """Return one row per location and containing area. An `area_count` above 1 indicates an overlap."""
    matches = (
        build_borough_index(boroughs)
        .all_matches(locations, "area")
        .select(*locations.columns, "area.*")
    )
    location_window = Window.partitionBy("lat", "lon")
    return matches.join(compute_area_ordinals(boroughs), ["source", "position"]).select(
        "lat",
        "lon",
        "area_ord",
        "borough_code",
        "event_count",
        F.count("*").over(location_window).alias("area_count"),
        (F.col("area_ord") == F.min("area_ord").over(location_window)).alias(
            "is_first"
        ),
    )


def find_nearest_areas(locations: DataFrame, boroughs: ShapeLayer) -> DataFrame:
    """Return the nearest area and the distance to it for each location outside all areas."""
    enriched = enrich_with_match_flag(
        locations, build_borough_index(boroughs), grid=None
    )
    unmatched = enriched.filter(~F.col(MATCHED_COLUMN)).select(*locations.columns)
    shapes = boroughs.shapes.selectExpr(
        "(source, position, borough_code) AS shape", "polygons"
    )
    nearest = find_nearest_shapes(unmatched, shapes).select("*", "shape.*")
    return nearest.join(
        compute_area_ordinals(boroughs), ["source", "position"], "left"
    ).selectExpr(
        *locations.columns,
        "area_ord",
        "borough_code",
        f"if(distance_m < {BORDER_TOLERANCE_M}D, 0D, distance_m) AS distance_m",
    )


def reassign_boroughs(events: DataFrame, index: ShapeIndex) -> DataFrame:
    """Reassign enriched events using new boundaries, keeping the previous code as `old_code`."""
    with_old_code = events.withColumn("old_code", F.col("borough_code"))
    return enrich_with_match_flag(with_old_code, index, grid=None).drop(MATCHED_COLUMN)


def count_reassignments(reassigned: DataFrame) -> DataFrame:
    """Count events for each pair of old and new borough codes."""
    transitions = reassigned.groupBy(
        "old_code", F.col("borough_code").alias("new_code")
    )
    return transitions.agg(*event_counts()).withColumn(
        "moved", F.expr("NOT old_code <=> new_code")
    )


def assign_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `zone_id` and `zone_code` of the usable zone containing each point, preferring the lowest id."""
    layer = ShapeLayer.of(
        zones.filter("usable").select("zone_id", "zone_code", "polygons")
    )
    matched = layer.index("zone_id", "zone_code").with_first_match(points, "_zone")
    return matched.select("*", "_zone.*").drop("_zone")


def repaired_zones(zones: DataFrame) -> DataFrame:
    """Return every parsed zone with valid `polygons` and its `repair` status.

    The status is 'tidied' for a simple ring, which is at most closed and reoriented, and 'rebuilt' for
    other shapes. `polygons` is empty for a 'no_surface' zone and null for an 'unusable' one.
    """
    repaired = repair_shapes(zones.filter("usable"), "zone_id")
    return (
        zones.drop("polygons")
        .join(repaired, "zone_id", "left")
        .selectExpr(
            "zone_id",
            "zone_code",
            "zone_name",
            """CASE WHEN NOT usable THEN 'unusable' WHEN polygons IS NULL THEN 'no_surface'
                    WHEN rebuilt THEN 'rebuilt' ELSE 'tidied' END AS repair""",
            "if(usable, coalesce(polygons, array()), NULL) AS polygons",
        )
    )


def find_zone_overlaps(zones: DataFrame, min_overlap_m2: float) -> DataFrame:
    """Return zone pairs that overlap by at least `min_overlap_m2` after repair, with each zone's overlap ratio."""
    repaired = materialize(repair_shapes(zones.filter("usable"), "zone_id"))
    zone_areas = compute_area_and_centroid(repaired, "zone_id").select(
        "zone_id", "area_m2"
    )
    pairs = compute_overlap_areas(repaired, "zone_id").filter(
        F.col("overlap_m2") >= min_overlap_m2
    )
    return (
        pairs.join(zone_areas, "zone_id")
        .join(zone_areas.toDF("other", "other_m2"), "other")
        .selectExpr(
            "zone_id",
            "other AS other_zone_id",
            "overlap_m2",
            "least(overlap_m2 / area_m2, 1) AS zone_share",
            "least(overlap_m2 / other_m2, 1) AS other_share",
        )
    )


def assign_parent_boroughs(zones: DataFrame, index: ShapeIndex) -> DataFrame:
    """Return each zone's area and centroid, and the code of the borough containing that centroid."""
    zone_metrics = compute_area_and_centroid(zones, "zone_id")
    centroids = zone_metrics.selectExpr(
        "*", "centroid_lon AS lon", "centroid_lat AS lat"
    )
    return enrich_with_match_flag(centroids, index, grid=None).select(
        *zone_metrics.columns, "borough_code"
    )
