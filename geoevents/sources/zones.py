"""Parse and validate a large zone layer stored as one GeoJSON feature per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import with_columns_once
from geoevents.functions.geojson import (
    FEATURE_SCHEMA,
    extract_area_labels,
    parse_polygons,
)
from geoevents.functions.geometry import explode_rings
from geoevents.functions.json_text import is_object, parse_json
from geoevents.operators.crossings import find_self_intersecting_shapes
from geoevents.sources.boundaries import HAS_VALID_COORDINATES
from geoevents.workspace import materialize

# Checks for at least three distinct positions in linear time; `array_distinct` is not linear on structs.
_HAS_THREE_POSITIONS = """exists(array(filter(ring, p -> p != ring[0])),
                                 others -> exists(others, p -> p != others[0]))"""
_STATUS = f"""CASE
    WHEN NOT readable THEN 'unreadable'
    WHEN polygons IS NULL THEN 'not_polygon'
    WHEN NOT {HAS_VALID_COORDINATES} THEN 'out_of_range'
    WHEN size(flatten(flatten(polygons))) = 0 THEN 'empty'
    WHEN exists(flatten(polygons), ring -> NOT {_HAS_THREE_POSITIONS}) THEN 'degenerate'
    ELSE 'ok' END"""
_UNUSABLE_STATUSES = ("unreadable", "not_polygon", "out_of_range")


def parse_zones(features: DataFrame) -> DataFrame:
    """Parse (`zone_id`, `feature`) rows into labels, `polygons`, `status` and `usable`.

    Returns one row per zone, without a shuffle. Self-intersecting rings still get the status 'ok';
    use `check_zones` to detect them.
    """
    documents = with_columns_once(features, document=parse_json(F.col("feature")))
    parsed_df = with_columns_once(
        documents, feature=F.from_json("document", FEATURE_SCHEMA)
    ).select(
        "zone_id",
        "feature.*",
        is_object(F.col("document")).eqNullSafe(True).alias("readable"),
    )
    polygons_df = with_columns_once(parsed_df, polygons=parse_polygons())
    code, name = extract_area_labels(F.col("properties"))
    return with_columns_once(polygons_df, status=F.expr(_STATUS)).select(
        "zone_id",
        code.alias("zone_code"),
        name.alias("zone_name"),
        "status",
        (~F.col("status").isin(*_UNUSABLE_STATUSES)).alias("usable"),
        "polygons",
    )


def check_zones(features: DataFrame) -> DataFrame:
    """Parse zones like `parse_zones`, setting the status to 'self_crossing' if a ring self-intersects."""
    zones = materialize(parse_zones(features))
    rings = explode_rings(zones.filter("status = 'ok'"), "zone_id")
    defects = find_self_intersecting_shapes(rings, "zone_id").withColumn(
        "defect", F.lit("self_crossing")
    )
    zones_with_defects = zones.join(defects, "zone_id", "left")
    return zones_with_defects.withColumn("status", F.coalesce("defect", "status")).drop(
        "defect"
    )
