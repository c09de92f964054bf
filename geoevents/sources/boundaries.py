"""Load borough boundaries from GeoJSON FeatureCollection documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.binding import with_columns_once
from geoevents.functions.geojson import (
    FEATURE_SCHEMA,
    extract_area_labels,
    is_polygonal,
    parse_polygons,
)
from geoevents.functions.json_text import parse_json, plain_text
from geoevents.operators.containment import ShapeLayer

HAS_VALID_COORDINATES = (
    "forall(flatten(flatten(polygons)), p -> abs(p.x) <= 180 AND abs(p.y) <= 90)"
)


def explode_features(documents: DataFrame) -> DataFrame:
    """Explode `file_content` into one row per feature, with `position`, marked JSON `text` and parsed `feature`."""
    document = F.coalesce(
        parse_json(F.col("file_content")), _raise_document_error("is not valid JSON")
    )
    feature_array = F.from_json(document, "features array<string>")["features"]
    features_df = documents.select(
        "*", F.posexplode(feature_array).alias("position", "text")
    ).drop("file_content")
    return with_columns_once(features_df, feature=F.from_json("text", FEATURE_SCHEMA))


def load_boroughs(documents: DataFrame, may_be_empty: bool = False) -> ShapeLayer:
    """The areas in documents (`file_path`, `file_content`): one per Polygon or MultiPolygon.

    Areas have `borough_code`, `borough_name`, `parent` and `polygons`, and are ordered by `source`
    (the document's path) and `position`. Codes may be null or repeat. Wrong boundaries would
    silently mislabel every event, so this fails on a document that is not JSON, on coordinates
    that are not nested degrees, and, unless it `may_be_empty`, if there is no area at all.
    """
    areas_df = (
        explode_features(documents)
        .select("file_path", "position", "feature.*")
        .filter(is_polygonal())
    )
    code, name = extract_area_labels(F.col("properties"))
    layer = ShapeLayer.of(
        with_columns_once(areas_df, polygons=parse_polygons()).select(
            F.col("file_path").alias("source"),
            "position",
            code.alias("borough_code"),
            name.alias("borough_name"),
            plain_text(F.col("properties")["parent"]).alias("parent"),
            F.when(
                F.col("polygons").isNull(),
                _raise_document_error("has malformed coordinates"),
            )
            .when(F.expr(HAS_VALID_COORDINATES), F.col("polygons"))
            .otherwise(
                _raise_document_error(
                    "has positions outside the range of WGS84 degrees"
                )
            )
            .alias("polygons"),
        )
    )
    if layer.shape_count == 0 and not may_be_empty:
        raise ValueError(
            "the boundary documents hold no Polygon or MultiPolygon feature"
        )
    return layer


def _raise_document_error(reason: str) -> Column:
    return F.raise_error(F.format_string(f"boundary document %s {reason}", "file_path"))


def compute_area_ordinals(boroughs: ShapeLayer) -> DataFrame:
    """Assign a zero-based global ordinal, `area_ord`, to each `source` and `position`.

    Areas are numbered within each document and then offset, so the unpartitioned window only
    processes one row per document.
    """
    areas_df = boroughs.shapes.select("source", "position")
    start_offset = F.sum("count").over(Window.orderBy("source")) - F.col("count")
    offsets_df = (
        areas_df.groupBy("source").count().select("source", start_offset.alias("start"))
    )
    index_in_document = (
        F.row_number().over(Window.partitionBy("source").orderBy("position")) - 1
    )
    return areas_df.join(offsets_df, "source").select(
        "source", "position", (F.col("start") + index_in_document).alias("area_ord")
    )
