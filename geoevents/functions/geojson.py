"""Parse labels and polygons from GeoJSON features, and serialize columns to GeoJSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoevents.functions.json_text import null_if_falsy, plain_text

# Property keys for an area's name and code, in order of precedence.
NAME_KEYS = ("name", "NOM", "nom")
FALLBACK_NAME_KEY = "borough"
CODE_KEYS = ("code", "ID", "id")

FEATURE_SCHEMA = (
    "properties map<string,string>, geometry struct<type:string,coordinates:string>"
)

_POSITION_PATTERN = r"\[[-+.\dE]++(?:,[-+.\dE]++)++\]"
_MULTI_POLYGON_PATTERN = rf"^\[(?:\[(?:\[(?:{_POSITION_PATTERN},?)*+\],?)*+\],?)*+\]\z"


def extract_area_labels(properties: Column) -> tuple[Column, Column]:
    """Return a feature's code and name. A missing code falls back to the name."""

    def first_truthy(keys: Sequence[str], default: Column) -> Column:
        return F.coalesce(*[null_if_falsy(properties[key]) for key in keys], default)

    name = first_truthy(NAME_KEYS, properties[FALLBACK_NAME_KEY])
    return plain_text(first_truthy(CODE_KEYS, name)), plain_text(name)


def is_polygonal(geometry: str = "geometry") -> Column:
    return F.expr(
        f"{geometry}.type IN ('Polygon', 'MultiPolygon') AND {geometry}.coordinates IS NOT NULL"
    )


def parse_polygons(geometry: str = "geometry") -> Column:
    """Parse a geometry into `polygons`, dropping altitudes; null if its nesting does not match its type."""
    coordinates_sql = f"""CASE {geometry}.type
        WHEN 'Polygon' THEN concat('[', {geometry}.coordinates, ']')
        WHEN 'MultiPolygon' THEN {geometry}.coordinates END"""
    polygons = F.expr(f"""
        transform(from_json({coordinates_sql}, 'array<array<array<array<double>>>>'), polygon ->
            transform(polygon, ring -> transform(ring, p -> struct(p[0] AS x, p[1] AS y))))
    """)
    return F.when(F.expr(coordinates_sql).rlike(_MULTI_POLYGON_PATTERN), polygons)


def to_multi_polygon(polygons: str = "polygons") -> Column:
    """Build a GeoJSON MultiPolygon, dropping polygons without a shell and closing every ring."""
    return F.expr(f"""
        struct('MultiPolygon' AS type,
            transform(filter({polygons}, polygon -> size(get(polygon, 0)) > 0), polygon ->
                transform(filter(polygon, ring -> size(ring) > 0), ring ->
                    transform(
                        if(ring[0] = element_at(ring, -1), ring, array_append(ring, ring[0])),
                        p -> array(p.x, p.y)))) AS coordinates)
    """)


def bbox_to_polygon(west: str, south: str, east: str, north: str) -> Column:
    """Convert a bounding box to a GeoJSON Polygon with a closed, counter-clockwise ring."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    ring = F.array(*[F.array(lon, lat) for lon, lat in corners])
    return F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates"))


def to_feature_json(geometry: Column, **properties: str) -> Column:
    """Serialize a GeoJSON Feature. Each keyword argument maps a property name to its source column."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(name).alias(key) for key, name in properties.items()]).alias(
            "properties"
        ),
        geometry.alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})
