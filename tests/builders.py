"""Builders for small test inputs. All locations, records and portal responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoevents.operators.containment import ShapeLayer
from geoevents.schemas import RAW_ACCIDENTS, RAW_CRIME
from geoevents.sources.boundaries import load_boroughs
from geoevents.workspace import create_local_df


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from sequences in column order, or from dicts whose missing columns become null."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark,
        [map(row.get, column_names) if isinstance(row, dict) else row for row in rows],
        schema,
    )


def crime(**changes: object) -> dict:
    """Build a valid raw crime record in the western borough of `two_boroughs`."""
    record = {
        "record_id": 1,
        "snapshot_date": date(2024, 3, 28),
        "categorie": "Vol",
        "quart": "jour",
    }
    location = {"pdq": "7", "latitude": "45.5", "longitude": "-73.7"}
    return {**record, "date": "2024-03-04", **location, **changes}


def accident(**changes: object) -> dict:
    """Build a valid raw accident record in the eastern borough of `two_boroughs`."""
    record = {"record_id": 1, "snapshot_date": date(2024, 3, 28), "gravite": "Grave"}
    location = {
        "cd_muncp": "66023",
        "mrc": "Montréal (66 )",
        "loc_lat": "45.5",
        "loc_long": "-73.5",
    }
    return {**record, "dt_accdn": "2024-03-04", **location, **changes}


def make_raw_crimes_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, RAW_CRIME)


def raw_accidents(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, RAW_ACCIDENTS)


def square(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(coordinates: object, kind: str = "Polygon", **properties: object) -> dict:
    geometry = {"type": kind, "coordinates": coordinates}
    return {"type": "Feature", "properties": properties or None, "geometry": geometry}


def make_feature_collection(features: Sequence[dict]) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_borough_layer(spark: SparkSession, *documents: str) -> ShapeLayer:
    rows = [(f"{index}.geojson", text) for index, text in enumerate(documents)]
    return load_boroughs(make_df(spark, rows, "file_path string, file_content string"))


TWO_BOROUGHS = make_feature_collection(
    [
        feature([square(-73.8, 45.4, -73.6, 45.6)], code="W", name="West"),
        feature([square(-73.6, 45.4, -73.4, 45.6)], code="E", name="East"),
    ]
)


def pull(pull_id: int, **changes: object) -> dict:
    """Build a pull for crime records whose file is a two-record CSV."""
    metadata = {
        "success": True,
        "result": {"url": "https://portal.example/files/all.csv"},
    }
    return {
        "pull_id": pull_id,
        "resource_id": f"resource-{pull_id}",
        "dataset_name": f"set{pull_id}",
        "prefix": "raw/crime",
        "pull_date": date(2024, 3, 28),
        "page_size": 2,
        "show_status": 200,
        "show_body": json.dumps(metadata),
        "file_content": "CATEGORIE,PDQ\nfrom file,1\nfrom file,2\n",
        **changes,
    }


def page(
    pull_id: int, offset: int, records: Sequence[dict] | None, **changes: object
) -> dict:
    body = json.dumps({"success": True, "result": {"records": records}})
    return {
        "pull_id": pull_id,
        "page_offset": offset,
        "http_status": 200,
        "page_body": body,
        **changes,
    }


def as_portal_record(record: dict) -> dict:
    excluded_fields = ("record_id", "snapshot_date")
    return {
        name.upper(): value
        for name, value in record.items()
        if name not in excluded_fields
    }
