"""Publish a JSON directory of all areas and serve lookups for maps and APIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics.areas import build_area_dimension, assign_parent_boroughs
from geoevents.analytics.score_store import score_history
from geoevents.functions.calendar import in_period_range
from geoevents.functions.geojson import to_multi_polygon
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.enrichment import build_borough_index
from geoevents.operators.scoring import SCORE_VALUES
from geoevents.sinks.served import get_current_version_path, new_version, write_json
from geoevents.workspace import materialize

SCORE_FIELDS_SCHEMA = (
    "period string, safety_score double, color string, crimes bigint, accidents bigint"
)
AREA_RECORD_SCHEMA = f"""
    area_id string, area_kind string, name string, parent string, {SCORE_FIELDS_SCHEMA},
    first_period string, stored_periods bigint,
    geometry struct<type string, coordinates array<array<array<array<double>>>>>, items array<struct<{SCORE_FIELDS_SCHEMA}>>
"""


class UnknownAreaError(LookupError):
    """Raised when an area ID matches no boundary and no stored score."""


def build_area_records(
    boroughs: ShapeLayer, zones: DataFrame, score_writes: DataFrame
) -> DataFrame:
    """Build one `AREA_RECORD_SCHEMA` row per area code, preferring boroughs, then usable zones, then scores.

    `zones` must be validated. They are deduplicated by code, keeping the lowest ID, and a zone's parent is the
    borough containing its centroid. Score columns come from the latest of `items` and are null if there is none.
    """
    usable_zones = materialize(zones.filter("usable AND zone_code IS NOT NULL"))
    deduped_zones = usable_zones.join(
        usable_zones.groupBy("zone_code").agg(F.min("zone_id").alias("zone_id")),
        "zone_id",
        "left_semi",
    )
    parents = assign_parent_boroughs(
        usable_zones.filter("status = 'ok'"), build_borough_index(boroughs)
    )
    zone_areas = deduped_zones.join(parents, "zone_id", "left").selectExpr(
        "zone_code AS area_id",
        "'zone' AS area_kind",
        "zone_name AS name",
        "borough_code AS parent",
        "polygons",
    )
    borough_areas = (
        build_area_dimension(boroughs)
        .withColumn("area_kind", F.lit("borough"))
        .select(zone_areas.columns)
    )
    boundary_areas = borough_areas.union(
        zone_areas.join(borough_areas, "area_id", "left_anti")
    )

    latest_score = F.element_at("items", -1)
    return (
        boundary_areas.join(score_history(score_writes), "area_id", "full")
        .select(
            *boundary_areas.drop("polygons").columns,
            *[latest_score[name].alias(name) for name in ("period", *SCORE_VALUES)],
            F.col("items")[0]["period"].alias("first_period"),
            F.zeroifnull("item_count").alias("stored_periods"),
            F.when(F.col("polygons").isNotNull(), to_multi_polygon()).alias("geometry"),
            F.coalesce("items", F.array()).alias("items"),
        )
        .fillna({"area_kind": "no_boundary"})
    )


@dataclass(frozen=True)
class AreaDirectory:
    """Versioned store for the output of `build_area_records`. Lookups return JSON strings."""

    spark: SparkSession
    folder: str

    def publish(self, records: DataFrame) -> None:
        with new_version(self.spark, self.folder) as version_path:
            write_json(records, version_path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AREA_RECORD_SCHEMA).json(
            get_current_version_path(self.spark, self.folder)
        )

    def areas(self) -> DataFrame:
        """Return one `json` string per area with its latest score, excluding geometry and history."""
        return self.read().drop("geometry", "items").select(_to_json_column("*"))

    def area(self, area_id: str) -> str:
        """Return one area with its geometry and latest score, which is null for an unscored area."""
        return self._answer(area_id, self.read().drop("items"), _to_json_column("*"))

    def history(
        self,
        area_id: str,
        first_period: str | None = None,
        last_period: str | None = None,
    ) -> str:
        """Return an area's scores for a range of months as {areaId, items}. `items` may be empty."""
        items = F.filter(
            "items",
            lambda item: in_period_range(item["period"], first_period, last_period),
        )
        return self._answer(
            area_id,
            self.read(),
            _to_json_column(F.col("area_id").alias("areaId"), items.alias("items")),
        )

    def _answer(self, area_id: str, records: DataFrame, json_column: Column) -> str:
        row = records.filter(F.col("area_id") == area_id).select(json_column).first()
        if row is None:
            raise UnknownAreaError(f"there is no area {area_id!r}")
        return row.json


def _to_json_column(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json")
