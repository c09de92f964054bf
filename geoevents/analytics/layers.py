"""Serving datasets for the web map and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.analytics.cells import group_by_cell
from geoevents.functions.calendar import midnight_utc, partition_period, week_start
from geoevents.functions.geojson import (
    to_feature_json,
    to_multi_polygon,
    bbox_to_polygon,
)
from geoevents.functions.grid import CITY_GRID, Grid, bin_id
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.scoring import SCORE_VALUES, event_counts, fill_gaps
from geoevents.profiles import BoundingBox
from geoevents.workspace import materialize_with_metrics


def to_canonical_events(events: DataFrame) -> DataFrame:
    """Convert enriched events to the canonical schema. The `id` depends only on the event key."""
    key = F.struct("dataset", "kind", "unit_code", "event_date", "lat", "lon")
    return events.select(
        F.sha2(F.to_json(key, {"ignoreNullFields": "false"}), 256).alias("id"),
        F.col("dataset").alias("source"),
        "kind",
        "unit_code",
        midnight_utc(F.col("event_date")).alias("occurred_at"),
        "lat",
        "lon",
        "year",
        "month",
        "borough_code",
        "borough_name",
        "bin_id",
    )


def area_layer(scores: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Return each area's latest score, with a GeoJSON `feature` containing the score and geometry."""
    latest_scores = scores.groupBy("area_id").agg(
        F.max(F.struct("period", *SCORE_VALUES)).alias("score")
    )
    feature = to_feature_json(
        to_multi_polygon(),
        areaId="area_id",
        name="name",
        period="period",
        safetyScore="safety_score",
        color="color",
        crimes="crimes",
        accidents="accidents",
    )
    return (
        latest_scores.select("area_id", "score.*")
        .join(area_dim, "area_id")
        .select("area_id", "name", "period", *SCORE_VALUES, feature.alias("feature"))
    )


def grid_layer(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return yearly counts per active cell, with its bounds and a GeoJSON `feature` for heat maps."""
    west = grid.lon_at(F.col("bin_x"))
    south = grid.lat_at(F.col("bin_y"))
    bounds = {
        "west": west,
        "south": south,
        "east": west + grid.size,
        "north": south + grid.size,
    }
    feature = to_feature_json(
        bbox_to_polygon(*bounds),
        binId="bin_id",
        year="year",
        crimes="crimes",
        accidents="accidents",
    )
    return (
        group_by_cell(events, grid, "year")
        .agg(*event_counts())
        .withColumns({"bin_id": bin_id(), **bounds})
        .select(
            "year", "bin_id", *bounds, "crimes", "accidents", feature.alias("feature")
        )
    )


def weekly_series(events: DataFrame, boroughs: ShapeLayer) -> DataFrame:
    """Return gap-filled weekly counts for every area, from the first event to the last."""
    keys = [
        F.col("borough_code").alias("area_id"),
        week_start(F.col("event_date")).alias("week_start"),
    ]
    counts, week_range = materialize_with_metrics(
        events.groupBy(keys).agg(*event_counts()),
        first=F.min(F.unix_date("week_start")),
        last=F.max(F.unix_date("week_start")),
    )
    epoch_days = F.sequence(
        F.lit(week_range["first"]).cast("int"),
        F.lit(week_range["last"]).cast("int"),
        F.lit(7),
    )
    week_starts = F.transform(epoch_days, lambda day: F.date_from_unix_date(day))
    return fill_gaps(counts, boroughs, "week_start", week_starts)


def filter_viewport(
    df: DataFrame, bbox: BoundingBox, first_period: str, last_period: str
) -> DataFrame:
    """Filter a month-partitioned table by bounding box and month range, pruning other partitions."""
    return df.filter(
        partition_period().between(first_period, last_period) & bbox.contains_point()
    )
