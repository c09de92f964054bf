"""Enrich points with their borough and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.operators.containment import ShapeLayer, ShapeIndex
from geoevents.profiles import WORLD_BOX

# Flag column that is true if any area contains the point, even an area with null labels.
MATCHED_COLUMN = "_matched"


def build_borough_index(boroughs: ShapeLayer) -> ShapeIndex:
    """Build a spatial index of boroughs. Where areas overlap, the one listed first takes priority."""
    return boroughs.index("source", "position", "borough_code", "borough_name")


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Cast `lat` and `lon` to double and keep the rows where both are valid coordinates in degrees."""
    coordinates = {name: F.col(name).try_cast("double") for name in ("lat", "lon")}
    return df.withColumns(coordinates).filter(WORLD_BOX.contains_point())


def enrich_with_match_flag(
    points: DataFrame, index: ShapeIndex, grid: Grid | None = CITY_GRID
) -> DataFrame:
    """Enrich points as `enrich` does, and add the `MATCHED_COLUMN` flag."""
    area = F.col("_area")
    label_columns = {
        "borough_code": area["borough_code"],
        "borough_name": area["borough_name"],
        MATCHED_COLUMN: area.isNotNull(),
    }
    enriched = (
        index.with_first_match(points, "_area").withColumns(label_columns).drop("_area")
    )
    return grid.with_cells(enriched) if grid else enriched


def enrich(
    points: DataFrame, index: ShapeIndex, grid: Grid | None = CITY_GRID
) -> DataFrame:
    """Add `borough_code`, `borough_name` and, unless `grid` is None, the grid cell columns.

    Keeps each row exactly once. Existing borough columns are overwritten, and are null for points
    outside all areas.
    """
    return enrich_with_match_flag(points, index, grid).drop(MATCHED_COLUMN)
