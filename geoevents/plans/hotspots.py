"""Queries for grid-based and distance-based hotspot analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics import cells, patterns
from geoevents.functions.grid import CITY_GRID
from geoevents.operators.smoothing import smooth_cells
from geoevents.plans.inputs import InputTables
from geoevents.profiles import ACCIDENTS, CRIME


def grid_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly safety score and color for each active grid cell."""
    return cells.compute_cell_scores(InputTables(spark, data_dir).events())


def hotspot_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify grid cells that are significant crime hotspots using the Getis-Ord statistic."""
    return cells.compute_hotspot_zscores(InputTables(spark, data_dir).curated(CRIME))


def cell_trends(
    spark: SparkSession,
    data_dir: str,
    first_period: str = "2022-01",
    last_period: str = "2025-12",
) -> DataFrame:
    """Detect rising or falling crime per grid cell using a Mann-Kendall test on monthly counts."""
    return cells.compute_cell_trends(
        InputTables(spark, data_dir).curated(CRIME), first_period, last_period
    )


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of crime on the grid."""
    return cells.estimate_kernel_density(InputTables(spark, data_dir).curated(CRIME))


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and markers at multiple grid resolutions for a zoomable map."""
    return cells.build_grid_pyramid(InputTables(spark, data_dir).events())


def hexagon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in hexagonal bins with 150 m sides."""
    return cells.count_by_hexagon(InputTables(spark, data_dir).events())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hotspot cells into contiguous regions."""
    return cells.find_hotspot_regions(InputTables(spark, data_dir).events())


def smoothed_cell_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each cell's yearly event count using the counts of neighbouring cells."""
    grouped = cells.group_by_cell(
        InputTables(spark, data_dir).events(), CITY_GRID, "year"
    )
    yearly_counts = grouped.agg(F.count("*").alias("event_count"))
    return smooth_cells(
        yearly_counts, layers=["year"], value="event_count", result="smoothed_risk"
    )


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with repeated crimes and summarize their frequency, intervals and categories."""
    return patterns.find_repeat_locations(InputTables(spark, data_dir).curated(CRIME))


def near_repeat_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crime, find crimes of the same category within 200 m in the preceding two weeks."""
    return patterns.find_near_repeats(InputTables(spark, data_dir).curated(CRIME))


def crimes_near_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accident, find crimes within 250 m and three days."""
    inputs = InputTables(spark, data_dir)
    return patterns.crimes_near_accidents(
        inputs.curated(ACCIDENTS), inputs.curated(CRIME)
    )


def accident_blackspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accident locations by density to find dangerous intersections and road segments."""
    return patterns.cluster_accident_blackspots(
        InputTables(spark, data_dir).curated(ACCIDENTS)
    )


def crime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crimes into series by transitively linking same-category crimes within 100 m and one week."""
    return patterns.crime_series(InputTables(spark, data_dir).curated(CRIME))
