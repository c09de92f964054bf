"""Queries that train models on the events and generate predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoevents.models.centers import compute_event_centers
from geoevents.models.forecasts import forecast_areas, forecast_cells
from geoevents.models.place_types import place_types
from geoevents.models.severity import score_severity
from geoevents.models.stations import impute_stations
from geoevents.plans.inputs import InputTables
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.workspace import new_scratch_path

HOLDOUT_YEAR_START = date(2025, 1, 1)
HOLDOUT_QUARTER_START = date(2025, 10, 1)


def crime_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crime locations into twelve k-means clusters and return the cluster centres."""
    return compute_event_centers(InputTables(spark, data_dir).curated(CRIME))


def forecast_area_counts(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR_START.year
) -> DataFrame:
    """Forecast each borough's monthly event counts for `year` from the preceding years."""
    return forecast_areas(InputTables(spark, data_dir).monthly_totals(), year)


def forecast_hot_cells(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_QUARTER_START
) -> DataFrame:
    """Forecast each grid cell's crime count for a quarter from its history and neighbouring cells."""
    return forecast_cells(InputTables(spark, data_dir).curated(CRIME), start)


def accident_severity_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_YEAR_START
) -> DataFrame:
    """Predict the probability that each holdout accident is severe, given its circumstances."""
    return score_severity(InputTables(spark, data_dir).raw(ACCIDENTS), holdout_start)


def impute_station(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_YEAR_START
) -> DataFrame:
    """Impute missing police stations, and predict the station of holdout crimes for validation."""
    return impute_stations(InputTables(spark, data_dir).curated(CRIME), holdout_start)


def cell_profile_clusters(
    spark: SparkSession, data_dir: str, profiles_path: str | None = None
) -> DataFrame:
    """Cluster grid cells into five place types by their crime category distribution.

    The mean profiles are written to `profiles_path`, which must not exist yet, or to a scratch path.
    """
    clusters = place_types(InputTables(spark, data_dir).curated(CRIME))
    clusters.mean_profiles.write.parquet(
        profiles_path or new_scratch_path(spark, "place-types")
    )
    return clusters.cells
