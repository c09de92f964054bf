"""Queries that report on events by borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoevents.analytics import boroughs
from geoevents.analytics.areas import build_area_dimension
from geoevents.plans.inputs import InputTables
from geoevents.profiles import CRIME


def crimes_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct crimes and distinct crime locations per borough and month."""
    return boroughs.count_monthly_crimes(InputTables(spark, data_dir).enriched(CRIME))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts from boroughs to parent cities and a grand total, per year and overall."""
    inputs = InputTables(spark, data_dir)
    return boroughs.rollup(
        inputs.enriched_events(), build_area_dimension(inputs.boroughs)
    )


def area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's yearly crimes and accidents per square kilometre."""
    inputs = InputTables(spark, data_dir)
    return boroughs.compute_yearly_density(inputs.monthly_totals(), inputs.boroughs)


def kind_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients for crime categories and accident severities in each borough."""
    return boroughs.compute_location_quotients(
        InputTables(spark, data_dir).enriched_events()
    )


def shift_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes in each borough by weekday and shift."""
    return boroughs.count_by_weekday_and_shift(
        InputTables(spark, data_dir).enriched(CRIME)
    )


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a borough's event count far exceeds its trailing four-week baseline."""
    return boroughs.detect_daily_spikes(InputTables(spark, data_dir).enriched_events())


def code_area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map police stations and municipality codes to boroughs based on their event locations."""
    return boroughs.build_unit_crosswalk(InputTables(spark, data_dir).enriched_events())


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five grid cells by event count for each borough and year."""
    return boroughs.top_cells(InputTables(spark, data_dir).enriched_events())


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of crimes for a dot map, stratified by borough and year."""
    return boroughs.stratified_sample(InputTables(spark, data_dir).enriched(CRIME))
