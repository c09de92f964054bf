"""Queries that build, maintain and read the curated and enriched tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics.layers import filter_viewport
from geoevents.functions.calendar import MONTH_COLUMNS, month_columns
from geoevents.functions.grid import Grid
from geoevents.jobs.clean import clean_dataset, clean_zone
from geoevents.jobs.enrich import enrich_points, enrich_table, merge_snapshot
from geoevents.jobs.exports import export_events
from geoevents.operators.cleaning import union_datasets, clean, parse_records
from geoevents.operators.keys import null_safe_join
from geoevents.plans.inputs import InputTables
from geoevents.profiles import (
    ACCIDENTS,
    CRIME,
    EVENT_KEY,
    PROFILES,
    BoundingBox,
    EventProfile,
)
from geoevents.sinks.tables import Table
from geoevents.sources.raw_files import check_files
from geoevents.workspace import run_concurrently, new_scratch_path

REGIONAL_GRID = Grid(0.01)
DOWNTOWN_BOX = BoundingBox(min_lat=45.48, max_lat=45.58, min_lon=-73.68, max_lon=-73.52)


def clean_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate all crime snapshots into one table partitioned by month."""
    return _write_curated_table(InputTables(spark, data_dir), CRIME).read()


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate accidents in the city's county into one table partitioned by month."""
    return _write_curated_table(InputTables(spark, data_dir), ACCIDENTS).read()


def clean_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a raw zone of mixed files into one month-partitioned table per dataset."""
    checked_files = check_files(InputTables(spark, data_dir).raw_files())
    tables = clean_zone(checked_files, new_scratch_path(spark, "curated"))
    events = union_datasets(lambda profile: tables[profile.name].read())
    return events.select(*EVENT_KEY, *MONTH_COLUMNS)


def enrich_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each curated crime with its borough and grid cell."""
    return _enrich_curated_table(InputTables(spark, data_dir), CRIME)


def enrich_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each curated accident with its borough and grid cell."""
    return _enrich_curated_table(InputTables(spark, data_dir), ACCIDENTS)


def enrich_point_table(
    spark: SparkSession, data_dir: str, grid: Grid = REGIONAL_GRID
) -> DataFrame:
    """Run the enrichment job on all accident records in the province, without cleaning them."""
    inputs = InputTables(spark, data_dir)
    records = parse_records(inputs.raw(ACCIDENTS), ACCIDENTS).withColumns(
        month_columns()
    )
    points = records.select("record_id", "lat", "lon", *MONTH_COLUMNS)
    output_path = new_scratch_path(spark, "enriched")
    return enrich_points(
        points, inputs.path("raw_accidents"), inputs.index, output_path, grid
    ).read()


def canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the canonical incident and accident tables with stable IDs and return their union."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "model")
    enriched = {profile: inputs.enriched(profile) for profile in PROFILES}
    incidents, accidents = run_concurrently(
        spark,
        lambda profile: export_events(enriched[profile], profile, output_path),
        PROFILES,
    )
    return incidents.unionByName(accidents)


def viewport_events(
    spark: SparkSession,
    data_dir: str,
    box: BoundingBox = DOWNTOWN_BOX,
    first_period: str = "2024-11",
    last_period: str = "2025-04",
) -> DataFrame:
    """Write the enriched tables and read back the events within a map viewport and month range."""
    tables = write_enriched_tables(InputTables(spark, data_dir))
    events = union_datasets(lambda profile: tables[profile.name].read())
    visible_events = filter_viewport(events, box, first_period, last_period)
    return visible_events.select(*EVENT_KEY, *MONTH_COLUMNS, "borough_code", "bin_id")


def incremental_curated_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the enriched crime table, flagging new rows and changed months."""
    inputs = InputTables(spark, data_dir)
    previous_raw, latest_raw = inputs.split_newest(CRIME)
    index = inputs.index.materialized()
    output_path = new_scratch_path(spark, "enriched")
    table = enrich_points(
        clean(previous_raw, CRIME), inputs.path("raw_crime"), index, output_path
    )
    inserted = merge_snapshot(table, latest_raw, CRIME, index)

    new_rows = inserted.select(*CRIME.key, F.lit(True).alias("is_new"))
    changed_months = inserted.select(
        *MONTH_COLUMNS, F.lit(True).alias("month_changed")
    ).distinct()
    flagged = null_safe_join(table.read(), new_rows, CRIME.key, "left")
    return null_safe_join(flagged, changed_months, MONTH_COLUMNS, "left").fillna(False)


def write_enriched_tables(inputs: InputTables) -> dict[str, Table]:
    """Write each dataset's enriched table to the shared scratch directory."""
    index = inputs.index

    def write_table(profile: EventProfile) -> tuple[str, Table]:
        source_path = inputs.path(f"raw_{profile.name}")
        output_path = new_scratch_path(inputs.spark, "enriched")
        return profile.name, enrich_points(
            inputs.curated(profile), source_path, index, output_path
        )

    return dict(run_concurrently(inputs.spark, write_table, PROFILES))


def _write_curated_table(inputs: InputTables, profile: EventProfile) -> Table:
    return clean_dataset(
        inputs.raw(profile), new_scratch_path(inputs.spark, "curated"), profile
    )


def _enrich_curated_table(inputs: InputTables, profile: EventProfile) -> DataFrame:
    curated = _write_curated_table(inputs, profile)
    output_path = new_scratch_path(inputs.spark, "enriched")
    return enrich_table(curated, inputs.index, output_path).read()
