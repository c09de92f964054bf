"""Data quality queries that audit the raw data and the cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoevents.analytics import quality, sketches
from geoevents.operators.cleaning import union_datasets, parse_records
from geoevents.plans.inputs import InputTables
from geoevents.profiles import CRIME
from geoevents.sinks.tables import Table
from geoevents.workspace import new_scratch_path


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset at each stage, from the raw zone through cleaning to the borough join."""
    inputs = InputTables(spark, data_dir)
    return union_datasets(
        lambda profile: quality.count_rows_by_stage(
            inputs.raw(profile), profile, inputs.index
        )
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records rejected by cleaning to a quarantine table partitioned by dataset and reason."""
    inputs = InputTables(spark, data_dir)
    rejected = union_datasets(
        lambda profile: quality.find_rejected_records(inputs.raw(profile), profile)
    )
    quarantine = Table(
        spark, new_scratch_path(spark, "quarantine"), ("dataset", "reason")
    )
    quarantine.replace(rejected)
    return quarantine.read()


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each required column per snapshot to detect data drift before cleaning."""
    inputs = InputTables(spark, data_dir)
    return union_datasets(
        lambda profile: quality.profile_columns(inputs.raw(profile), profile)
    )


def merged_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication merges: repeated pulls of one record, or distinct records sharing a key."""
    inputs = InputTables(spark, data_dir)
    return union_datasets(
        lambda profile: quality.find_merged_duplicates(inputs.raw(profile), profile)
    )


def near_duplicate_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crimes that exact deduplication misses because their coordinates differ by up to 10 m."""
    return quality.find_near_duplicate_events(
        InputTables(spark, data_dir).curated(CRIME), CRIME
    )


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each crime record across snapshots."""
    return quality.build_record_history(InputTables(spark, data_dir).raw(CRIME), CRIME)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's completeness after each subsequent pull, to show when its scores stabilize."""
    return quality.measure_late_arrivals(
        InputTables(spark, data_dir).events(arrival=quality.arrival())
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of publication delay per dataset and borough."""
    events = InputTables(spark, data_dir).enriched_events(arrival=quality.arrival())
    return sketches.estimate_delay_quantiles(events)


def approx_frequent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by many raw crime records, such as placeholder values."""
    records = parse_records(InputTables(spark, data_dir).raw(CRIME), CRIME)
    frequent_points = sketches.find_frequent_points(
        records.dropna(subset=["lat", "lon"])
    )
    return frequent_points.withColumn("in_box", CRIME.box.contains_point())


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crime locations per station and month, rolled up from stored sketches."""
    table = Table(spark, new_scratch_path(spark, "location-sketches"), partition_by=())
    table.replace(
        sketches.location_sketches(InputTables(spark, data_dir).curated(CRIME))
    )
    return sketches.estimate_distinct_locations(table.read())
