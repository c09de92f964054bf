"""Data quality audits of the raw data and the cleaning step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.calendar import to_month_index, to_period
from geoevents.operators.cleaning import (
    is_valid,
    merge_duplicates,
    parse_records,
    rejection_reason,
    valid_records,
)
from geoevents.operators.containment import ShapeIndex
from geoevents.operators.enrichment import MATCHED_COLUMN, enrich_with_match_flag
from geoevents.operators.proximity import NeighbourCriteria, find_neighbours, rank_sites
from geoevents.profiles import EventProfile


def arrival() -> Column:
    """Return an aggregate expression for `clean`: the date of the first snapshot containing the event."""
    return F.min("snapshot_date")


def find_rejected_records(raw: DataFrame, profile: EventProfile) -> DataFrame:
    """Return the records dropped by cleaning, with their raw date, raw coordinates and rejection reason."""
    return (
        parse_records(raw, profile)
        .filter(~is_valid(profile))
        .select(
            "record_id",
            "snapshot_date",
            F.col(profile.date_field).alias("date_text"),
            F.col(profile.lat_field).alias("lat_text"),
            F.col(profile.lon_field).alias("lon_text"),
            rejection_reason(profile).alias("reason"),
        )
    )


def count_rows_by_stage(
    raw: DataFrame, profile: EventProfile, index: ShapeIndex
) -> DataFrame:
    """Return a single row with the row count at each stage, from the raw table to the borough join.

    The raw table is scanned only once: invalid records are retained as a single group with a null key.
    """
    key_cols = [F.when(F.col("valid"), F.col(name)).alias(name) for name in profile.key]
    grouped = (
        parse_records(raw, profile)
        .withColumn("valid", is_valid(profile))
        .groupBy("valid", *key_cols)
    )
    return enrich_with_match_flag(grouped.count(), index, grid=None).selectExpr(
        "zeroifnull(sum(count)) AS raw_rows",
        "zeroifnull(sum(count) FILTER (WHERE valid)) AS valid_rows",
        "count_if(valid) AS row_count",
        "count(lat, lon) AS rows_joined",
        f"count_if({MATCHED_COLUMN}) AS rows_matched",
        "count(borough_code) AS rows_coded",
    )


def profile_columns(raw: DataFrame, profile: EventProfile) -> DataFrame:
    """Count the null, blank, padded and distinct values of each required column per snapshot."""
    unpivoted = raw.unpivot(
        "snapshot_date", list(profile.required), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("snapshot_date", "column_name", "value").count()

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))")

    return value_counts.groupBy("snapshot_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where("value IS NULL").alias("null_count"),
        count_rows_where("trim(value) = ''").alias("blank_count"),
        count_rows_where("trim(value) NOT IN ('', value)").alias("padded_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )


def find_merged_duplicates(raw: DataFrame, profile: EventProfile) -> DataFrame:
    """Return events merged from multiple raw rows. `records` > 1 means separate reports were merged.

    Distinct counts shuffle each row several times, so a first pass over key hashes drops unique rows.
    """
    valid = valid_records(raw, profile).withColumn("key_hash", F.xxhash64(*profile.key))
    duplicate_hashes = valid.groupBy("key_hash").count().filter("count > 1")
    merged = merge_duplicates(
        valid.join(duplicate_hashes, "key_hash", "left_semi"),
        profile,
        raw_rows=F.count("*"),
        records=F.count_distinct("record_id"),
        snapshots=F.count_distinct("snapshot_date"),
        first_snapshot=F.min("snapshot_date"),
        last_snapshot=F.max("snapshot_date"),
        variants=F.count_distinct(profile.detail)
        + F.max(F.isnull(profile.detail).cast("int")),
    )
    return merged.filter("raw_rows > 1").drop(profile.detail, "year", "month")


def find_near_duplicate_events(
    curated: DataFrame, profile: EventProfile, radius_m: float = 10.0
) -> DataFrame:
    """Return events preceded in (lat, lon) order by a nearby event with the same date, unit and kind.

    `twins` counts the preceding near-duplicates, and `twin_lat` and `twin_lon` locate the first one.
    Removing the returned events leaves no near-duplicate pairs.
    """
    sites = rank_sites(
        curated.select(*profile.key, F.lit(1).cast("bigint").alias("weight"))
    )
    criteria = NeighbourCriteria(
        radius_m,
        same=("event_date", profile.unit, profile.kind),
        earlier_only=True,
        cell_radii=32,
    )
    first_match_coords = [
        F.min_by(f"near_{axis}", "near_rank").alias(f"twin_{axis}")
        for axis in ("lat", "lon")
    ]
    duplicates = (
        find_neighbours(sites, sites, criteria)
        .groupBy("rank")
        .agg(F.sum("near_weight").alias("twins"), *first_match_coords)
    )
    return sites.join(duplicates, "rank").drop("rank", "weight")


def build_record_history(raw: DataFrame, profile: EventProfile) -> DataFrame:
    """Build an SCD Type 2 history: each version of a record, with the snapshot range in which it was valid.

    Records are first deduplicated to one state per snapshot, so the number of snapshot dates bounds
    the size of each window partition.
    """
    state = F.struct("event_date", "lat", "lon", profile.kind, profile.unit)
    states = (
        valid_records(raw, profile)
        .groupBy("record_id", F.col("snapshot_date").alias("valid_from"))
        .agg(F.min(state).alias("state"))
    )
    record_window = Window.partitionBy("record_id").orderBy("valid_from")
    has_changed = ~F.lag("state").over(record_window).eqNullSafe(F.col("state"))
    return (
        states.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "record_id",
            F.row_number().over(record_window).cast("bigint").alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(record_window).alias("valid_to"),
            "state.*",
        )
    )


def measure_late_arrivals(events: DataFrame) -> DataFrame:
    """Compute each month's cumulative completeness by months of delay. Requires an `arrival` column."""
    period = to_period(F.col("event_date"))
    months_late = to_month_index(to_period(F.col("arrival"))) - to_month_index(period)
    counts = events.groupBy(
        "dataset", period.alias("period"), months_late.alias("months_late")
    ).agg(F.count("*").alias("event_count"))
    period_window = Window.partitionBy("dataset", "period")
    cumulative_count = F.sum("event_count").over(period_window.orderBy("months_late"))
    return counts.withColumn(
        "complete_share", cumulative_count / F.sum("event_count").over(period_window)
    )
