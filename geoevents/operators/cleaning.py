"""Normalize, validate and deduplicate raw records into curated events."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import with_columns_once
from geoevents.functions.calendar import month_columns
from geoevents.functions.text import (
    finite_or_null,
    normalize_name,
    parse_date,
    parse_number,
)
from geoevents.profiles import PROFILES, EventProfile


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Normalize all column names. Raises `ValueError` if two names collide after normalization."""
    names_by_normalized = defaultdict(list)
    for name in raw.columns:
        names_by_normalized[normalize_name(name)].append(name)
    collisions = [names for names in names_by_normalized.values() if len(names) > 1]
    if collisions:
        raise ValueError(f"column names collide once normalized: {collisions}")
    return raw.toDF(*names_by_normalized)


def require_columns(df: DataFrame, required: tuple[str, ...], source_name: str) -> None:
    """Raise a `ValueError` listing any required columns missing from `df`."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(
            f"{source_name} lacks the columns {missing}; it has {df.columns}"
        )


def parse_records(raw: DataFrame, profile: EventProfile) -> DataFrame:
    """Add `event_date`, `lat` and `lon` (null if unparseable) and clean the text fields."""
    records = normalize_columns(raw)
    require_columns(records, profile.required, f"the {profile.name} input")
    string_columns = {name: F.col(name).cast("string") for name in profile.required}
    labels = {
        name: (
            F.trim(string_columns[name]) if profile.trims_text else string_columns[name]
        )
        for name in (profile.kind, profile.unit, profile.detail)
    }
    parsed = with_columns_once(
        records.withColumns(labels),
        event_date=parse_date(
            string_columns[profile.date_field], profile.extra_date_formats
        ),
        lat=parse_number(string_columns[profile.lat_field]),
        lon=parse_number(string_columns[profile.lon_field]),
    )
    return parsed.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("lat", "lon")}
    )


def _validation_rules(profile: EventProfile) -> dict[str, Column]:
    """Return the conditions a parsed record must satisfy, keyed by rejection reason."""
    rules = {
        "no_coordinates": F.col("lat").isNotNull() & F.col("lon").isNotNull(),
        "outside_box": profile.box.contains_point(),
        "no_date": F.col("event_date").isNotNull(),
    }
    if profile.county_pattern:
        county = F.col(profile.detail)
        rules["other_county"] = county.isNotNull() & county.rlike(
            profile.county_pattern
        )
    return rules


def is_valid(profile: EventProfile) -> Column:
    """Return whether a parsed record passes all validation rules. Never null."""
    return reduce(lambda left, right: left & right, _validation_rules(profile).values())


def rejection_reason(profile: EventProfile) -> Column:
    """Return the first validation rule a parsed record fails, or null if it is valid."""
    return F.coalesce(
        *[F.when(~rule, reason) for reason, rule in _validation_rules(profile).items()]
    )


def valid_records(raw: DataFrame, profile: EventProfile) -> DataFrame:
    """Parse raw records and keep the valid ones, without deduplicating. Supports streaming DataFrames."""
    return parse_records(raw, profile).filter(is_valid(profile))


def merge_duplicates(
    valid_df: DataFrame, profile: EventProfile, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate to one row per event, adding `year`, `month` and any extra aggregates.

    Keeps the minimum detail value, so the result does not depend on input order. Partial
    aggregation merges duplicates map-side, so a heavily duplicated record does not skew the shuffle.
    """
    aggregates = {profile.detail: F.min(profile.detail), **extra_aggs}
    merged = valid_df.groupBy(profile.key).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return merged.select(*profile.columns, *extra_aggs).withColumns(month_columns())


def clean(raw: DataFrame, profile: EventProfile, **extra_aggs: Column) -> DataFrame:
    """Build curated events from a dataset's raw records in one scan and one shuffle."""
    return merge_duplicates(valid_records(raw, profile), profile, **extra_aggs)


def to_event_schema(df: DataFrame, profile: EventProfile) -> DataFrame:
    """Rename dataset-specific columns to `kind`, `unit_code` and `detail`, and add `dataset`."""
    column_mapping = {
        profile.kind: "kind",
        profile.unit: "unit_code",
        profile.detail: "detail",
    }
    return df.withColumnsRenamed(column_mapping).select(
        F.lit(profile.name).alias("dataset"), "*"
    )


def union_datasets(load_dataset: Callable[[EventProfile], DataFrame]) -> DataFrame:
    """Union all datasets, using the common column names from `to_event_schema`."""
    dfs = [to_event_schema(load_dataset(profile), profile) for profile in PROFILES]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
