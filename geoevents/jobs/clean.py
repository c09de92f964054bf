"""Build the curated monthly tables from raw data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.operators.cleaning import clean
from geoevents.profiles import PROFILES, EventProfile
from geoevents.sinks.tables import Table
from geoevents.sources.raw_files import file_records, refusals
from geoevents.workspace import run_concurrently, materialize

REJECTED_FOLDER = "refused"


def clean_dataset(raw: DataFrame, output: str, profile: EventProfile) -> Table:
    """Overwrite `output` with the cleaned events from `raw`, and record `dataset` and `row_count` metrics."""
    table = Table(raw.sparkSession, output)
    table.write_metrics({"dataset": profile.name, **table.replace(clean(raw, profile))})
    return table


def clean_zone(
    validated_files: DataFrame, output: str, profiles: Sequence[EventProfile] = PROFILES
) -> dict[str, Table]:
    """Clean validated raw files into one table per profile at <output>/<dataset>.

    Rejected files and malformed lines are quarantined in <output>/refused/<dataset> with the reason.
    """
    spark = validated_files.sparkSession
    parsed_files = materialize(validated_files)

    def clean_profile(profile: EventProfile) -> tuple[str, Table]:
        dataset_files = parsed_files.filter(F.col("dataset") == profile.name)
        Table(spark, f"{output}/{REJECTED_FOLDER}/{profile.name}", ("reason",)).replace(
            refusals(dataset_files)
        )
        return profile.name, clean_dataset(
            file_records(dataset_files), f"{output}/{profile.name}", profile
        )

    return dict(run_concurrently(spark, clean_profile, profiles))
