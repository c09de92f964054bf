"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoevents.plans.inputs import InputTables
from geoevents.profiles import ACCIDENTS, CRIME, PROFILES
from geoevents.streaming.alerts import CellAlerts, CrimeBursts
from geoevents.streaming.curation import CuratedEvents, LabelledReports, RawZoneLoader
from geoevents.streaming.runner import run_until_caught_up
from geoevents.streaming.scores import (
    AreaScoreUpdater,
    LatestScoreUpdater,
    build_event_stream,
)
from geoevents.workspace import new_scratch_path


def stream_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw files as they arrive and return the load log, with one row per file."""
    job = RawZoneLoader(spark, new_scratch_path(spark, "stream"))
    run_until_caught_up(job.follow(InputTables(spark, data_dir).stream("raw_files")))
    return job.load_log.read().drop("batch")


def stream_clean_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated crime table incrementally from the raw stream."""
    job = CuratedEvents(spark, new_scratch_path(spark, "stream"), CRIME)
    run_until_caught_up(job.follow(InputTables(spark, data_dir).raw_stream(CRIME)))
    return job.events.read()


def stream_enrich_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid accident report with its borough and grid cell as it arrives."""
    inputs = InputTables(spark, data_dir)
    index = inputs.index.materialized()
    job = LabelledReports(spark, new_scratch_path(spark, "stream"), ACCIDENTS, index)
    run_until_caught_up(job.follow(inputs.raw_stream(ACCIDENTS)))
    return job.reports.read().drop("batch")


def stream_area_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update borough scores from both event streams, correcting them as late records arrive."""
    inputs = InputTables(spark, data_dir)
    job = AreaScoreUpdater(spark, new_scratch_path(spark, "stream"), inputs.boroughs)
    raw_streams = {profile.name: inputs.raw_stream(profile) for profile in PROFILES}
    run_until_caught_up(job.follow(build_event_stream(raw_streams)))
    return job.scores.read()


def stream_cell_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect grid cells with at least three crimes in a four-week sliding window."""
    job = CellAlerts(spark, new_scratch_path(spark, "stream"))
    run_until_caught_up(job.follow(InputTables(spark, data_dir).raw_stream(CRIME)))
    return job.alerts.read()


def stream_crime_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize crimes into bursts per grid cell, merging bursts when a late record connects them."""
    job = CrimeBursts(spark, new_scratch_path(spark, "stream"))
    run_until_caught_up(job.follow(InputTables(spark, data_dir).raw_stream(CRIME)))
    return job.bursts.read().drop("region")


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the serving table of each area's latest score, handling out-of-order writes."""
    job = LatestScoreUpdater(spark, new_scratch_path(spark, "stream"))
    run_until_caught_up(
        job.follow(InputTables(spark, data_dir).stream("stored_scores"))
    )
    return job.serving.read()
