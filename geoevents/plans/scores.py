"""Queries that compute, store and look up safety scores."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics import score_reports, score_store
from geoevents.analytics.areas import find_adjacent_areas, assign_zones
from geoevents.functions.calendar import partition_period
from geoevents.jobs import score as score_jobs
from geoevents.jobs.end_to_end import DataLake, run_all_stages
from geoevents.jobs.exports import export_history
from geoevents.jobs.ingest import ingest
from geoevents.operators import scoring
from geoevents.operators.cleaning import union_datasets, clean
from geoevents.operators.enrichment import enrich
from geoevents.operators.keys import anti_join
from geoevents.plans.curation import write_enriched_tables
from geoevents.plans.inputs import InputTables
from geoevents.profiles import EVENT_KEY, PROFILES
from geoevents.sources.zones import parse_zones
from geoevents.workspace import materialize, materialize_with_metrics, new_scratch_path

NEW_RUN_ID = "run-new"
NEW_RUN_TIME = datetime(2026, 2, 1, tzinfo=timezone.utc)


def score_areas(
    spark: SparkSession, data_dir: str, run_id: str = NEW_RUN_ID
) -> DataFrame:
    """Run the scoring job on the enriched tables and return a score and color per borough and month."""
    inputs = InputTables(spark, data_dir)
    output = score_jobs.ScoreOutput(spark, new_scratch_path(spark, "run"))
    score_jobs.run_scoring(
        write_enriched_tables(inputs),
        output,
        score_jobs.ScoringRun(run_id, inputs.boroughs),
    )
    return output.read_served().select(*scoring.SCORE_COLUMNS)


def portal_to_scores(
    spark: SparkSession, data_dir: str, run_id: str = NEW_RUN_ID
) -> DataFrame:
    """Run the end-to-end pipeline on recorded portal responses and return the served scores."""
    inputs = InputTables(spark, data_dir)
    lake = DataLake(spark, new_scratch_path(spark, "lake"))
    run = score_jobs.ScoringRun(run_id, inputs.boroughs)
    run_all_stages(
        lake, partial(ingest, inputs.pulls(), inputs.pages()), run, allow_empty=True
    )
    return lake.scores.read_served().select(*scoring.SCORE_COLUMNS)


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the months with new events in the latest snapshots and return the changed scores."""
    inputs = InputTables(spark, data_dir)
    previous_raw, latest_raw = {}, {}
    for profile in PROFILES:
        previous_raw[profile], latest_raw[profile] = inputs.split_newest(profile)

    def build_events(raw_by_profile: dict) -> DataFrame:
        events = enrich(
            union_datasets(lambda profile: clean(raw_by_profile[profile], profile)),
            inputs.index,
        )
        return events.select(*EVENT_KEY, "year", "month", "borough_code")

    existing_events = materialize(build_events(previous_raw))
    table = score_jobs.open_score_table(spark, new_scratch_path(spark, "scores"))
    table.replace(scoring.score_areas(existing_events, inputs.boroughs))

    new_events, metrics = materialize_with_metrics(
        anti_join(build_events(latest_raw), existing_events, EVENT_KEY),
        periods=F.collect_set(partition_period()),
    )
    old_scores = materialize(table.read(metrics["periods"]))
    score_jobs.rescore_periods(
        table, existing_events.union(new_events), metrics["periods"], inputs.boroughs
    )
    return score_jobs.find_changed_scores(old_scores, table.read(metrics["periods"]))


def score_upsert(
    spark: SparkSession,
    data_dir: str,
    run_id: str = NEW_RUN_ID,
    updated_at: datetime = NEW_RUN_TIME,
) -> DataFrame:
    """Upsert a new run into the current scores and return the table with each row's change type."""
    inputs = InputTables(spark, data_dir)
    table = score_jobs.open_score_table(spark, new_scratch_path(spark, "scores"))
    table.replace(score_store.current_scores(inputs.table("stored_scores")))
    changes = score_jobs.upsert_scores(
        table, scoring.with_run_metadata(inputs.scores(), run_id, updated_at)
    )
    return (
        table.read()
        .join(changes, list(scoring.SCORE_KEY), "left")
        .fillna({"change": "kept"})
    )


def score_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the writes of unsuccessful runs and return each affected area and month."""
    inputs = InputTables(spark, data_dir)
    writes = inputs.table("stored_scores")
    runs = inputs.table("score_runs")
    target_table = score_jobs.open_score_table(spark, new_scratch_path(spark, "scores"))
    return score_jobs.roll_back_scores(writes, runs, target_table)


def latest_scores(
    spark: SparkSession, data_dir: str, area_id: str | None = None
) -> DataFrame:
    """Return the latest stored score for each area, optionally filtered to `area_id`."""
    return score_store.latest_scores(
        InputTables(spark, data_dir).table("stored_scores"), area_id
    )


def score_history(
    spark: SparkSession,
    data_dir: str,
    first_period: str = "2022-07",
    last_period: str = "2025-06",
    area_id: str | None = None,
) -> DataFrame:
    """Collect each area's scores over a month range into an ordered list and export it as JSON."""
    writes = InputTables(spark, data_dir).table("stored_scores")
    history = score_store.score_history(writes, first_period, last_period, area_id)
    return export_history(history, new_scratch_path(spark, "history"))


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile what each scoring run reported with what it wrote to the score store."""
    inputs = InputTables(spark, data_dir)
    return score_store.audit_runs(
        inputs.table("score_runs"), inputs.table("stored_scores")
    )


def score_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current score with its run, code version, inputs and the write it superseded."""
    inputs = InputTables(spark, data_dir)
    return score_store.build_score_lineage(
        inputs.table("stored_scores"), inputs.table("score_runs")
    )


def color_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stored area's red, yellow and green streaks, with their length and previous color."""
    return score_store.find_color_streaks(
        InputTables(spark, data_dir).table("stored_scores")
    )


def severity_weighted_scores(
    spark: SparkSession,
    data_dir: str,
    weights: scoring.Weights = score_reports.SEVERITY_WEIGHTS,
) -> DataFrame:
    """Compute scores weighted by accident severity, alongside the equal-weight baseline color."""
    inputs = InputTables(spark, data_dir)
    return score_reports.compare_weights(
        inputs.enriched_events(), inputs.boroughs, weights
    )


def zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly safety score and color for each zone with events, for neighbourhood maps."""
    inputs = InputTables(spark, data_dir)
    points = inputs.events().select("dataset", "event_date", "lat", "lon")
    zoned_points = assign_zones(points, parse_zones(inputs.zone_features()))
    return scoring.score_active_places(
        zoned_points.filter("zone_id IS NOT NULL"), ["zone_id", "zone_code"]
    )


def area_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's monthly risk with its own history and rank it among the boroughs."""
    return score_reports.compute_risk_trends(
        InputTables(spark, data_dir).monthly_totals()
    )


def neighbor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's monthly score with the scores of adjacent boroughs."""
    inputs = InputTables(spark, data_dir)
    return score_reports.compare_with_neighbors(
        inputs.scores(), find_adjacent_areas(inputs.boroughs)
    )
