"""Queries that export layers and time series for the web map and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics.score_store import get_run_provenance
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.jobs import exports
from geoevents.jobs.lookup import AreaDirectory, build_area_records
from geoevents.jobs.release import ReleaseStore, ScoreStore, release_scores
from geoevents.jobs.score import ScoringRun, open_score_table
from geoevents.operators.scoring import SCORE_KEY
from geoevents.plans.inputs import InputTables
from geoevents.plans.scores import NEW_RUN_ID, NEW_RUN_TIME
from geoevents.sources.zones import check_zones, parse_zones
from geoevents.workspace import new_scratch_path


def served_area_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each borough's geometry with its latest score and color as GeoJSON."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "area-layer")
    return exports.export_area_layer(inputs.scores(), inputs.boroughs, output_path)


def served_grid_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export yearly heatmap layers of event counts per grid cell as GeoJSON."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "grid-layer")
    return exports.export_grid_layer(inputs.events(), output_path)


def served_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a gap-filled weekly time series of crimes and accidents per borough."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "weekly-series")
    return exports.export_weekly_series(
        inputs.enriched_events(), inputs.boroughs, output_path
    )


def served_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export boroughs, zones and event markers as Mapbox vector tiles at three zoom levels."""
    inputs = InputTables(spark, data_dir)
    output_path = new_scratch_path(spark, "tiles")
    zones = parse_zones(inputs.zone_features())
    return exports.export_map_tiles(
        inputs.events(), inputs.boroughs, zones, output_path
    )


def area_details(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the metadata and latest score of every borough, zone and stored area.

    The records are also published as JSON for lookups, to `output_path` or to a scratch path.
    """
    inputs = InputTables(spark, data_dir)
    directory = AreaDirectory(spark, output_path or new_scratch_path(spark, "areas"))
    zones = check_zones(inputs.zone_features())
    directory.publish(
        build_area_records(inputs.boroughs, zones, inputs.table("stored_scores"))
    )
    return directory.read().drop("geometry", "items")


def publish_score_release(
    spark: SparkSession,
    data_dir: str,
    run_id: str = NEW_RUN_ID,
    code_version: str = "2.0",
) -> DataFrame:
    """Publish a release after a rollback and an upsert of new scores, and return its history items."""
    inputs = InputTables(spark, data_dir)
    base_path = new_scratch_path(spark, "release")
    run = ScoringRun(
        run_id, inputs.boroughs, code_version=code_version, updated_at=NEW_RUN_TIME
    )
    releases = ReleaseStore(spark, f"{base_path}/served")
    store = release_scores_from_inputs(inputs, f"{base_path}/scores", releases, run)

    items = releases.history_items()
    listed_keys = releases.area_list().select(*SCORE_KEY, F.lit(True).alias("listed"))
    joined = items.join(listed_keys, list(SCORE_KEY), "left").join(
        get_run_provenance(store.all_runs()), "run_id", "left"
    )
    return joined.selectExpr(
        *items.columns, "listed IS TRUE AS in_area_list", "code_version"
    )


def release_scores_from_inputs(
    inputs: InputTables,
    table_path: str,
    releases: ReleaseStore,
    run: ScoringRun,
    grid: Grid = CITY_GRID,
) -> ScoreStore:
    """Run `release_scores` on the events and stored scores in `inputs` and return the score store."""
    store = ScoreStore(
        inputs.table("stored_scores"),
        inputs.table("score_runs"),
        open_score_table(inputs.spark, table_path),
    )
    source_paths = [
        inputs.path(name)
        for name in ("raw_crime", "raw_accidents", "stored_scores", "boundary_files")
    ]
    release_scores(inputs.enriched_events(), source_paths, store, releases, run, grid)
    return store
