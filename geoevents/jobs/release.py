"""Update the score store and publish all client-facing outputs as a single release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.analytics.score_store import STORE_COLUMNS, latest_scores
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.jobs import exports
from geoevents.jobs.score import ScoringRun, roll_back_scores
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.scoring import SCORE_KEY
from geoevents.schemas import STORED_SCORES
from geoevents.sinks.ledger import RunLedger
from geoevents.sinks.served import get_current_version_path, new_version, write_json
from geoevents.sinks.tables import Table
from geoevents.workspace import run_concurrently, materialize, materialize_with_metrics


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned folder of releases. Publishing is atomic, so clients only ever see a complete release."""

    spark: SparkSession
    folder: str

    def publish(
        self,
        stored_scores: DataFrame,
        map_scores: DataFrame,
        events: DataFrame,
        boroughs: ShapeLayer,
        grid: Grid = CITY_GRID,
    ) -> None:
        """Publish the area list and histories from `stored_scores`, along with the map layers and weekly series.

        The borough map uses `map_scores`. The heat map and weekly series use the enriched `events`.
        """
        items = F.sort_array(
            F.collect_list(F.struct("period", *stored_scores.drop(*SCORE_KEY).columns))
        )
        histories = stored_scores.groupBy(F.col("area_id").alias("areaId")).agg(
            items.alias("items")
        )
        writers = {
            "areas": partial(write_json, latest_scores(stored_scores)),
            "histories": partial(write_json, histories),
            "area_layer": partial(exports.export_area_layer, map_scores, boroughs),
            "grid_layer": partial(exports.export_grid_layer, events, grid=grid),
            "weekly_series": partial(exports.export_weekly_series, events, boroughs),
        }
        with new_version(self.spark, self.folder) as version_path:
            run_concurrently(
                self.spark,
                lambda artifact: writers[artifact](f"{version_path}/{artifact}"),
                writers,
            )

    def path(self, artifact: str) -> str:
        """Return the path of an artifact in the current release."""
        return f"{get_current_version_path(self.spark, self.folder)}/{artifact}"

    def area_list(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCORES).json(self.path("areas"))

    def history_items(self) -> DataFrame:
        """Return the published histories, exploded to one row per item."""
        schema = f"areaId string, items array<struct<{STORED_SCORES}, origin string>>"
        items = (
            self.spark.read.schema(schema)
            .json(self.path("histories"))
            .select("areaId", F.inline("items"))
        )
        return items.withColumn("area_id", F.col("areaId")).select(
            *STORE_COLUMNS, "origin"
        )


@dataclass(frozen=True)
class ScoreStore:
    """The log of score `writes`, the `runs` that produced them, and the `table` of current scores."""

    writes: DataFrame
    runs: DataFrame
    table: Table

    @property
    def ledger(self) -> RunLedger:
        """Ledger of the runs that modified the table after those in `runs`."""
        return RunLedger.of_table(self.table)

    def all_runs(self) -> DataFrame:
        ledger_runs = self.ledger.read()
        return self.runs.join(ledger_runs, "run_id", "left_anti").unionByName(
            ledger_runs
        )


def release_scores(
    events: DataFrame,
    sources: Sequence[str],
    store: ScoreStore,
    releases: ReleaseStore,
    run: ScoringRun,
    grid: Grid = CITY_GRID,
) -> None:
    """Roll back the store's failed runs, upsert new scores for the enriched events, and publish a release.

    Each history item has an `origin`: 'fresh', 'restored' (by the rollback) or 'kept'. A run that already
    succeeded is skipped, an interrupted run restarts from the beginning, and a run that produces no scores
    fails before modifying any data.
    """
    if store.ledger.has_succeeded(run.run_id):
        return
    with run.recorded(
        store.ledger, sources, [store.table.path, releases.folder]
    ) as row_counts:
        events = materialize(events)
        new_scores, metrics = materialize_with_metrics(run.score(events))
        if metrics["row_count"] == 0:
            raise ValueError("there is no fresh score, so the earlier release stays")
        rollback_outcomes = roll_back_scores(
            store.writes, store.runs, store.table
        ).select(*SCORE_KEY, "outcome")
        store.table.upsert(store.table.prepare(new_scores), SCORE_KEY)

        tagged_scores = store.table.read().join(
            rollback_outcomes, list(SCORE_KEY), "left"
        )
        tagged_scores = tagged_scores.join(
            new_scores.select(*SCORE_KEY, F.lit("fresh").alias("origin")),
            list(SCORE_KEY),
            "left",
        )
        stored_scores = tagged_scores.select(
            *STORE_COLUMNS,
            F.coalesce("origin", "outcome", F.lit("kept")).alias("origin"),
        )
        releases.publish(stored_scores, new_scores, events, run.boroughs, grid)
        row_counts["scores"] = metrics["row_count"]
