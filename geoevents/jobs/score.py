"""Jobs that compute borough safety scores, publish them and update the score table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents import __version__
from geoevents.analytics.score_store import STORE_COLUMNS, resolve_rollback
from geoevents.functions.calendar import partition_period
from geoevents.operators.cleaning import union_datasets
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.scoring import (
    EQUAL_WEIGHTS,
    SCORE_COLUMNS,
    SCORE_KEY,
    Weights,
    period_max_risk,
    unweighted_risk,
    score_areas,
    with_run_metadata,
)
from geoevents.schemas import STORED_SCORES
from geoevents.sinks.ledger import RunLedger
from geoevents.sinks.served import get_current_version_path, new_version, write_json
from geoevents.sinks.tables import Table
from geoevents.workspace import materialize


def open_score_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by=("period",))


@dataclass(frozen=True)
class ScoringRun:
    """Everything besides the events that determines a run's scores. Its ledger entry provides their lineage."""

    run_id: str
    boroughs: ShapeLayer
    weights: Weights = EQUAL_WEIGHTS
    code_version: str = __version__
    updated_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def score(self, events: DataFrame) -> DataFrame:
        """Compute scores from enriched events and add this run's metadata."""
        return with_run_metadata(
            score_areas(events, self.boroughs, self.weights),
            self.run_id,
            self.updated_at,
        )

    def recorded(
        self, ledger: RunLedger, inputs: Sequence[str], outputs: Sequence[str]
    ) -> AbstractContextManager[dict[str, int]]:
        """Return the `RunLedger.run` context for this run, with the boundary file paths appended to `inputs`."""
        boundary_paths = sorted(
            row.source
            for row in self.boroughs.shapes.select("source").distinct().collect()
        )
        return ledger.run(
            self.run_id, [*inputs, *boundary_paths], outputs, self.code_version
        )


@dataclass(frozen=True)
class ScoreOutput:
    """Output locations for scoring runs: the score table, served JSON and run ledger, under one directory."""

    spark: SparkSession
    folder: str

    @property
    def table(self) -> Table:
        return open_score_table(self.spark, f"{self.folder}/scores")

    @property
    def served_folder(self) -> str:
        return f"{self.folder}/served/scores"

    @property
    def ledger(self) -> RunLedger:
        return RunLedger.of_table(self.table)

    @property
    def paths(self) -> list[str]:
        return [self.table.path, self.served_folder]

    def read_served(self) -> DataFrame:
        """Read the version of the scores currently served to clients."""
        version_path = get_current_version_path(self.spark, self.served_folder)
        return self.spark.read.schema(STORED_SCORES).json(version_path)


def publish_scores(
    enriched_tables: Mapping[str, Table], output: ScoreOutput, run: ScoringRun
) -> dict[str, int]:
    """Score the enriched tables of all datasets, overwrite the score table and publish the served JSON.

    Returns the row counts of the scores and their source events. Publishing the JSON is the last step
    and is atomic.
    """
    events = union_datasets(lambda profile: enriched_tables[profile.name].read())
    scores = materialize(run.score(events))
    counts = output.table.replace(
        scores,
        crime=F.zeroifnull(F.sum("crimes")),
        accidents=F.zeroifnull(F.sum("accidents")),
    )
    with new_version(output.spark, output.served_folder) as version_path:
        write_json(scores, version_path)
    return {
        "crime": counts["crime"],
        "accidents": counts["accidents"],
        "scores": counts["row_count"],
    }


def run_scoring(
    enriched_tables: Mapping[str, Table], output: ScoreOutput, run: ScoringRun
) -> None:
    """Run `publish_scores` and record it in the ledger. Skips run IDs that have already succeeded."""
    if output.ledger.has_succeeded(run.run_id):
        return
    with run.recorded(
        output.ledger, [table.path for table in enriched_tables.values()], output.paths
    ) as row_counts:
        row_counts.update(publish_scores(enriched_tables, output, run))


def run_upsert(
    enriched_tables: Mapping[str, Table],
    table: Table,
    run: ScoringRun,
    periods: Sequence[str] | None = None,
) -> None:
    """Upsert scores and record the run in the ledger. If `periods` is given, only those partitions are read."""
    ledger = RunLedger.of_table(table)
    if ledger.has_succeeded(run.run_id):
        return
    with run.recorded(
        ledger, [source.path for source in enriched_tables.values()], [table.path]
    ) as row_counts:
        updates = table.prepare(
            run.score(
                union_datasets(
                    lambda profile: enriched_tables[profile.name].read(periods)
                )
            )
        )
        table.upsert(updates, SCORE_KEY)
        row_counts["scores"] = updates.row_count


def rescore_periods(
    table: Table,
    events: DataFrame,
    periods: Sequence[str],
    boroughs: ShapeLayer,
    weights: Weights = EQUAL_WEIGHTS,
) -> None:
    """Recompute and overwrite the score partitions for `periods`, without reading other periods.

    A period's scores depend only on its own events, so the result matches a full recompute.
    """
    period_events = events.filter(partition_period().isin(list(periods)))
    table.replace_partitions(score_areas(period_events, boroughs, weights))


def find_changed_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return new scores whose event counts or period's maximum risk changed, with the old score and color."""
    score_inputs = F.struct(
        "crimes", "accidents", period_max_risk("risk").alias("peak")
    )
    old, new = (
        scores.withColumn("risk", unweighted_risk()).withColumn("basis", score_inputs)
        for scores in (old, new)
    )
    previous = old.selectExpr(
        *SCORE_KEY,
        "basis AS old_basis",
        "safety_score AS old_safety_score",
        "color AS old_color",
    )
    changed = new.join(previous, list(SCORE_KEY), "left").filter(
        "NOT basis <=> old_basis"
    )
    return changed.select(*SCORE_COLUMNS, "old_safety_score", "old_color")


def upsert_scores(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert scores that carry run metadata. Returns their keys with `change` set to 'updated' or 'inserted'."""
    batch = table.prepare(updates)
    existing_keys = table.read(batch.partitions).select(
        *SCORE_KEY, F.lit("updated").alias("change")
    )
    changes = batch.rows.select(*SCORE_KEY).join(existing_keys, list(SCORE_KEY), "left")
    changes = materialize(changes.fillna({"change": "inserted"}))
    table.upsert(batch, SCORE_KEY)
    return changes


def roll_back_scores(writes: DataFrame, runs: DataFrame, table: Table) -> DataFrame:
    """Overwrite `table` with the scores written by successful runs. Returns the keys that were rolled back."""
    outcomes = materialize(resolve_rollback(writes, runs))
    table.replace(outcomes.filter("outcome != 'deleted'").select(*STORE_COLUMNS))
    return outcomes.filter("outcome != 'kept'")
