"""Run ingestion, cleaning, enrichment and scoring as a single resumable job."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.jobs.clean import clean_dataset
from geoevents.jobs.enrich import enrich_table
from geoevents.jobs.ingest import IngestResult, read_landed_records
from geoevents.jobs.score import ScoreOutput, ScoringRun, publish_scores
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.enrichment import build_borough_index
from geoevents.profiles import (
    CITY_BOX,
    PROFILES,
    RECORD_FIELDS,
    BoundingBox,
    EventProfile,
)
from geoevents.sinks.ledger import run_file_name
from geoevents.sinks.tables import Table
from geoevents.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


def raw_prefix(profile: EventProfile) -> str:
    """Return the prefix under which a dataset's pulls must land to be scored."""
    return f"raw/{profile.name}"


@dataclass(frozen=True)
class DataLake:
    """Storage layout shared by the pipeline stages, with the bounding box and grid for its events."""

    spark: SparkSession
    folder: str
    box: BoundingBox = CITY_BOX
    grid: Grid = CITY_GRID

    @property
    def raw_root(self) -> str:
        return f"{self.folder}/landing"

    def curated(self, profile: EventProfile) -> Table:
        return Table(self.spark, f"{self.folder}/curated/{profile.name}")

    def enriched(self, profile: EventProfile) -> Table:
        return Table(self.spark, f"{self.folder}/enriched/{profile.name}")

    @property
    def scores(self) -> ScoreOutput:
        return ScoreOutput(self.spark, self.folder)


def run_all_stages(
    lake: DataLake,
    ingest_fn: Callable[[str], IngestResult],
    run: ScoringRun,
    allow_empty: bool = False,
) -> None:
    """Run the pipeline from portal data to published scores. `ingest_fn` ingests into the given raw root.

    Each completed stage checkpoints its row counts in <lake>/stages/<run>. A rerun with the same ID
    skips completed stages and repeats the next one, overwriting any partial output.
    Unless `allow_empty` is set, a dataset with no events fails the run and the published scores are unchanged.
    """
    stages: dict[str, Callable[[], RowCounts]] = {
        "ingest": lambda: {"landed": ingest_fn(lake.raw_root).row_count},
        "clean": lambda: _run_clean_stage(lake, allow_empty),
        "enrich": lambda: _run_enrich_stage(lake, run.boroughs),
        "score": lambda: _run_score_stage(lake, run),
    }
    ledger = lake.scores.ledger
    fs = FileSystem(lake.spark, lake.folder)
    if ledger.has_succeeded(run.run_id):
        return
    with run.recorded(ledger, [lake.raw_root], lake.scores.paths) as row_counts:
        for name, run_stage in stages.items():
            checkpoint_path = (
                f"{lake.folder}/stages/{run_file_name(run.run_id)}/{name}.json"
            )
            stage_counts = fs.read_json(checkpoint_path)
            if stage_counts is None:
                stage_counts = run_stage()
                fs.write_text(checkpoint_path, json.dumps(stage_counts) + "\n")
            row_counts.update(stage_counts)


def _run_clean_stage(lake: DataLake, allow_empty: bool) -> RowCounts:
    prefix = F.regexp_replace("snapshot_path", r"/[^/]*/[^/]*\z", "")
    records = read_landed_records(lake.spark, lake.raw_root).select(
        "snapshot_path", *RECORD_FIELDS
    )
    records = materialize(records.withColumn("prefix", prefix))

    def get_raw_records(profile: EventProfile) -> DataFrame:
        return records.filter(F.col("prefix") == raw_prefix(profile))

    def clean_profile(profile: EventProfile) -> tuple[str, int]:
        table = clean_dataset(
            get_raw_records(profile),
            lake.curated(profile).path,
            replace(profile, box=lake.box),
        )
        row_count = table.read_metrics()["row_count"]
        if row_count == 0 and not allow_empty:
            raise ValueError(f"no record below {raw_prefix(profile)} gives an event")
        return f"curated_{profile.name}", row_count

    def check_snapshots(profile: EventProfile) -> tuple[str, int]:
        return f"incomplete_{profile.name}_snapshots", _report_incomplete_snapshots(
            get_raw_records(profile), profile
        )

    steps = [
        partial(step, profile)
        for step in (clean_profile, check_snapshots)
        for profile in PROFILES
    ]
    return dict(run_concurrently(lake.spark, lambda step: step(), steps))


def _report_incomplete_snapshots(raw: DataFrame, profile: EventProfile) -> int:
    """Warn about snapshots in which a required field is null in every record, and return their count."""
    missing_fields = F.array_compact(
        F.array(
            *[F.when(F.count(name) == 0, name.upper()) for name in profile.required]
        )
    )
    incomplete = (
        raw.groupBy("snapshot_path")
        .agg(missing_fields.alias("absent"))
        .filter(F.size("absent") > 0)
    )
    count, latest = incomplete.agg(
        F.count("*"), F.max(F.struct("snapshot_path", "absent"))
    ).first()
    if count:
        log.warning("%d snapshots lack required fields; %s lacks %s", count, *latest)
    return count


def _run_enrich_stage(lake: DataLake, boroughs: ShapeLayer) -> RowCounts:
    index = build_borough_index(boroughs)

    def enrich_profile(profile: EventProfile) -> tuple[str, int]:
        table = enrich_table(
            lake.curated(profile), index, lake.enriched(profile).path, lake.grid
        )
        return f"enriched_{profile.name}", table.read_metrics()["rows_joined"]

    return dict(run_concurrently(lake.spark, enrich_profile, PROFILES))


def _run_score_stage(lake: DataLake, run: ScoringRun) -> RowCounts:
    enriched_tables = {profile.name: lake.enriched(profile) for profile in PROFILES}
    return publish_scores(enriched_tables, lake.scores, run)
