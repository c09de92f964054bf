"""Ingest portal resources into the raw zone as dated snapshots."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.json_text import parse_json, plain_text
from geoevents.profiles import RECORD_FIELDS
from geoevents.sinks.snapshots import read_snapshots, snapshot_path, write_snapshots
from geoevents.sources import portal
from geoevents.workspace import run_concurrently, materialize, observe_metrics

log = logging.getLogger(__name__)

REPORTS_FOLDER = "_reports"
PROBLEM_TYPES = ("ignored_filter", "failed_page", "no_file", "cut_at_cap")

# The only field that ingestion adds to each record.
LINEAGE_FIELD = "_lineage"
LINEAGE_SCHEMA = "record_no bigint, pull_id bigint, origin string"


@dataclass(frozen=True)
class IngestResult:
    """Ingested row count, problem counts by type, and the path of the JSON problem report."""

    row_count: int
    problem_counts: dict[str, int]
    report_path: str


def ingest(
    pulls: DataFrame,
    pages: DataFrame,
    raw_root: str,
    with_files: Callable[[DataFrame], DataFrame] | None = None,
) -> IngestResult:
    """Write each pull as a snapshot keyed by prefix, dataset name and pull date.

    A pull uses its paginated records, or falls back to its file if pagination is incomplete or empty;
    the two are never mixed. If several pulls target one snapshot, the latest non-empty pull is used.
    Empty pulls change nothing. `with_files` downloads files only for the pulls that need the fallback;
    omit it if `pulls` already contains recorded files.
    """
    page_scan = portal.scan_pages(pages, pulls)
    complete_pulls = materialize(portal.find_complete_pulls(page_scan))
    fallback_pulls = pulls.join(complete_pulls, "pull_id", "left_anti")
    download_scan = portal.scan_downloads(
        with_files(fallback_pulls) if with_files else fallback_pulls
    )

    # Deduplicate at the pull level so that the much larger records DataFrame is joined only once.
    latest_pulls = (
        pulls.join(
            _union_with_origin(complete_pulls, download_scan.answered), "pull_id"
        )
        .groupBy(
            snapshot_path(F.col("prefix"), F.col("dataset_name"), F.col("pull_date"))
        )
        .agg(
            F.max("pull_id").alias("pull_id"),
            F.max_by("origin", "pull_id").alias("origin"),
        )
    )
    records = _union_with_origin(
        page_scan.records, download_scan.records.drop("file_name")
    )
    lines = records.select("pull_id", "origin", _to_json_line().alias("line"))
    problems = (
        portal.find_malformed_filters(pulls)
        .union(page_scan.problems)
        .union(download_scan.problems)
    )
    report_path = f"{raw_root}/{REPORTS_FOLDER}/{uuid.uuid4().hex}"
    writers = [
        partial(
            write_snapshots, lines.join(latest_pulls, ["pull_id", "origin"]), raw_root
        ),
        partial(report_problems, problems, report_path),
    ]
    return IngestResult(
        *run_concurrently(pulls.sparkSession, lambda write: write(), writers),
        report_path,
    )


def report_problems(problems: DataFrame, path: str) -> dict[str, int]:
    """Write pull problems as JSON, log a warning if there are any, and return their counts by type."""
    count_exprs = {name: F.count_if(F.col("problem") == name) for name in PROBLEM_TYPES}
    observed_problems, observation = observe_metrics(problems, **count_exprs)
    observed_problems.write.json(path)
    counts = {
        name: observation.get[name] for name in PROBLEM_TYPES if observation.get[name]
    }
    if counts:
        log.warning("some pulls had problems, %s; they are listed in %s", counts, path)
    return counts


def read_landed_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read the ingested records under `raw_root` with their snapshot path, lineage and raw fields."""
    lines = read_snapshots(spark, raw_root).withColumn(
        "record", parse_json(F.col("value"))
    )
    lineage = F.from_json(LINEAGE_FIELD, LINEAGE_SCHEMA)
    records = portal.extract_record_fields(lines, LINEAGE_FIELD).withColumn(
        "lineage", lineage
    )
    return records.select("snapshot_path", "lineage.*", *RECORD_FIELDS)


def archive_records(
    records: DataFrame, raw_root: str, prefix: str, dataset_name: str
) -> int:
    """Write previously pulled records unchanged, as one snapshot per `snapshot_date`."""
    fields = F.struct(*records.drop("snapshot_date").columns)
    path = snapshot_path(F.lit(prefix), F.lit(dataset_name), F.col("snapshot_date"))
    line = F.to_json(fields, {"ignoreNullFields": "false"}).alias("line")
    return write_snapshots(records.select(path, line), raw_root)


def _union_with_origin(paged_df: DataFrame, downloaded_df: DataFrame) -> DataFrame:
    return paged_df.withColumn("origin", F.lit("pages")).unionByName(
        downloaded_df.withColumn("origin", F.lit("file"))
    )


def _to_json_line() -> Column:
    lineage = F.to_json(F.struct("record_no", "pull_id", "origin"))
    comma = F.when(F.col("record") != "{}", ",").otherwise("")
    fields = F.substr("record", F.lit(2))
    return plain_text(F.concat(F.lit(f'{{"{LINEAGE_FIELD}":'), lineage, comma, fields))
