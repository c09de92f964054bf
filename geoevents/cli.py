"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents import options
from geoevents.functions.grid import Grid
from geoevents.jobs.boundaries import extract_downloaded_documents, land_documents
from geoevents.jobs.clean import clean_dataset, clean_zone
from geoevents.jobs.compact import TARGET_FILE_BYTES, compact, compact_and_report
from geoevents.jobs.end_to_end import DataLake, raw_prefix, run_all_stages
from geoevents.jobs.enrich import enrich_table, merge_snapshot
from geoevents.jobs.ingest import IngestResult, ingest
from geoevents.jobs.lookup import AreaDirectory, UnknownAreaError
from geoevents.jobs.release import ReleaseStore
from geoevents.jobs.score import (
    ScoreOutput,
    ScoringRun,
    roll_back_scores,
    run_scoring,
    run_upsert,
    open_score_table,
)
from geoevents.operators.cleaning import union_datasets
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.enrichment import build_borough_index
from geoevents.plans import serving
from geoevents.plans.catalog import discover_queries
from geoevents.plans.inputs import InputTables
from geoevents.profiles import PROFILES
from geoevents.schemas import PULL_REQUESTS, RAW_CRIME, STORED_SCORES
from geoevents.session import build_session
from geoevents.sinks.tables import Table
from geoevents.sources.boundaries import load_boroughs
from geoevents.sources.documents import FORMATS
from geoevents.sources.folders import read_documents, read_raw, read_raw_zone
from geoevents.sources.portal import ReplayPortalClient
from geoevents.sources.portal_client import PortalClient
from geoevents.streaming.alerts import CellAlerts, CrimeBursts
from geoevents.streaming.scores import LatestScoreUpdater
from geoevents.workspace import create_local_df

Command = Callable[[SparkSession, Namespace], None]

# Streaming jobs that need no extra configuration, each with the schema of its input files.
STREAM_JOBS = {
    "cell-alerts": (CellAlerts, RAW_CRIME),
    "crime-bursts": (CrimeBursts, RAW_CRIME),
    "latest-scores": (LatestScoreUpdater, STORED_SCORES),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    given = build_parser().parse_args(argv)
    given.run(build_session(f"geoevents {given.command}"), given)


def ingest_command(spark: SparkSession, given: Namespace) -> None:
    """Land one portal resource in the dated raw zone."""
    resource = (given.resource_id, given.dataset_name, given.prefix.strip("/"))
    result = _ingest_resources(spark, given, [resource], given.raw_root)
    if result.row_count == 0:
        raise SystemExit(f"nothing was landed; see {result.report_path}")
    print(f"landed {result.row_count} records")


def ingest_boundaries_command(spark: SparkSession, given: Namespace) -> None:
    """Land a portal's GeoJSON file unchanged, for use as --boroughs."""
    resource = (0, given.resource_id, given.prefix.strip("/"))
    request = create_local_df(
        spark, [resource], "pull_id bigint, resource_id string, prefix string"
    )
    pulls = _create_portal_client(spark, given).with_files(request, whole=True)
    land_documents(extract_downloaded_documents(pulls), given.raw_root, given.date)


def clean_command(spark: SparkSession, given: Namespace) -> None:
    """Clean all snapshots of a dataset into its monthly table."""
    print(
        clean_dataset(
            _read_raw_input(spark, given), given.out, options.profile(given)
        ).read_metrics()
    )


def clean_zone_command(spark: SparkSession, given: Namespace) -> None:
    """Clean files with mixed formats and headers, quarantining the invalid ones."""
    validated_raw = read_raw_zone(
        spark, given.raw, given.dataset, given.format, given.sep
    )
    print(
        clean_zone(validated_raw, given.out, [options.profile(given)])[
            given.dataset
        ].read_metrics()
    )


def enrich_command(spark: SparkSession, given: Namespace) -> None:
    """Enrich the points in a monthly table with their borough and, optionally, their grid cell."""
    grid = options.optional_grid(given)
    index = build_borough_index(_load_borough_layer(spark, given))
    print(
        enrich_table(Table(spark, given.input), index, given.out, grid).read_metrics()
    )


def merge_command(spark: SparkSession, given: Namespace) -> None:
    """Merge a new snapshot into an enriched table without rebuilding it."""
    table = Table(spark, given.out)
    index = build_borough_index(_load_borough_layer(spark, given))
    merge_snapshot(
        table,
        _read_raw_input(spark, given),
        options.profile(given),
        index,
        options.optional_grid(given),
    )
    print(table.read_metrics())


def compact_command(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files of a monthly table."""
    table = Table(spark, given.table)
    if given.report:
        compact_and_report(table, given.file_bytes).orderBy(
            F.desc("files_before")
        ).show()
    else:
        compact(table, given.file_bytes)


def score_command(spark: SparkSession, given: Namespace) -> None:
    """Score the boroughs from the enriched tables and publish the scores."""
    run_scoring(
        _open_enriched_tables(spark, given),
        ScoreOutput(spark, given.out),
        _build_scoring_run(given, _load_borough_layer(spark, given)),
    )


def upsert_command(spark: SparkSession, given: Namespace) -> None:
    """Score all or selected months and upsert the results into a score table."""
    run = _build_scoring_run(given, _load_borough_layer(spark, given))
    run_upsert(
        _open_enriched_tables(spark, given),
        open_score_table(spark, given.table),
        run,
        given.period,
    )


def rollback_command(spark: SparkSession, given: Namespace) -> None:
    """Rebuild a score table from the writes of successful runs."""
    inputs = InputTables(spark, given.data)
    table = open_score_table(spark, given.table)
    rollback_report = roll_back_scores(
        inputs.table("stored_scores"), inputs.table("score_runs"), table
    )
    rollback_report.groupBy("outcome").count().show()


def export_command(spark: SparkSession, given: Namespace) -> None:
    """Publish a score table's area list and histories, with the maps and series, as one release."""
    scores = open_score_table(spark, given.table).read()
    enriched = _open_enriched_tables(spark, given)
    events = union_datasets(lambda profile: enriched[profile.name].read())
    ReleaseStore(spark, given.served).publish(
        scores,
        scores,
        events,
        _load_borough_layer(spark, given),
        Grid(given.bin_size_deg),
    )


def release_command(spark: SparkSession, given: Namespace) -> None:
    """Roll back, upsert new scores and export in a single run from the input tables."""
    inputs = InputTables(spark, given.data, options.box(given))
    run = _build_scoring_run(given, inputs.boroughs)
    releases = ReleaseStore(spark, given.served)
    serving.release_scores_from_inputs(
        inputs, given.table, releases, run, Grid(given.bin_size_deg)
    )


def lookup_command(spark: SparkSession, given: Namespace) -> None:
    """Print the area list, one area or its history as JSON, from the output of the area_details query."""
    directory = AreaDirectory(spark, given.served)
    periods = (given.first_period, given.last_period)
    if given.area_id is None:
        for area in directory.areas().toLocalIterator():
            print(area.json)
        return
    try:
        print(
            directory.history(given.area_id, *periods)
            if any(periods)
            else directory.area(given.area_id)
        )
    except UnknownAreaError as exc:
        raise SystemExit(str(exc)) from exc


def run_command(spark: SparkSession, given: Namespace) -> None:
    """Ingest, clean, enrich and score both datasets, resuming an unfinished run."""
    resources = [
        (getattr(given, profile.name), profile.name, raw_prefix(profile))
        for profile in PROFILES
    ]
    lake = DataLake(spark, given.lake, options.box(given), Grid(given.bin_size_deg))
    run = _build_scoring_run(given, _load_borough_layer(spark, given))
    run_all_stages(
        lake, lambda raw_root: _ingest_resources(spark, given, resources, raw_root), run
    )


def follow_command(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that updates its tables as Parquet files arrive in a directory."""
    job_cls, schema = STREAM_JOBS[given.job]
    stream_writer = job_cls(spark, given.out).follow(
        spark.readStream.schema(schema).parquet(given.inbox)
    )
    trigger = {"processingTime": given.every} if given.every else {"availableNow": True}
    stream_writer.trigger(**trigger).start().awaitTermination()


def query_command(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    query = discover_queries()[given.name]
    result = query(
        spark, given.data, **options.parse_keyword_arguments(query, given.arg)
    )
    if given.out:
        result.write.parquet(given.out)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="geoevents", description="Clean, locate and score events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *option_groups: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    command = add_command(
        "ingest",
        ingest_command,
        options.add_portal,
        options.add_paging,
        options.add_resource,
    )
    command.add_argument(
        "--dataset-name", default="dataset", help="start of the snapshot's name"
    )
    add_command(
        "ingest-boundaries",
        ingest_boundaries_command,
        options.add_portal,
        options.add_resource,
    )

    add_command("clean", clean_command, options.add_cleaning, options.add_reader)
    command = add_command("clean-zone", clean_zone_command, options.add_cleaning)
    command.add_argument(
        "--format", choices=FORMATS, help="by default, from each file's path"
    )

    enrichment_options = (options.add_boroughs, options.add_optional_grid)
    command = add_command("enrich", enrich_command, *enrichment_options)
    command.add_argument(
        "--in", dest="input", required=True, help="monthly table of points"
    )
    command.add_argument("--out", required=True)
    add_command(
        "merge",
        merge_command,
        options.add_cleaning,
        options.add_reader,
        *enrichment_options,
    )

    command = add_command("compact", compact_command)
    command.add_argument("--table", required=True)
    command.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="larger months are split",
    )
    command.add_argument(
        "--report",
        action="store_true",
        help="show the most fragmented months of events",
    )

    command = add_command(
        "score", score_command, options.add_enriched_tables, options.add_scoring
    )
    command.add_argument(
        "--out", required=True, help="folder for scores, served JSON and ledger"
    )
    command = add_command(
        "upsert",
        upsert_command,
        options.add_enriched_tables,
        options.add_scoring,
        options.add_score_table,
    )
    command.add_argument(
        "--period", action="append", metavar="yyyy-MM", help="rescore only these months"
    )
    add_command(
        "rollback", rollback_command, options.add_input_tables, options.add_score_table
    )
    release_options = (
        options.add_score_table,
        options.add_served_folder,
        options.add_cell_size,
    )
    add_command("export", export_command, options.add_enriched_tables, *release_options)
    add_command(
        "release",
        release_command,
        options.add_input_tables,
        options.add_scoring,
        options.add_box,
        *release_options,
    )

    command = add_command("lookup", lookup_command, options.add_served_folder)
    command.add_argument("--area-id", help="by default, all areas are listed")
    for bound in ("first", "last"):
        command.add_argument(
            f"--{bound}-period", metavar="yyyy-MM", help="asks for the area's history"
        )

    stage_options = (
        options.add_portal,
        options.add_paging,
        options.add_box,
        options.add_boroughs,
        options.add_cell_size,
    )
    command = add_command("run", run_command, *stage_options, options.add_scoring)
    for profile in PROFILES:
        command.add_argument(f"--{profile.name}", required=True, metavar="RESOURCE_ID")
    command.add_argument(
        "--lake", required=True, help="folder for the output of all stages"
    )

    command = add_command("follow", follow_command)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("--inbox", required=True)
    command.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )
    command.add_argument(
        "--every", help="e.g. '5 minutes'; by default the job catches up and stops"
    )

    command = add_command("query", query_command, options.add_input_tables)
    command.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--arg",
        type=options.assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    command.add_argument(
        "--out", help="new folder for the result; by default some rows are shown"
    )
    return parser


def _read_raw_input(spark: SparkSession, given: Namespace) -> DataFrame:
    required = options.profile(given).required
    return read_raw(
        spark, given.raw, given.format, given.sep, required, given.infer_types
    )


def _load_borough_layer(spark: SparkSession, given: Namespace) -> ShapeLayer:
    return load_boroughs(read_documents(spark.read, given.boroughs))


def _open_enriched_tables(spark: SparkSession, given: Namespace) -> dict[str, Table]:
    return {
        profile.name: Table(spark, getattr(given, profile.name)) for profile in PROFILES
    }


def _build_scoring_run(given: Namespace, boroughs: ShapeLayer) -> ScoringRun:
    return ScoringRun(
        given.run_id, boroughs, options.weights(given), given.code_version
    )


def _create_portal_client(
    spark: SparkSession, given: Namespace
) -> PortalClient | ReplayPortalClient:
    if given.api_base:
        return PortalClient(given.api_base)
    inputs = InputTables(spark, given.recorded)
    return ReplayPortalClient(
        inputs.table("portal_pulls"), inputs.table("portal_pages")
    )


def _ingest_resources(
    spark: SparkSession,
    given: Namespace,
    resources: Sequence[tuple[str, str, str]],
    raw_root: str,
) -> IngestResult:
    """Ingest each (resource ID, dataset name, prefix) from the configured portal into the raw zone."""
    settings = (given.date, given.limit, given.max_rows, given.filter)
    pulls = [
        (pull_id, *resource, *settings) for pull_id, resource in enumerate(resources)
    ]
    requests = create_local_df(spark, pulls, PULL_REQUESTS)
    portal = _create_portal_client(spark, given)
    return ingest(requests, portal.fetch_pages(requests), raw_root, portal.with_files)
