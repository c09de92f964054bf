"""Raw zone storage: one NDJSON snapshot per dataset and day, grouped by ingest month."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents import mounted
from geoevents.filesystem import FileSystem
from geoevents.functions.calendar import to_period
from geoevents.functions.text import percent_decode
from geoevents.workers import register_pickle_by_value
from geoevents.workspace import materialize_with_metrics, observe_metrics

register_pickle_by_value(__name__)

# A snapshot's escaped target path and the staging directories that contain its files.
StagedSnapshot = tuple[str, Sequence[str]]

STAGING_FOLDER = "_staging"
SUPERSEDED_FOLDER = "_superseded"
VERSION_PREFIX = "version-"
CONCURRENT_MOVES = 16
# Up to this many files, renaming or listing on the driver is faster than running a Spark job.
FEW_FILES = 100

# Patterns to percent-encode in stored paths. This prevents path traversal, names that Spark's readers
# skip as hidden, and names that are parsed as a URI scheme.
_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    r"(?<![^/])\.": "%2E",
    "(?<![^/])_": "%5F",
    "(?<![^/])/": "%2F",
}


def snapshot_path(prefix: Column, dataset_name: Column, day: Column) -> Column:
    """Build the path `<prefix>/<yyyy-MM>/<dataset_name>-<yyyy-MM-dd>.ndjson`."""
    path_parts = (prefix, to_period(day), dataset_name, day.cast("string"))
    return F.format_string("%s/%s/%s-%s.ndjson", *path_parts).alias("snapshot_path")


def write_snapshots(lines: DataFrame, root: str) -> int:
    """Write each JSON `line` to its `snapshot_path` under `root` and return the line count.

    Each snapshot is a directory, so large ones are written and read in parallel. All snapshots are staged
    in one Spark job and then renamed into place, so none is ever partial. If a snapshot already exists,
    the new data is added to it as a numbered version before the old data is archived to `_superseded`,
    which readers ignore. A day is therefore never missing, and other days are not modified.

    On a mounted filesystem, the executors do the renames unless there are only a few files. They cannot
    rename files in other stores, so there the driver does it.
    """
    files = FileSystem(lines.sparkSession, root)
    rebalanced_df = lines.select("snapshot_path", "line").hint(
        "rebalance", "snapshot_path"
    )
    write_fn = _write_mounted if files.mounted_path(root) else _write_to_store
    with files.staging_folder(f"{root}/{STAGING_FOLDER}") as staging:
        return write_fn(rebalanced_df, files, staging, root)


def escape_path(path: Column) -> Column:
    """Percent-encode the unsafe characters in a relative path."""
    escaped = path
    for pattern, replacement in _ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    return F.when(path.rlike("|".join(_ESCAPES)), escaped).otherwise(path)


def relative_file_uri(spark: SparkSession, root: str) -> Column:
    """Return the URI of each row's source file, relative to `root`."""
    depth = len(
        [
            segment
            for segment in FileSystem(spark, root).qualified(root).split("/")
            if segment
        ]
    )
    return F.regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "")


def unescape_path(uri: Column) -> Column:
    """Reverse both the URI encoding and `escape_path`."""
    return percent_decode(percent_decode(uri))


def _with_target_path(rows: DataFrame) -> DataFrame:
    return rows.withColumn("to", escape_path(F.col("snapshot_path"))).drop(
        "snapshot_path"
    )


def _write_mounted(lines: DataFrame, files: FileSystem, staging: str, root: str) -> int:
    written_df = mounted.write_part_files(
        lines, "snapshot_path", files.mounted_path(staging)
    )
    parts_df, metrics = materialize_with_metrics(
        _with_target_path(written_df), line_count=F.zeroifnull(F.sum("line_count"))
    )
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    staged_df = (
        parts_df.repartition(num_partitions, "to")
        .groupBy("to")
        .agg(F.sort_array(F.collect_list("folder")))
    )
    if metrics["row_count"] <= FEW_FILES:
        _publish_snapshots(files, staged_df.collect(), root)
    else:
        executor_fs = mounted.MountedFileSystem()
        zone = files.mounted_path(root)
        write_id = uuid.uuid4().hex
        staged_df.foreach(
            lambda arrival: _commit_snapshot(executor_fs, arrival, zone, write_id)
        )
    return metrics["line_count"]


def _write_to_store(
    lines: DataFrame, files: FileSystem, staging: str, root: str
) -> int:
    """Stage one partition per snapshot, then rename each to the target path encoded in its name."""
    staged_dir = f"{staging}/snapshots"
    observed_df, observation = observe_metrics(_with_target_path(lines))
    observed_df.write.partitionBy("to").text(staged_dir)
    partition_dirs = [
        name for name in files.names_in(staged_dir) if name.startswith("to=")
    ]
    _publish_snapshots(
        files,
        [
            (unquote(name.removeprefix("to=")), [f"{staged_dir}/{name}"])
            for name in partition_dirs
        ],
        root,
    )
    return observation.get["row_count"]


def _publish_snapshots(
    files: FileSystem, staged_snapshots: Sequence[StagedSnapshot], root: str
) -> None:
    write_id = uuid.uuid4().hex
    with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
        list(
            pool.map(
                lambda arrival: _commit_snapshot(files, arrival, root, write_id),
                staged_snapshots,
            )
        )


def _commit_snapshot(
    files: FileSystem | mounted.MountedFileSystem,
    arrival: StagedSnapshot,
    root: str,
    write_id: str,
) -> None:
    """Move a snapshot's staged files into one directory and commit it with a single rename. Safe to retry."""
    path, (staged_dir, *other_dirs) = arrival
    for other_dir in other_dirs:
        for name in files.names_in(other_dir):
            files.move(f"{other_dir}/{name}", f"{staged_dir}/{name}")
    snapshot_dir = f"{root}/{path}"
    if files.exists(snapshot_dir):
        _replace_snapshot(
            files,
            staged_dir,
            snapshot_dir,
            f"{root}/{SUPERSEDED_FOLDER}/{write_id}/{path}",
        )
    else:
        files.make_folder(posixpath.dirname(snapshot_dir))
        files.move(staged_dir, snapshot_dir)


def _replace_snapshot(
    files: FileSystem | mounted.MountedFileSystem,
    staged_dir: str,
    snapshot_dir: str,
    archive_dir: str,
) -> None:
    def parse_version(name: str) -> int:
        return (
            int(name.removeprefix(VERSION_PREFIX))
            if name.startswith(VERSION_PREFIX)
            else 0
        )

    names = files.names_in(snapshot_dir)
    latest_version = max(map(parse_version, names), default=0)
    if files.exists(staged_dir):
        latest_version += 1
        files.move(staged_dir, f"{snapshot_dir}/{VERSION_PREFIX}{latest_version}")
    files.make_folder(archive_dir)
    for name in names:
        if parse_version(name) < latest_version:
            files.move(f"{snapshot_dir}/{name}", f"{archive_dir}/{name}")


def read_snapshots(
    spark: SparkSession, root: str, schema: str | None = None
) -> DataFrame:
    """Read all snapshots under `root`, adding `snapshot_path` and `ingest_month` columns.

    Records are parsed with `schema` if given, and otherwise returned as text in the `value` column. A mounted
    zone with many small files is listed on the executors, so the driver need not hold an entry per file.
    """
    zone = FileSystem(spark, root).mounted_path(root)
    if zone and mounted.exceeds_small_file_count(zone, FEW_FILES):
        records_df = _read_mounted(spark, zone, schema)
    else:
        records_df = _read_from_store(spark, root, schema)
    path = unescape_path(F.col("_folder"))
    month = F.substring_index(F.substring_index("_folder", "/", -2), "/", 1)
    return records_df.select(
        path.alias("snapshot_path"), month.alias("ingest_month"), "*"
    ).drop("_folder", "_version")


def _read_mounted(spark: SparkSession, zone: str, schema: str | None) -> DataFrame:
    listing_df = mounted.list_files(spark, zone).withColumns(
        _parse_snapshot_uri(F.col("uri"))
    )
    latest_version = F.max("_version").over(Window.partitionBy("_folder"))
    lines = mounted.read_lines(
        listing_df.withColumn("newest", latest_version).filter("_version = newest"),
        "_folder",
        zone,
    )
    if not schema:
        return lines
    record = F.from_json("value", schema, {"mode": "FAILFAST"})
    return lines.filter(F.col("value").rlike(r"\S")).select(
        "_folder", F.inline(F.array(record))
    )


def _read_from_store(spark: SparkSession, root: str, schema: str | None) -> DataFrame:
    files = FileSystem(spark, root)
    reader = spark.read.option("recursiveFileLookup", "true")
    raw_df = (
        reader.schema(schema).json(root, mode="FAILFAST")
        if schema
        else reader.text(root)
    )
    snapshot_cols = _parse_snapshot_uri(relative_file_uri(spark, root))
    records_df = raw_df.withColumns(snapshot_cols)
    if files.names_in(f"{root}/{STAGING_FOLDER}"):
        # A write is in progress or was interrupted, so a snapshot may still contain a stale version.
        listing_df = spark.read.load(
            root, "binaryFile", recursiveFileLookup=True
        ).withColumns(snapshot_cols)
        latest_versions_df = listing_df.groupBy("_folder").agg(
            F.max("_version").alias("_version")
        )
        records_df = records_df.join(
            latest_versions_df, list(snapshot_cols), "left_semi"
        )
    return records_df


def _parse_snapshot_uri(uri: Column) -> dict[str, Column]:
    """Extract the snapshot `_folder` and `_version` from a file URI."""
    pattern = rf"^(.*?)(?:/{VERSION_PREFIX}(\d+))?/[^/]*$"
    folder, version = (F.regexp_extract(uri, pattern, group) for group in (1, 2))
    return {"_folder": folder, "_version": F.zeroifnull(version.try_cast("int"))}
