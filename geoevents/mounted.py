"""Distributed I/O for large numbers of text files in a folder mounted on every executor.

Spark's writers commit every folder on the driver, its readers collect every file's status there, and Hadoop
may spawn several processes for each file it creates. For small files, this overhead far exceeds the cost of
the data itself. Here, tasks create, list and open the files directly, and file metadata stays in DataFrames.
"""

from __future__ import annotations

import codecs
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.workers import register_pickle_by_value
from geoevents.workspace import (
    repartition_for_parallelism,
    materialize,
    create_local_df,
)

register_pickle_by_value(__name__)

SMALL_FILE_BYTES = 2**20
RANGE_BYTES = 4 * 2**20
ROWS_PER_BATCH = 2_000
MAX_ENTRIES_ON_DRIVER = 1_000
COMPRESSED = (".gz", ".bz2", ".zst")


class MountedFileSystem:
    """The subset of `FileSystem` operations needed for renames, usable on executors."""

    def exists(self, path: str) -> bool:
        return os.path.exists(path)

    def names_in(self, folder: str) -> list[str]:
        return sorted(os.listdir(folder)) if self.exists(folder) else []

    def make_folder(self, folder: str) -> None:
        os.makedirs(folder, exist_ok=True)

    def move(self, source: str, target: str) -> None:
        os.rename(source, target)


def write_part_files(lines: DataFrame, key: str, folder: str) -> DataFrame:
    """Write the `line` column to one part file per task and `key`, each in a new subfolder of `folder`.

    Returns a manifest with each part's `key`, `folder` and `line_count`. Every task attempt writes to its own
    folder, so the materialized manifest covers each line exactly once, even if failed attempts left files behind.
    """

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        attempt_id = uuid.uuid4().hex
        os.mkdir(f"{folder}/{attempt_id}")
        for part_index, (key_value, group) in enumerate(groupby(rows, itemgetter(0))):
            part_folder = f"{folder}/{attempt_id}/{part_index}"
            line_count = 0
            os.mkdir(part_folder)
            with open(f"{part_folder}/part-{attempt_id}.txt", "wb") as file:
                for _, line in group:
                    file.write(line)
                    line_count += 1
            yield key_value, part_folder, line_count

    terminated_line = F.concat_ws("", "line", F.lit("\n")).cast("binary").alias("line")
    sorted_lines = lines.sortWithinPartitions(key).select(key, terminated_line)
    return _map_partitions(
        sorted_lines, write_partition, f"{key} string, folder string, line_count bigint"
    )


def exceeds_small_file_count(folder: str, threshold: int) -> bool:
    """Return whether `folder` contains more than `threshold` small files, stopping as soon as it is exceeded."""
    small_files = (
        path
        for path in _walk_files([f"{folder}/"])
        if os.path.getsize(path) < SMALL_FILE_BYTES
    )
    return os.path.isdir(folder) and any(islice(small_files, threshold, None))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative `uri` and `size` of every file under `folder`, skipping those Spark treats as hidden."""

    def expand_level(rows: Iterator[tuple]) -> Iterator[tuple]:
        return zip(_expand_folders(chain.from_iterable(rows)))

    def stat_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path in _walk_files(chain.from_iterable(rows)):
            yield quote(path.removeprefix(f"{folder}/")), os.path.getsize(path)

    num_partitions = spark.sparkContext.defaultParallelism
    entries = create_local_df(spark, zip(_list_top_entries(folder)), "path string")
    # One folder may hold nearly all the files, so repartition after each of the next two levels to avoid skew.
    for _ in range(2):
        entries = _map_partitions(entries, expand_level, "path string").repartition(
            num_partitions, "path"
        )
    return _map_partitions(entries, stat_files, "uri string, size bigint")


def read_lines(files: DataFrame, key: str, folder: str) -> DataFrame:
    """Read each line of the listed files as `value`, with its file's `key`. Large files are split across tasks."""
    split_bytes = RANGE_BYTES

    def read_splits(splits: Iterator[tuple]) -> Iterator[tuple]:
        for key_value, uri, start in splits:
            for line in _read_line_split(
                f"{folder}/{unquote(uri)}", start, start + split_bytes
            ).splitlines():
                yield key_value, line

    splits = files.where("size > 0").selectExpr(
        key, "uri", f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
    )
    lines = _map_partitions(
        materialize(repartition_for_parallelism(splits, "uri", "start")),
        read_splits,
        f"{key} string, value binary",
    )
    return lines.withColumn("value", F.col("value").cast("string"))


def _read_line_split(path: str, start: int, stop: int) -> bytes:
    """Read the lines whose preceding newline is in this byte range. The first split also gets the first line."""
    if path.endswith(COMPRESSED):
        with pa.input_stream(path) as file:
            return b"" if start else file.read().removeprefix(codecs.BOM_UTF8)
    with open(path, "rb") as file:
        if start:
            file.seek(start)
            if not file.readline(stop - start).endswith(b"\n"):
                return b""
        text = file.read(stop - file.tell()) + file.readline()
    return text if start else text.removeprefix(codecs.BOM_UTF8)


def _expand_folders(paths: Iterable[str]) -> Iterator[str]:
    """Replace each folder with its non-hidden entries. Folder paths end with a slash."""
    for path in paths:
        if not path.endswith("/"):
            yield path
            continue
        with os.scandir(path) as entries:
            visible = (
                entry for entry in entries if not entry.name.startswith(("_", "."))
            )
            yield from (
                f"{entry.path}/" if entry.is_dir() else entry.path for entry in visible
            )


def _walk_files(paths: Iterable[str]) -> Iterator[str]:
    for path in _expand_folders(paths):
        yield from _walk_files([path]) if path.endswith("/") else [path]


def _list_top_entries(folder: str) -> list[str]:
    """Expand `folder` breadth-first while the listing stays within `MAX_ENTRIES_ON_DRIVER`."""
    entries = [f"{folder}/"]
    while True:
        next_level = list(islice(_expand_folders(entries), MAX_ENTRIES_ON_DRIVER + 1))
        if next_level == entries or len(next_level) > MAX_ENTRIES_ON_DRIVER:
            return entries
        entries = next_level


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples, serializing the data in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for row in zip(
                *[
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                ]
            )
        )
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)
