"""JSON and GeoJSON exports for maps and dashboards."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem

POINTERS_FOLDER = "pointers"
# Spark's default format truncates timestamps to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `folder` with the rows as JSON Lines, keeping null fields."""
    rebalanced_df = rows.hint("rebalance", *partition_by)
    _overwrite_writer(rebalanced_df, folder, partition_by).json(
        folder, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT
    )


def write_features(
    features: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite `folder` with one GeoJSON `feature` per line. Scales to layers of any size."""
    rebalanced_df = features.select(*partition_by, "feature").hint(
        "rebalance", *partition_by
    )
    _overwrite_writer(rebalanced_df, folder, partition_by).text(folder)


def write_feature_collection(features: DataFrame, folder: str) -> None:
    """Overwrite `folder` with a single FeatureCollection file built from the `feature` column.

    A single task writes the file, so use this only for layers that a browser loads in full, such as boroughs.
    """
    features_json = F.array_join(F.sort_array(F.collect_list("feature")), ",")
    document = F.format_string(
        '{"type":"FeatureCollection","features":[%s]}', features_json
    )
    _overwrite_writer(features.agg(document), folder).text(folder)


def _overwrite_writer(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    FileSystem(rows.sparkSession, folder).require_replaceable(folder, partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path for a new export version, and publish it with a numbered pointer file on success.

    Pointers are immutable and readers follow the latest complete one, so publishing is atomic even if
    the job is interrupted. Cleanup of older versions is left to the storage retention policy.
    """
    version = f"version-{uuid.uuid4().hex}"
    yield f"{folder}/{version}"
    fs = FileSystem(spark, folder)
    pointers_dir = f"{folder}/{POINTERS_FOLDER}"
    next_number = (
        max(
            (
                int(name.removesuffix(".json"))
                for name in _list_pointer_names(fs, pointers_dir)
            ),
            default=0,
        )
        + 1
    )
    fs.write_text(
        f"{pointers_dir}/{next_number:010d}.json", json.dumps({"path": version})
    )


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version published to `folder`."""
    fs = FileSystem(spark, folder)
    pointers_dir = f"{folder}/{POINTERS_FOLDER}"
    for name in reversed(_list_pointer_names(fs, pointers_dir)):
        if pointer := fs.read_json(f"{pointers_dir}/{name}"):
            return f"{folder}/{pointer['path']}"
    raise FileNotFoundError(f"nothing has been published to {folder}")


def _list_pointer_names(fs: FileSystem, pointers_dir: str) -> list[str]:
    return [
        name
        for name in fs.names_in(pointers_dir)
        if name.removesuffix(".json").isdigit()
    ]
