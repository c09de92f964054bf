"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor's own disk, so losing an executor loses no result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. The setting is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            FileSystem(spark, configured_dir).qualified(configured_dir)
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="geoevents-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage so that later steps can reuse the result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes `row_count` and the given aggregates during the next action."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("row_count"), *metric_columns),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows`, computing `row_count` and the given aggregates in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), dict(observation.get)


def repartition_for_parallelism(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition small but compute-heavy data to an explicit partition count, so AQE does not coalesce it."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one created from a list, it needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def apply_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if `row_count` is small enough, else a sort-merge join. Assumes narrow rows."""
    return rows.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, to avoid leaving cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
