"""Helpers to replay a stored table as a stream and to run a stream until it has caught up."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from geoevents.filesystem import FileSystem
from geoevents.workspace import new_scratch_path

REPLAY_BATCHES = 3
REPLAY_TASK_BYTES = 8 * 2**20
# Small row groups allow a single-file batch to be split across many tasks.
REPLAY_ROW_GROUP_BYTES = 2**19


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Read a Parquet table as a stream of about `num_batches` micro-batches, to backfill a streaming job.

    The table is read in place, unless it has fewer files than `num_batches`. In that case it is first
    copied to the shared checkpoint directory as smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        num_partitions = FileSystem(spark, path).size(path) // REPLAY_TASK_BYTES + 1
        rows_per_file = math.ceil(df.count() / num_batches)
        writer = df.coalesce(num_partitions).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        path = new_scratch_path(spark, "replay")
        writer.option("parquet.block.size", REPLAY_ROW_GROUP_BYTES).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(round(len(df.inputFiles()) / num_batches), 1)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
