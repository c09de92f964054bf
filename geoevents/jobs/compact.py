"""Compact the small files that appends leave in a table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import quoted
from geoevents.sinks.tables import FILE_NO_COLUMN, Table
from geoevents.workspace import create_local_df

TARGET_FILE_BYTES = 2**30


def list_data_files(table: Table, **aggregations: Column) -> DataFrame:
    """Return one row per data file with its partition columns, `file_path`, `file_size` and `aggregations`."""
    df = table.read().select("*", "_metadata.file_path", "_metadata.file_size")
    return df.groupBy(*table.partition_by, "file_path").agg(
        F.max("file_size").alias("file_size"),
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> dict[str, int]:
    """Rewrite every partition that has more files than its size requires.

    A partition within the target size becomes one file. A larger one is distributed evenly across as many
    files and tasks as it needs. Returns the file counts before compaction, keyed by partition label.
    """
    table.recover()
    partition_stats = (
        list_data_files(table)
        .groupBy(table.label().alias("label"))
        .agg(
            F.count("*").alias("files"),
            F.ceil(F.sum("file_size") / target_file_bytes).alias("wanted"),
        )
        .collect()
    )
    target_counts = {
        row.label: row.wanted for row in partition_stats if row.files > row.wanted
    }
    if target_counts:
        df = table.read(list(target_counts))
        file_counts = list(target_counts.values())
        partition_index = (
            F.array_position(F.lit(list(target_counts)), table.label()).cast("int") - 1
        )
        file_offset = F.lit([0, *accumulate(file_counts)])[partition_index]
        hash_bucket = F.pmod(
            F.hash(*map(quoted, df.columns)), F.lit(file_counts)[partition_index]
        )
        table.rewrite_partitions(
            df.withColumn(FILE_NO_COLUMN, file_offset + hash_bucket), sum(file_counts)
        )
    return {row.label: row.files for row in partition_stats}


def compact_and_report(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a monthly event table and report each month's row count, date range and before/after file counts."""
    file_counts = compact(table, target_file_bytes)
    files_before = create_local_df(
        table.spark, file_counts.items(), "label string, files_before bigint"
    )
    file_stats = list_data_files(
        table, rows=F.count("*"), first=F.min("event_date"), last=F.max("event_date")
    )
    monthly_stats = file_stats.groupBy(*table.partition_by).agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.count("*").alias("files_after"),
    )
    return monthly_stats.join(files_before, table.label() == files_before.label).select(
        *table.partition_by,
        "row_count",
        "first_date",
        "last_date",
        "files_before",
        "files_after",
    )
