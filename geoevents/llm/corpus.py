"""Helpers for computing on narrow per-document rows and joining the results back to the full corpus.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Both may be null or duplicated:
a document is keyed by its ID together with a hash of its text.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem
from geoevents.workspace import (
    MAX_BROADCAST_ROWS,
    materialize_with_metrics,
    get_checkpoint_dir,
)

KEY_COLUMNS = ("doc", "variant")
KEY_SCHEMA = "doc long, variant long"
MAX_DOC_ID = 2**63 - 1
BYTES_PER_NARROW_ROW = 32


def document_key() -> dict[str, Column]:
    """Return the expressions for a corpus row's `KEY_COLUMNS`. Keys sort in `doc_id` order, nulls last."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        "variant": F.xxhash64("text"),
    }


def document_text() -> Column:
    """Return `text` cast to string, so it has the right type even if the column is entirely null."""
    return F.col("text").cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add the `KEY_COLUMNS`."""
    return docs.select(F.col("doc_id").cast("long"), document_text()).withColumns(
        document_key()
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    rows: DataFrame,
    lookup_df: DataFrame,
    name: str,
    on: Mapping[str, Column],
    weight: Column | None = None,
) -> DataFrame:
    """Left join `lookup_df` as the struct column `name`, matching its columns null-safely to the expressions in `on`.

    The size of `lookup_df` is measured first; `weight` counts a wide row as multiple narrow rows.
    A small table is broadcast to avoid shuffling the texts. A large one uses a shuffle hash join, which
    at least avoids sorting them, and adaptive query execution splits any skewed key.
    """
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, weight=F.sum(F.lit(1) if weight is None else weight)
    )
    join_strategy = (
        "broadcast"
        if (metrics["weight"] or 0) <= MAX_BROADCAST_ROWS
        else "shuffle_hash"
    )
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(name)).hint(
        join_strategy
    )
    return rows.join(
        struct_df,
        [key_expr.eqNullSafe(F.col(name)[field]) for field, key_expr in on.items()],
        "left",
    )


def text_size_weight(text: Column | str) -> Column:
    """Return the `weight` for `join_as_struct` of a row that contains `text`."""
    return 1 + F.zeroifnull(F.octet_length(text)) / BYTES_PER_NARROW_ROW


def merge_ranges(ranges: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge the half-open ranges (`start`, `stop`) of each document key into the sorted array `ranges`.

    Identical ranges are deduplicated before the shuffle, so group size is bounded by document length.
    """
    grouped = ranges.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges"), *aggregates
    )
    sorted_bounds = grouped.withColumns(
        {side: F.sort_array(f"ranges.{side}") for side in ("start", "stop")}
    )
    # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    merged_bounds = {
        "start": F.expr(
            "filter(start, (at, i) -> (at <= get(stop, i - 1)) IS NOT TRUE)"
        ),
        "stop": F.expr(
            "filter(stop, (at, i) -> (at >= get(start, i + 1)) IS NOT TRUE)"
        ),
    }
    return (
        sorted_bounds.withColumns(merged_bounds)
        .withColumn("ranges", F.arrays_zip("start", "stop"))
        .drop(*merged_bounds)
    )


def complement_ranges(ranges: Column, length: Column) -> Column:
    """Return the gaps in sorted, disjoint ranges over `length` positions, as structs of `first` (1-based) and `length`."""
    starts = F.array_prepend(ranges["stop"], 0)
    stops = F.array_append(ranges["start"], length)
    return F.zip_with(
        starts,
        stops,
        lambda a, b: F.struct((a + 1).alias("first"), (b - a).alias("length")),
    )


def total_length(ranges: Column) -> Column:
    """Return the total length of disjoint ranges, or 0 if the array is null."""
    covered = F.aggregate(
        ranges, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return F.zeroifnull(covered)


def temp_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a directory for large temporary tables in the shared checkpoint directory. It is deleted on success."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).staging_folder(checkpoint_dir)
