"""Process large text files as bounded-size chunks that can each be parsed like a small file.

A chunk is a row with a file key, a sort key within the file (`place`), and complete lines in
`file_content`. Line boundaries are sufficient for NDJSON, but a CSV record may span multiple lines, and
only the first chunk contains the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.csv_text import (
    ends_within_quotes,
    first_csv_line,
    rest_of_record,
)
from geoevents.workspace import materialize, materialize_with_metrics, apply_join_hint

BYTES_PER_NARROW_ROW = 32


def concat_in_order(text_col: str = "file_content") -> Column:
    """Return an aggregate expression that concatenates `text_col` ordered by `place`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("place", text_col)))[text_col], ""
    ).alias("file_content")


def to_csv_documents(chunks_df: DataFrame, file_key: str, separator: str) -> DataFrame:
    """Align materialized CSV chunks to record boundaries and start each with its file's header.

    No records are lost or duplicated. The first output chunk of each file is flagged with `is_first`.
    """
    separator_col = F.lit(separator)
    aligned_df = _align_to_record_boundaries(
        chunks_df.select(file_key, "place", "file_content"), file_key, separator_col
    )

    candidates_df = aligned_df.select(
        file_key,
        "place",
        first_csv_line(F.col("file_content"), separator_col).alias("header"),
    )
    headers_df = candidates_df.groupBy(file_key).agg(
        F.min(F.struct(F.isnull("header"), "place", "header")).alias("first")
    )
    headers_df, metrics = materialize_with_metrics(
        headers_df, size=F.zeroifnull(F.sum(F.octet_length("first.header")))
    )
    headers_df = apply_join_hint(
        headers_df, metrics["row_count"] + metrics["size"] // BYTES_PER_NARROW_ROW
    )
    return (
        aligned_df.join(headers_df, file_key)
        .filter(
            "place = first.place OR place > first.place AND first.header IS NOT NULL"
        )
        .withColumn("is_first", F.expr("place = first.place"))
        .withColumn(
            "file_content",
            F.expr(r"if(is_first, '', first.header || '\r\n') || file_content"),
        )
        .drop("first")
    )


def _align_to_record_boundaries(
    chunks_df: DataFrame, file_key: str, separator: Column
) -> DataFrame:
    """If a chunk starts inside a quoted field, move the rest of that record to the chunk where it began.

    Each chunk is scanned independently for both possible start states, outside and inside quotes. A chunk
    either sets, toggles or preserves the quote state, so the window only needs this summary, not the text.
    """
    content = F.col("file_content")
    scanned_df = chunks_df.select(
        file_key,
        "place",
        ends_within_quotes(content, separator).alias("opens"),
        ends_within_quotes(F.concat(F.lit('"'), content), separator).alias(
            "stays_open"
        ),
        F.length(rest_of_record(content, separator)).alias("overhang"),
        F.length(content).alias("length"),
    )
    preceding_window = (
        Window.partitionBy(file_key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_known_state = F.last(
        F.expr("if(opens = stays_open, opens != flipped, NULL)"), ignorenulls=True
    )
    record_start_chunk = F.max(F.expr("if(inside AND overhang = length, NULL, place)"))
    split_points_df, metrics = materialize_with_metrics(
        scanned_df.withColumn(
            "flipped",
            F.count_if(F.expr("opens AND NOT stays_open")).over(preceding_window) % 2
            == 1,
        )
        .withColumn(
            "inside",
            F.coalesce(last_known_state.over(preceding_window), F.lit(False))
            != F.col("flipped"),
        )
        .withColumn("home", record_start_chunk.over(preceding_window))
        .filter("inside")
        .select(file_key, "place", "overhang", "home")
    )
    if metrics["row_count"] == 0:
        return chunks_df
    fragments_df = chunks_df.join(
        apply_join_hint(split_points_df, metrics["row_count"]),
        [file_key, "place"],
        "left",
    ).selectExpr(
        file_key,
        "place",
        """stack(2, home, left(file_content, overhang),
                    place, substr(file_content, zeroifnull(overhang) + 1)) AS (home, part)""",
    )
    aligned_df = (
        fragments_df.filter("home IS NOT NULL")
        .groupBy(file_key, "home")
        .agg(concat_in_order("part"))
    )
    return materialize(aligned_df.withColumnRenamed("home", "place"))
