"""Read raw data from a single file, a nested directory or a glob.

Each file is parsed independently, with the same rules regardless of size, so files may differ in format,
line endings, field order and field name spelling.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from geoevents.functions.csv_text import without_byte_order_mark
from geoevents.operators.cleaning import normalize_columns
from geoevents.sources.documents import detected_format
from geoevents.sources.pieces import to_csv_documents, concat_in_order
from geoevents.sources.raw_files import check_files, check_lines, file_records
from geoevents.workspace import materialize, materialize_with_metrics, apply_join_hint

log = logging.getLogger(__name__)

WHOLE_FILE_BYTES = 16 * 2**20
COMPRESSED_PATTERN = r"\.(gz|bz2|zst|lz4|snappy|deflate)\z"
LINES_PER_PIECE = 2_000
MAX_FILES_IN_ERROR = 5


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    separator: str = ",",
    required: Sequence[str] = (),
    infer_types: bool = False,
) -> DataFrame:
    """Read all snapshots of a dataset into one DataFrame with the union of their normalized columns.

    `file_format` is 'parquet', 'csv', 'ndjson' or 'json' (including GeoJSON); if omitted, it is detected
    from each file's path. No file is skipped silently: this raises if a file is unreadable, has colliding
    column names, or has records missing a `required` field, and it logs a warning for malformed NDJSON lines.
    `read_raw_zone` flags all of these instead. Values are strings unless `infer_types` is set, which would
    turn a code such as 007 into 7.
    """
    is_parquet = (
        F.lit(file_format == "parquet")
        if file_format
        else F.col("path").endswith(".parquet")
    )
    listing_df = _with_recursive_lookup(spark.read).load(path, "binaryFile")
    layout_checks = (
        F.bool_or(is_parquet),
        F.bool_or(~is_parquet),
        F.bool_and(F.col("path").rlike("=[^/]*/[^/]*$")),
    )
    has_parquet, has_text, is_partitioned = listing_df.select(*layout_checks).first()
    if not (has_parquet or has_text):
        raise ValueError(f"there is no data at {path}")
    dfs = []
    if has_parquet:
        parquet_glob = "*" if file_format else "*.parquet"
        # Partition discovery (e.g. year=2024) needs a non-recursive lookup, which skips all other subdirectories.
        reader = spark.read if is_partitioned else _with_recursive_lookup(spark.read)
        dfs.append(
            normalize_columns(
                reader.parquet(path, pathGlobFilter=parquet_glob, mergeSchema=True)
            )
        )
    if has_text:
        records = _extract_records_or_fail(
            read_raw_zone(
                spark, path, "", file_format, separator, required, skip_parquet=True
            )
        )
        dfs.append(_infer_numeric_types(records) if infer_types else records)
    if len(dfs) > 1:
        dfs = [
            df.select(*[df[name].cast("string") for name in df.columns]) for df in dfs
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_documents(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read one row per file, with its `file_path` and full `file_content`."""
    return _with_file_path(_with_recursive_lookup(reader).text(path, wholetext=True))


def to_raw_files(documents: DataFrame, dataset: str, separator: str = ",") -> DataFrame:
    """Add the `dataset` and `sep` columns that `check_files` expects."""
    return documents.withColumns({"dataset": F.lit(dataset), "sep": F.lit(separator)})


def read_raw_zone(
    spark: SparkSession,
    path: str,
    dataset: str,
    file_format: str | None = None,
    separator: str = ",",
    required: Sequence[str] | None = None,
    skip_parquet: bool = False,
) -> DataFrame:
    """Read a dataset's mixed-format text files and validate each one independently, as in `check_files`.

    Large or compressed CSV and NDJSON files are read line by line and parsed in parallel chunks.
    Only small files and JSON documents are loaded whole.
    """
    file_path = F.col("_metadata.file_path")
    format_from_path = F.when(
        ~(file_path.endswith(".parquet") & F.lit(skip_parquet)),
        detected_format(file_path),
    )
    format_col = F.lit(file_format) if file_format else format_from_path
    is_large = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) | file_path.rlike(
        COMPRESSED_PATTERN
    )
    lines_df = (
        _with_recursive_lookup(spark.read).text(path, lineSep="\n").filter(is_large)
    )
    whole_files_df = (
        _with_recursive_lookup(spark.read)
        .text(path, wholetext=True)
        .filter((format_col == "json") | format_col.isNotNull() & ~is_large)
    )
    # Spark strips the byte-order mark (BOM) when reading by line, so do the same for small NDJSON files.
    content = F.when(
        format_col == "ndjson", without_byte_order_mark(F.col("value"))
    ).otherwise(F.col("value"))

    def prepare_files(documents: DataFrame) -> DataFrame:
        return to_raw_files(documents, dataset, separator).drop("place")

    csv_chunks_df = to_csv_documents(
        _pieces(lines_df.filter(format_col == "csv")), "file_path", separator
    )
    checked_dfs = [
        check_files(
            prepare_files(
                whole_files_df.select(file_path, content.alias("file_content"))
            ),
            file_format,
            required,
        ),
        check_lines(
            prepare_files(_pieces(lines_df.filter(format_col == "ndjson"))), required
        ),
        check_files(prepare_files(csv_chunks_df), "csv", required)
        .filter("status = 'ok' OR is_first")
        .drop("is_first"),
    ]
    return reduce(DataFrame.unionByName, checked_dfs)


def _pieces(lines_df: DataFrame) -> DataFrame:
    """Group consecutive lines into chunks that concatenate back to the exact text of their file."""
    numbered_df = lines_df.selectExpr(
        "_metadata.*",
        "monotonically_increasing_id() AS place",
        r"value || '\n' AS line",
    )
    chunk_id = F.expr(f"array(file_block_start, place div {LINES_PER_PIECE}) AS piece")
    grouped_df = numbered_df.groupBy("file_path", "file_size", chunk_id).agg(
        concat_in_order("line")
    )
    chunks_df = materialize(grouped_df.withColumnRenamed("piece", "place"))

    # A file with no trailing newline now has one extra byte. Spark also strips the 3-byte BOM, if present.
    extra_bytes = F.expr("sum(octet_length(file_content)) - file_size AS surplus")
    last_chunks_df = chunks_df.groupBy("file_path", "file_size").agg(
        F.max("place").alias("place"), extra_bytes
    )
    unterminated_df, metrics = materialize_with_metrics(
        last_chunks_df.filter("surplus IN (1, 1 - 3)")
    )
    return chunks_df.join(
        apply_join_hint(unterminated_df, metrics["row_count"]),
        ["file_path", "place"],
        "left",
    ).selectExpr(
        "file_path",
        "place",
        "nvl2(surplus, left(file_content, length(file_content) - 1), file_content) file_content",
    )


def _extract_records_or_fail(checked_df: DataFrame) -> DataFrame:
    """Return all records with all fields, or raise if any non-empty file failed validation."""
    is_empty_sql = "fields = '' AND size(parsed.records) + size(parsed.malformed) = 0"
    is_rejected = F.expr(f"status != 'ok' AND ({is_empty_sql}) IS NOT TRUE")
    checked_df, metrics = materialize_with_metrics(
        checked_df,
        refused=F.count_if(is_rejected),
        headers=F.collect_set("fields"),
        malformed=F.sum(F.array_size("parsed.malformed")),
        example=F.min(F.when(F.array_size("parsed.malformed") > 0, F.col("file_path"))),
    )
    if metrics["refused"]:
        reasons_df = checked_df.filter(is_rejected).select(
            F.concat_ws(" ", "file_path", "status", "missing")
        )
        examples = "; ".join(
            reason for (reason,) in reasons_df.take(MAX_FILES_IN_ERROR)
        )
        raise ValueError(
            f"{metrics['refused']} files cannot be used, such as: {examples}"
        )
    if metrics["malformed"]:
        log.warning(
            "skipped %d malformed lines, for instance in %s",
            metrics["malformed"],
            metrics["example"],
        )
    fields = sorted(
        {name for header in metrics["headers"] for name in header.split(",") if name}
    )
    return file_records(checked_df, fields, kept=())


def _infer_numeric_types(records: DataFrame) -> DataFrame:
    """Cast each column to bigint, or failing that double, if all its non-null values can be cast."""
    casts = [
        (name, dtype) for dtype in ("double", "bigint") for name in records.columns
    ]
    failure_counts_df = records.select(
        *[F.count(name) - F.count(F.col(name).try_cast(dtype)) for name, dtype in casts]
    )
    inferred_types = dict(
        cast
        for cast, failures in zip(casts, failure_counts_df.first() or ())
        if not failures
    )
    return records.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in inferred_types.items()}
    )


def _with_recursive_lookup(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    return reader.option("recursiveFileLookup", "true")


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.select("_metadata.file_path", F.col("value").alias("file_content"))
