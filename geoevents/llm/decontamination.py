"""Detect benchmark contamination by searching a training corpus's inverted index for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import bind
from geoevents.llm.corpus import (
    KEY_COLUMNS,
    join_as_struct,
    document_key,
    merge_ranges,
    text_size_weight,
    total_length,
    unique_column_name,
    document_text,
    temp_directory,
)
from geoevents.llm.inverted_index import InvertedIndex, tokenize
from geoevents.workspace import materialize

WINDOW_WORDS = 10
SLOP_WORDS = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Run `find_contamination_in_index` on a temporary index of `docs`, which is deleted afterwards."""
    with temp_directory(docs.sparkSession) as temp_dir:
        return materialize(
            find_contamination_in_index(
                InvertedIndex.build(docs, f"{temp_dir}/index"),
                benchmark,
                window_size,
                slop,
            )
        )


def find_contamination_in_index(
    index: InvertedIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Find occurrences of any `window_size` consecutive words from a benchmark item (`item_id`, `text`).

    A shorter item is treated as a single window. Returns one row per indexed row: `doc_id`, `KEY_COLUMNS`,
    `n_words`, `hits` (merged word position ranges of exact matches), `n_hit` (their total length) and
    `item_ids` (the matching items, sorted as strings). `near_hits` and `n_near` also include matches with
    up to `slop` inserted words.

    Null and empty texts have no words, in both the corpus and the benchmark, and long texts are not truncated.
    Rows with a null or duplicate ID are each matched on their own text. Duplicate items count once, and an
    item with a null ID produces hits but is omitted from `item_ids`. Other columns are ignored. An empty
    benchmark matches nothing, and an empty corpus returns no rows.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_size).withColumn(
            "phrase_id", F.monotonically_increasing_id()
        )
    )
    phrase_items = windows.select("phrase_id", "item_id")
    join_keys = {"phrase_id": F.col("phrase_id")}
    matches = materialize(
        join_as_struct(
            index.search(windows, slop),
            phrase_items,
            "item",
            join_keys,
            text_size_weight("item_id"),
        )
    )
    exact_hits = merge_ranges(
        matches.filter("is_exact"),
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
    )
    hits = (
        merge_ranges(matches)
        .withColumnRenamed("ranges", "near")
        .join(exact_hits, list(KEY_COLUMNS), "left")
    )

    weight = text_size_weight(F.to_json(F.struct("*")))
    return join_as_struct(
        index.documents(), hits, "hit", {key: F.col(key) for key in KEY_COLUMNS}, weight
    ).select(
        "doc_id",
        *KEY_COLUMNS,
        "n_words",
        F.coalesce("hit.ranges", F.array()).alias("hits"),
        total_length(F.col("hit.ranges")).alias("n_hit"),
        F.coalesce("hit.item_ids", F.array()).alias("item_ids"),
        F.coalesce("hit.near", F.array()).alias("near_hits"),
        total_length(F.col("hit.near")).alias("n_near"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that `find_contamination` matches, leaving the rest unchanged. Only exact matches count by default."""
    contaminated_keys = (
        find_contamination(docs, benchmark, window_size, slop)
        .filter("n_near > 0")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    match_col = unique_column_name(docs, "_contaminated")
    return (
        join_as_struct(docs, contaminated_keys, match_col, document_key())
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct (`item_id`, `words`) pairs for the sliding windows of each benchmark item."""
    if window_size < 1:
        raise ValueError("window must be positive")

    def sliding_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))
        )
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.slice(words, start, window_size)),
        )

    exploded_windows = F.explode(bind(tokenize(document_text()), sliding_windows))
    return benchmark.select(
        F.col("item_id").cast("string"), exploded_windows.alias("words")
    ).distinct()
