"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in functions.

The minimum of each window of consecutive line hashes is selected as a fingerprint. Two texts that share
a full window select the same line from it, so joining on fingerprints finds every duplicate run of that
length. Each match is then extended to the lines before and after its fingerprint, and overlapping
matches are merged into the ranges to remove.

Runs shorter than the window are found with a window size of 1, which makes every line a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import bind
from geoevents.llm.corpus import (
    KEY_COLUMNS,
    join_as_struct,
    document_key,
    complement_ranges,
    select_keyed_texts,
    merge_ranges,
    unique_column_name,
    document_text,
)
from geoevents.workspace import materialize

WINDOW_LINES = 3
LINE_PADDING = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class ShortRunThresholds:
    """Thresholds for treating a short repeated run as a duplicate rather than a coincidence.

    A run qualifies if it has at least `min_words` words or occurs in at least `min_documents` documents.
    Words are split on ASCII whitespace. Duplicate rows count as one document.
    """

    min_words: int
    min_documents: int


def remove_repeated_lines(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    output: str = "removed_lines",
    short_runs: ShortRunThresholds | None = None,
) -> DataFrame:
    """Remove runs of `window` or more lines that occur in a document with a smaller id, or earlier in the same text.

    Lines are trimmed and compared by a 64-bit hash. Blank lines neither count toward nor break a run, and
    are removed only from inside one. A window of 1 removes every duplicate line. With `short_runs`, shorter
    duplicate runs are also removed if they meet its word count or document frequency threshold.

    Returns all rows, with `text` updated and the `output` column holding the removed ranges (`start`, `stop`)
    of zero-based line numbers. An existing column of that name is overwritten; other columns pass through.
    Null and empty texts are unchanged, and long texts are never truncated. Null ids sort last, and a hash of
    the text breaks ties. Duplicate rows get the same edits and are not deduplicated against each other.
    Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    positions = materialize(select_fingerprint_positions(docs, window))
    matches = materialize(
        _extend_matches(_filter_shared_fingerprints(positions), window)
    )
    duplicate_ranges = _get_duplicate_ranges(matches)
    if short_runs and window > 1:
        duplicate_ranges = duplicate_ranges.union(
            _find_short_repeats(docs, window - 1, short_runs)
        )
    removals = merge_ranges(duplicate_ranges)

    temp_col = unique_column_name(docs, "_runs")
    removed = F.col(temp_col)["ranges"]
    updates = {
        "text": F.when(removed.isNull(), document_text()).otherwise(
            _remove_line_ranges(document_text(), removed)
        ),
        output: F.coalesce(removed, F.array()),
    }
    return (
        join_as_struct(docs, removals, temp_col, document_key(), F.size("ranges"))
        .withColumns(updates)
        .drop(temp_col)
    )


def select_fingerprint_positions(
    docs: DataFrame, window: int = WINDOW_LINES
) -> DataFrame:
    """Return one row per line that is the leftmost minimum of a window, with its hash as `fingerprint`.

    `around` holds the `hash` and `number` of the lines in all windows that select it, extending up to
    `window - 1` lines on either side. No shuffle is needed.
    """

    def winnow(lines: Column) -> Column:
        def get_window_min(start: Column) -> Column:
            return F.array_min(F.slice(lines, start + 1, window))

        def build_positions(minima: Column) -> Column:
            def find_change_indices(step: int) -> Column:
                indices = F.transform(minima, lambda _, i: i)
                return F.filter(
                    indices, lambda i: ~minima[i].eqNullSafe(F.get(minima, i + step))
                )

            def build_position(first: Column, last: Column) -> Column:
                context_lines = F.slice(lines, first + 1, last - first + window)
                return F.struct(
                    minima[first]["hash"].alias("fingerprint"),
                    context_lines.alias("around"),
                )

            return F.zip_with(
                find_change_indices(-1), find_change_indices(1), build_position
            )

        window_minima = F.transform(
            F.sequence(F.lit(0), F.size(lines) - window), get_window_min
        )
        return F.when(F.size(lines) >= window, bind(window_minima, build_positions))

    return select_keyed_texts(docs).select(
        *KEY_COLUMNS, F.inline(bind(_hash_lines(F.col("text")), winnow))
    )


def _hash_lines(text: Column, **metric_fns: Callable[[Column], Column]) -> Column:
    """Return the `hash`, line `number` and any requested metrics for each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        metrics = [
            metric_fn(line).alias(name) for name, metric_fn in metric_fns.items()
        ]
        return F.when(
            line != "",
            F.struct(
                F.xxhash64(line).alias("hash"), line_number.alias("number"), *metrics
            ),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(LINE_PADDING))
    )
    return F.filter(F.transform(trimmed, hash_line), lambda line: line.isNotNull())


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    """Keep positions whose fingerprint occurs more than once. This filters out most of a clean corpus."""
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return positions.join(materialize(shared), "fingerprint", "left_semi")


def _extend_matches(positions: DataFrame, window: int) -> DataFrame:
    """Extend each position backwards and forwards to every window that selected it.

    Positions with the same fingerprint match if they share an `extension`. Grouping by it avoids pairwise
    comparison, and still finds a run whose fingerprint first occurred with different surrounding lines.
    """
    lines = F.slice("around", F.col("shift") + 1, window)
    shifted = positions.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("around") - window))
    )
    return shifted.select(
        *KEY_COLUMNS,
        "fingerprint",
        F.xxhash64(lines["hash"]).alias("extension"),
        lines[0]["number"].alias("start"),
        (lines[window - 1]["number"] + 1).alias("stop"),
    )


def _find_short_repeats(
    docs: DataFrame, max_lines: int, thresholds: ShortRunThresholds
) -> DataFrame:
    """Find all but the first occurrence of each run of up to `max_lines` lines that meets `thresholds`.

    Every line is a fingerprint, and shared fingerprints are extended forwards to each length up to `max_lines`.
    """

    def count_words(line: Column) -> Column:
        # Limit the split, since words beyond `min_words` do not affect the result.
        return F.size(F.split(line, r"\s+", thresholds.min_words))

    def build_positions(lines: Column) -> Column:
        def build_position(line: Column, i: Column) -> Column:
            return F.struct(
                line["hash"].alias("fingerprint"),
                F.slice(lines, i + 1, max_lines).alias("ahead"),
            )

        return F.transform(lines, build_position)

    hashed_lines = _hash_lines(F.col("text"), words=count_words)
    positions = materialize(
        select_keyed_texts(docs).select(
            *KEY_COLUMNS, F.inline(bind(hashed_lines, build_positions))
        )
    )
    candidates = _filter_shared_fingerprints(positions).withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.size("ahead")))
    )
    run = F.slice("ahead", 1, F.col("length"))
    matches = candidates.select(
        *KEY_COLUMNS,
        "fingerprint",
        F.xxhash64(run["hash"]).alias("extension"),
        run[0]["number"].alias("start"),
        (F.element_at(run, -1)["number"] + 1).alias("stop"),
        F.aggregate(run["words"], F.lit(0), lambda total, count: total + count).alias(
            "words"
        ),
    )
    is_long = F.max("words") >= thresholds.min_words
    is_frequent = F.count_distinct(*KEY_COLUMNS) >= thresholds.min_documents
    return _get_duplicate_ranges(materialize(matches), is_long | is_frequent)


def _get_duplicate_ranges(
    matches: DataFrame, group_filter: Column | bool = True
) -> DataFrame:
    """Return the ranges of all but the first match in each duplicate group that passes the aggregate `group_filter`."""
    join_keys = ["fingerprint", "extension"]
    position = F.struct(*KEY_COLUMNS, "start")
    is_duplicate = (F.count("*") > 1) & group_filter
    groups = matches.groupBy(*join_keys).agg(
        F.min(position).alias("first"), is_duplicate.alias("repeated")
    )
    first_occurrences = materialize(groups.filter("repeated").drop("repeated"))
    return (
        matches.join(first_occurrences, join_keys)
        .filter(position > F.col("first"))
        .select(*KEY_COLUMNS, "start", "stop")
    )


def _remove_line_ranges(text: Column, line_ranges: Column) -> Column:
    def extract_kept_segments(lines: Column) -> Column:
        gaps = complement_ranges(line_ranges, F.size(lines))
        return F.transform(
            gaps, lambda gap: F.slice(lines, gap["first"], gap["length"])
        )

    return F.array_join(
        F.flatten(bind(F.split(text, "\n"), extract_kept_segments)), "\n"
    )
