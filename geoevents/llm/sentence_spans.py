"""Substring deduplication using a sliding window over sentences.

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and sentences
covered by any occurrence after the first are removed. Spans are aggregated before the shuffle and joined
only to their first occurrence, so even a passage found in a third of all documents costs one row per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import bind
from geoevents.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    parent_indices,
    ranges,
    duplicate_mask,
)
from geoevents.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_as_struct,
    document_key,
    complement_ranges,
    select_keyed_texts,
    merge_ranges,
    unique_column_name,
    document_text,
)
from geoevents.llm.words import TokenizedTexts, limit_arrow_batch_size, iter_text_chunks
from geoevents.workspace import materialize

SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]»”’]*$"""
SPAN_SCHEMA = f"{KEY_SCHEMA}, span long, start int, stop int, seen_in_document boolean"


@dataclass(frozen=True)
class MinSpanSize:
    """Minimum size of a span: at least `sentences` sentences and `words` words.

    The word minimum avoids removing coincidental repeats like "Yes. No. Yes.". A run of `words_alone` words
    qualifies regardless of sentence count, so passages of a few long sentences are still detected.
    """

    sentences: int = 3
    words: int = 16
    words_alone: int = 25

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.words_alone) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def remove_repeated_spans(
    docs: DataFrame, size: MinSpanSize = MinSpanSize()
) -> DataFrame:
    """Remove sentences in spans that already occur in a document with a smaller id, or earlier in the same text.

    A sentence ends at a line break or at a word ending in a period, question mark or exclamation mark,
    and is removed along with its trailing whitespace. Spans are compared by a 64-bit hash of their words.

    Returns all rows, with `text` updated and `removed_spans` holding the removed byte ranges (`start`, `stop`)
    of the original text. An existing column of that name is overwritten; other columns pass through. Null
    and empty texts are unchanged, and long texts are never truncated. Null ids sort last. Rows with the same
    id, such as duplicate rows, are not deduplicated against each other. Empty input returns an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    spans = select_keyed_texts(docs).mapInArrow(partial(_hash_spans, size), SPAN_SCHEMA)
    span_counts = spans.groupBy("span").agg(
        F.min("doc").alias("first_doc"), F.count("*").alias("copies")
    )
    duplicate_spans = materialize(span_counts.filter("copies > 1").drop("copies")).hint(
        "shuffle_hash"
    )
    removals = merge_ranges(
        spans.join(duplicate_spans, "span").filter(
            "doc > first_doc OR seen_in_document"
        )
    )

    temp_col = unique_column_name(docs, "_cuts")
    removed = F.col(temp_col)["ranges"]
    updates = {
        "text": F.when(removed.isNull(), document_text()).otherwise(
            _remove_byte_ranges(document_text(), removed)
        ),
        "removed_spans": F.coalesce(removed, F.array()),
    }
    return (
        join_as_struct(docs, removals, temp_col, document_key(), F.size("ranges"))
        .withColumns(updates)
        .drop(temp_col)
    )


def _remove_byte_ranges(text: Column, byte_ranges: Column) -> Column:
    def extract_kept_segments(data: Column) -> Column:
        gaps = complement_ranges(byte_ranges, F.length(data))
        return F.transform(
            gaps,
            lambda gap: F.substring(data, gap["first"], gap["length"]).cast("string"),
        )

    return F.array_join(bind(text.cast("binary"), extract_kept_segments), "")


def _hash_spans(
    size: MinSpanSize, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(texts)
            bounds = _find_sentence_boundaries(words)
            text_idx, start, stop = _find_minimal_spans(
                bounds, np.searchsorted(bounds, words.offsets), size
            )
            sentence_hashes = _hash_lists(
                words.distinct_hashes()[words.codes], np.diff(bounds)
            )
            span_hashes = _hash_lists(
                sentence_hashes[ranges(start, stop - start)], stop - start
            )

            byte_bounds = np.append(words.starts, len(words.data))[bounds]
            text_start = words.text_offsets[text_idx]
            text_stop = words.text_offsets[text_idx + 1] - 1
            yield pa.record_batch(
                {
                    **{name: batch[name][rows].take(text_idx) for name in KEY_COLUMNS},
                    "span": span_hashes.view(np.int64),
                    "start": (byte_bounds[start] - text_start).astype(np.int32),
                    "stop": (
                        np.minimum(byte_bounds[stop], text_stop) - text_start
                    ).astype(np.int32),
                    "seen_in_document": duplicate_mask(
                        hash_columns([text_idx, span_hashes])
                    ),
                }
            )


def _find_sentence_boundaries(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    ends_sentence = pc.match_substring_regex(
        words.distinct.view(pa.large_string()), SENTENCE_END_PATTERN
    )
    is_boundary = np.append(
        True, ends_sentence.to_numpy(zero_copy_only=False)[words.codes]
    )
    line_breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    is_boundary[np.searchsorted(words.starts, line_breaks)] = True
    return np.flatnonzero(is_boundary)


def _find_minimal_spans(
    bounds: np.ndarray, text_bounds: np.ndarray, size: MinSpanSize
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and sentence range of the shortest spans starting and ending at each sentence.

    Any longer span is covered by the minimal spans it contains, so only these need to be hashed.
    """
    indices = np.arange(len(bounds) - 1)

    def find_stops(min_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[:-1] + min_words)

    def find_starts(min_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[1:] - min_words, "right") - 1

    stop = np.maximum(indices + size.sentences, find_stops(size.words)).clip(
        max=find_stops(size.words_alone)
    )
    start = np.minimum(indices + 1 - size.sentences, find_starts(size.words)).clip(
        find_starts(size.words_alone)
    )

    text_idx = parent_indices(np.diff(text_bounds))
    forward_mask = stop <= text_bounds[text_idx + 1]
    backward_mask = (start >= text_bounds[text_idx]) & (stop[start] != indices + 1)
    return (
        np.concatenate([text_idx[forward_mask], text_idx[backward_mask]]),
        np.concatenate([indices[forward_mask], start[backward_mask]]),
        np.concatenate([stop[forward_mask], indices[backward_mask] + 1]),
    )


def _hash_lists(elements: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each list of hashes. The lists must be non-empty."""
    return np.add.reduceat(
        hash_columns([elements, ranges(0, lengths)]), lengths_to_offsets(lengths)[:-1]
    )
