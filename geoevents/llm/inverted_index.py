"""Positional inverted index over a corpus, with phrase and proximity search.

The index is document-partitioned: each segment covers a few megabytes of text and has its own posting
lists. This bounds posting list length even for very frequent terms, and building the index needs no
shuffle. A phrase is routed only to segments that contain its rarest term. Within a segment, positions
are shifted by each term's offset in the phrase and intersected in ascending order of term frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from geoevents.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    ascii_lower,
    join_as_struct,
    select_keyed_texts,
    text_size_weight,
)
from geoevents.llm.words import (
    BATCH_BYTES,
    TokenizedTexts,
    limit_arrow_batch_size,
    iter_text_chunks,
)
from geoevents.workspace import materialize

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATOR_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CANDIDATE_BATCH_SIZE = 2**20

DOCUMENT_FIELDS = ("doc_id", *KEY_COLUMNS, "n_words")
# Each row holds either a term's posting list (delta-encoded 32-bit positions) or a segment's document list.
INDEX_SCHEMA = """
    segment long, term string, frequency long, gaps binary,
    documents array<struct<doc_id: long, doc: long, variant: long, n_words: long>>
"""
MATCH_SCHEMA = f"phrase_id long, doc_id long, {KEY_SCHEMA}, start long, stop long, is_exact boolean"


def tokenize(text: Column) -> Column:
    """Split text into words using the same rules as the index."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class InvertedIndex:
    """Inverted index persisted as a Parquet table for reuse across searches."""

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = BATCH_BYTES
    ) -> InvertedIndex:
        """Index all rows and write to a new `path`. A text larger than `segment_bytes` gets its own segment."""
        limit_arrow_batch_size(docs.sparkSession)
        build_segments = partial(
            _build_index_segments,
            segment_bytes,
            to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA)),
        )
        writer = (
            select_keyed_texts(docs)
            .mapInArrow(build_segments, INDEX_SCHEMA)
            .write.option("parquet.enable.dictionary", False)
        )
        writer.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `doc_id`, `KEY_COLUMNS` and `n_words` for each indexed row."""
        return self.entries.select(F.inline("documents"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches of `phrases` (`phrase_id`, `words`) as word position ranges (`start`, `stop`).

        A match contains the words in order, with at most `slop` intervening words; `is_exact` is true if there
        are none. Only the shortest match is returned for each start position. An empty phrase matches
        nothing. `phrases` can be large: it is joined with the index and never collected to the driver.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrase_terms = phrases.select(
            "phrase_id", "words", F.explode(F.array_distinct("words")).alias("term")
        )
        join_keys = {"term": F.col("term")}
        joined_entries = join_as_struct(
            self.entries,
            phrase_terms.select("term").distinct(),
            "asked",
            join_keys,
            text_size_weight("term"),
        )
        relevant_entries = joined_entries.where(
            "asked IS NOT NULL OR term IS NULL"
        ).drop("asked")

        segment_terms = materialize(
            relevant_entries.where("term IS NOT NULL").select(
                "segment", "term", "frequency"
            )
        )
        frequencies = segment_terms.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        # An unindexed term has a null frequency and sorts first, so its phrase is not routed to any segment.
        terms_by_phrase = phrase_terms.join(
            materialize(frequencies), "term", "left"
        ).groupBy("phrase_id", "words")
        rarest_terms = materialize(
            terms_by_phrase.agg(
                F.min(F.struct("frequency", "term"))["term"].alias("term")
            )
        )
        segment_queries = rarest_terms.join(segment_terms, "term").select(
            F.col("segment").alias("visited"), "phrase_id", "words"
        )

        def search_segment(queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_segment(queries, entries, slop)

        return (
            segment_queries.groupBy("visited")
            .cogroup(relevant_entries.groupBy("segment"))
            .applyInArrow(search_segment, MATCH_SCHEMA)
        )


def _build_index_segments(
    segment_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)

    def make_batch(
        segment_id: int, num_rows: int, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        null_columns = {field.name: pa.nulls(num_rows, field.type) for field in schema}
        return pa.record_batch(
            {**null_columns, "segment": np.full(num_rows, segment_id), **columns},
            schema,
        )

    for batch in batches:
        for (rows, texts), segment_id in zip(
            iter_text_chunks(batch["text"], segment_bytes), segment_ids
        ):
            words = TokenizedTexts([text.lower() for text in texts], SEPARATOR_BYTES)
            fields = [
                *(batch[name][rows] for name in DOCUMENT_FIELDS[:-1]),
                pa.array(words.counts),
            ]
            documents = pa.StructArray.from_arrays(fields, DOCUMENT_FIELDS)
            yield make_batch(
                segment_id,
                1,
                documents=pa.ListArray.from_arrays([0, len(texts)], documents),
            )

            frequency = np.bincount(words.codes)
            terms = words.distinct.cast(pa.binary()).view(pa.string())
            yield make_batch(
                segment_id,
                len(terms),
                term=terms,
                frequency=frequency,
                gaps=_delta_encode_positions(words.codes, frequency),
            )


def _delta_encode_positions(codes: np.ndarray, frequency: np.ndarray) -> pa.Array:
    """Encode each term's positions as its first position followed by the gaps between occurrences."""
    positions = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))).astype(
        "<u4"
    )
    offsets = lengths_to_offsets(frequency)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [
        None,
        pa.py_buffer((offsets * gaps.itemsize).astype(np.int32)),
        pa.py_buffer(gaps),
    ]
    return pa.Array.from_buffers(pa.binary(), len(frequency), buffers)


class _Postings:
    """A segment's posting lists, packed into one sorted array of `term_id << 32 | position`."""

    def __init__(self, posting_lists: pa.Table) -> None:
        self.frequency = posting_lists["frequency"].to_numpy()
        term_ids = parent_indices(self.frequency)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(posting_lists["gaps"].to_pylist()), "<u4")
        )
        positions = (
            prefix_sums[1:] - prefix_sums[lengths_to_offsets(self.frequency)][term_ids]
        )
        self._postings = np.append(term_ids << 32 | positions, np.iinfo(np.int64).max)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._postings[
                ranges(
                    lengths_to_offsets(self.frequency)[term_ids],
                    self.frequency[term_ids],
                )
            ]
            & 2**32 - 1
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or an out-of-range value if none."""
        return self._postings[
            np.searchsorted(self._postings, (term_ids << 32) + positions)
        ] - (term_ids << 32)


def _search_segment(queries: pa.Table, entries: pa.Table, slop: int) -> pa.Table:
    posting_lists = entries.filter(entries["term"].is_valid())
    words = queries["words"].combine_chunks()
    postings = _Postings(posting_lists)
    term_ids = (
        pc.index_in(words.flatten(), posting_lists["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = words.value_lengths().to_numpy()
    has_all_terms = (
        np.bincount(parent_indices(lengths), term_ids < 0, len(lengths)) == 0
    )

    match_batches = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths):
        candidate_phrases = np.flatnonzero(has_all_terms & (lengths == length))
        term_matrix = term_ids[
            lengths_to_offsets(lengths)[candidate_phrases, None] + np.arange(length)
        ]
        for batch_slice in bounded_slices(
            postings.frequency[term_matrix].min(axis=1) * (slop + 1),
            CANDIDATE_BATCH_SIZE,
        ):
            phrase_idx, start, stop = _intersect_postings(
                postings, term_matrix[batch_slice], slop
            )
            match_batches.append(
                np.stack([candidate_phrases[batch_slice][phrase_idx], start, stop])
            )
    phrase_idx, start, stop = np.concatenate(match_batches, axis=1)

    documents = pc.list_flatten(entries["documents"]).combine_chunks()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    matches = {
        "phrase_id": queries["phrase_id"].take(phrase_idx),
        **{name: documents.field(name).take(doc_idx) for name in DOCUMENT_FIELDS[:-1]},
        "start": start - doc_offsets[doc_idx],
        "stop": stop - doc_offsets[doc_idx],
        "is_exact": stop - start == lengths[phrase_idx],
    }
    return pa.table(matches).filter(stop <= doc_offsets[doc_idx + 1])


def _intersect_postings(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and stop of each match for equal-length phrases, given as rows of term ids."""
    offsets_by_frequency = np.argsort(postings.frequency[phrases], axis=1)
    rarest_terms = phrases[np.arange(len(phrases)), offsets_by_frequency[:, 0]]
    phrase_idx = parent_indices(postings.frequency[rarest_terms])
    candidate_starts = (
        postings.positions(rarest_terms) - offsets_by_frequency[phrase_idx, 0]
    )[:, None] - np.arange(slop + 1)
    phrase_idx, start = np.divmod(
        np.unique(
            ((phrase_idx[:, None] << 32) + candidate_starts)[candidate_starts >= 0]
        ),
        2**32,
    )

    for offsets in offsets_by_frequency.T[1:]:
        expected_position = start + offsets[phrase_idx]
        within_slop = (
            postings.next_position(
                phrases[phrase_idx, offsets[phrase_idx]], expected_position
            )
            <= expected_position + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]

    # Every term is now within `slop` of its expected position. Scan in phrase order to verify each match and find its end.
    stop = start
    for offset, term_ids in enumerate(phrases.T):
        stop = postings.next_position(term_ids[phrase_idx], stop) + 1
        within_slop = stop <= start + offset + 1 + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        stop = stop[within_slop]
    return phrase_idx, start, stop
