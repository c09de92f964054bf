"""Task-local text chunking and tokenization, operating on UTF-8 bytes in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from geoevents.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 6 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With text, the JVM and Python copies take hundreds of megabytes per task.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about `chunk_bytes`. Texts are never split; nulls become empty."""
    texts = column.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / chunk_bytes), 1) + 1
    )
    for start, stop in pairwise(
        np.unique(np.searchsorted(offsets, split_points)).tolist()
    ):
        yield slice(start, stop), [
            text or b"" for text in texts[start:stop].to_pylist()
        ]


class TokenizedTexts:
    """A batch of texts tokenized into flat arrays. A word is a maximal run of non-separator bytes.

    `data` holds the concatenated texts, each followed by a newline, and `text_offsets` their start offsets.
    Word `i` is `data[starts[i]:stops[i]]`, and text `t` has the words `offsets[t]:offsets[t + 1]`.
    Words are dictionary-encoded: `codes` holds each word's index into `distinct`.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> None:
        self.data = b"\n".join([*texts, b""])
        self.text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )

        word_mask = self.data.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def distinct_hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each distinct word."""
        return hash_words(self.distinct.to_numpy(zero_copy_only=False))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
