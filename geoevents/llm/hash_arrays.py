"""Compact encodings of integer tables: sorted hash arrays for lookups and compressed blocks for shuffles.

Matrices have one row per field and one column per record, so each field is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from geoevents.llm.arrays import hash_columns

KEYS_PER_BUCKET = 8


class HashArray(NamedTuple):
    """A lookup table of records sorted by a 64-bit hash.

    The leading bits of a hash select a bucket, `starts` holds the bucket offsets, and `checks` stores the
    next bits as a fingerprint. Values have low cardinality, so they are dictionary-encoded: `codes` indexes
    into the distinct `values`.
    """

    starts: np.ndarray
    checks: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, values: np.ndarray, fingerprint_dtype: type
    ) -> HashArray:
        """Build the table. With 32-bit fingerprints, the false positive rate is about 3 in a billion at any size."""
        order = np.argsort(hashes)
        bucket_bits = max(len(hashes) // KEYS_PER_BUCKET, 2).bit_length() - 1
        buckets, fingerprints = _split_hashes(
            hashes[order], bucket_bits, np.dtype(fingerprint_dtype)
        )
        starts = np.searchsorted(buckets, np.arange(2**bucket_bits + 1))

        encoded = pa.array(hash_columns(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return cls(
            _downcast(starts),
            fingerprints,
            _downcast(codes[order]),
            _downcast(values[:, unique_indices].ravel()),
        )

    @classmethod
    def memory_map(cls, path: str) -> HashArray:
        """Memory-map a file containing the output of `to_bytes`. All workers on a host share its pages."""
        with pa.memory_map(path) as source:
            batch = pa.ipc.open_stream(source).read_next_batch()
        return cls(*[column.values.to_numpy() for column in batch.columns])

    def to_bytes(self) -> bytes:
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in self
        ]
        batch = pa.record_batch(columns, self._fields)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def first_field(self) -> np.ndarray:
        """Return the first value field of every record."""
        return self.values[self.codes]

    def look_up(self, hashes: np.ndarray, num_fields: int) -> np.ndarray:
        """Return the value matrix for `hashes`, with zeros for misses. Uses binary search within each bucket."""
        if not len(self.checks):
            return np.zeros((num_fields, len(hashes)), np.uint8)
        buckets, fingerprints = _split_hashes(
            hashes, (len(self.starts) - 1).bit_length() - 1, self.checks.dtype
        )
        low = self.starts[buckets].astype(np.int64)
        high = self.starts[buckets + 1].astype(np.int64) - 1
        positions = np.minimum(low, high)
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.minimum(positions + 2**power, high)
            probe *= self.checks.take(probe) <= fingerprints
            np.maximum(positions, probe, out=positions)
        found = (low <= high) & (self.checks[positions] == fingerprints)
        return (
            self.values.reshape(num_fields, -1).take(self.codes[positions], axis=1)
            * found
        )


def as_matrix(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Stack non-negative integer fields into a uint32 matrix if they fit, otherwise uint64."""
    fits_uint32 = all(
        int(field.max(initial=0)) < 2**32 for field in fields if field.itemsize > 4
    )
    return np.stack(
        fields, dtype=np.uint32 if fits_uint32 else np.uint64, casting="unsafe"
    )


def compress_records(records: np.ndarray) -> bytes:
    """Compress a matrix from `as_matrix`. Works best when records are sorted by the first two fields.

    Those two fields are delta-encoded, and each byte plane of each field is entropy-coded separately.
    """
    fields = records.copy()
    fields[1, 1:] -= fields[1, :-1] * (fields[0, 1:] == fields[0, :-1])
    fields[0, 1:] = np.diff(fields[0])
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes([len(fields), fields.itemsize])]
    for field in fields:
        for shift in range(0, 8 * fields.itemsize, 8):
            byte_plane = (field >> shift).astype(np.uint8)
            chunks += compressor.compress(byte_plane), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, compressor.flush()])


def decompress_records(block: bytes) -> np.ndarray:
    """Decode a block from `compress_records` back into the original matrix."""
    num_fields, itemsize = block[:2]
    byte_planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block[2:]), np.uint8
    )
    fields = np.zeros(
        (num_fields, len(byte_planes) // num_fields // itemsize), f"u{itemsize}"
    )
    for byte_plane in byte_planes.reshape(num_fields, itemsize, -1).swapaxes(0, 1)[
        ::-1
    ]:
        fields <<= 8
        fields |= byte_plane
    run_start = np.maximum.accumulate(np.arange(fields.shape[1]) * (fields[0] != 0))
    prefix_sums = np.cumsum(fields[:2], axis=1, dtype=fields.dtype)
    fields[0], fields[1] = (
        prefix_sums[0],
        prefix_sums[1] - (prefix_sums[1] - fields[1])[run_start],
    )
    return fields


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, fingerprint_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = hashes << bucket_bits >> 64 - 8 * fingerprint_dtype.itemsize
    return (hashes >> 64 - bucket_bits).view(np.int64), fingerprints.astype(
        fingerprint_dtype
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
