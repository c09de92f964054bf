"""Near-duplicate detection using SimHash (Charikar, 2002) and a range join on per-segment bit counts.

Counting the set bits in each segment maps a fingerprint to a point with integer coordinates. Flipping one
bit moves that point by one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Points are joined with those in nearby grid cells, and the
candidate pairs are pruned by that bound and then verified by exact Hamming distance.

A single grid over all coordinates would give each cell far too many neighbours. The join instead uses
several grids, each over a subset of the coordinates, chosen so that close points fall in the same or
neighbouring cells of at least one grid. Skewed cells are split into tiles of bounded size, and each task
emits only enough edges to preserve the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.llm.corpus import (
    KEY_COLUMNS,
    join_as_struct,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from geoevents.llm.words import limit_arrow_batch_size, iter_text_chunks
from geoevents.operators.components import (
    connected_components,
    compute_local_components,
)
from geoevents.workspace import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SHINGLE_BATCH_SIZE = 2**15
BUILD_SIDE_BATCH_SIZE = 128
# Approximate number of pair comparisons that take as long as shuffling one row.
PAIRS_PER_ROW = 1000


@dataclass(frozen=True)
class RangeJoinGrid:
    """Grid layout for the range join. It affects performance only, never the result.

    The coordinates are split into `groups`, and each combination of `span` groups forms one grid. Grids with
    more axes compare fewer pairs, but more grids or more neighbouring cells are needed to find every edge.
    """

    groups: int = 3
    span: int = 1
    segment_bits: int = 2
    tile_points: int = 4096

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 1
            <= self.span
            <= self.groups
            <= FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4, 8 or 16 bits, each group needs one, and each grid a group"
            )

    @classmethod
    def suited_to(cls, num_points: int, max_distance: int) -> RangeJoinGrid:
        """Choose the cheapest layout: a few coarse grids for millions of points, more and finer grids beyond that."""
        num_segments = FINGERPRINT_BITS // cls.segment_bits
        coarse = cls(min(max_distance // 2 + 1, num_segments))
        finer = [
            cls(max_distance + span, span)
            for span in range(3, num_segments - max_distance + 1)
        ]
        return min(
            [coarse, *finer],
            key=lambda grid: grid.cost_per_point(num_points, max_distance),
        )

    def axes(self) -> list[np.ndarray]:
        """Return the coordinate indices of each grid."""
        axis_groups = np.array_split(
            np.arange(FINGERPRINT_BITS // self.segment_bits), self.groups
        )
        return [
            np.concatenate(combination)
            for combination in combinations(axis_groups, self.span)
        ]

    def radius(self, max_distance: int) -> int:
        """Return the maximum distance between matching points in the grid where they are closest.

        The worst case is a distance spread evenly across the groups.
        """
        per_group, remainder = divmod(max_distance, self.groups)
        return self.span * per_group + max(remainder - (self.groups - self.span), 0)

    def cost_per_point(self, num_points: int, max_distance: int) -> float:
        """Estimate the cost per point in pair comparisons, assuming random fingerprints."""
        num_axes = FINGERPRINT_BITS // self.segment_bits * self.span // self.groups
        radius = self.radius(max_distance)
        num_cells = sum(
            2**k * math.comb(num_axes, k) * math.comb(radius, k)
            for k in range(num_axes + 1)
        )
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        ) ** num_axes
        return (
            math.comb(self.groups, self.span)
            * (
                PAIRS_PER_ROW * (num_cells + 3)
                + num_points * num_cells * collision_prob
            )
            / 2
        )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its word shingles' XXH64 hashes.

    A-Z is lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
    is a single shingle. Null texts and texts without words return 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(text_bytes, shingle_words)
            for _, chunk in iter_text_chunks(texts)
            for text_bytes in chunk
        ]
        return pa.array(values, pa.int64())

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    grid: RangeJoinGrid | None = None,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most `max_distance` bits.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` and `component_id`, the
    smallest id in the group. Long texts are never truncated. Null and empty texts have fingerprint 0, which
    is matched like any other. Rows with a null id are matched too, and `component_id` is null only if every
    id in the group is null. Other columns are ignored. Empty input returns an empty result.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, grid)
    return members.select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    grid: RangeJoinGrid | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, grid).filter(
        "first IS NOT NULL"
    )
    is_first = F.expr("doc = first.doc AND variant = first.variant").alias("is_first")
    duplicates = (
        members.groupBy(*KEY_COLUMNS, is_first)
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, repeated=F.count_if("is_first")
    )

    temp_col = unique_column_name(docs, "_surplus")
    flagged = join_as_struct(docs, duplicates, temp_col, document_key())
    deduplicated = flagged.filter(F.col(temp_col).isNull())
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(F.col(temp_col)["is_first"]).dropDuplicates([temp_col])
        )
    return deduplicated.drop(temp_col)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, grid: RangeJoinGrid | None = None
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all pairs within `max_distance`.

    `fingerprints` must be distinct and materialized.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    grid = grid or RangeJoinGrid.suited_to(fingerprints.count(), max_distance)
    assignments = fingerprints.select("fingerprint").mapInArrow(
        partial(_assign_to_cells, grid, grid.radius(max_distance)),
        "cell long, fingerprint long, home boolean",
    )
    tile_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count_if("home") / grid.tile_points).alias("rows"),
        F.ceil(F.count_if(~F.col("home")) / grid.tile_points).alias("columns"),
    )
    # Salt skewed cells: each build-side point (`residents`) is replicated across one row of its cell's tiles
    # and each probe-side point (`visitors`) across one column, so every pair shares exactly one tile.
    tiled = join_as_struct(
        assignments,
        tile_counts.filter("rows > 1 OR columns > 1"),
        "crowd",
        {"cell": F.col("cell")},
    )
    for salt_col, is_salted in (("rows", F.col("home")), ("columns", ~F.col("home"))):
        num_salts = F.greatest(F.col("crowd")[salt_col], F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        tiled = tiled.withColumn(
            salt_col, F.explode(F.when(is_salted, salt).otherwise(all_salts))
        )
    tiles = tiled.groupBy("cell", "rows", "columns").agg(
        F.collect_list(F.when(F.col("home"), F.col("fingerprint"))).alias("residents"),
        F.collect_list(F.when(~F.col("home"), F.col("fingerprint"))).alias("visitors"),
    )
    return tiles.filter(
        "size(residents) > 0 AND (size(visitors) > 1 OR visitors != residents)"
    ).mapInArrow(partial(_find_edges_in_tiles, grid, max_distance), "a long, b long")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, grid: RangeJoinGrid
) -> DataFrame:
    """Return each row's key and `fingerprint`, and the `first` row of its group (null if it has no duplicates)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    hashed = select_keyed_texts(docs).withColumn(
        "fingerprint", fingerprint(F.col("text"), shingle_words)
    )
    rows = materialize(hashed.drop("text"))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("n"),
        )
    )
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, grid)
    )
    with_component = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_component.filter("component IS NOT NULL OR n > 1")
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    first_rows = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    with_first = join_as_struct(
        duplicates, first_rows, "group", {"component": F.col("component")}
    )
    members = join_as_struct(
        rows,
        with_first.select("fingerprint", "group.first"),
        "group",
        {"fingerprint": rows.fingerprint},
    )
    return members.select(*rows.columns, "group.first")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hash_bytes), SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hash_bytes[start : start + SHINGLE_BATCH_SIZE])
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view(np.int64)[0])


def _segment_counts(
    fingerprints: np.ndarray, segment_bits: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprints' set-bit counts (their point coordinates), one segment at a time."""
    for shift in range(0, FINGERPRINT_BITS, segment_bits):
        yield np.bitwise_count(
            fingerprints & np.uint64((1 << segment_bits) - 1 << shift)
        )


def _unary_encode_points(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode each coordinate in unary, so the popcount of two points' XOR is their Manhattan distance."""
    points = np.zeros_like(fingerprints)
    one = np.uint64(1)
    for counts in _segment_counts(fingerprints, segment_bits):
        points = points << np.uint64(segment_bits) | (one << counts) - one
    return points


def _offsets_within_radius(radius: int, num_axes: int) -> list[tuple[int, ...]]:
    """Return all offsets in `num_axes` dimensions with a Manhattan length of at most `radius`."""
    if num_axes == 0:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _offsets_within_radius(radius - abs(delta), num_axes - 1)
    ]


def _assign_to_cells(
    grid: RangeJoinGrid, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each point to its `home` cell in every grid, with probe rows for it and later cells within `radius`."""
    grid_axes = grid.axes()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        points = np.column_stack(
            [*_segment_counts(fingerprints.view(np.uint64), grid.segment_bits)]
        )
        for grid_idx, axes in enumerate(grid_axes):
            projected, num_axes = points[:, axes].astype(np.int64), len(axes)
            zero_offset, strides = (0,) * num_axes, len(grid_axes) * (
                grid.segment_bits + 1
            ) ** np.arange(num_axes)
            probes = [
                (offset, False)
                for offset in _offsets_within_radius(radius, num_axes)
                if offset >= zero_offset
            ]
            for offset, is_home in [(zero_offset, True), *probes]:
                cells = projected + offset
                in_bounds = ((cells >= 0) & (cells <= grid.segment_bits)).all(axis=1)
                yield pa.record_batch(
                    {
                        "cell": cells[in_bounds] @ strides + grid_idx,
                        "fingerprint": fingerprints[in_bounds],
                        "home": np.full(in_bounds.sum(), is_home),
                    }
                )


def _find_edges_in_tiles(
    grid: RangeJoinGrid, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        sides = (
            _embed_fingerprints(tiles[side], grid.segment_bits)
            for side in ("visitors", "residents")
        )
        edges = [
            tile_edges
            for tile in zip(*sides)
            for tile_edges in _find_tile_edges(*tile, max_distance)
        ]
        if edges:
            nodes, roots = compute_local_components(*np.concatenate(edges, axis=1))
            yield pa.record_batch(
                {"a": roots.view(np.int64), "b": nodes.view(np.int64)}
            ).filter(nodes != roots)


def _embed_fingerprints(lists: pa.ListArray, segment_bits: int) -> Iterator[np.ndarray]:
    """Yield a two-row array for each list: the fingerprints and their unary-encoded points."""
    fingerprints = lists.values.to_numpy().view(np.uint64)
    stacked = np.stack([fingerprints, _unary_encode_points(fingerprints, segment_bits)])
    return (
        stacked[:, start:stop] for start, stop in pairwise(lists.offsets.to_numpy())
    )


def _find_tile_edges(
    probe_side: np.ndarray, build_side: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield edges connecting pairs that pass the Manhattan bound and the Hamming check, unless already connected."""
    (probe_hashes, probe_points), (build_hashes, build_points) = probe_side, build_side
    probe_groups, build_groups = probe_hashes, build_hashes
    for start in range(0, len(build_hashes), BUILD_SIDE_BATCH_SIZE):
        batch_slice = slice(start, start + BUILD_SIDE_BATCH_SIZE)
        candidates = (
            np.bitwise_count(build_points[batch_slice, None] ^ probe_points)
            <= max_distance
        )
        candidates &= build_groups[batch_slice, None] != probe_groups
        build_idx, probe_idx = np.divmod(
            np.flatnonzero(candidates) + start * len(probe_hashes), len(probe_hashes)
        )
        is_match = (
            np.bitwise_count(build_hashes[build_idx] ^ probe_hashes[probe_idx])
            <= max_distance
        )
        if is_match.any():
            merged = np.stack(
                compute_local_components(
                    build_groups[build_idx[is_match]], probe_groups[probe_idx[is_match]]
                )
            )
            probe_groups, build_groups = (
                _relabel_groups(groups, *merged)
                for groups in (probe_groups, build_groups)
            )
            yield merged


def _relabel_groups(
    groups: np.ndarray, sorted_old_labels: np.ndarray, new_labels: np.ndarray
) -> np.ndarray:
    idx = np.searchsorted(sorted_old_labels, groups).clip(max=len(new_labels) - 1)
    return np.where(sorted_old_labels[idx] == groups, new_labels[idx], groups)
