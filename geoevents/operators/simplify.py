"""Ring simplification using the Douglas-Peucker algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    explode_rings,
)
from geoevents.workers import register_pickle_by_value

register_pickle_by_value(__name__)

OPEN_RING = "if(size(ring) > 1 AND ring[0] = element_at(ring, -1), slice(ring, 1, size(ring) - 1), ring)"


def simplify_rings(shapes: DataFrame, key: str, tolerance_m: float = 10.0) -> DataFrame:
    """Return each ring's vertex count (`vertices`) and retained vertex indexes (`kept`).

    Every dropped vertex is within the tolerance of the edge that replaces it. The first vertex and two
    others are always retained. Rings are distributed across tasks individually, regardless of shape.
    """
    rings = (
        explode_rings(shapes, key)
        .filter(F.size("ring") > 0)
        .withColumn("ring", F.expr(OPEN_RING))
    )
    return rings.select(
        key,
        "polygon_no",
        "ring_no",
        F.size("ring").cast("bigint").alias("vertices"),
        simplified_indexes(F.col("ring"), tolerance_m).alias("kept"),
    )


def simplified_indexes(ring: Column, tolerance_m: float) -> Column:
    """Return the retained vertex indexes of a non-empty ring that does not repeat its first vertex."""

    @F.arrow_udf("array<int>")
    def simplify_batch(lons: pa.Array, lats: pa.Array) -> pa.Array:
        points = lons.flatten().to_numpy() * METRES_PER_DEGREE_LON
        points = points + 1j * lats.flatten().to_numpy() * METRES_PER_DEGREE_LAT
        sizes = lons.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        keep_mask = _douglas_peucker(points, starts, sizes, tolerance_m)
        indexes = np.flatnonzero(keep_mask) - np.repeat(starts, sizes)[keep_mask]
        offsets = np.append(
            0, np.cumsum(np.add.reduceat(keep_mask.astype(int), starts))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), indexes.astype(np.int32)
        )

    return simplify_batch(ring["x"], ring["y"])


def _douglas_peucker(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the complex-valued `points` to keep, vectorized over all rings in the batch."""
    ring_ids = np.repeat(np.arange(len(sizes)), sizes)
    keep_mask = np.zeros(len(points), bool)
    keep_mask[starts] = True
    while True:
        anchors = np.flatnonzero(keep_mask)
        next_anchors = np.roll(anchors, -1)
        ends = np.where(
            ring_ids[next_anchors] == ring_ids[anchors],
            next_anchors,
            starts[ring_ids[anchors]],
        )
        edge_ids = np.cumsum(keep_mask) - 1
        offset = points - points[anchors][edge_ids]
        chord = (points[ends] - points[anchors])[edge_ids]
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real
        distance = np.where(
            keep_mask, -1.0, np.abs(offset - projection.clip(0, 1) * chord)
        )

        max_distance = np.maximum.reduceat(distance, anchors)
        too_few_vertices = np.bincount(ring_ids[anchors])[ring_ids[anchors]] < 3
        should_split = (max_distance > tolerance * (1 - 1e-6)) | (
            too_few_vertices & (max_distance >= 0)
        )
        farthest = np.flatnonzero(
            should_split[edge_ids] & (distance == max_distance[edge_ids])
        )
        if len(farthest) == 0:
            return keep_mask
        keep_mask[farthest[np.unique(edge_ids[farthest], return_index=True)[1]]] = True
