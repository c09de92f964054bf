"""K-means clustering of event locations into city sectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.geometry import squared_distance_m2
from geoevents.functions.grid import CITY_GRID
from geoevents.operators.proximity import aggregate_sites
from geoevents.workspace import create_local_df

# Side length, in grid cells, of the blocks used for initialization. The densest blocks seed the centers.
SEED_BLOCK_CELLS = 16


def compute_event_centers(
    points: DataFrame, k: int = 12, iterations: int = 10
) -> DataFrame:
    """Return up to `k` centers, numbered from 1, with the `crimes` assigned to each in the last iteration.

    Initialization is deterministic, so the result is reproducible. Each iteration scans the distinct
    locations once and collects at most `k` rows. Ties go to the lowest-numbered center.
    """
    sites = aggregate_sites(points)
    centers = _select_initial_centers(sites, k)
    weights = np.zeros(len(centers), np.int64)
    for _ in range(iterations if len(centers) else 0):
        weights[:] = 0
        for row in _aggregate_by_nearest_center(sites, centers).collect():
            centers[row.center] = row.lat / row.weight, row.lon / row.weight
            weights[row.center] = row.weight
    rows = [(i + 1, *centers[i].tolist(), int(weights[i])) for i in range(len(centers))]
    schema = "center_no int, center_lat double, center_lon double, crimes bigint"
    return create_local_df(points.sparkSession, rows, schema)


def _select_initial_centers(sites: DataFrame, k: int) -> np.ndarray:
    block_keys = [
        F.floor(F.col(axis) / SEED_BLOCK_CELLS).alias(axis)
        for axis in ("bin_x", "bin_y")
    ]
    means = [
        F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}")
        for axis in ("lat", "lon")
    ]
    blocks = (
        CITY_GRID.with_cells(sites)
        .groupBy(block_keys)
        .agg(F.sum("weight").alias("size"), *means)
    )
    densest_blocks = blocks.orderBy(F.desc("size"), "bin_x", "bin_y").limit(k)
    return np.array([(row.lat, row.lon) for row in densest_blocks.collect()])


def _aggregate_by_nearest_center(sites: DataFrame, centers: np.ndarray) -> DataFrame:
    """Assign each site to its nearest center, then sum the weights and weighted coordinates per center."""
    distances = F.array(
        *[
            squared_distance_m2(sites.lon - lon, sites.lat - lat)
            for lat, lon in centers.tolist()
        ]
    )
    nearest = F.expr("array_position(distances, array_min(distances)) - 1 AS center")
    sums = [F.expr(f"sum({axis} * weight) AS {axis}") for axis in ("lat", "lon")]
    return (
        sites.withColumn("distances", distances)
        .groupBy(nearest)
        .agg(F.sum("weight").alias("weight"), *sums)
    )
