"""Iterative grid smoothing: each cell converges to the average of its input and its neighbours' mean."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Each iteration halves the error, so this many reduce it below double precision.
NUM_ITERATIONS = 56
TILE_CELLS = 512


def smooth_cells(
    cells: DataFrame,
    layers: Sequence[str],
    value: str,
    result: str,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Solve result = (value + mean result of the neighbours) / 2 within each of the `layers`.

    Neighbours are the rows present in the eight adjacent cells; an isolated cell keeps its value.

    Each iteration propagates values by one cell. A tile with a halo of `NUM_ITERATIONS` cells can
    therefore be solved independently and give the same values as the full grid. This takes one
    shuffle instead of one per iteration, and the tile size bounds the size of every group.
    """

    def explode_tile_indexes(axis: str):
        bounds = [
            F.floor((F.col(axis) + offset) / tile_cells)
            for offset in (-NUM_ITERATIONS, NUM_ITERATIONS)
        ]
        return F.explode(F.sequence(*bounds))

    def solve_tile(tile: pd.DataFrame) -> pd.DataFrame:
        x = tile["bin_x"].to_numpy()
        y = tile["bin_y"].to_numpy()
        solved = tile.assign(**{result: _solve_tile(x, y, tile[value].to_numpy(float))})
        is_in_tile = (x // tile_cells == tile["tile_x"]) & (
            y // tile_cells == tile["tile_y"]
        )
        return solved[is_in_tile].drop(columns=["tile_x", "tile_y"])

    return (
        cells.withColumn("tile_x", explode_tile_indexes("bin_x"))
        .withColumn("tile_y", explode_tile_indexes("bin_y"))
        .groupBy(*layers, "tile_x", "tile_y")
        .applyInPandas(solve_tile, cells.withColumn(result, F.lit(0.0)).schema)
    )


def _solve_tile(x: np.ndarray, y: np.ndarray, values: np.ndarray) -> np.ndarray:
    column = x - x.min() + 1
    row = y - y.min() + 1
    sentinel = len(values)
    index_grid = np.full((column.max() + 2, row.max() + 2), sentinel)
    index_grid[column, row] = np.arange(len(values))
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    neighbours = np.stack([index_grid[column + dx, row + dy] for dx, dy in offsets])
    degree = (neighbours != sentinel).sum(axis=0)

    smoothed = values
    for _ in range(NUM_ITERATIONS):
        mean = np.append(smoothed, 0.0)[neighbours].sum(axis=0) / np.maximum(degree, 1)
        smoothed = np.where(degree > 0, (values + mean) / 2, values)
    return smoothed
