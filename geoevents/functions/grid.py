"""Square and hexagonal spatial binning of `lat` and `lon` columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.geometry import METRES_PER_DEGREE_LAT, METRES_PER_DEGREE_LON

CELL_COLUMNS = ("bin_x", "bin_y")


@dataclass(frozen=True)
class Grid:
    """A grid of square cells of `size` degrees, indexed from longitude -180 and latitude -90."""

    size: float = 0.0025

    def __post_init__(self) -> None:
        if not 0 < self.size < math.inf:
            raise ValueError(f"the cell size must be positive, got {self.size}")

    def bin_x(self, lon: Column) -> Column:
        return F.floor((lon + 180.0) / self.size)

    def bin_y(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.size)

    def lon_at(self, bin_x: Column) -> Column:
        """Return the longitude of a cell's west edge; add 0.5 to `bin_x` for its centre."""
        return bin_x * self.size - 180.0

    def lat_at(self, bin_y: Column) -> Column:
        """Return the latitude of a cell's south edge; add 0.5 to `bin_y` for its centre."""
        return bin_y * self.size - 90.0

    def with_cells(self, points: DataFrame) -> DataFrame:
        """Add `bin_x`, `bin_y` and `bin_id`."""
        cell_cols = {
            "bin_x": self.bin_x(F.col("lon")),
            "bin_y": self.bin_y(F.col("lat")),
        }
        return points.withColumns(cell_cols).withColumn("bin_id", bin_id())


CITY_GRID = Grid()


def bin_id(bin_x: str = "bin_x", bin_y: str = "bin_y") -> Column:
    """Build a cell's string ID. To reduce shuffle size, group by the two indices and add the ID afterwards."""
    return F.expr(f"concat('bin_', {bin_x}, '_', {bin_y}) AS bin_id")


def explode_neighbor_offsets() -> Column:
    """Generate the nine (`dx`, `dy`) offsets of a cell's 3x3 neighborhood, including the cell itself."""
    offsets = ", ".join(
        f"({dx} AS dx, {dy} AS dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    return F.expr(f"inline(array({offsets}))")


def hexagon(side_m: float) -> Column:
    """Return the axial coordinates (`hex_q`, `hex_r`) of the pointy-top hexagon with the nearest centre.

    That centre is in the row immediately south or north of the point, so only the nearest candidate in
    each row is compared. Ties are broken by lowest `hex_r`, then lowest `hex_q`.
    """
    width = side_m * math.sqrt(3)
    row_height = side_m * 1.5
    x = (F.col("lon") + 180.0) * METRES_PER_DEGREE_LON
    y = (F.col("lat") + 90.0) * METRES_PER_DEGREE_LAT

    def nearest_in_row(hex_r: Column) -> Column:
        hex_q = F.ceil(x / width - hex_r / 2 - 0.5)
        dx = x - (hex_q + hex_r / 2) * width
        dy = y - hex_r * row_height
        return F.struct(
            (dx * dx + dy * dy).alias("gap"), hex_r.alias("hex_r"), hex_q.alias("hex_q")
        )

    south_row = F.floor(y / row_height)
    return F.least(nearest_in_row(south_row), nearest_in_row(south_row + 1))
