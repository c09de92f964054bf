"""Street-level statistics on the grid. Events are aggregated per cell before further processing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from geoevents.functions.binding import with_columns_once
from geoevents.functions.calendar import to_month_index, to_period
from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    squared_distance_m2,
)
from geoevents.functions.grid import (
    CELL_COLUMNS,
    CITY_GRID,
    Grid,
    bin_id,
    explode_neighbor_offsets,
    hexagon,
)
from geoevents.operators.components import with_components
from geoevents.operators.scoring import event_counts, score_active_places, summed_counts
from geoevents.workspace import materialize_with_metrics

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def group_by_cell(events: DataFrame, grid: Grid, *keys: Column | str) -> GroupedData:
    """Group events by `keys`, `bin_x` and `bin_y`."""
    return grid.with_cells(events).groupBy(*keys, *CELL_COLUMNS)


def compute_cell_scores(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute each active cell's monthly score and color, and the share of cells that are safer."""
    scores = score_active_places(grid.with_cells(events), CELL_COLUMNS)
    return scores.select(bin_id(), "*").drop(*CELL_COLUMNS)


def compute_hotspot_zscores(crimes: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic of each active cell over its 3 x 3 neighbourhood.

    The study region is the bounding box of all cells with crimes. Its empty cells are accounted for
    in the aggregates and never listed as rows.
    """
    cell_counts, metrics = materialize_with_metrics(
        group_by_cell(crimes, grid).agg(F.count("*").alias("crimes")),
        west=F.min("bin_x"),
        east=F.max("bin_x"),
        south=F.min("bin_y"),
        north=F.max("bin_y"),
        total=F.sum("crimes"),
        squares=F.expr(
            "sum(cast(crimes AS decimal(18)) * cast(crimes AS decimal(18)))"
        ),
    )
    west, east, south, north, total, sum_of_squares = (
        int(metrics[name] or 0)
        for name in ("west", "east", "south", "north", "total", "squares")
    )
    n = (east - west + 1) * (north - south + 1)
    mean = total / n
    stddev = math.sqrt(n * sum_of_squares - total**2) / n

    def clipped_block_length(axis: str, low: int, high: int) -> Column:
        return F.expr(f"least({axis} + 1, {high}) - greatest({axis} - 1, {low}) + 1")

    w = clipped_block_length("bin_x", west, east) * clipped_block_length(
        "bin_y", south, north
    )
    std_error = F.sqrt(F.try_divide(w * n - w * w, F.lit(n - 1))) * stddev
    return (
        cell_counts.select("*", explode_neighbor_offsets())
        .groupBy(F.expr("bin_x + dx AS bin_x"), F.expr("bin_y + dy AS bin_y"))
        .agg(
            F.expr("sum(crimes) FILTER (WHERE dx = 0 AND dy = 0) AS crimes"),
            F.sum("crimes").alias("block_crimes"),
        )
        .filter("crimes > 0")
        .withColumn(
            "z_score", F.try_divide(F.col("block_crimes") - w * mean, std_error)
        )
        .withColumn("is_hot", (F.col("z_score") >= SIGNIFICANT_Z).eqNullSafe(True))
    )


def compute_cell_trends(
    crimes: DataFrame, first_period: str, last_period: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Run the Mann-Kendall trend test on each active cell's monthly counts, including zero-count months.

    The series is sparse: only active months are stored. Active month m of n contributes +1 to the
    statistic for each earlier empty month and -1 for each later one. Over all active months, these
    contributions equal the sum of 2m - (n - 1).
    """
    start_month = to_month_index(F.lit(first_period))
    n = to_month_index(F.lit(last_period)) - start_month + 1
    period = to_period(F.col("event_date"))
    series = (
        group_by_cell(
            crimes.filter(period.between(first_period, last_period)),
            grid,
            (to_month_index(period) - start_month).alias("m"),
        )
        .count()
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("count").alias("crimes"),
            F.sum(F.col("m") * 2 - (n - 1)).alias("against_empty"),
            F.expr("sort_array(collect_list((m, count))).count AS counts"),
        )
    )

    def tie_term(size: Column) -> Column:
        return size * (size - 1) * (size * 2 + 5)

    active_sign_sum = F.expr("""
        aggregate(transform(counts, (later, i) ->
            aggregate(slice(counts, 1, i), 0L, (sum, earlier) -> sum + bigint(sign(later - earlier)))
        ), 0L, (sum, part) -> sum + part)
    """)
    tie_sizes = F.expr(
        "transform(array_distinct(counts), v -> size(filter(counts, c -> c = v)))"
    )
    tie_correction = F.aggregate(
        tie_sizes.cast("array<bigint>"),
        tie_term(n - F.size("counts")),
        lambda acc, size: acc + tie_term(size),
    )
    trend_sum = F.col("trend_sum")
    z_score = F.col("z_score")
    continuity_corrected_z = (trend_sum - F.signum(trend_sum)) / F.sqrt("variance")
    return (
        with_columns_once(
            series,
            trend_sum=F.col("against_empty") + active_sign_sum,
            variance=(tie_term(n) - tie_correction) / 18,
        )
        .withColumn(
            "z_score", F.when(trend_sum == 0, 0.0).otherwise(continuity_corrected_z)
        )
        .withColumn(
            "trend",
            F.when(z_score >= SIGNIFICANT_Z, "rising")
            .when(z_score <= -SIGNIFICANT_Z, "falling")
            .otherwise("steady"),
        )
        .select(bin_id(), "crimes", "trend_sum", "z_score", "trend")
    )


def estimate_kernel_density(
    points: DataFrame,
    bandwidth_m: float = 500.0,
    min_density: float = 0.01,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Estimate points per square kilometre at each cell's centre using a quartic kernel.

    Each distinct location is exploded to the few cells within the bandwidth, which avoids a join.
    """
    lon, lat = F.col("lon"), F.col("lat")
    lon_radius = bandwidth_m / METRES_PER_DEGREE_LON
    lat_radius = bandwidth_m / METRES_PER_DEGREE_LAT
    x_bins = F.sequence(grid.bin_x(lon - lon_radius), grid.bin_x(lon + lon_radius))
    y_bins = F.sequence(grid.bin_y(lat - lat_radius), grid.bin_y(lat + lat_radius))
    squared_distance = squared_distance_m2(
        grid.lon_at(F.col("bin_x") + 0.5) - lon, grid.lat_at(F.col("bin_y") + 0.5) - lat
    )
    normalization = 3 / (math.pi * (bandwidth_m / 1000) ** 2)
    return (
        points.groupBy("lat", "lon")
        .count()
        .withColumn("bin_x", F.explode(x_bins))
        .withColumn("bin_y", F.explode(y_bins))
        .withColumn("closeness", 1 - squared_distance / bandwidth_m**2)
        .filter("closeness > 0")
        .groupBy(*CELL_COLUMNS)
        .agg(
            (F.expr("sum(count * closeness * closeness)") * normalization).alias(
                "density"
            )
        )
        .filter(F.col("density") >= min_density)
    )


def build_grid_pyramid(
    events: DataFrame, levels: int = 8, grid: Grid = CITY_GRID
) -> DataFrame:
    """Compute counts and a marker position per tile, doubling the tile size at each level."""
    coordinate_sums = [F.sum(name).alias(name) for name in ("lat", "lon")]
    marker_coordinates = [
        F.expr(f"sum({name}) / sum(crimes + accidents) AS marker_{name}")
        for name in ("lat", "lon")
    ]
    tile_keys = [
        F.expr(f"shiftright(bin_{axis}, zoom_out) AS tile_{axis}") for axis in "xy"
    ]
    return (
        group_by_cell(events, grid)
        .agg(*event_counts(), *coordinate_sums)
        .withColumn("zoom_out", F.explode(F.lit(list(range(levels)))))
        .groupBy("zoom_out", *tile_keys)
        .agg(*summed_counts(), *marker_coordinates)
    )


def count_by_hexagon(events: DataFrame, side_m: float = 150.0) -> DataFrame:
    """Count crimes and accidents per hexagon."""
    binned = events.withColumn("hexagon", hexagon(side_m))
    return binned.groupBy("hexagon.hex_q", "hexagon.hex_r").agg(*event_counts())


def find_hotspot_regions(
    events: DataFrame, factor: int = 2, grid: Grid = CITY_GRID
) -> DataFrame:
    """Find cells with at least `factor` times the mean count and group adjacent ones into regions."""
    cell_counts, metrics = materialize_with_metrics(
        group_by_cell(events, grid).agg(F.count("*").alias("event_count")),
        total=F.sum("event_count"),
    )
    threshold = -(-factor * (metrics["total"] or 0) // max(metrics["row_count"], 1))
    # Pack each cell into an integer that sorts by column, then row, so a region's id is its minimum cell.
    stride = 2**32
    hot_cells = cell_counts.filter(F.col("event_count") >= threshold).withColumn(
        "cell", F.col("bin_x") * stride + F.col("bin_y")
    )
    forward_neighbours = F.array(
        *[F.col("cell") + offset for offset in (1, stride - 1, stride, stride + 1)]
    )
    edges = hot_cells.select(
        F.col("cell").alias("a"), F.explode(forward_neighbours).alias("b")
    ).join(hot_cells.select(F.col("cell").alias("b")), "b", "left_semi")
    labelled_cells = with_components(hot_cells, "cell", edges)
    regions = labelled_cells.groupBy("component").agg(
        F.count("*").alias("region_cells"), F.sum("event_count").alias("region_events")
    )
    region_id = bin_id(f"component div {stride}", f"component % {stride}").alias(
        "region_id"
    )
    return labelled_cells.join(regions, "component").select(
        *CELL_COLUMNS, "event_count", region_id, "region_cells", "region_events"
    )
