"""Distance join for aggregating over neighbours without enumerating every pair.

Probes are equi-joined to sites on a grid cell, a date bucket and any additional columns. On its own,
that is quadratic in dense cells, so each dense cell is joined as a single summary row instead.
A probe uses the summary if all of the cell's sites are in range, discards it if none are, and
otherwise recurses into the cell's sixteen sub-cells. The result is exact, and within a dense cell
a probe is compared individually only with sites near the boundary of its search radius.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    distance_to_range,
    squared_distance_m2,
)
from geoevents.operators.keys import HotKeySalter
from geoevents.workspace import materialize, materialize_with_metrics, apply_join_hint

CROWD_SIZE = 24
SPLITS_PER_SIDE = 4
# Stop splitting dense cells once they produce few enough pairs per input site and none of them
# is large enough to cause a straggler task.
PAIRS_PER_SITE = 100
MAX_UNSPLIT_CELL_SITES = 2_000
# Cells with more probes than this are salted across several tasks.
PROBES_PER_SALT = 10_000

# Widens the search slightly so that rounding cannot exclude a site exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-6
# Columns that vary between the sites of a group. All other site columns are grouping attributes.
_SITE_COLUMNS = ("near_lat", "near_lon", "near_rank", "near_weight")


@dataclass(frozen=True)
class NeighbourCriteria:
    """Conditions a site must meet to be a probe's neighbour.

    Attributes:
        metres: The maximum distance, inclusive.
        days: The minimum and maximum of the site's `event_date` minus the probe's.
        same: Columns that must match, using null-safe equality.
        earlier_only: Whether a site must have a lower `rank` than the probe; both then need that column.
        cell_radii: The join cell size as a multiple of the radius. It only affects performance: larger
            cells suit sparse sites, since each probe is replicated to fewer cells.
    """

    metres: float
    days: tuple[int, int] | None = None
    same: tuple[str, ...] = ()
    earlier_only: bool = False
    cell_radii: float = 2.0


@dataclass(frozen=True)
class _IndexLevel:
    """One level of the spatial index: individual sites (`singles`) and dense cell summaries (`crowds`)."""

    singles: DataFrame
    crowds: DataFrame | None = None


def aggregate_sites(points: DataFrame, *attribute_cols: str) -> DataFrame:
    """Group points by `lat`, `lon` and attributes, and materialize them with the row count as `weight`."""
    return materialize(
        points.groupBy("lat", "lon", *attribute_cols).agg(F.count("*").alias("weight"))
    )


def rank_sites(sites: DataFrame) -> DataFrame:
    """Materialize sites with a `rank` that increases in (lat, lon) order."""
    return materialize(
        sites.orderBy("lat", "lon").withColumn("rank", F.monotonically_increasing_id())
    )


def find_neighbours(
    probes: DataFrame,
    sites: DataFrame,
    criteria: NeighbourCriteria,
    find_nearest: bool = False,
) -> DataFrame:
    """Return one row per probe and group of neighbours. Each neighbour is in exactly one group.

    `sites` must be distinct, materialized rows of `lat`, `lon`, `weight` and any attributes, and `probes`
    must also be distinct. The output has the probe columns plus the site columns prefixed with `near_`.
    Sites in a group share their attributes and their weights are summed. A representative site provides
    the position and `distance_m`; with `earlier_only` it is the lowest-ranked one. With `find_nearest`,
    extra zero-weight rows ensure that a probe's minimum `distance_m` is that of its nearest neighbour.
    """
    prefixed_sites = sites.toDF(*[f"near_{name}" for name in sites.columns])
    # `counted` means that the remaining sites were already emitted as a group, and are only searched for
    # one closer than `best`, a squared distance.
    searches = probes.withColumns(
        {"counted": F.lit(False), "best": F.lit(math.inf if find_nearest else 0.0)}
    )

    matches = []
    for level in _build_index_levels(prefixed_sites, criteria):
        join_probes = (
            HotKeySalter(searches, ["parent"], PROBES_PER_SALT).join
            if matches
            else _make_cell_join(searches, criteria)
        )
        matches.append(
            join_probes(level.singles).filter(
                _is_candidate(criteria, _squared_distance_to_site())
            )
        )
        if level.crowds is not None:
            classified = materialize(
                _classify_dense_cells(
                    join_probes(level.crowds), criteria, probes.columns, find_nearest
                )
            )
            matches.append(classified.filter("covered"))
            next_level_exprs = ["covered AS counted", "best", "cell AS parent"]
            searches = classified.filter("open").selectExpr(
                *probes.columns, *next_level_exprs
            )

    result_exprs = {
        "near_weight": F.expr("if(counted, 0, near_weight)"),
        "distance_m": F.sqrt(_squared_distance_to_site()),
    }
    columns = [*probes.columns, *prefixed_sites.columns, "distance_m"]
    return reduce(
        DataFrame.union,
        [df.withColumns(result_exprs).select(columns) for df in matches],
    )


def _squared_distance_to_site() -> Column:
    return squared_distance_m2(F.expr("near_lon - lon"), F.expr("near_lat - lat"))


def _is_candidate(criteria: NeighbourCriteria, min_squared_distance: Column) -> Column:
    """Check whether a site or dense cell that is at least this far away can affect the result."""
    is_rank_eligible = (
        F.expr("near_rank < rank") if criteria.earlier_only else F.lit(True)
    )
    is_uncounted_or_closer = ~F.col("counted") | (min_squared_distance < F.col("best"))
    return (
        is_rank_eligible
        & (min_squared_distance <= criteria.metres**2)
        & is_uncounted_or_closer
    )


def _classify_dense_cells(
    joined: DataFrame,
    criteria: NeighbourCriteria,
    probe_cols: Sequence[str],
    find_nearest: bool,
) -> DataFrame:
    """Filter to candidate dense cells and flag those fully in range (`covered`) or to expand (`open`)."""
    min_squared_distance = squared_distance_m2(
        distance_to_range(F.col("lon"), F.col("west"), F.col("east")),
        distance_to_range(F.col("lat"), F.col("south"), F.col("north")),
    )
    max_squared_distance = squared_distance_m2(
        F.expr("greatest(lon - west, east - lon)"),
        F.expr("greatest(lat - south, north - lat)"),
    )
    is_rank_eligible = (
        F.expr("last_rank < rank") if criteria.earlier_only else F.lit(True)
    )
    candidates = joined.filter(_is_candidate(criteria, min_squared_distance))
    candidates = candidates.withColumn(
        "covered", is_rank_eligible & (max_squared_distance <= criteria.metres**2)
    )
    if find_nearest:
        nearest_squared_distance = F.min(
            F.when(F.col("covered"), _squared_distance_to_site())
        ).over(Window.partitionBy(*probe_cols))
        candidates = candidates.withColumn(
            "best", F.least("best", nearest_squared_distance)
        )
    classified = candidates.withColumn(
        "open", ~F.col("covered") | (min_squared_distance < F.col("best"))
    )
    return classified.drop("west", "south", "east", "north", "parent")


def _cell_position(criteria: NeighbourCriteria, prefix: str) -> list[Column]:
    """Return the position in units of join cells."""
    cell_size_m = criteria.cell_radii * criteria.metres
    return [
        F.col(f"{prefix}lon") * (METRES_PER_DEGREE_LON / cell_size_m),
        F.col(f"{prefix}lat") * (METRES_PER_DEGREE_LAT / cell_size_m),
    ]


def _make_cell_join(
    probes: DataFrame, criteria: NeighbourCriteria
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins sites to the probes on a hash of the cell, date bucket and `same` columns."""
    radius = _TOLERANCE_FACTOR / criteria.cell_radii
    probe_bucket_ranges = [
        F.sequence(F.floor(coord - radius), F.floor(coord + radius))
        for coord in _cell_position(criteria, "")
    ]
    site_buckets = [F.floor(coord) for coord in _cell_position(criteria, "near_")]
    conditions = [F.expr(f"{name} <=> near_{name}") for name in criteria.same]
    if criteria.days is not None:
        low, high = criteria.days
        probe_day = F.unix_date("event_date")
        site_day = F.unix_date("near_event_date")
        first, last, date_bucket = (
            F.floor(d / (high - low + 1))
            for d in (probe_day + low, probe_day + high, site_day)
        )
        probe_bucket_ranges.append(F.sequence(first, last))
        site_buckets.append(date_bucket)
        conditions.insert(0, (site_day - probe_day).between(low, high))

    keyed_probes = probes.withColumn("slot", F.xxhash64(F.lit(0), *criteria.same))
    site_join_key = F.xxhash64(F.lit(0), *[f"near_{name}" for name in criteria.same])
    for bucket_range, site_bucket in zip(probe_bucket_ranges, site_buckets):
        keyed_probes = keyed_probes.select("*", F.explode(bucket_range).alias("choice"))
        keyed_probes = keyed_probes.withColumn(
            "slot", F.xxhash64("slot", "choice")
        ).drop("choice")
        site_join_key = F.xxhash64(site_join_key, site_bucket)
    # Compare as a single value so that Spark does not add the equality columns to the join key.
    is_match = reduce(operator.and_, conditions, F.lit(True)).cast("int") > 0
    salter = HotKeySalter(keyed_probes, ["slot"], PROBES_PER_SALT)

    def join_probes(sites: DataFrame) -> DataFrame:
        keyed_sites = sites.withColumn("slot", site_join_key)
        joined = (
            salter.join(keyed_sites)
            if salter.count
            else keyed_probes.join(keyed_sites, "slot")
        )
        return joined.filter(is_match).drop("slot")

    return join_probes


def _build_index_levels(
    sites: DataFrame, criteria: NeighbourCriteria
) -> Iterator[_IndexLevel]:
    """Subdivide dense cells until few pairs remain; evenly distributed sites yield a single level.

    `cell` is a hash of the site attributes and the path to the cell; `parent` is the enclosing cell's hash.
    """
    attributes = F.to_json(F.struct(*sites.drop(*_SITE_COLUMNS).columns))
    remaining = sites.withColumn(
        "cell", F.xxhash64(*map(F.floor, _cell_position(criteria, "near_")), attributes)
    )
    count_sites, fanout = cache(sites.count), 1
    while True:
        cells = remaining.groupBy("cell").agg(
            F.count("*").alias("size"), *_bbox_aggregates()
        )
        dense_cells, metrics = materialize_with_metrics(
            cells.filter(F.col("size") > CROWD_SIZE),
            pairs=F.expr("sum(double(size) * size)") * fanout,
            largest=F.max("size"),
        )
        if metrics["row_count"] == 0 or (
            metrics["largest"] <= MAX_UNSPLIT_CELL_SITES
            and metrics["pairs"] <= PAIRS_PER_SITE * count_sites()
        ):
            yield _IndexLevel(remaining)
            return

        dense_cells = apply_join_hint(dense_cells, metrics["row_count"])
        dense_sites = materialize(remaining.join(dense_cells, "cell"))
        yield _IndexLevel(
            remaining.join(dense_cells, "cell", "left_anti"),
            _summarize_cells(dense_sites[remaining.columns]),
        )
        buckets = _bucket_index("near_lon", "west", "east"), _bucket_index(
            "near_lat", "south", "north"
        )
        remaining = dense_sites.select(
            *sites.columns,
            F.col("cell").alias("parent"),
            F.xxhash64("cell", *buckets).alias("cell"),
        )
        # A probe that expands a dense cell is joined to the individual sites of all its sub-cells.
        fanout = SPLITS_PER_SIDE**2


def _bbox_aggregates() -> list[Column]:
    return [
        F.min("near_lon").alias("west"),
        F.min("near_lat").alias("south"),
        F.max("near_lon").alias("east"),
        F.max("near_lat").alias("north"),
    ]


def _summarize_cells(sites: DataFrame) -> DataFrame:
    """Aggregate to one row per cell, located at its lowest-ranked site (or an arbitrary one if unranked)."""
    sort_key, rank_aggs = F.xxhash64("near_lat", "near_lon"), []
    if "near_rank" in sites.columns:
        sort_key = F.col("near_rank")
        rank_aggs = [
            F.min(sort_key).alias("near_rank"),
            F.max(sort_key).alias("last_rank"),
        ]
    position_aggs = [
        F.min_by(name, sort_key).alias(name) for name in ("near_lat", "near_lon")
    ]
    cells = sites.groupBy(sites.drop(*_SITE_COLUMNS).columns)
    return cells.agg(
        F.sum("near_weight").alias("near_weight"),
        *position_aggs,
        *rank_aggs,
        *_bbox_aggregates(),
    )


def _bucket_index(value: str, low: str, high: str) -> Column:
    """Return a value's equal-width bucket within its dense cell's bounding box."""
    fraction = f"try_divide({value} - {low}, {high} - {low})"
    return F.expr(
        f"least(floor({fraction} * {SPLITS_PER_SIDE}), {SPLITS_PER_SIDE - 1})"
    )
