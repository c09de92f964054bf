"""Point-in-polygon spatial join.

Containment uses ray casting: a point is inside a ring if an eastward ray from it crosses an odd
number of edges, so a rectangle includes its west and south boundaries. A point is inside a polygon
if it is inside the shell and outside every hole.

Polygons are split along a grid into *pieces*, one per polygon and cell. A piece stores only the
edges that touch its cell, plus a parity bit that summarizes the rest. The cost of testing a point is
therefore independent of polygon size, and points in interior cells need no edge tests.
Points are equi-joined to pieces on the cell key, using one of two strategies:

* A small layer is aggregated into one row per cell and broadcast. The points are not shuffled, so
  they can be arbitrarily skewed or come from a stream.
* A larger layer is joined to the distinct point locations with a salted shuffle join. The cell size
  is chosen per polygon, so a few huge polygons do not force a coarse grid on the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.binding import quoted, with_columns_once
from geoevents.functions.geometry import bounding_box_columns, explode_rings, ring_edges
from geoevents.operators.keys import HotKeySalter
from geoevents.workspace import materialize, materialize_with_metrics

# A layer is broadcast only if it is within both limits. An entry is one ring or edge in one cell;
# a million entries take about 150 MB. The polygon limit bounds the work per point.
MAX_BROADCAST_POLYGONS = 2_000
MAX_BROADCAST_ENTRIES = 1_000_000
# Building pieces is expensive relative to its shuffle size, so AQE would give it too few tasks.
BROADCAST_BUILD_TASKS = 8

# Cell sizes are in degrees. They start at about 3 m and grow by a factor of CELL_GROWTH per level.
FINEST_CELL = 2.0**-15
CELL_GROWTH = 8

# Edges within this distance of a cell are tested explicitly, so that floating-point rounding gives
# the same result as it would without the grid.
EDGE_TOLERANCE = 1e-9

# Pieces per cell tested in the first pass of the shuffle join, and the multiplier for each later pass.
FIRST_WAVE = 64
WAVE_GROWTH_FACTOR = 15
# Cells with more locations than this are salted to spread the join across several tasks.
PLACES_PER_SALT = 5_000

_CELL_KEY = ["_cell_x", "_cell_y"]
_LOCATION_KEY = ["lat", "lon"]


@dataclass(frozen=True)
class ShapeLayer:
    """Materialized shapes and the statistics used to choose an indexing strategy.

    Each shape has bounding box columns and a `vertices` count. `box_count`, `box_sides` and `box_areas`
    are totals over the bounding boxes of all rings and edges.
    """

    shapes: DataFrame
    shape_count: int
    polygon_count: int
    box_count: int
    box_sides: float
    box_areas: float

    @classmethod
    def of(cls, shapes: DataFrame) -> ShapeLayer:
        """Materialize a DataFrame with a `polygons` column and collect its statistics."""
        with_positions = shapes.withColumn(
            "_positions", F.flatten(F.flatten("polygons"))
        )
        stat_columns = {
            **bounding_box_columns("_positions"),
            "vertices": F.size("_positions"),
            "_boxes": _bbox_stats(),
        }
        materialized_shapes, metrics = materialize_with_metrics(
            with_positions.withColumns(stat_columns).drop("_positions"),
            polygon_count=F.sum(F.size("polygons")),
            box_count=F.sum("_boxes.count"),
            box_sides=F.sum("_boxes.sides"),
            box_areas=F.sum("_boxes.areas"),
        )
        shape_count = metrics.pop("row_count")
        return cls(
            materialized_shapes.drop("_boxes"),
            shape_count,
            **{name: metrics[name] or 0 for name in metrics},
        )

    def index(self, *fields: str) -> ShapeIndex:
        """Build a spatial index whose matches are structs of `fields`, prioritized in ascending order.

        Together, the fields must uniquely identify a shape.
        """
        shapes = self.shapes.withColumn("shape", F.struct(*fields))
        # Aim for about as many cells as edges, which leaves only a few edges per boundary cell.
        box_count = max(self.box_count, 1)
        cell_size = max(
            math.sqrt(self.box_areas / box_count),
            self.box_sides / box_count / 4,
            FINEST_CELL,
        )
        if (
            self.polygon_count <= MAX_BROADCAST_POLYGONS
            and self.most_entries(cell_size) <= MAX_BROADCAST_ENTRIES
        ):
            return BroadcastIndex(_build_broadcast_cells(shapes, cell_size), cell_size)
        edges = _explode_edges_by_column(
            shapes.withColumn("_cell_size", _best_cell_size())
        )
        pieces, metrics = materialize_with_metrics(
            _pieces(edges.repartition("shape", "_cell_x")),
            sizes=F.collect_set("_cell_size"),
        )
        return ShuffledIndex(pieces, sorted(metrics["sizes"]))

    def most_entries(self, size: float) -> float:
        """Return an upper bound on the number of index entries at the given cell size.

        A w-by-h box touches at most (w / size + 2) * (h / size + 2) cells.
        """
        return self.box_areas / size**2 + 2 * self.box_sides / size + 4 * self.box_count


@dataclass(frozen=True)
class BroadcastIndex:
    """Broadcast-join index with one row per cell, holding the cell's `_pieces` in priority order.

    If the first piece covers the whole cell, its shape is stored as `_owner` and needs no containment test.
    """

    cells: DataFrame
    cell_size: float

    def materialized(self) -> BroadcastIndex:
        """Return a materialized copy of the index, so that each action does not have to rebuild it."""
        return BroadcastIndex(materialize(self.cells), self.cell_size)

    def with_first_match(self, points: DataFrame, name: str) -> DataFrame:
        """Add the highest-priority shape containing (`lon`, `lat`), or null. Keeps each row exactly once."""
        first_match = F.coalesce("_owner", F.get(self._matches(), 0))
        matched = with_columns_once(self._probe(points), **{name: first_match})
        return matched.select(*map(quoted, points.columns), name)

    def all_matches(self, points: DataFrame, name: str) -> DataFrame:
        """Return one row per point and containing shape. `points` must not have duplicate rows."""
        return self._probe(points).select(
            *map(quoted, points.columns),
            F.explode(F.array_distinct(self._matches())).alias(name),
        )

    def _probe(self, points: DataFrame) -> DataFrame:
        points_with_cells = points.withColumns(_point_to_cell(F.lit(self.cell_size)))
        return points_with_cells.join(F.broadcast(self.cells), _CELL_KEY, "left")

    @staticmethod
    def _matches() -> Column:
        return F.expr(
            f"filter(_pieces, piece -> {_contains_point_sql('piece.rings')}).shape"
        )


@dataclass(frozen=True)
class ShuffledIndex:
    """Shuffle-join index with one row per piece, on grids of the given cell sizes."""

    pieces: DataFrame
    cell_sizes: Sequence[float]

    def materialized(self) -> ShuffledIndex:
        """Return this index unchanged, since its pieces are always materialized."""
        return self

    def with_first_match(self, points: DataFrame, name: str) -> DataFrame:
        """Add the highest-priority shape containing (`lon`, `lat`), or null. Keeps each row exactly once."""
        materialized_points = materialize(points)
        first_matches = self._winners(
            materialized_points.select(_LOCATION_KEY).distinct(), FIRST_WAVE
        )
        matched = materialized_points.join(
            first_matches.withColumnRenamed("winner", name), _LOCATION_KEY, "left"
        )
        return matched.select(*map(quoted, points.columns), name)

    def all_matches(self, points: DataFrame, name: str) -> DataFrame:
        """Return one row per point and containing shape. `points` must not have duplicate rows."""
        matches = self._candidates(points, self.pieces).filter(
            _contains_point_sql("_rings")
        )
        return matches.select(
            *map(quoted, points.columns), F.col("_shape").alias(name)
        ).distinct()

    def _winners(self, locations: DataFrame, max_rank: int) -> DataFrame:
        """Find the highest-priority shape containing each location.

        Only the top `max_rank` pieces of each cell are tested at first, which resolves nearly all
        locations where many shapes overlap. Locations for which an untested piece could still be the
        best match are retried with a larger `max_rank`.
        """
        priority_window = Window.partitionBy("_cell_size", *_CELL_KEY).orderBy("shape")
        ranked = self.pieces.withColumn("rank", F.row_number().over(priority_window))
        is_unresolved = F.expr("winner IS NULL OR winner > horizon") & F.isnotnull(
            "horizon"
        )
        results, metrics = materialize_with_metrics(
            with_columns_once(
                self._candidates(locations, ranked.filter(F.col("rank") <= max_rank)),
                inside=F.expr(_contains_point_sql("_rings")),
            )
            .filter(f"inside OR rank = {max_rank}")
            .groupBy(_LOCATION_KEY)
            .agg(
                F.expr("min(_shape) FILTER (WHERE inside) AS winner"),
                F.expr(f"min(_shape) FILTER (WHERE rank = {max_rank}) AS horizon"),
            ),
            open=F.count_if(is_unresolved),
        )
        resolved = results.filter(~is_unresolved).drop("horizon")
        if metrics["open"] == 0:
            return resolved
        return resolved.union(
            self._winners(
                results.filter(is_unresolved).select(_LOCATION_KEY),
                max_rank * WAVE_GROWTH_FACTOR,
            )
        )

    def _candidates(self, points: DataFrame, pieces: DataFrame) -> DataFrame:
        cell_sizes = F.lit(list(self.cell_sizes)).cast("array<double>")
        probes = points.withColumn("_cell_size", F.explode(cell_sizes))
        candidates = pieces.withColumnsRenamed({"shape": "_shape", "rings": "_rings"})
        probes_with_cells = probes.withColumns(_point_to_cell(F.col("_cell_size")))
        return HotKeySalter(
            probes_with_cells, ["_cell_size", *_CELL_KEY], PLACES_PER_SALT
        ).join(candidates)


ShapeIndex = BroadcastIndex | ShuffledIndex


def _bbox_stats() -> Column:
    """Aggregate a shape's ring and edge bounding boxes into `count`, `sides` (width + height) and `areas`."""
    next_vertex = "ring[(i + 1) % size(ring)]"
    edge_box = (
        f"(abs(p.x - {next_vertex}.x) AS width, abs(p.y - {next_vertex}.y) AS height)"
    )
    ring_box = """(zeroifnull(array_max(ring.x) - array_min(ring.x)) AS width,
                   zeroifnull(array_max(ring.y) - array_min(ring.y)) AS height)"""
    boxes_per_ring = f"array_append(transform(ring, (p, i) -> {edge_box}), {ring_box})"
    return F.expr(f"""
        aggregate(
            flatten(transform(flatten(polygons), ring -> {boxes_per_ring})),
            (0L AS count, 0D AS sides, 0D AS areas),
            (sum, box) -> (
                sum.count + 1 AS count,
                sum.sides + box.width + box.height AS sides,
                sum.areas + box.width * box.height AS areas))
    """)


def _best_cell_size() -> Column:
    """Choose a standard cell size for each shape from its extent and vertex count.

    Targets about three edges per boundary cell, or more if such a fine grid would be slow to build.
    """
    cells_per_side = F.expr("greatest(least(vertices / 12, 2 * cbrt(vertices)), 1)")
    extent = F.expr("greatest(max_lon - min_lon, max_lat - min_lat)")
    target_scale = F.greatest(extent / cells_per_side / FINEST_CELL, F.lit(1.0))
    return (
        F.pow(CELL_GROWTH, F.round(F.log(float(CELL_GROWTH), target_scale)))
        * FINEST_CELL
    )


def _point_to_cell(size: Column) -> dict[str, Column]:
    return {
        "_cell_x": F.floor(F.col("lon") / size),
        "_cell_y": F.floor(F.col("lat") / size),
    }


def _build_broadcast_cells(shapes: DataFrame, size: float) -> DataFrame:
    edges = _explode_edges_by_column(shapes.withColumn("_cell_size", F.lit(size)))
    return (
        _pieces(edges.repartition(BROADCAST_BUILD_TASKS, "_cell_x"))
        .groupBy(_CELL_KEY)
        .agg(F.expr("sort_array(collect_list((shape, rings))) AS _pieces"))
        .selectExpr(
            "*",
            "if(size(flatten(_pieces[0].rings.edges)) = 0, _pieces[0].shape, NULL) AS _owner",
        )
    )


def _explode_edges_by_column(shapes: DataFrame) -> DataFrame:
    """Return one row per edge and grid column (`_cell_x`) that the edge touches."""
    grid_columns = F.expr(f"""
        explode(sequence(floor((least(x1, x2) - {EDGE_TOLERANCE}) / _cell_size),
                         floor((greatest(x1, x2) + {EDGE_TOLERANCE}) / _cell_size)))
    """)
    edges = explode_rings(shapes, "shape", "_cell_size").select(
        "*", F.inline(ring_edges())
    )
    return edges.drop("ring").withColumn("_cell_x", grid_columns)


def _pieces(edges: DataFrame) -> DataFrame:
    """Build pieces from edges already partitioned by grid column. No group spans more than one polygon.

    Consider the region north of a point and east of the point's grid column. A closed ring enters
    and leaves that region equally often, so its crossing parity is unchanged if each edge also counts
    its endpoints in that region. With this adjustment, edges outside the grid column or south of the
    cell contribute nothing, and edges north of the cell contribute the same amount for every point in
    the cell. That constant contribution is precomputed in the `passes` parity bit.
    """
    ring_column_key = ["shape", "polygon_no", "ring_no", "_cell_size", "_cell_x"]
    edge_spans = F.expr("""
        collect_list(struct(
            floor(least(y1, y2) / _cell_size) AS low,
            floor(greatest(y1, y2) / _cell_size) AS high,
            struct(x1, y1, x2, y2,
                   floor(x1 / _cell_size) > _cell_x AS east1,
                   floor(x2 / _cell_size) > _cell_x AS east2) AS edge)) AS spans
    """)
    rings_by_cell = (
        edges.groupBy(ring_column_key)
        .agg(edge_spans)
        .selectExpr(
            "*",
            "explode(sequence(array_min(spans.low), array_max(spans.high))) AS _cell_y",
        )
        .selectExpr(
            *ring_column_key,
            "_cell_y",
            """size(filter(spans, s -> s.low > _cell_y AND s.edge.east1 != s.edge.east2)) % 2 = 1
               AS odd""",
            "filter(spans, s -> s.low <= _cell_y AND _cell_y <= s.high).edge AS edges",
        )
    )
    intersects_cell = "odd OR size(edges) > 0"
    return (
        rings_by_cell.groupBy("shape", "polygon_no", "_cell_size", *_CELL_KEY)
        .agg(
            F.expr(f"any(ring_no = 0 AND ({intersects_cell})) AS has_shell"),
            F.expr("any(ring_no > 0 AND odd AND size(edges) = 0) AS is_hollow"),
            F.expr(f"""collect_list(struct(odd != (ring_no > 0) AS passes, edges))
                       FILTER (WHERE {intersects_cell}) AS rings"""),
        )
        .filter("has_shell AND NOT is_hollow")
        .select("_cell_size", *_CELL_KEY, "shape", "rings")
    )


def _contains_point_sql(rings: str) -> str:
    """Return a SQL predicate that tests whether a piece contains the row's (`lon`, `lat`). See `_pieces`."""
    ray_crosses_edge = """if((_e.y1 > lat) != (_e.y2 > lat),
                    lon < (_e.x2 - _e.x1) * (lat - _e.y1) / (_e.y2 - _e.y1) + _e.x1, false)"""
    one_endpoint_northeast = (
        "((_e.east1 AND _e.y1 > lat) != (_e.east2 AND _e.y2 > lat))"
    )
    return f"""forall({rings}, _ring -> aggregate(
        _ring.edges, _ring.passes, (_passes, _e) -> _passes != ({ray_crosses_edge} != {one_endpoint_northeast})))"""
