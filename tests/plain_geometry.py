"""Geometry and graphs by the most direct methods, for comparison."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np

Point = Sequence[float]
Ring = Sequence[Point]

METRES_PER_DEGREE = np.array([78_000.0, 111_000.0])


def edges(ring: Ring) -> list[tuple[Point, Point]]:
    return list(zip(ring, [*ring[1:], *ring[:1]]))


def ring_contains(ring: Ring, points: np.ndarray) -> np.ndarray:
    """Which of the (x, y) points have an odd number of the ring's edges to their east."""
    x, y = points.T
    crossings = np.zeros(len(points), int)
    for (x1, y1), (x2, y2) in edges(ring):
        if y1 != y2:
            crossings += ((y1 > y) != (y2 > y)) & (
                x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
            )
    return crossings % 2 == 1


def count_containing_polygons(
    polygons: Sequence[Sequence[Ring]], points: np.ndarray
) -> np.ndarray:
    """How many of the polygons contain each point."""
    count = np.zeros(len(points), int)
    for shell, *holes in filter(None, polygons):
        count += ring_contains(shell, points) & (
            sum(ring_contains(hole, points) for hole in holes) == 0
        )
    return count


def signed_area(ring: Ring) -> float:
    return (
        math.fsum(
            (p[0] - q[0]) * (p[1] + q[1] - 2 * ring[0][1]) for p, q in edges(ring)
        )
        / 2
    )


def surface(polygons: Sequence[Sequence[Ring]]) -> float:
    return sum(
        abs(signed_area(ring)) * (-1 if ring_no else 1)
        for polygon in polygons
        for ring_no, ring in enumerate(polygon)
    )


def mercator(ring: Ring) -> Ring:
    return [
        (lon, math.degrees(math.log(math.tan(math.radians(45 + lat / 2)))))
        for lon, lat in ring
    ]


def clip(ring: Ring, west: float, south: float, east: float, north: float) -> Ring:
    for axis, limit, sign in (
        (0, west, 1),
        (0, east, -1),
        (1, south, 1),
        (1, north, -1),
    ):
        kept = []
        for p, q in edges(ring):
            before, after = sign * (p[axis] - limit), sign * (q[axis] - limit)
            if before >= 0:
                kept.append(p)
            if before * after < 0:
                kept.append(
                    [a + (b - a) * before / (before - after) for a, b in zip(p, q)]
                )
        ring = kept
    return ring


def intersection_area(
    one: Sequence[Sequence[Ring]], other: Sequence[Sequence[Ring]]
) -> float:
    """The surface inside both shapes, valid or not: cut into trapezoids that no edge crosses."""
    rings = [ring for shape in (one, other) for polygon in shape for ring in polygon]
    origin = np.array(next(ring for ring in rings if ring)[0])
    starts, ends = (
        np.array([edge for ring in rings if ring for edge in edges(ring)]).swapaxes(
            0, 1
        )
        - origin
    )
    starts, ends = (side[starts[:, 0] != ends[:, 0]] for side in (starts, ends))
    west, east = np.sort([starts[:, 0], ends[:, 0]], axis=0)
    slope = (ends - starts)[:, 1] / (ends - starts)[:, 0]
    level = starts[:, 1] - slope * starts[:, 0]
    with np.errstate(all="ignore"):
        meets = (level[:, None] - level) / (slope - slope[:, None])
    on_both = (np.maximum(west[:, None], west) < meets) & (
        meets < np.minimum(east[:, None], east)
    )
    cuts = np.unique(np.concatenate([west, east, meets[on_both]]))
    middles = (cuts[1:, None] + cuts[:-1, None]) / 2
    heights = np.sort(
        np.where((west < middles) & (middles < east), slope * middles + level, np.nan)
    )
    slab, low = np.nonzero(np.diff(heights) > 0)
    probes = (
        np.column_stack(
            [middles[slab, 0], (heights[slab, low] + heights[slab, low + 1]) / 2]
        )
        + origin
    )
    in_both = (count_containing_polygons(one, probes) > 0) & (
        count_containing_polygons(other, probes) > 0
    )
    return float((np.diff(cuts)[slab] * np.diff(heights)[slab, low])[in_both].sum())


def has_edge_crossing(rings: Iterable[Ring], slack: float = 1e-9) -> bool:
    """Whether two edges cross with all four ends more than `slack` from the other's line."""
    starts, ends = np.array([edge for ring in rings for edge in edges(ring)]).transpose(
        1, 0, 2
    )
    direction = (ends - starts) / np.hypot(*(ends - starts).T)[:, None]

    def side(points: np.ndarray) -> np.ndarray:
        offset = points[None] - starts[:, None]
        gap = (
            direction[:, None, 0] * offset[..., 1]
            - direction[:, None, 1] * offset[..., 0]
        )
        return np.sign(gap) * (abs(gap) > slack)

    separates = side(starts) * side(ends) < 0
    return bool((separates & separates.T).any())


def metres_to_segment(point: Point, start: Point, end: Point) -> float:
    offset = np.subtract(point, start) * METRES_PER_DEGREE
    chord = np.subtract(end, start) * METRES_PER_DEGREE
    along = np.clip(offset @ chord / (chord @ chord), 0, 1) if chord.any() else 0
    return math.hypot(*(offset - along * chord))


def metres_to_point(points: np.ndarray, point: Point) -> np.ndarray:
    return np.hypot(*((points - point) * METRES_PER_DEGREE).T)


def find_connected_components(
    nodes: Iterable[Hashable], links: Iterable[tuple]
) -> dict:
    """The least node that each node is connected to."""
    adjacent = defaultdict(list)
    for a, b in links:
        adjacent[a].append(b)
        adjacent[b].append(a)
    least = {}
    for first in sorted(nodes):
        waiting = [first]
        while waiting:
            node = waiting.pop()
            if node not in least:
                least[node] = first
                waiting += adjacent[node]
    return least
