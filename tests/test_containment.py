"""Tests for boundary loading and point-in-polygon joins, using both broadcast and shuffle strategies."""

from __future__ import annotations

import numpy as np
import pytest

from geoevents.functions.geometry import POLYGONS_TYPE
from geoevents.operators import containment
from geoevents.operators.containment import BroadcastIndex, ShapeLayer, ShuffledIndex
from geoevents.operators.enrichment import build_borough_index, enrich
from tests import plain_geometry
from tests.builders import (
    make_borough_layer,
    make_feature_collection,
    feature,
    make_df,
    square,
)


@pytest.fixture(params=[BroadcastIndex, ShuffledIndex])
def index_type(request, monkeypatch):
    if request.param is ShuffledIndex:
        monkeypatch.setattr(containment, "MAX_BROADCAST_ENTRIES", 0)
        monkeypatch.setattr(containment, "FIRST_WAVE", 1)
        monkeypatch.setattr(containment, "PLACES_PER_SALT", 100)
    return request.param


def make_self_intersecting_shapes(count: int) -> list:
    """Generate random shapes of varying size on a coarse grid, with rings that may intersect."""
    rng = np.random.default_rng(1)

    def make_ring(corner: np.ndarray, extent: int) -> list:
        vertices = (corner + rng.integers(0, extent, (rng.integers(0, 60), 2))) / 8
        return list(map(tuple, vertices.tolist()))

    def make_polygon() -> list:
        corner = rng.integers(-20, 10, 2)
        extent = rng.choice([3, 10, 30])
        return [make_ring(corner, extent) for _ in range(rng.integers(0, 4))]

    return [[make_polygon() for _ in range(rng.integers(0, 3))] for _ in range(count)]


def make_layer(spark, shapes: list) -> ShapeLayer:
    return ShapeLayer.of(
        make_df(spark, list(enumerate(shapes)), f"id int, polygons {POLYGONS_TYPE}")
    )


def test_join_handles_edges_holes_and_overlaps(spark, index_type):
    areas = [
        feature([square(0, 0, 4, 4), square(1, 1, 2, 2)], code="A"),
        feature([square(4, 0, 8, 4)[:-1]], code="B"),
        feature(
            [[square(3, 3, 5, 5)], [square(10, 10, 11, 11)]], "MultiPolygon", code="C"
        ),
    ]
    expected = [
        (0.5, 0.5, "A"),
        (0.5, 0.5, "A"),
        (1.5, 1.5, None),
        (1.0, 1.5, None),
        (2.0, 1.5, "A"),
        (0.0, 0.0, "A"),
        (4.0, 2.0, "B"),
        (8.0, 2.0, None),
        (2.0, 4.0, None),
        (3.5, 3.5, "A"),
        (4.5, 4.5, "C"),
        (10.5, 10.5, "C"),
        (None, 1.0, None),
    ]
    index = build_borough_index(
        make_borough_layer(spark, make_feature_collection(areas))
    )
    points_df = make_df(spark, expected, "lon double, lat double, expected string")
    rows = enrich(points_df, index).collect()
    assert isinstance(index, index_type)
    assert len(rows) == len(expected)
    assert [row for row in rows if row.borough_code != row.expected] == []


def test_index_matches_brute_force_ray_casting(spark, index_type):
    shapes = make_self_intersecting_shapes(40)
    points = np.mgrid[-42:60, -42:60].reshape(2, -1).T / 16
    expected = {
        (*point, shape_id)
        for shape_id, polygons in enumerate(shapes)
        for point in points[
            plain_geometry.count_containing_polygons(polygons, points) > 0
        ].tolist()
    }
    first_id_by_point = {
        (x, y): shape_id for x, y, shape_id in sorted(expected, reverse=True)
    }

    index = make_layer(spark, shapes).index("id")
    points_df = make_df(spark, points.tolist(), "lon double, lat double")
    matches = (
        index.all_matches(points_df, "hit").select("lon", "lat", "hit.id").collect()
    )
    first_matches = (
        index.with_first_match(points_df, "hit")
        .select("lon", "lat", "hit.id")
        .collect()
    )

    assert sorted(matches) == sorted(expected)
    assert sorted(first_matches) == [
        (x, y, first_id_by_point.get((x, y))) for x, y in points.tolist()
    ]


def test_cells_inside_hole_match_next_containing_shape(spark, index_type):
    circle = np.exp(2j * np.pi * np.arange(500) / 500)
    shell, hole = (
        [(p.real, p.imag) for p in (circle * radius).tolist()] for radius in (1, 0.8)
    )
    points_df = spark.sql("VALUES (0D, 0D), (0.9D, 0D) AS points(lon, lat)")
    matched_df = (
        make_layer(spark, [[[shell, hole]], [[shell]]])
        .index("id")
        .with_first_match(points_df, "hit")
    )
    assert sorted(matched_df.select("lon", "hit.id").collect()) == [(0, 1), (0.9, 0)]


def test_broadcast_index_size_is_within_estimated_upper_bound(spark):
    layer = make_layer(spark, make_self_intersecting_shapes(40))
    index = layer.index("id")
    rings = [
        ring
        for cell in index.cells.collect()
        for piece in cell["_pieces"]
        for ring in piece.rings
    ]
    assert sum(1 + len(ring.edges) for ring in rings) <= layer.most_entries(
        index.cell_size
    )


def test_layer_with_only_empty_geometries_matches_nothing(spark, index_type):
    point_df = spark.sql("SELECT 0D AS lon, 0D AS lat")
    index = make_layer(spark, [[], [[]], [[[]]]]).index("id")
    assert index.with_first_match(point_df, "hit").collect() == [(0.0, 0.0, None)]


@pytest.mark.parametrize(
    ("document", "message"),
    [
        ('{"features": [', "not valid JSON"),
        (
            make_feature_collection([feature([0, 0], "Point")]),
            "no Polygon or MultiPolygon",
        ),
        (
            make_feature_collection([feature([square(290_000, 5e6, 290_100, 5.1e6)])]),
            "outside the range",
        ),
        (make_feature_collection([feature([[["a", "b"]]])]), "malformed coordinates"),
    ],
)
def test_invalid_boundaries_raise_error(spark, document, message):
    with pytest.raises(Exception, match=message):
        make_borough_layer(spark, document)
