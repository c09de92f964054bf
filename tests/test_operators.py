"""Tests that use small inputs to force the operator code paths reserved for large or dense data."""

from __future__ import annotations

import itertools
import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoevents.analytics.sketches import find_frequent_points
from geoevents.functions.geometry import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    POLYGONS_TYPE,
    bounding_box_columns,
    ring_edges,
)
from geoevents.operators import components, proximity
from geoevents.operators.components import connected_components
from geoevents.operators.crossings import (
    assign_edges_to_cells,
    find_self_intersecting_shapes,
)
from geoevents.operators.measures import compute_cell_shares
from geoevents.operators.overlaps import compute_overlap_areas
from geoevents.operators.proximity import (
    NeighbourCriteria,
    find_neighbours,
    rank_sites,
    aggregate_sites,
)
from geoevents.operators.repair import repair_shapes
from geoevents.operators.smoothing import smooth_cells
from geoevents.operators.tiling import assemble_tiles, build_event_features
from geoevents.sources.zones import check_zones
from tests import plain_geometry
from tests.builders import feature, make_df, square
from tests.comparison import assert_same_rows
from tests.expectations import assert_valid_repair
from tests.plain_tiles import decode_tile


@pytest.mark.parametrize(
    "reach",
    [
        NeighbourCriteria(50.0, days=(-2, -1), same=("kind",)),
        NeighbourCriteria(30.0, same=("event_date", "kind"), earlier_only=True),
    ],
    ids=["same kind on earlier days", "earlier places"],
)
def test_neighbour_counts_are_exact_on_dense_data(spark, reach, monkeypatch):
    monkeypatch.setattr(proximity, "CROWD_SIZE", 8)
    monkeypatch.setattr(proximity, "PAIRS_PER_SITE", 0)
    rng = np.random.default_rng(2)
    offsets = rng.normal(size=(900, 2)) * rng.choice([0, 1e-5, 3e-4, 1e-3], (900, 1))
    points = (offsets + (-73.6, 45.5)).round(6)
    days = rng.integers(0, 3, 900)
    kinds = rng.choice(["a", None], 900)
    rows = [
        (lat, lon, date(2024, 1, 1) + timedelta(day), kind)
        for (lon, lat), day, kind in zip(points.tolist(), days.tolist(), kinds)
    ]
    expected = set()
    for row, point, day, kind in zip(rows, points, days, kinds):
        distances = plain_geometry.metres_to_point(points, point)
        if reach.earlier_only:
            eligible = np.array(
                [other[:2] < row[:2] and other[2:] == row[2:] for other in rows]
            )
        else:
            eligible = (kinds == kind) & (days < day)
        neighbour_distances = distances[eligible & (distances <= reach.metres)]
        if len(neighbour_distances):
            expected.add(
                (*row, len(neighbour_distances), float(neighbour_distances.min()))
            )

    events_df = make_df(
        spark, rows, "lat double, lon double, event_date date, kind string"
    )
    sites_df = aggregate_sites(events_df, "event_date", "kind")
    sites_df = rank_sites(sites_df) if reach.earlier_only else sites_df
    neighbours_df = find_neighbours(
        sites_df.drop("weight"), sites_df, reach, find_nearest=True
    )
    totals_df = neighbours_df.groupBy(events_df.columns).agg(
        F.sum("near_weight"), F.min("distance_m")
    )
    assert_same_rows(totals_df.collect(), expected)


def test_dense_cluster_is_counted_without_enumerating_pairs(spark):
    points_df = spark.range(20_000).selectExpr(
        "45.5 + id % 141 * 1e-8 lat", "-73.6 + id * 1e-10 lon"
    )
    sites_df = aggregate_sites(points_df)
    row_count, pair_count = (
        find_neighbours(sites_df, sites_df, NeighbourCriteria(10.0))
        .selectExpr("count(*)", "sum(near_weight)")
        .first()
    )
    assert pair_count == 20_000**2
    assert row_count <= 4 * 20_000


def test_connected_components_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 120)
    rng = np.random.default_rng(3)
    chain = rng.permutation(300).tolist()
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(300, 600)]]
    edges += [(a, b) for a, b in rng.integers(600, 999, (250, 2)).tolist() if a != b]
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert dict(components_df.collect()) == plain_geometry.find_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_smoothing_does_not_depend_on_tile_size(spark):
    cells_df = spark.range(900).selectExpr(
        "0 layer", "id div 3 bin_x", "id % 3 + 99 bin_y", "id * id % 97 n"
    )
    single_tile, multi_tile = (
        smooth_cells(cells_df, ["layer"], "n", "risk", size).collect()
        for size in (1000, 100)
    )
    assert sorted(single_tile) == sorted(multi_tile)


def test_finds_frequent_points_among_many_rare_points(spark):
    points_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "double(CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 ELSE id END) lat",
        "0D lon",
    )
    [(lat, _, estimate, total)] = find_frequent_points(points_df).collect()
    assert (lat, total) == (-1, 100_000)
    assert 150 <= estimate <= 200


def test_empty_input_has_no_frequent_points(spark):
    points_df = spark.range(5).selectExpr("double(id) lat", "0D lon").filter("lat < 0")
    assert find_frequent_points(points_df).collect() == []


def test_repair_preserves_covered_area_and_produces_valid_shapes(spark):
    rng = np.random.default_rng(4)
    square_ring = square(0, 0, 4, 4)
    polygon_with_hole = [square(-2, -2, 6, 6), square(-1, -1, 5, 5)]
    named_cases = {
        "open and clockwise": ([[square_ring[:0:-1]]], [1]),
        "bow tie": ([[[(0, 0), (4, 4), (4, 0), (0, 4)]]], [1, 1]),
        "spike": ([[[(0, 0), (4, 0), (9, 0), (4, 0), (4, 4)]]], [1]),
        "pentagram": ([[[(0, 9), (5, -7), (-9, 3), (9, 3), (-5, -7)]]], [1] * 5),
        "ring that touches itself": (
            [[[(0, 0), (2, 0), (1, 2), (3, 2), (2, 0), *square_ring[1:]]]],
            [2],
        ),
        "hole across the shell": ([[square_ring, square(3, 1, 6, 2)]], [1]),
        "overlapping parts": (
            [[square_ring], [square(2, 2, 6, 6)], [square(-4, 0, 0, 4)]],
            [1],
        ),
        "island in a lake": (
            [polygon_with_hole, [square_ring, square(1, 1, 2, 2)]],
            [2, 2],
        ),
        "line": ([[[(0, 0), (1, 1), (2, 2)]]], []),
    }
    shapes = {name: polygons for name, (polygons, _) in named_cases.items()}
    for i in range(30):
        shapes[f"lattice {i}"] = rng.integers(0, 6, (2, 2, 7, 2)).tolist()
        shapes[f"scribble {i}"] = rng.uniform(0, 1, (1, 1, 25, 2)).tolist()
    rows = [
        (
            name,
            [
                [[(float(x), float(y)) for x, y in ring] for ring in part]
                for part in polygons
            ],
        )
        for name, polygons in shapes.items()
    ]

    result_df = repair_shapes(
        make_df(spark, rows, f"name string, polygons {POLYGONS_TYPE}"), "name"
    )
    repaired = dict(result_df.select("name", "polygons").collect())

    for name, polygons in shapes.items():
        assert_valid_repair(polygons, repaired.get(name, []))
    for name, (_, rings_per_polygon) in named_cases.items():
        assert list(map(len, repaired.get(name, []))) == rings_per_polygon, name


def test_ring_with_many_vertices_is_validated_and_clipped_to_cells(spark):
    circle = np.exp(2j * np.pi * np.arange(60_000) / 60_000) * 0.002 + complex(
        -73.6, 45.5
    )
    feature_json = json.dumps(feature([[(p.real, p.imag) for p in circle.tolist()]]))
    zones_df = check_zones(
        make_df(spark, [(1, feature_json)], "zone_id bigint, feature string")
    )
    shares = compute_cell_shares(
        zones_df.filter("status = 'ok'"), "zone_id", min_share=1e-6
    ).collect()
    assert [row.share for row in shares] == pytest.approx([0.25] * 4)


def test_continent_sized_zone_is_not_split_into_cells(spark):
    rows = [(1, json.dumps(feature([square(-170, -80, 170, 80)])))]
    zones_df = check_zones(make_df(spark, rows, "zone_id bigint, feature string"))
    assert compute_cell_shares(zones_df, "zone_id", min_share=1e-4).collect() == []


def test_dense_tile_is_assembled_as_single_tile(spark):
    coordinate_exprs = "41 + id div 300 * 0.08D AS lat", "id % 300 * 0.15D - 90 AS lon"
    events_df = spark.range(90_000).selectExpr("'crime' AS dataset", *coordinate_exprs)
    markers_df = build_event_features(events_df, "events", [3]).withColumn(
        "id", F.col("crimes") * 2**40
    )
    [tile] = assemble_tiles(markers_df).collect()
    decoded = decode_tile(tile.tile)
    assert tile[:3] == (3, 2, 2) and tile.features == len(decoded) > 10_000
    assert sum(marker["crimes"] for marker in decoded) == 90_000
    assert all(marker["id"] == marker["crimes"] * 2**40 for marker in decoded)


def test_outlier_vertex_does_not_cause_all_pairs_edge_comparison(spark):
    circle = np.exp(2j * np.pi * np.arange(32_000) / 32_000) * 0.01 + complex(
        -73.6, 45.5
    )
    base_ring = [(p.real, p.imag) for p in circle.tolist()]
    shapes = {
        "plain": base_ring,
        "stray": [*base_ring[:28_000], (0.0, 0.0), *base_ring[28_000:]],
    }
    shapes["crossed"] = [*base_ring[:12_000], (0.0, 0.0), *base_ring[12_000:]]
    schema = "name string, polygon_no int, ring_no int, ring array<struct<x: double, y: double>>"
    rings_df = make_df(
        spark, [(name, 0, 0, ring) for name, ring in shapes.items()], schema
    )

    cells_df = assign_edges_to_cells(
        rings_df.withColumns({"edges": ring_edges(), **bounding_box_columns("ring")}),
        ["name"],
    )
    pair_counts = dict(
        cells_df.groupBy("name", "cell")
        .count()
        .groupBy("name")
        .agg(F.expr("sum(count * count)"))
        .collect()
    )

    assert max(pair_counts.values()) <= 2 * pair_counts["plain"] < 50 * len(base_ring)
    assert find_self_intersecting_shapes(rings_df, "name").collect() == [("crossed",)]


def test_repairs_large_ring_with_outlier_vertex(spark):
    circle = np.exp(2j * np.pi * np.arange(16_000) / 16_000) * 0.01 + complex(
        -73.6, 45.5
    )
    ring = [(p.real, p.imag) for p in np.insert(circle, 6_000, 0).tolist()]
    shapes_df = make_df(
        spark, [(1, [[ring]])], f"zone_id bigint, polygons {POLYGONS_TYPE}"
    )
    [repaired] = repair_shapes(shapes_df, "zone_id").collect()
    assert repaired.rebuilt and list(map(len, repaired.polygons)) == [1, 1, 1]


def test_skewed_probes_are_distributed_across_tasks(spark):
    probes_df = spark.range(0, 150_000, 1, 1).selectExpr(
        "45.5 + id % 400 * 1e-6 lat", "-73.6 + id div 400 * 1e-6 lon"
    )
    neighbours_df = find_neighbours(
        probes_df, aggregate_sites(probes_df.limit(3)), NeighbourCriteria(200)
    )
    rows_per_task = [
        row["count"]
        for row in neighbours_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 450_000 and max(rows_per_task) < 0.4 * sum(
        rows_per_task
    )


def test_overlap_areas_handle_holes_shared_borders_duplicates_and_many_edges(spark):
    rng = np.random.default_rng(5)
    unit_circle = np.exp(2j * np.pi * np.arange(70) / 70)
    shapes = [
        [[square(0, 0, 4, 4), square(1, 1, 3, 3)]],
        [[square(1, 1, 3, 3)]],
        [[square(4, 0, 5, 1)]],
    ]
    shapes += [
        shapes[0],
        [[square(0.2, 0.2, 0.21, 0.21)]],
        [[square(-9, -9, 9, 9)], [square(0, 0, 11, 2)]],
    ]
    for centre in rng.uniform(0, 5, 4):
        shapes.append(
            [
                [
                    [
                        (p.real, p.imag)
                        for p in (centre + unit_circle * rng.uniform(1, 3, 70)).tolist()
                    ]
                ]
            ]
        )
    rows = [
        (i, [[list(map(tuple, ring)) for ring in part] for part in shape])
        for i, shape in enumerate(shapes)
    ]
    valid_df = repair_shapes(
        make_df(spark, rows, f"id int, polygons {POLYGONS_TYPE}"), "id"
    )

    overlap_areas = {
        (a, b): m2 / METRES_PER_DEGREE_LON / METRES_PER_DEGREE_LAT
        for a, b, m2 in compute_overlap_areas(valid_df, "id").collect()
    }

    for a, b in itertools.combinations(range(len(shapes)), 2):
        assert overlap_areas.get((a, b), 0) == pytest.approx(
            plain_geometry.intersection_area(shapes[a], shapes[b]), abs=1e-9
        )
