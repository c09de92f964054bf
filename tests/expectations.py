"""Result checks for queries that have no reference SQL. Each check is named after its query."""

from __future__ import annotations

import itertools
import json
import math
import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from tests import plain_files, plain_geometry
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    run_named_sql,
    to_tuples,
)
from tests.plain_tiles import decode_tile

NEIGHBOR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]


def check_result(name: str, result: pa.Table, folder: str) -> None:
    """Validate a query result with the check of the same name, falling back to its reference SQL."""
    if name in globals():
        globals()[name](result, folder)
    else:
        assert_same_table(result, run_named_sql(name, folder))


def _read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _rows(name: str, folder: str) -> list[dict]:
    return run_named_sql(name, folder).to_pylist()


def _read_crimes(folder: str) -> list[dict]:
    return [event for event in _rows("curated_events", folder) if event["is_crime"]]


def _group_by(rows: Iterable[dict], *key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]
        ].append(row)
    return groups


def _read_shapes(folder: str, layer: str) -> list[dict]:
    """Return a layer's shapes sorted by `shape_no`, with altitudes dropped."""
    shapes = [shape for shape in _rows("shapes", folder) if shape["layer"] == layer]
    for shape in shapes:
        shape["polygons"] = [
            [[p[:2] for p in ring] for ring in part] for part in shape["polygons"] or []
        ]
    return sorted(shapes, key=lambda shape: shape["shape_no"])


def _read_valid_zones(folder: str) -> dict[int, list]:
    valid_ids = {
        zone["zone_id"]
        for zone in _rows("validate_zones", folder)
        if zone["status"] == "ok"
    }
    return {
        z["shape_no"]: z["polygons"]
        for z in _read_shapes(folder, "zones")
        if z["shape_no"] in valid_ids
    }


@contextmanager
def _temp_raw_tables(records: dict[str, list[tuple]], folder: str) -> Iterator[str]:
    """Yield a temporary input directory with raw tables built from each dataset's (record_id, *fields) tuples."""
    schema = pa.schema(
        {"record_id": pa.int64(), **dict.fromkeys(plain_files.FIELDS, pa.string())}
    )
    with tempfile.TemporaryDirectory() as temp_dir:
        for dataset in plain_files.REQUIRED_FIELDS:
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, r)) for r in records[dataset]], schema
            )
            snapshot = table.append_column(
                "snapshot_date", pa.repeat(date(2026, 1, 1), len(table))
            )
            pq.write_table(snapshot, f"{temp_dir}/raw_{dataset}.parquet")
        Path(temp_dir, "boundary_files.parquet").symlink_to(
            Path(folder, "boundary_files.parquet")
        )
        Path(temp_dir, "zone_features.parquet").symlink_to(
            Path(folder, "zone_features.parquet")
        )
        yield temp_dir


def _read_file_records(folder: str, *formats: str) -> list[tuple]:
    checked_files = map(plain_files.check_file, _read_table(folder, "raw_files"))
    return [
        record
        for _, file_format, records in checked_files
        if file_format in formats
        for record in records
    ]


def _file_records_by_dataset(files: list[dict]) -> dict[str, list[tuple]]:
    records = defaultdict(list)
    for file_no, file in enumerate(files):
        records[file["dataset"]] += [
            (file_no, *row[1:]) for row in plain_files.check_file(file)[2]
        ]
    return records


def _expected_ingested_rows(folder: str) -> list[tuple]:
    pages = _group_by(_read_table(folder, "portal_pages"), "pull_id")
    return plain_files.expected_ingested_rows(
        _read_table(folder, "portal_pulls"), pages
    )


def _to_numbered_rows(pull_id: int, records: list[dict], *extra: str) -> list[tuple]:
    return [
        (pull_id, n, *extra, *plain_files.extract_portal_fields(r))
        for n, r in enumerate(records, 1)
    ]


def raw_schema_check(result: pa.Table, folder: str) -> None:
    reports = [
        plain_files.check_file(file)[0] for file in _read_table(folder, "raw_files")
    ]
    assert_same_rows(to_tuples(result), reports)


def scan_csv_files(result: pa.Table, folder: str) -> None:
    assert_same_rows(to_tuples(result), _read_file_records(folder, "csv"))


def scan_json_files(result: pa.Table, folder: str) -> None:
    assert_same_rows(to_tuples(result), _read_file_records(folder, "ndjson", "json"))


def scan_geojson_events(result: pa.Table, folder: str) -> None:
    assert_same_rows(to_tuples(result), _read_file_records(folder, "geojson"))


def clean_raw_zone(result: pa.Table, folder: str) -> None:
    with _temp_raw_tables(
        _file_records_by_dataset(_read_table(folder, "raw_files")), folder
    ) as temp_dir:
        assert_same_table(
            result,
            run_named_sql("curated_events", temp_dir).select(result.column_names),
        )


def stream_raw_zone(result: pa.Table, folder: str) -> None:
    files = _read_table(folder, "raw_files")
    with _temp_raw_tables(_file_records_by_dataset(files), folder) as temp_dir:
        parsed_by_file = _group_by(_rows("parsed_records", temp_dir), "record_id")
    expected = []
    for file_no, file in enumerate(files):
        report, _, records = plain_files.check_file(file)
        event_dates = [
            record["event_date"]
            for record in parsed_by_file[file_no]
            if record["reason"] is None
        ]
        date_range = (min(event_dates, default=None), max(event_dates, default=None))
        expected.append(
            (file["file_path"], report[-1], len(records), len(event_dates), *date_range)
        )
    assert_same_rows(to_tuples(result), expected)


def portal_page_scan(result: pa.Table, folder: str) -> None:
    expected = []
    for pull_id, pages in _group_by(
        _read_table(folder, "portal_pages"), "pull_id"
    ).items():
        expected += _to_numbered_rows(pull_id, plain_files.read_paged_records(pages)[0])
    assert_same_rows(to_tuples(result), expected)


def portal_filtered_scan(result: pa.Table, folder: str) -> None:
    pages = _group_by(_read_table(folder, "portal_pages"), "pull_id")
    expected = []
    for pull in _read_table(folder, "portal_pulls"):
        records, _ = plain_files.read_paged_records(pages[pull["pull_id"]])
        expected += _to_numbered_rows(
            pull["pull_id"], plain_files.filter_and_limit_records(pull, records)
        )
    assert_same_rows(to_tuples(result), expected)


def portal_file_fallback(result: pa.Table, folder: str) -> None:
    expected = []
    for pull in _read_table(folder, "portal_pulls"):
        name, records = plain_files.read_downloaded_records(pull)
        expected += _to_numbered_rows(pull["pull_id"], records, name)
    assert_same_rows(to_tuples(result), expected)


def ingest_resource(result: pa.Table, folder: str) -> None:
    assert_same_rows(to_tuples(result), _expected_ingested_rows(folder))


def portal_to_scores(result: pa.Table, folder: str) -> None:
    records = defaultdict(list)
    for path, record_no, _, _, *fields in _expected_ingested_rows(folder):
        records[path.rsplit("/", 2)[0].removeprefix("raw/")].append(
            (record_no, *fields)
        )
    with _temp_raw_tables(records, folder) as temp_dir:
        assert_same_table(result, run_named_sql("score_areas", temp_dir))


def stream_clean_crime(result: pa.Table, folder: str) -> None:
    assert_same_table(
        result.drop("quart"), run_named_sql("clean_crime", folder).drop("quart")
    )
    columns = ["kind", "detail", "unit_code", "event_date", "lat", "lon"]
    source_rows = set(
        to_tuples(run_named_sql("parsed_records", folder).select(columns))
    )
    assert set(to_tuples(result.drop(["year", "month"]))) <= source_rows


def canonical_events(result: pa.Table, folder: str) -> None:
    passthrough_columns = (
        "lat",
        "lon",
        "year",
        "month",
        "borough_code",
        "borough_name",
        "bin_id",
    )
    expected = [
        (
            e["dataset"],
            e["kind"],
            e["unit_code"],
            datetime.combine(e["event_date"], time(), timezone.utc),
        )
        + tuple(e[name] for name in passthrough_columns)
        for e in _rows("enriched_events", folder)
    ]
    assert_same_rows(to_tuples(result.drop("id")), expected)
    assert len(set(filter(None, result["id"].to_pylist()))) == len(result)


def served_area_layer(result: pa.Table, folder: str) -> None:
    shapes_by_code = _group_by(_read_shapes(folder, "current"), "code")
    latest_scores = [
        max(scores, key=lambda score: score["period"])
        for scores in _group_by(_rows("score_areas", folder), "area_id").values()
    ]
    assert_same_rows(
        to_tuples(result.drop(["name", "feature"])),
        [score.values() for score in latest_scores],
    )
    for *values, feature_json in to_tuples(result):
        feature, area_shapes = json.loads(feature_json), shapes_by_code[values[0]]
        keys = (
            "areaId",
            "name",
            "period",
            "safetyScore",
            "color",
            "crimes",
            "accidents",
        )
        closed_polygons = [
            [ring if ring[0] == ring[-1] else [*ring, ring[0]] for ring in polygon]
            for shape in area_shapes
            for polygon in filter(None, shape["polygons"])
        ]
        assert values[1] == area_shapes[0]["name"]
        assert feature["properties"] == dict(zip(keys, values))
        assert feature["geometry"] == {
            "type": "MultiPolygon",
            "coordinates": closed_polygons,
        }


def served_grid_layer(result: pa.Table, folder: str) -> None:
    expected = []
    for (year, x, y), events in _group_by(
        _rows("curated_events", folder), "year", "bin_x", "bin_y"
    ).items():
        west = x * 0.0025 - 180
        south = y * 0.0025 - 90
        crimes = sum(e["is_crime"] for e in events)
        bounds = (west, south, west + 0.0025, south + 0.0025)
        expected.append((year, f"bin_{x}_{y}", *bounds, crimes, len(events) - crimes))
    assert_same_rows(to_tuples(result.drop("feature")), expected)
    for year, bin_id, w, s, e, n, crimes, accidents, feature_json in to_tuples(result):
        assert json.loads(feature_json) == {
            "type": "Feature",
            "properties": {
                "binId": bin_id,
                "year": year,
                "crimes": crimes,
                "accidents": accidents,
            },
            "geometry": {
                "type": "Polygon",
                "coordinates": [[[w, s], [e, s], [e, n], [w, n], [w, s]]],
            },
        }


def served_map_tiles(result: pa.Table, folder: str) -> None:
    event_counts = Counter(
        event["dataset"] for event in _rows("curated_events", folder)
    )
    zones = _read_valid_zones(folder)
    boroughs = _read_shapes(folder, "current")
    projected = [
        list(map(plain_geometry.mercator, part))
        for shape in boroughs
        for part in shape["polygons"]
    ]
    tiles_by_zoom = _group_by(result.to_pylist(), "zoom")
    assert sorted(tiles_by_zoom) == [10, 12, 14]
    for zoom, tiles in tiles_by_zoom.items():
        assert len(_group_by(tiles, "tile_x", "tile_y")) == len(tiles)
        layers = _group_by(
            [f for tile in tiles for f in decode_tile(tile["tile"])], "layer"
        )
        assert sum(map(len, layers.values())) == sum(tile["features"] for tile in tiles)
        assert (
            sum(marker["crimes"] for marker in layers["events"])
            == event_counts["crime"]
        )
        assert (
            sum(marker["accidents"] for marker in layers["events"])
            == event_counts["accidents"]
        )
        assert {feature["id"] for feature in layers["zones"]} >= set(zones)

        scale = 4096 * 2**zoom / 360
        rings = [ring for feature in layers["boroughs"] for ring in feature["rings"]]
        tiled_area = sum(
            plain_geometry.signed_area(plain_geometry.clip(r, 0, 0, 4096, 4096))
            for r in rings
        )
        assert tiled_area == approx(
            plain_geometry.surface(projected) * scale**2, rel=1e-3
        )


def repair_zones(result: pa.Table, folder: str) -> None:
    usable_by_id = {
        zone["zone_id"]: zone["usable"] for zone in _rows("validate_zones", folder)
    }
    originals = {
        zone["shape_no"]: zone["polygons"] for zone in _read_shapes(folder, "zones")
    }
    assert sorted(result["zone_id"].to_pylist()) == sorted(usable_by_id)
    for zone in result.to_pylist():
        assert (zone["repair"] != "unusable") == usable_by_id[zone["zone_id"]]
        if usable_by_id[zone["zone_id"]]:
            polygons = json.loads(zone["geometry"])["coordinates"]
            assert all(ring[0] == ring[-1] for polygon in polygons for ring in polygon)
            unclosed_polygons = [
                [ring[:-1] for ring in polygon] for polygon in polygons
            ]
            assert_valid_repair(originals[zone["zone_id"]], unclosed_polygons)


def zone_overlaps(result: pa.Table, folder: str) -> None:
    usable_ids = {
        zone["zone_id"]
        for zone in _rows("validate_zones", folder)
        if zone["usable"] and zone["vertices"]
    }
    zones = {
        z["shape_no"]: z["polygons"]
        for z in _read_shapes(folder, "zones")
        if z["shape_no"] in usable_ids
    }
    vertices = {
        key: np.array([p for part in zone for ring in part for p in ring])
        for key, zone in zones.items()
    }

    def intersection_m2(left_id: int, right_id: int) -> float:
        return (
            plain_geometry.intersection_area(zones[left_id], zones[right_id])
            * 78_000
            * 111_000
        )

    expected = {}
    for a, b in itertools.combinations(sorted(zones), 2):
        bboxes_overlap = all(
            (vertices[i].min(0) < vertices[j].max(0)).all() for i, j in ((a, b), (b, a))
        )
        if bboxes_overlap and (area := intersection_m2(a, b)) >= 0.01:
            expected[a, b] = approx(
                (area, area / intersection_m2(a, a), area / intersection_m2(b, b)),
                rel=1e-5,
            )
    assert {row[:2]: row[2:] for row in to_tuples(result)} == expected and len(
        result
    ) == len(expected)


def ingest_boundary_layer(result: pa.Table, folder: str) -> None:
    matches_by_location = _group_by(_rows("first_matches", folder), "lat", "lon")
    event_counts = Counter(
        (area["layer"], area["shape_no"], event["dataset"])
        for event in _rows("curated_events", folder)
        for area in matches_by_location[event["lat"], event["lon"]]
    )
    expected = []
    for file in _read_table(folder, "boundary_files"):
        shapes = (
            shape
            for shape in _read_shapes(folder, file["layer"])
            if shape["source"] == file["file_path"]
        )
        parent, separator, name = file["file_path"].rpartition("/")
        for feature_no, feature in enumerate(
            json.loads(file["file_content"]).get("features") or []
        ):
            geometry, area = (feature or {}).get("geometry") or {}, (None, None, None)
            if (
                geometry.get("type") in ("Polygon", "MultiPolygon")
                and geometry.get("coordinates") is not None
            ):
                shape = next(shapes)
                area = (
                    shape["shape_no"],
                    shape["code"],
                    sum(len(r) for part in shape["polygons"] for r in part),
                )
            counts = [
                event_counts[file["layer"], area[0], dataset]
                for dataset in ("crime", "accidents")
            ]
            landing_path = f"{parent}{separator}2026-02/{name}"
            expected.append(
                (
                    landing_path,
                    feature_no,
                    file["layer"],
                    feature,
                    geometry.get("type"),
                    *area,
                    *counts,
                )
            )
    assert_same_rows(
        [(*row[:3], json.loads(row[3]), *row[4:]) for row in to_tuples(result)],
        expected,
    )


def assert_valid_repair(original: list, repaired: list) -> None:
    """Assert that the repaired polygons are valid and contain the same sample points as the originals."""
    positions = np.array(
        [p for polygon in original for ring in polygon for p in ring] or [(0, 0)]
    )
    sample_points = np.random.default_rng(0).uniform(
        positions.min(0) - 1e-6, positions.max(0) + 1e-6, (200, 2)
    )
    is_inside = plain_geometry.count_containing_polygons(original, sample_points) > 0
    assert (
        plain_geometry.count_containing_polygons(repaired, sample_points) == is_inside
    ).all()
    for polygon in repaired:
        for ring_no, ring in enumerate(polygon):
            assert len(set(map(tuple, ring))) == len(ring) >= 3
            assert (plain_geometry.signed_area(ring) > 0) == (ring_no == 0)
    assert not repaired or not plain_geometry.has_edge_crossing(
        ring for part in repaired for ring in part
    )


def zone_cell_weights(result: pa.Table, folder: str) -> None:
    expected = []
    for zone_id, polygons in _read_valid_zones(folder).items():
        positions = np.array(
            [p for polygon in polygons for ring in polygon for p in ring]
        )
        cells = ((positions + (180, 90)) // 0.0025).astype(int)
        for x in range(cells[:, 0].min(), cells[:, 0].max() + 1):
            for y in range(cells[:, 1].min(), cells[:, 1].max() + 1):
                west, south = x * 0.0025 - 180, y * 0.0025 - 90
                bbox = (west, south, west + 0.0025, south + 0.0025)
                clipped = [
                    [plain_geometry.clip(ring, *bbox) for ring in polygon]
                    for polygon in polygons
                ]
                weight = plain_geometry.surface(clipped) / plain_geometry.surface(
                    polygons
                )
                if weight >= 1e-4:
                    expected.append((zone_id, x, y, weight))
    assert_same_rows(to_tuples(result), expected)


def simplify_zones(result: pa.Table, folder: str) -> None:
    rings = {
        (zone_id, polygon_no, ring_no): ring[:-1] if ring[0] == ring[-1] else ring
        for zone_id, polygons in _read_valid_zones(folder).items()
        for polygon_no, polygon in enumerate(polygons)
        for ring_no, ring in enumerate(polygon)
    }
    rows = to_tuples(result)
    assert_same_rows(
        [row[:4] for row in rows], [(*key, len(ring)) for key, ring in rings.items()]
    )
    for *key, n_vertices, kept_indices in rows:
        ring = rings[tuple(key)]
        assert (
            kept_indices[0] == 0
            and len(kept_indices) >= 3
            and kept_indices == sorted(set(kept_indices))
        )
        for start, end in zip(kept_indices, [*kept_indices[1:], n_vertices]):
            for dropped_vertex in ring[start + 1 : end]:
                assert (
                    plain_geometry.metres_to_segment(
                        dropped_vertex, ring[start], ring[end % n_vertices]
                    )
                    <= 10
                )
    assert (
        sum(
            2 * len(kept_indices) - n_vertices
            for *_, n_vertices, kept_indices in rows
            if n_vertices > 100
        )
        <= 0
    )


def hotspot_regions(result: pa.Table, folder: str) -> None:
    counts = Counter((e["bin_x"], e["bin_y"]) for e in _rows("curated_events", folder))
    total = counts.total()
    hotspots = {
        cell for cell, count in counts.items() if count * len(counts) >= 2 * total
    }
    edges = [
        ((x, y), (x + dx, y + dy))
        for x, y in hotspots
        for dx, dy in NEIGHBOR_OFFSETS
        if (x + dx, y + dy) in hotspots
    ]
    components = plain_geometry.find_connected_components(hotspots, edges)
    cell_counts = Counter(components.values())
    event_counts = Counter()
    for cell, root in components.items():
        event_counts[root] += counts[cell]
    expected = [
        (
            *cell,
            counts[cell],
            f"bin_{root[0]}_{root[1]}",
            cell_counts[root],
            event_counts[root],
        )
        for cell, root in components.items()
    ]
    assert_same_rows(to_tuples(result), expected)


def smoothed_cell_risk(result: pa.Table, folder: str) -> None:
    counts = Counter(
        (e["year"], e["bin_x"], e["bin_y"]) for e in _rows("curated_events", folder)
    )
    assert_same_rows(
        to_tuples(result.drop("smoothed_risk")),
        [(*cell, n) for cell, n in counts.items()],
    )
    risk = {row[:3]: row[4] for row in to_tuples(result)}
    for (year, x, y), count in counts.items():
        neighbor_risks = [
            risk[cell]
            for dx, dy in NEIGHBOR_OFFSETS
            if (cell := (year, x + dx, y + dy)) in risk
        ]
        mean = sum(neighbor_risks) / len(neighbor_risks) if neighbor_risks else count
        assert math.isclose(risk[year, x, y], (count + mean) / 2, rel_tol=1e-12)


def accident_blackspots(result: pa.Table, folder: str) -> None:
    counts = Counter(
        (row["lat"], row["lon"]) for row in _rows("clean_accidents", folder)
    )
    locations = sorted(counts)
    points = np.array(locations).reshape(-1, 2)[:, ::-1]
    neighbors = {}
    for location, point in zip(locations, points):
        low, high = np.searchsorted(
            points[:, 1], [location[0] - 0.001, location[0] + 0.001]
        )
        neighbor_indices = np.flatnonzero(
            plain_geometry.metres_to_point(points[low:high], point) <= 50
        )
        neighbors[location] = [locations[low + index] for index in neighbor_indices]
    cores = {
        location
        for location in locations
        if sum(counts[neighbor] for neighbor in neighbors[location]) >= 5
    }
    labels = plain_geometry.find_connected_components(
        cores, [(a, b) for a in cores for b in neighbors[a] if b in cores]
    )
    expected = []
    for location in locations:
        neighbor_labels = [
            labels[neighbor] for neighbor in neighbors[location] if neighbor in cores
        ]
        role = "core" if location in cores else "border" if neighbor_labels else "noise"
        expected.append(
            (
                *location,
                counts[location],
                role,
                *min(neighbor_labels, default=(None, None)),
            )
        )
    assert_same_rows(to_tuples(result), expected)


def crime_series(result: pa.Table, folder: str) -> None:
    expected = []
    for kind, rows in _group_by(
        [c for c in _read_crimes(folder) if c["kind"] is not None], "kind"
    ).items():
        crimes = sorted(
            (crime["event_date"], crime["lat"], crime["lon"]) for crime in rows
        )
        days = np.array([day.toordinal() for day, _, _ in crimes])
        points = np.array([(lon, lat) for _, lat, lon in crimes])
        edges = [
            (start, start + int(offset))
            for start, end in enumerate(np.searchsorted(days, days + 7, "right"))
            for offset in np.flatnonzero(
                plain_geometry.metres_to_point(points[start:end], points[start]) <= 100
            )
        ]
        series = defaultdict(list)
        for index, root in plain_geometry.find_connected_components(
            range(len(crimes)), edges
        ).items():
            series[root].append(crimes[index])
        expected += [
            (
                kind,
                *min(members),
                max(members)[0],
                len(members),
                len({crime[1:] for crime in members}),
            )
            for members in series.values()
            if len(members) > 1
        ]
    assert_same_rows(to_tuples(result), expected)


def crime_centers(result: pa.Table, folder: str) -> None:
    crimes = _read_crimes(folder)
    points = np.array([(crime["lon"], crime["lat"]) for crime in crimes])
    blocks = defaultdict(list)
    for crime, point in zip(crimes, points):
        blocks[crime["bin_x"] // 16, crime["bin_y"] // 16].append(point)
    top_blocks = sorted(blocks, key=lambda block: (-len(blocks[block]), block))[:12]
    centroids = [np.mean(blocks[block], axis=0) for block in top_blocks]
    for _ in range(10):
        labels = np.argmin(
            [
                plain_geometry.metres_to_point(points, centroid)
                for centroid in centroids
            ],
            axis=0,
        )
        clusters = [points[labels == i] for i in range(len(centroids))]
        centroids = [
            cluster.mean(axis=0) if len(cluster) else previous
            for cluster, previous in zip(clusters, centroids)
        ]
    expected = [
        (i + 1, *centroids[i][::-1].tolist(), len(clusters[i]))
        for i in range(len(centroids))
    ]
    assert_same_rows(to_tuples(result), expected)


def approx_distinct_locations(result: pa.Table, folder: str) -> None:
    groups = defaultdict(list)
    for crime in _read_crimes(folder):
        pdq, period = crime["unit_code"], crime["period"]
        for key in (
            ("month", pdq, period),
            ("station", pdq, None),
            ("total", None, None),
        ):
            groups[key].append((crime["lat"], crime["lon"]))
    assert_same_rows(
        to_tuples(result.drop("locations")),
        [(*key, len(g)) for key, g in groups.items()],
    )
    exact_counts = np.array([len(set(groups[row[:3]])) for row in to_tuples(result)])
    error = abs(result["locations"].to_numpy() - exact_counts)
    assert (error <= np.maximum(0.1 * exact_counts, 3)).all()
    assert (error <= np.maximum(0.05 * exact_counts, 1)).mean() >= 0.95


def approx_delay_quantiles(result: pa.Table, folder: str) -> None:
    groups = _group_by(_rows("enriched_events", folder), "dataset", "borough_code")
    assert_same_rows(
        [row[:3] for row in to_tuples(result)],
        [(*key, len(g)) for key, g in groups.items()],
    )
    for dataset, code, count, *estimates in to_tuples(result):
        delays = np.array(
            [(e["arrival"] - e["event_date"]).days for e in groups[dataset, code]]
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert (delays < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (delays <= estimate).sum() >= (quantile - 0.002) * count - 1


def approx_frequent_points(result: pa.Table, folder: str) -> None:
    records = [
        row for row in _rows("parsed_records", folder) if row["dataset"] == "crime"
    ]
    counts = Counter(
        (r["lat"], r["lon"]) for r in records if r["reason"] != "no_coordinates"
    )
    total, rows = counts.total(), to_tuples(result)
    assert {row[:2] for row in rows} >= {
        point for point, n in counts.items() if n >= 0.002 * total
    }
    for lat, lon, estimate, reported_total, in_bbox in rows:
        assert abs(estimate - counts[lat, lon]) <= 0.001 * total <= counts[lat, lon]
        assert (reported_total, in_bbox) == (
            total,
            45 <= lat <= 46.1 and -74.2 <= lon <= -73.2,
        )


def map_point_sample(result: pa.Table, folder: str) -> None:
    key = ("event_date", "pdq", "lat", "lon", "categorie")
    strata = _group_by(_rows("enrich_crime", folder), "borough_code", "year")
    samples = _group_by(result.to_pylist(), "borough_code", "year")
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        size = len(strata[stratum])
        assert sorted(row["sample_no"] for row in sample) == list(
            range(1, min(size, 50) + 1)
        )
        assert {(row["stratum_crimes"], row["weight"]) for row in sample} == {
            (size, size / len(sample))
        }
        assert len(
            _group_by(sample, *key).keys() & _group_by(strata[stratum], *key).keys()
        ) == len(sample)


def forecast_area_counts(result: pa.Table, folder: str) -> None:
    event_counts = {
        (s["area_id"], s["period"]): s["crimes"] + s["accidents"]
        for s in _rows("score_areas", folder)
    }
    expected = [
        (
            area,
            f"2025-{month:02d}",
            *[
                event_counts.get((area, f"{year}-{month:02d}"), 0)
                for year in (2025, 2024)
            ],
        )
        for area in {area for area, _ in event_counts}
        for month in range(1, 13)
    ]
    assert_same_rows(to_tuples(result.drop("forecast")), expected)
    actual, baseline, forecast = (column.to_numpy() for column in result.columns[-3:])
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert (
        actual.sum() < 1000
        or abs(forecast - actual).mean() <= abs(baseline - actual).mean()
    )


def forecast_hot_cells(result: pa.Table, folder: str) -> None:
    quarters = (("2025-10", "2025-12"), ("2025-07", "2025-09"))
    expected = [
        (
            cell,
            *[
                sum(start <= c["period"] <= end for c in crimes)
                for start, end in quarters
            ],
        )
        for cell, crimes in _group_by(_read_crimes(folder), "bin_id").items()
        if any(crime["period"] < "2025-10" for crime in crimes)
    ]
    assert_same_rows(to_tuples(result.drop("forecast")), expected)
    actual, baseline, forecast = (column.to_numpy() for column in result.columns[-3:])
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    forecast_mse, *baseline_mses = (
        ((prediction - actual) ** 2).mean() for prediction in (forecast, baseline, 0)
    )
    assert actual.sum() < 300 or forecast_mse < min(baseline_mses)


def accident_severity_model(result: pa.Table, folder: str) -> None:
    records = [
        {**row, "kind": row["kind"].strip(" ").lower()}
        for row in _rows("parsed_records", folder)
        if row["dataset"] == "accidents"
        and row["event_date"]
        and (row["kind"] or "").strip(" ")
    ]
    accidents = [
        (
            record_id,
            min(r["event_date"] for r in rows),
            any(r["kind"] in ("grave", "fatal") for r in rows),
        )
        for record_id, rows in _group_by(records, "record_id").items()
    ]
    assert_same_rows(
        to_tuples(result.drop("probability")),
        [a for a in accidents if a[1].year >= 2025],
    )
    predictions = result.to_pandas()
    assert predictions["probability"].between(0, 1).all()
    n_severe = predictions["is_severe"].sum()
    n_non_severe = (~predictions["is_severe"]).sum()
    if min(n_severe, n_non_severe) >= 50:
        mean_rank = predictions["probability"].rank()[predictions["is_severe"]].mean()
        assert (mean_rank - (n_severe + 1) / 2) / n_non_severe >= 0.75


def impute_station(result: pa.Table, folder: str) -> None:
    expected, train_labels = [], []
    for crime in _rows("clean_crime", folder):
        if crime["pdq"] and crime["event_date"].year < 2025:
            train_labels.append(crime["pdq"])
        else:
            row_use = "held_out" if crime["pdq"] else "filled"
            expected.append(
                (*[crime[name] for name in result.column_names[:5]], row_use)
            )
    assert_same_rows(to_tuples(result.drop("predicted_pdq")), expected)
    rows = result.to_pylist()
    assert {row["predicted_pdq"] for row in rows} <= (set(train_labels) or {None})
    assert len(_group_by(rows, "lat", "lon", "predicted_pdq")) == len(
        _group_by(rows, "lat", "lon")
    )
    is_correct = [
        row["pdq"] == row["predicted_pdq"]
        for row in rows
        if row["row_use"] == "held_out"
    ]
    assert len(train_labels) < 5000 or np.mean(is_correct) >= 0.8


def cell_profile_clusters(result: pa.Table, folder: str) -> None:
    crimes = pd.DataFrame([crime for crime in _read_crimes(folder) if crime["kind"]])
    counts = pd.crosstab(crimes["bin_id"], crimes["kind"])
    totals = counts.sum(axis=1).loc[lambda total: total >= 10]
    assert_same_rows(
        to_tuples(result.select(["bin_id", "crimes"])), totals.to_dict().items()
    )

    cells = result.to_pandas().set_index("bin_id").loc[totals.index]
    profiles = counts.loc[totals.index].div(totals, axis=0)
    squared_distances = (
        (profiles - profiles.groupby(cells["cluster_no"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert cells["distance"].to_numpy() == approx(
        np.sqrt(squared_distances.to_numpy()), abs=1e-7
    )
    if len(cells) >= 100:
        assert set(cells["cluster_no"]) == set(range(5))
        assert (
            squared_distances.sum()
            <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        )
