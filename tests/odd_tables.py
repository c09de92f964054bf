"""Small synthetic input tables for tests, deliberately populated with malformed and edge-case rows."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.schemas import INPUT_TABLES
from tests.builders import (
    accident,
    as_portal_record,
    make_feature_collection,
    crime,
    feature,
    page,
    pull,
    square,
)

EDGE_CASE_DATES = [
    None,
    "",
    "n/d",
    "2024",
    "2024-3",
    " 2024-3-4 ",
    "2024-03-04T23:59-05:00",
    "2024-03 x",
]
EDGE_CASE_DATES += [
    "2023-02-29",
    "2024/03/04",
    "20240304",
    "12024-01-01",
    "+2024-01-01",
    "1999-12-31",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "-Infinity",
    "45,5",
    "45.5d",
    "0x1.6cp5",
    "1e999",
    "0",
    "-0.0",
]
EDGE_CASE_NUMBERS += ["4.55E+1", "\t45.5\n", "45.", "+45.50", "46.1", "46.100001", "91"]
LABELS = [
    "Vol",
    "Vol",
    "Vol",
    "Vol ",
    "VOL",
    "Vol\t",
    "Méfait",
    "\N{BICYCLE}",
    "\N{FULLWIDTH TILDE}",
]
LABELS += ["", "  ", None]
CODES = ["7", "7", "007", "7.0", " 14 ", "", None]
COUNTIES = ["Montréal (66 )"] * 8 + [
    "Montreal\t(660)",
    "MONTRÉAL (66)",
    "Laval (65 )",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(5)
    tables = {
        "raw_crime": _make_crimes(rng),
        "raw_accidents": _make_accidents(rng),
        "raw_files": _make_raw_files(),
        "portal_pulls": _make_pulls(),
        "portal_pages": _pages(),
        "boundary_files": _make_boundary_files(),
        "zone_features": _make_zones(),
        "score_runs": _runs(),
        "stored_scores": _make_score_writes(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _make_base_event(
    rng: random.Random,
) -> tuple[dict, str | None, str | None, str | None]:
    """Return a record's IDs, date, latitude and longitude. A third of records cluster tightly around one point."""
    event_date = date(2024, 10, 20) + timedelta(
        rng.randrange(rng.choice([12, 90, 430]))
    )
    max_offset = rng.choice([0.0, 0.0002, 0.0002, 0.004, 0.15, 0.15])
    lat, lon = (
        f"{centre + rng.uniform(-max_offset, max_offset):.6f}"
        for centre in (45.5, -73.6)
    )
    snapshot_date = date(2025, rng.choice([1, 2, 12]), 28)
    return (
        {"record_id": rng.randrange(300), "snapshot_date": snapshot_date},
        rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else str(event_date),
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.15 else lat,
        rng.choice([None, "-73.2", "-74.3", "-73.8"]) if rng.random() < 0.05 else lon,
    )


def _make_crimes(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        ids, event_date, lat, lon = _make_base_event(rng)
        labels = {"categorie": rng.choice(LABELS), "pdq": rng.choice(CODES)}
        shift = rng.choice(["jour", " soir", "NUIT", "", None])
        note = rng.choice([None, "", 'a "b"\r\n\\ \N{LINE SEPARATOR}\N{BICYCLE}'])
        rows.append(
            crime(
                **ids,
                **labels,
                date=event_date,
                latitude=lat,
                longitude=lon,
                quart=shift,
                remarque=note,
            )
        )
    reingested_rows = [
        {**row, "snapshot_date": date(2025, 12, 28), "quart": "nuit"}
        for row in rows[:80]
    ]
    return rows + rows[:40] + reingested_rows


def _make_accidents(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        ids, event_date, lat, lon = _make_base_event(rng)
        details = {
            "gravite": rng.choice(
                ["Léger", "Léger", "Grave", " FATAL ", "Grave\t", " ", None]
            ),
            "cd_muncp": rng.choice(CODES),
            "mrc": rng.choice(COUNTIES),
            "heure": rng.choice(["08:15", "23:59", "25:00", "inconnue", None]),
            "vitesse": rng.choice([30, 90, 999, -5, None]),
            "nb_pietons": rng.choice([0, 1, 2**31 - 1, None]),
        }
        rows.append(
            accident(**ids, **details, dt_accdn=event_date, loc_lat=lat, loc_long=lon)
        )
    return rows + rows[:30]


def _make_raw_files() -> list[dict]:
    header = "Categorie,DATE, quart ,pdq,latitude,longitude"
    line = "Vol,2024-03-04,jour,007,45.5,-73.7"
    record = (
        '{"CATEGORIE":"V\\u00e9lo: 1, \\"a\\"","date":"2024-3","quart":"","pdq":14,'
    )
    record += '"latitude":45.50,"longitude":-7.37e1}'
    quoted_multiline_row = '"a,""b""\r\n\r\nc",2024-03-05,"",5" pipe,back\\,"-73.7"'
    contents = {
        "plain.csv": f"{header}\n{line}\n{line}",
        "marked": f"\N{BYTE ORDER MARK}\r\n{header}\r\n\r\n{quoted_multiline_row}\r\nshort\r\n{line},surplus\r\n",
        "cut.csv": f'{header}\n{line}\n,,\n""\n"never closed,\n2024',
        "header_only.txt": header,
        "collision.csv": f"{header},PDQ\n{line},1",
        "twice.csv": f"{header},pdq\n{line},1",
        "lacking.csv": "Catégorie,date,\nVol,2024-03-04,",
        "empty.csv": "",
        "null.csv": None,
        "lines.NDJSON": f"{record}\r\n\n \n{record} junk\n{record}{record}\n[{record}]\n7\n{{}}\n{record}",
        "loose.jsonl": f'{{\'pdq\':1}}\n{{"a":NaN}}\n{{"b":01}}\n{{"c":1,}}\n{record}\n{record[:40]}',
        "empty.jsonl": "",
        "one.json": record.replace(",", ",\n "),
        "many.json": f'[{record}, 3, null, "text", [], {{"pdq": true}}, {record}]',
        "cases.json": f'[{record}, {{"PDQ": 1}}]',
        "cut.json": f"[{record}, {record}",
        "trailing.json": f"[{record}] []",
        "empty.json": "",
        "scalar.json": "null",
        "points.GeoJSON": f'{{"FEATURES": [{{"properties": {record}}}, {{"properties": null}}, {{}}]}}',
        "none.geojson": '{"features": []}',
    }
    files = [
        {
            "file_path": f"raw/crime/2024-03/{name}",
            "dataset": "crime",
            "file_content": content,
        }
        for name, content in contents.items()
    ]
    accident_csv = "GRAVITE|cd muncp|DT - ACCDN|loc_lat|loc_long|mrc\nGrave |66|2024-04-01|45.5|-73.5|Montreal(66"
    for dataset, separator in (
        ("accidents", "|"),
        ("accidents", "\t"),
        ("accidents", "^"),
        ("x", ";"),
    ):
        path = f"raw/{dataset}/2024-04/{ord(separator)}.csv"
        content = accident_csv.replace("|", separator)
        files.append(
            {
                "file_path": path,
                "dataset": dataset,
                "sep": separator,
                "file_content": content,
            }
        )
    return files


def _make_pulls() -> list[dict]:
    def make_show_response(url: str | None, success: object = True) -> str:
        return json.dumps({"success": success, "result": {"url": url}})

    return [
        pull(1),
        pull(2, filters=["PDQ=1", None, "junk", " PDQ = 7 ", "QUART=jour"], max_rows=3),
        pull(3, max_rows=2),
        pull(4, max_rows=3),
        pull(5, filters=["pdq=7"]),
        pull(6, dataset_name="set1", show_status=403),
        pull(
            7,
            dataset_name="set 2+é%41=[x]",
            show_body=make_show_response("http://h/a+b%20%C3%A9%.csv?x=/y.json#z"),
        ),
        pull(8, show_body=make_show_response("http://h.json/"), filters=["PDQ=2"]),
        pull(
            9,
            show_body=make_show_response("http://h/a.json"),
            file_content=make_feature_collection([feature(None, PDQ=1.0), {}]),
        ),
        pull(10, show_body=make_show_response("http://h/a.json")),
        pull(11, show_body=make_show_response("")),
        pull(12, show_body=make_show_response("http://h/a.csv", success="true")),
        pull(13, show_status=None, file_content=None),
        pull(14, dataset_name="set3", max_rows=0),
        pull(15, prefix="raw/accidents"),
        pull(16, prefix="raw/crime/old"),
        pull(17, dataset_name="set4", max_rows=1),
    ]


def _pages() -> list[dict]:
    jan_record, feb_record, mar_record = (
        as_portal_record(crime(date=f"2024-0{month}-01")) for month in (1, 2, 3)
    )
    pages = [
        page(15, 0, [as_portal_record(accident())]),
        page(16, 0, [as_portal_record(crime(date="2023-01-01"))]),
        page(99, 0, [jan_record]),
        page(6, 0, None),
        page(7, 0, [jan_record], page_body='{"success": true, "result": []}'),
        page(8, 0, [jan_record], page_body="<html>"),
        page(9, 0, [jan_record], http_status=None),
    ]
    for pull_id in (1, 2, 5):
        pages += [
            page(pull_id, 0, [jan_record, {**jan_record, "PDQ": 7}]),
            page(pull_id, 2, [{}]),
        ] * 2
        pages += [
            page(pull_id, 250_000, [feb_record, mar_record]),
            page(pull_id, 250_002, []),
        ]
        pages.append(page(pull_id, 900_000, [mar_record]))
    for pull_id in (3, 4):
        pages += [
            page(pull_id, 0, [jan_record, feb_record]),
            page(pull_id, 2, [mar_record], http_status=500),
        ]
    return pages


def _make_star_ring(
    lon: float, lat: float, radius: float, num_vertices: int
) -> list[list[float]]:
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [radius * (1 + 0.3 * math.sin(7 * angle)) for angle in angles]
    return [
        [lon + r * math.cos(a), lat + r * math.sin(a)] for a, r in zip(angles, radii)
    ]


def _make_boundary_files() -> list[dict]:
    west_rings = [
        square(-73.7, 45.4, -73.6, 45.6),
        square(-73.68, 45.42, -73.63, 45.47),
    ]
    current_features = [
        feature([-73.6, 45.5], "Point", code="point"),
        feature(west_rings, name="", NOM="Ouest", ID=0, parent="Ville"),
        feature(
            [[[*p, 12] for p in square(-73.6, 45.4, -73.5, 45.6)[:0:-1]]],
            nom="Est",
            id="0",
        ),
        feature([_make_star_ring(-73.52, 45.58, 0.05, 90)]),
        feature([], code="empty"),
        feature(None, code="null"),
    ]
    annexed_features = [
        feature(
            [[west_rings[1]], [square(-73.76, 45.5, -73.72, 45.56)]],
            "MultiPolygon",
            id="0",
            parent=7,
        )
    ]
    revised_features = [
        feature([square(-73.7, 45.45, -73.55, 45.7)], code=False, borough="Ouest")
    ]
    documents = [
        ("b.geojson", "current", make_feature_collection(current_features)),
        ("c.geojson", "current", make_feature_collection(annexed_features)),
        ("a.json", "current", '{"type": "FeatureCollection"}'),
        ("d.geojson", "revised", make_feature_collection(revised_features)),
    ]
    return [
        dict(zip(("file_path", "layer", "file_content"), document))
        for document in documents
    ]


def _make_zones() -> list[dict]:
    ring = square(-73.603, 45.497, -73.597, 45.503)
    features = [
        feature([[ring[0], ring[2], ring[1], ring[3]]], code="bow tie"),
        feature([ring, square(-73.6001, 45.4999, -73.6, 45.5)], ID=7, NOM="Trou"),
        feature([_make_star_ring(-73.6, 45.5, 0.02, 700)], name="Étoile"),
        feature([[ring], [square(-73.7, 45.55, -73.69, 45.56)[::-1]]], "MultiPolygon"),
        feature([square(-73.65, 45.45, -73.649995, 45.450005)], code="speck"),
        feature([ring[:2]], code="two points"),
        feature([ring, []], code="empty hole"),
        feature([square(290_000, 5_000_000, 290_100, 5_000_100)], code="metres"),
        feature([], code="empty"),
        feature([[]], "MultiPolygon"),
        feature(None),
        feature(ring, code="too shallow"),
        feature([ring], "polygon"),
        {**feature([square(-73.7, 45.4, -73.69, 45.41)]), "properties": ["code"]},
        {**feature(None, code="no geometry"), "geometry": "Polygon"},
    ]
    payloads = [
        *map(json.dumps, features),
        None,
        "",
        "[]",
        json.dumps(features[1])[:-1],
    ]
    return [
        {"zone_id": 3 * i, "feature": payload} for i, payload in enumerate(payloads)
    ]


def _runs() -> list[dict]:
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    outcomes = [
        ("SUCCESS", '{"scores": 0}'),
        ("SUCCESS", '{"scores": 12} and more'),
        ("SUCCESS", '{"scores": "12"}'),
        ("success", '{"scores": 12.0}'),
        ("FAILED", '{"scores": 12, "cri'),
        (None, None),
    ]
    return [
        {
            "run_id": f"r{i}",
            "started_at": start,
            "ended_at": start + timedelta(seconds=i + 0.25) if status else None,
            "status": status,
            "row_counts": row_counts,
        }
        for i, (status, row_counts) in enumerate(outcomes)
    ]


def _make_score_writes(rng: random.Random) -> list[dict]:
    periods = [
        "2022-06",
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
        "2024-04",
        "2024-13",
        "soon",
    ]
    writes = [
        {
            "area_id": area_id,
            "period": period,
            "safety_score": rng.choice([None, 12.5, 100.0]),
            "color": rng.choice([None, "red", "red", "red", "green"]),
            "crimes": rng.choice([None, 3]),
            "updated_at": datetime(2025, 1, rng.choice([1, 2]), tzinfo=timezone.utc),
            "run_id": f"r{run_number}",
        }
        for area_id in ("7", "007", "", "Ouest")
        for period in periods
        for run_number in rng.sample(range(1, 8), rng.randrange(4))
    ]
    return writes + writes[:10]
