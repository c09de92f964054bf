"""Tests for maintaining, releasing and looking up scores through the CLI. All test rows are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from geoevents.jobs import exports
from geoevents.jobs.release import ReleaseStore
from geoevents.jobs.score import open_score_table
from geoevents.schemas import INPUT_TABLES
from geoevents.sinks.ledger import RunLedger
from tests.builders import TWO_BOROUGHS, accident, crime, feature, make_df, square

RELEASE_COMMAND = (
    "release --data @ --table @/store/scores --served @/served --code-version 7.1"
)


def write(area_id: str, period: str, run_id: str) -> dict:
    audit_fields = {
        "run_id": run_id,
        "updated_at": datetime(2025, 1, 1 if run_id == "good" else 2),
    }
    return {"area_id": area_id, "period": period, **audit_fields}


@pytest.fixture
def run(spark, tmp_path, run_command):
    """Return a CLI runner where '@' expands to a directory of small input tables."""
    tables = {
        "raw_crime": [crime(), crime(date="2024-04-01")],
        "raw_accidents": [accident()],
        "boundary_files": [("ref/map.geojson", "current", TWO_BOROUGHS)],
        "zone_features": [
            (1, json.dumps(feature([square(-73.71, 45.5, -73.7, 45.51)], code="Z")))
        ],
        "score_runs": [
            {"run_id": "good", "status": "SUCCESS"},
            {"run_id": "bad", "status": "FAILED"},
        ],
        "stored_scores": [
            *[
                write("W", "2023-01", "good"),
                write("W", "2023-01", "bad"),
                write("W", "2024-03", "good"),
            ],
            *[write("old", "2022-05", "good"), write("gone", "2022-05", "bad")],
        ],
    }
    for name, rows in tables.items():
        make_df(spark, rows, INPUT_TABLES[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return run_command


def test_release_is_published_atomically(spark, run, tmp_path, monkeypatch):
    releases = ReleaseStore(spark, f"{tmp_path}/served")
    for _ in range(2):
        run(f"{RELEASE_COMMAND} --run-id first --bin-size-deg 1")
    served_path = releases.path("")
    origins = {
        (row.area_id, row.period): row.origin
        for row in releases.history_items().collect()
    }
    fresh_origins = {
        (area_id, period): "fresh"
        for area_id in "WE"
        for period in ("2024-03", "2024-04")
    }
    assert origins == {
        ("W", "2023-01"): "restored",
        ("old", "2022-05"): "kept",
        **fresh_origins,
    }
    artifact_names = sorted(path.name for path in Path(served_path).iterdir())
    assert artifact_names == [
        "area_layer",
        "areas",
        "grid_layer",
        "histories",
        "weekly_series",
    ]
    assert "bin_106_135" in spark.read.text(releases.path("grid_layer")).first().value

    with pytest.raises(ValueError, match="no fresh score"):
        run(f"{RELEASE_COMMAND} --run-id empty --max-lat 45.1")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exports, "export_weekly_series", lambda *_: 1 / 0)
        run(f"{RELEASE_COMMAND} --run-id stopped")
    assert releases.path("") == served_path

    entries = {
        entry.run_id: entry
        for entry in RunLedger(spark, f"{tmp_path}/store/runs").read().collect()
    }
    statuses = {run_id: entry.status for run_id, entry in entries.items()}
    assert statuses == {"first": "SUCCESS", "empty": "FAILED", "stopped": "FAILED"}
    assert entries["first"].inputs.endswith(
        "boundary_files.parquet,ref/map.geojson;code=7.1"
    )


def test_rollback_upsert_and_export_run_as_separate_commands(spark, run, tmp_path):
    (tmp_path / "map.geojson").write_text(TWO_BOROUGHS)
    for dataset in ("crime", "accidents"):
        run(
            f"clean --raw @/raw_{dataset}.parquet --dataset {dataset} --out @/curated/{dataset}"
        )
        run(
            f"enrich --in @/curated/{dataset} --boroughs @/map.geojson --out @/{dataset}"
        )
    table_args = "--crime @/crime --accidents @/accidents --boroughs @/map.geojson --table @/scores"

    run("rollback --data @ --table @/scores")
    run(f"upsert {table_args} --run-id april --period 2024-04")
    run(f"export {table_args} --served @/served")

    stored_rows = sorted(open_score_table(spark, f"{tmp_path}/scores").read().collect())
    assert [(row.area_id, row.period, row.run_id) for row in stored_rows] == [
        ("E", "2024-04", "april"),
        ("W", "2023-01", "good"),
        ("W", "2024-03", "good"),
        ("W", "2024-04", "april"),
        ("old", "2022-05", "good"),
    ]
    assert (
        sorted(
            ReleaseStore(spark, f"{tmp_path}/served")
            .history_items()
            .drop("origin")
            .collect()
        )
        == stored_rows
    )


def test_lookup_distinguishes_unknown_area_from_area_without_scores(run, capsys):
    def run_lookup(args: str = "") -> list[dict]:
        capsys.readouterr()
        run(f"lookup --served @/areas {args}")
        return list(map(json.loads, capsys.readouterr().out.splitlines()))

    run("query area_details --data @ --arg served=@/areas")

    area_kinds = {area["area_id"]: area["area_kind"] for area in run_lookup()}
    assert area_kinds == {
        "W": "borough",
        "E": "borough",
        "Z": "zone",
        "old": "no_boundary",
        "gone": "no_boundary",
    }
    [zone] = run_lookup("--area-id Z")
    assert (zone["parent"], zone["period"], zone["geometry"]["type"]) == (
        "W",
        None,
        "MultiPolygon",
    )
    assert run_lookup("--area-id Z --first-period 2020-01") == [
        {"areaId": "Z", "items": []}
    ]
    [history] = run_lookup("--area-id W --last-period 2023-12")
    assert [item["period"] for item in history["items"]] == ["2023-01"]
    with pytest.raises(SystemExit, match="no area 'nowhere'"):
        run_lookup("--area-id nowhere")


def test_query_accepts_known_arguments_and_rejects_unknown_ones(spark, run, tmp_path):
    run(
        "query score_history --data @ --arg area_id=W --arg first_period=2024-01 --out @/result"
    )
    assert [row[:2] for row in spark.read.parquet(f"{tmp_path}/result").collect()] == [
        ("W", 1)
    ]
    with pytest.raises(SystemExit, match="no argument 'colour'"):
        run("query score_history --data @ --arg colour=red")
