"""Tests for the batch jobs, mostly run through the CLI. All test records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from geoevents import __version__
from geoevents.analytics.score_store import score_history
from geoevents.filesystem import FileSystem
from geoevents.jobs import end_to_end, exports, score
from geoevents.jobs.boundaries import land_documents
from geoevents.jobs.end_to_end import DataLake, run_all_stages
from geoevents.jobs.enrich import enrich_points, merge_snapshot
from geoevents.jobs.ingest import ingest
from geoevents.jobs.score import ScoringRun
from geoevents.operators.cleaning import to_event_schema, clean
from geoevents.operators.enrichment import build_borough_index, enrich
from geoevents.operators.scoring import score_areas
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.schemas import BOUNDARY_FILES, PORTAL_PAGES, PORTAL_PULLS, STORED_SCORES
from geoevents.sinks.served import get_current_version_path, new_version
from geoevents.sinks.tables import Table
from tests.builders import (
    TWO_BOROUGHS,
    accident,
    as_portal_record,
    make_borough_layer,
    crime,
    feature,
    make_df,
    page,
    pull,
    raw_accidents,
    make_raw_crimes_df,
    square,
)

CRIMES = [crime(), crime(), crime(pdq="8"), crime(pdq="9"), crime(latitude="45.9")]
SCORES = [("E", "2024-03", 200 / 3, "green", 0, 1), ("W", "2024-03", 0.0, "red", 3, 0)]


def fail(*_: object) -> None:
    raise OSError("stopped")


def read_json_lines(folder: Path, pattern: str = "part-*") -> list:
    return [
        json.loads(line)
        for part in folder.glob(pattern)
        for line in part.read_text().splitlines()
    ]


def served(output: score.ScoreOutput) -> list[tuple]:
    return sorted(row[:6] for row in output.read_served().collect())


@pytest.fixture(scope="module")
def boroughs(spark):
    return make_borough_layer(spark, TWO_BOROUGHS)


@pytest.fixture(scope="module")
def portal(spark):
    pulls_df = make_df(spark, [pull(1), pull(2, prefix="raw/accidents")], PORTAL_PULLS)
    pages = [
        page(1, 0, list(map(as_portal_record, CRIMES))),
        page(2, 0, [as_portal_record(accident())]),
    ]
    return pulls_df, make_df(spark, pages, PORTAL_PAGES)


@pytest.fixture
def run(portal, tmp_path, run_command):
    """Return a CLI runner where '@' expands to a directory with the boroughs and recorded portal responses."""
    (tmp_path / "boroughs.geojson").write_text(TWO_BOROUGHS)
    for name, df in zip(("portal_pulls", "portal_pages"), portal):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return run_command


def test_stages_run_as_separate_commands(spark, run, tmp_path):
    for resource, dataset in (("resource-1", "crime"), ("resource-2", "accidents")):
        run(
            f"ingest --recorded @ --resource-id {resource} --raw-root @ --prefix raw/{dataset}"
        )
        run(f"clean --raw @/raw/{dataset}/* --out @/{dataset} --dataset {dataset}")
        run(
            f"enrich --in @/{dataset} --boroughs @/*.geojson --out @/{dataset}_areas --with-grid"
        )
    table_args = "--crime @/crime_areas --accidents @/accidents_areas"
    for _ in range(2):
        run(f"score {table_args} --boroughs @/*.geojson --out @ --run-id a/1")

    assert read_json_lines(tmp_path, "crime/_metrics/*.json") == [
        {"dataset": "crime", "row_count": 4}
    ]
    assert read_json_lines(tmp_path, "crime_areas/_metrics/*.json") == [
        {"source": f"{tmp_path}/crime", "rows_joined": 4, "rows_matched": 3}
    ]
    assert (tmp_path / "crime_areas/year=2024/month=03").is_dir()
    output = score.ScoreOutput(spark, str(tmp_path))
    assert served(output) == SCORES
    assert [row.run_id for row in output.table.read().collect()] == ["a/1", "a/1"]
    [entry] = output.ledger.read().collect()
    assert (entry.run_id, entry.status) == (
        "a/1",
        "SUCCESS",
    ) and entry.started_at < entry.ended_at
    assert json.loads(entry.row_counts) == {"crime": 3, "accidents": 1, "scores": 2}
    assert entry.inputs.endswith(
        f"/accidents_areas,file:{tmp_path}/boroughs.geojson;code={__version__}"
    )


def test_merges_into_table_and_compacts_it(spark, run, tmp_path, capsys):
    for name, day in (("old", "2024/03/04"), ("new", "2024/03/05")):
        (tmp_path / f"{name}.csv").write_text(
            f"{';'.join(CRIME.required)}\nVol;{day};jour;7;45.5;-73.7"
        )
    options = "--dataset crime --sep ; --date-format yyyy/MM/dd"
    run(f"clean-zone --raw @/old.csv --out @/curated {options}")
    run("enrich --in @/curated/crime --boroughs @/boroughs.geojson --out @/enriched")
    run(
        f"merge --raw @/new.csv --boroughs @/boroughs.geojson --out @/enriched {options}"
    )
    run("compact --table @/enriched --report")

    assert "|2024|03|2|2024-03-04|2024-03-05|2|1|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert Table(spark, f"{tmp_path}/enriched").read_metrics()["rows_matched"] == 2


def test_run_command_executes_all_stages(spark, run, tmp_path):
    resource_args = "--crime resource-1 --accidents resource-2"
    run(
        f"run --recorded @ {resource_args} --boroughs @/*.geojson --lake @/lake --run-id 1"
    )
    assert served(DataLake(spark, f"{tmp_path}/lake").scores) == SCORES


def test_run_command_accepts_bounding_box_cell_size_and_weights(spark, run, tmp_path):
    resource_args = (
        "--recorded @ --crime resource-1 --accidents resource-2 --boroughs @/*.geojson"
    )
    run(
        f"run {resource_args} --lake @/lake --run-id 1 --max-lat 45.6 --bin-size-deg 1 --accident-weight 6"
    )
    lake = DataLake(spark, f"{tmp_path}/lake")
    assert [row[2] for row in served(lake.scores)] == [0.0, 50.0]
    assert [row.bin_id for row in lake.enriched(CRIME).read().collect()] == [
        "bin_106_135"
    ] * 3


def test_portal_schema_drift_fails_run_and_logs_missing_fields(
    spark, portal, boroughs, tmp_path, caplog
):
    renamed_record = {
        name.lower(): value for name, value in as_portal_record(crime()).items()
    }
    pages_df = (
        portal[1]
        .filter("pull_id = 2")
        .union(make_df(spark, [page(1, 0, [renamed_record])], PORTAL_PAGES))
    )
    lake = DataLake(spark, str(tmp_path))
    with pytest.raises(ValueError, match="raw/crime"):
        run_all_stages(
            lake, partial(ingest, portal[0], pages_df), ScoringRun("1", boroughs)
        )
    assert "set1-2024-03-28.ndjson lacks ['CATEGORIE'" in caplog.text
    assert [entry.status for entry in lake.scores.ledger.read().collect()] == ["FAILED"]
    assert not (tmp_path / "served").exists()


def test_ingested_boundary_layer_is_unchanged_and_usable_for_enrichment(
    spark, run_command, tmp_path, monkeypatch
):
    metadata = json.dumps(
        {"success": True, "result": {"url": "https://portal.example/the%20map.geojson"}}
    )
    pulls = [
        pull(pull_id, show_body=metadata, file_content=text)
        for pull_id, text in enumerate(["{}", TWO_BOROUGHS])
    ]
    make_df(spark, pulls, PORTAL_PULLS).write.parquet(
        f"{tmp_path}/portal_pulls.parquet"
    )
    make_df(spark, [], PORTAL_PAGES).write.parquet(f"{tmp_path}/portal_pages.parquet")
    command = "ingest-boundaries --recorded @ --raw-root @/ref --prefix boroughs --date 2026-02-03 --resource-id"

    run_command(f"{command} resource-0")
    run_command(f"{command} resource-1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "move_over", fail)
        run_command(f"{command} resource-0")

    assert (
        tmp_path / "ref/boroughs/2026-02/the map.geojson"
    ).read_text() == TWO_BOROUGHS
    Table(spark, f"{tmp_path}/curated").replace(
        clean(make_raw_crimes_df(spark, [crime()]), CRIME)
    )
    run_command("enrich --in @/curated --boroughs @/ref --out @/enriched")
    assert Table(spark, f"{tmp_path}/enriched").read().first().borough_name == "West"


def test_executors_write_documents_byte_for_byte(spark, tmp_path, monkeypatch):
    texts = [
        TWO_BOROUGHS,
        f"{TWO_BOROUGHS}\n",
        "\ufeff{\r\n}\r\n",
        "{} ",
        "é😀",
        "}",
        "\n",
        "",
    ]
    rows = [(f"ref/{i}.json", "current", text) for i, text in enumerate(texts)]
    documents_df = make_df(spark, rows, BOUNDARY_FILES).repartition(3)
    collected_values = []
    original_collect = type(documents_df).collect

    def spy_collect(df):
        result = original_collect(df)
        collected_values.extend(str(value) for row in result for value in row)
        return result

    for method in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(documents_df), method, spy_collect)
    land_documents(documents_df, str(tmp_path), date(2026, 2, 3))

    written_files = {
        path.name: path.read_bytes() for path in tmp_path.glob("ref/2026-02/*.json")
    }
    assert written_files == {f"{i}.json": text.encode() for i, text in enumerate(texts)}
    assert not any("coordinates" in value for value in collected_values)


def test_empty_or_incomplete_layer_writes_no_files(spark, tmp_path):
    land_documents(make_df(spark, [], BOUNDARY_FILES), str(tmp_path), date(2026, 2, 3))
    incomplete_df = make_df(
        spark,
        [("a.json", "current", "{}"), ("b.json", "current", None)],
        BOUNDARY_FILES,
    )
    with pytest.raises(Exception, match="b.json lacks a path or content"):
        land_documents(incomplete_df, str(tmp_path), date(2026, 2, 3))
    assert not list(tmp_path.rglob("*.json"))


def test_follow_command_streams_to_output_directory(spark, run_command, tmp_path):
    make_raw_crimes_df(spark, CRIMES).write.parquet(f"{tmp_path}/inbox")
    run_command("follow crime-bursts --inbox @/inbox --out @/job")
    assert spark.read.parquet(f"{tmp_path}/job/bursts").first().crimes == 3


def test_interrupted_run_resumes_and_failed_run_publishes_nothing(
    spark, portal, boroughs, tmp_path, monkeypatch
):
    lake = DataLake(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(end_to_end, "enrich_table", fail)
        run_all_stages(lake, partial(ingest, *portal), ScoringRun("first", boroughs))
    assert [entry.status for entry in lake.scores.ledger.read().collect()] == ["FAILED"]

    monkeypatch.setattr(end_to_end, "clean_dataset", fail)
    run_all_stages(lake, fail, ScoringRun("first", boroughs))
    assert served(lake.scores) == SCORES
    [row_counts] = read_json_lines(tmp_path, "stages/run-first/clean.json")
    assert row_counts == {
        **{"curated_crime": 4, "incomplete_crime_snapshots": 0},
        **{"curated_accidents": 1, "incomplete_accidents_snapshots": 0},
    }

    monkeypatch.undo()
    monkeypatch.setattr(
        score, "write_json", lambda df, folder: fail(df.limit(1).write.json(folder))
    )
    with pytest.raises(OSError, match="stopped"):
        run_all_stages(lake, partial(ingest, *portal), ScoringRun("second", boroughs))
    assert [row.run_id for row in lake.scores.read_served().collect()] == [
        "first",
        "first",
    ]
    statuses = {
        entry.run_id: entry.status for entry in lake.scores.ledger.read().collect()
    }
    assert statuses == {"first": "SUCCESS", "second": "FAILED"}


def test_interrupted_ingest_of_many_pulls_reruns_without_driver_side_renames(
    spark, boroughs, tmp_path, monkeypatch
):
    pulls_df = make_df(spark, map(pull, range(150)), PORTAL_PULLS)
    pages = [
        page(pull_id, 0, [as_portal_record(crime(pdq=str(pull_id)))])
        for pull_id in range(150)
    ]
    lake = DataLake(spark, str(tmp_path))
    ingest_fn = partial(ingest, pulls_df, make_df(spark, pages, PORTAL_PAGES))
    monkeypatch.delattr(FileSystem, "move")

    with pytest.raises(OSError, match="stopped"):
        run_all_stages(
            lake, lambda raw_root: fail(ingest_fn(raw_root)), ScoringRun("1", boroughs)
        )
    run_all_stages(lake, ingest_fn, ScoringRun("1", boroughs), allow_empty=True)

    assert served(lake.scores) == [
        ("E", "2024-03", 100.0, "green", 0, 0),
        ("W", "2024-03", 0.0, "red", 150, 0),
    ]
    assert read_json_lines(tmp_path, "stages/run-1/ingest.json") == [{"landed": 150}]


def test_interrupted_pointer_write_keeps_serving_previous_version(
    spark, tmp_path, monkeypatch
):
    def publish() -> str:
        with new_version(spark, str(tmp_path)) as version:
            return version

    first_version = publish()
    write_text = FileSystem.write_text
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            FileSystem,
            "write_text",
            lambda fs, path, text: fail(write_text(fs, path, "")),
        )
        publish()
    assert get_current_version_path(spark, str(tmp_path)) == first_version
    assert publish() == get_current_version_path(spark, str(tmp_path)) != first_version


def test_enriches_arbitrary_point_table(spark, boroughs, tmp_path):
    rows = [
        (lat, "-73.7", "stale", "kept", None, None)
        for lat in ("45.5", "NaN", "north", "91", None)
    ]
    schema = "lat string, lon string, borough_code string, `a.b` string, year string, month string"
    points_df = make_df(spark, rows, schema)
    table = enrich_points(
        points_df, "points", build_borough_index(boroughs), str(tmp_path), grid=None
    )
    assert table.read().collect() == [(45.5, -73.7, "W", "kept", None, None, "West")]


def test_merge_adds_late_records_idempotently_and_repairs_metrics(
    spark, boroughs, tmp_path, monkeypatch
):
    index = build_borough_index(boroughs).materialized()
    table = enrich_points(
        clean(make_raw_crimes_df(spark, CRIMES), CRIME), "raw", index, str(tmp_path)
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    batch_df = make_raw_crimes_df(
        spark, [crime(quart="nuit"), crime(date="2023-12-31")]
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "write_metrics", fail)
        merge_snapshot(table, batch_df, CRIME, index)

    assert merge_snapshot(table, batch_df, CRIME, index).isEmpty()
    assert table.read_metrics() == {
        "source": "raw",
        "rows_joined": 5,
        "rows_matched": 4,
    }
    [added_file] = set(tmp_path.rglob("*.parquet")) ^ files_before
    assert added_file.parent == tmp_path / "year=2023/month=12"


def test_incremental_rescoring_matches_full_recompute(spark, boroughs, tmp_path):
    def build_events(records: list[dict]):
        return enrich(
            to_event_schema(clean(make_raw_crimes_df(spark, records), CRIME), CRIME),
            build_borough_index(boroughs),
        )

    initial_records = [*CRIMES, crime(date="2024-01-01")]
    table = score.open_score_table(spark, str(tmp_path))
    table.replace(score_areas(build_events(initial_records), boroughs))
    january_files = set(tmp_path.glob("period=2024-01/*"))

    events_df = build_events(
        [*initial_records, crime(longitude="-73.5"), crime(date="2024-05-01")]
    )
    score.rescore_periods(table, events_df, ["2024-03", "2024-05"], boroughs)

    assert sorted(table.read().collect()) == sorted(
        score_areas(events_df, boroughs).collect()
    )
    assert set(tmp_path.glob("period=2024-01/*")) == january_files


def test_rollback_keeps_only_scores_from_successful_runs(spark, tmp_path):
    runs_df = spark.sql(
        "VALUES ('a', 'SUCCESS'), ('b', 'FAILED') AS runs(run_id, status)"
    )
    common_fields = {"period": "2024-03", "updated_at": datetime(2025, 1, 1)}
    area_run_pairs = [
        ("kept", "a"),
        ("restored", "a"),
        ("restored", "b"),
        ("deleted", "b"),
    ]
    score_rows = [
        {"area_id": area_id, "run_id": run_id, **common_fields}
        for area_id, run_id in area_run_pairs
    ]
    table = score.open_score_table(spark, str(tmp_path))
    score.roll_back_scores(make_df(spark, score_rows, STORED_SCORES), runs_df, table)
    assert (
        sorted(table.read().select("area_id", "run_id").collect()) == area_run_pairs[:2]
    )


def test_exports_are_complete_json_documents(spark, boroughs, tmp_path):
    raw_df = make_raw_crimes_df(
        spark, [crime(date="2023-12-31"), crime(date="2024-01-08")]
    )
    events_df = enrich(
        to_event_schema(clean(raw_df, CRIME), CRIME), build_borough_index(boroughs)
    )

    exports.export_area_layer(
        score_areas(events_df, boroughs), boroughs, f"{tmp_path}/areas"
    )
    exports.export_grid_layer(events_df, f"{tmp_path}/grid")
    exports.export_weekly_series(events_df, boroughs, f"{tmp_path}/weeks")

    [layer] = read_json_lines(tmp_path / "areas")
    assert layer["type"] == "FeatureCollection"
    assert [feature["properties"]["color"] for feature in layer["features"]] == [
        "green",
        "red",
    ]
    assert [
        cell["properties"]["crimes"]
        for cell in read_json_lines(tmp_path / "grid/year=2023")
    ] == [1]
    documents = read_json_lines(tmp_path / "weeks")
    series = {
        area["areaId"]: [week["crimes"] for week in area["weeks"]] for area in documents
    }
    assert series == {"W": [1, 0, 1], "E": [0, 0, 0]}


def test_data_model_and_history_exports_match_documented_schema(
    spark, boroughs, tmp_path
):
    index = build_borough_index(boroughs)
    for profile, raw_df in (
        (CRIME, make_raw_crimes_df(spark, [crime()])),
        (ACCIDENTS, raw_accidents(spark, [accident()])),
    ):
        exports.export_events(
            enrich(clean(raw_df, profile), index), profile, str(tmp_path)
        )
    exports.export_areas(boroughs, f"{tmp_path}/areas")
    score_rows = [
        {"area_id": "W", "period": period, "crimes": 1}
        for period in ("2024-03", "2024-01", "2023-12")
    ]
    exports.export_history(
        score_history(make_df(spark, score_rows, STORED_SCORES), "2024-01"),
        f"{tmp_path}/history",
    )

    assert spark.read.parquet(f"{tmp_path}/incidents").first().category == "Vol"
    assert spark.read.parquet(f"{tmp_path}/accidents").first().severity == "Grave"
    geometry = json.loads(
        spark.read.parquet(f"{tmp_path}/areas").filter("area_id = 'W'").first().geometry
    )
    assert geometry == {
        "type": "MultiPolygon",
        "coordinates": [[square(-73.8, 45.4, -73.6, 45.6)]],
    }
    item = {"safety_score": None, "color": None, "crimes": 1, "accidents": None}
    items = [{"period": "2024-01", **item}, {"period": "2024-03", **item}]
    assert read_json_lines(tmp_path / "history") == [{"areaId": "W", "items": items}]
