"""Tests for cleaning and the raw file readers. All records and files are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from geoevents.jobs.clean import clean_zone
from geoevents.operators.cleaning import clean, normalize_columns
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.sinks.tables import Table
from geoevents.sources import folders
from geoevents.sources.folders import read_raw, read_raw_zone
from geoevents.workspace import run_concurrently
from tests.builders import (
    accident,
    make_feature_collection,
    crime,
    feature,
    raw_accidents,
    make_raw_crimes_df,
)

HEADER = "CATEGORIE,Date,QUART,PDQ,LATITUDE,LONGITUDE"


def record(pdq: object) -> dict:
    return dict(zip(HEADER.split(","), ["Vol", "2024-03-04", "jour", pdq, 45.5, -73.7]))


def stations(df) -> list[str]:
    return sorted(row.pdq for row in df.collect())


@pytest.fixture
def mixed_zone(tmp_path):
    files = {
        "2024-03/a b[1].csv": f'{HEADER}\n"Vol ""à la\ntire""",2024-03-04,jour,007,45.5,-73.7\n',
        "2024-03/b.ndjson/part-0.txt": "\n".join(
            json.dumps(record(pdq)) for pdq in (1, "2", 3)
        ),
        "2024-04/b.jsonl": json.dumps(record(1)) + "\n<html>\n",
        "2024-04/c.json": json.dumps([record(4), record(5)], indent=2),
        "2024-04/d.GeoJSON": make_feature_collection(
            [feature([0, 0], "Point", **record(6))]
        ),
    }
    for name, content in files.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    return tmp_path / "raw"


def test_column_collision_error_lists_both_columns(spark):
    with pytest.raises(ValueError, match="'A B', 'a-b'"):
        normalize_columns(spark.sql("SELECT 1 AS `A B`, 2 AS `a-b`, 3 AS c"))


def test_missing_columns_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match=r"\['quart', 'pdq'\]"):
        clean(make_raw_crimes_df(spark, []).drop("pdq", "quart"), CRIME)


def test_deduplicates_crimes_on_trimmed_null_safe_keys(spark):
    records = [
        crime(pdq=None, quart="soir"),
        crime(pdq=None, categorie=" Vol ", latitude="45.50", date="2024-3-4"),
        crime(pdq=None, quart=None),
        crime(pdq=""),
    ]
    events = clean(make_raw_crimes_df(spark, records), CRIME).orderBy("pdq").collect()
    common_values = (date(2024, 3, 4), 45.5, -73.7, "2024", "03")
    assert events == [
        ("Vol", "jour", None, *common_values),
        ("Vol", "jour", "", *common_values),
    ]


def test_accidents_preserve_whitespace_and_are_filtered_by_county(spark):
    counties = [
        "Montreal(66)",
        "Île de Montréal (660)",
        "MONTRÉAL (66)",
        "Montréal ( 66)",
        None,
    ]
    records = [
        accident(cd_muncp=str(i), mrc=county) for i, county in enumerate(counties)
    ]
    events_df = clean(
        raw_accidents(spark, [*records, accident(cd_muncp="0", gravite="Grave ")]),
        ACCIDENTS,
    )
    assert sorted(row[:2] for row in events_df.collect()) == [
        ("Grave", "0"),
        ("Grave", "1"),
        ("Grave ", "0"),
    ]


def test_typed_columns_are_accepted(spark):
    typed_df = spark.sql(
        """SELECT 'Vol' Categorie, date'2024-03-04' Date, 'jour' Quart, 7 PDQ,
                                45.5D Latitude, -73.7D Longitude, 1 `a.b`"""
    )
    assert (
        clean(typed_df, CRIME).collect()
        == clean(make_raw_crimes_df(spark, [crime()]), CRIME).collect()
    )


def test_detects_format_per_file(spark, mixed_zone):
    raw_df = read_raw(spark, f"{mixed_zone}/*")
    assert stations(raw_df) == ["007", "1", "1", "2", "3", "4", "5", "6"]
    assert raw_df.filter("pdq = '007'").first().categorie == 'Vol "à la\ntire"'


def test_explicit_format_and_separator_override_file_extension(spark, tmp_path):
    (tmp_path / "a.json").write_text("pdq;quart\n07;jour\n")
    assert read_raw(spark, str(tmp_path), "csv", ";").collect() == [("07", "jour")]
    assert read_raw(spark, str(tmp_path), "csv", ";", infer_types=True).collect() == [
        (7, "jour")
    ]


def test_tolerates_schema_drift_in_key_case_column_order_and_extra_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("pdq,quart\n1,jour\n")
    (tmp_path / "b.csv").write_text("Quart,record,PDQ\nsoir,new,2\n")
    (tmp_path / "c.ndjson").write_text('{"pdq": 3, "quart": "nuit"}')
    (tmp_path / "d.ndjson").write_text('{"PDQ": 4, "QUART": "jour"}')
    (tmp_path / "empty.json").write_text("[]")
    spark.sql("SELECT 5 AS PDQ, 'soir' AS quart").write.parquet(f"{tmp_path}/table")
    assert sorted(
        read_raw(spark, str(tmp_path), required=["pdq", "quart"]).collect()
    ) == [
        ("1", "jour", None),
        ("2", "soir", "new"),
        ("3", "nuit", None),
        ("4", "jour", None),
        ("5", "soir", None),
    ]


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("cut.json", '[{"pdq": 1}, {"pd', "cut.json unreadable"),
        ("error.ndjson", "<html>", "error.ndjson missing_columns"),
        ("twice.csv", "pdq,PDQ\n1,2", "twice.csv collision"),
        (
            "short.csv",
            "pdq,date,categorie,quart\n1,2,3,4",
            "short.csv missing_columns latitude,longitude",
        ),
    ],
)
def test_invalid_file_raises_error(spark, mixed_zone, name, content, complaint):
    (mixed_zone / name).write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_raw(spark, str(mixed_zone), required=CRIME.required)


@pytest.mark.parametrize("layout", ["{}", "month={}"])
def test_reads_parquet_snapshots_from_plain_and_partitioned_directories(
    spark, tmp_path, layout
):
    for month in (3, 4):
        spark.sql(f"SELECT '{month}' AS pdq").write.parquet(
            str(tmp_path / layout.format(month))
        )
    raw_df = read_raw(spark, str(tmp_path))
    assert stations(raw_df) == ["3", "4"] and ("month" in raw_df.columns) == (
        "=" in layout
    )


def test_malformed_lines_are_logged(spark, mixed_zone, caplog):
    read_raw(spark, str(mixed_zone))
    assert "skipped 1 malformed lines" in caplog.text and "b.jsonl" in caplog.text


@pytest.fixture(params=["whole", "in pieces"])
def file_size(request, spark, monkeypatch):
    """Read files whole, or force the large-file path that splits them across tasks in chunks of a few lines."""
    if request.param == "in pieces":
        monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(folders, "LINES_PER_PIECE", 2)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        spark.conf.set("spark.sql.files.maxPartitionNum", "8")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.maxPartitionNum")


def test_whole_and_chunked_csv_reads_return_same_records(spark, tmp_path, file_size):
    rng = random.Random(1)
    cells = ["7", "é", 'say "', "a\r\nb", "\n\n\n\n\n", '",\n"', "x,y\n"]
    records = [tuple(rng.choices(cells, k=3)) for _ in range(500)]
    escaped = {
        cell: '"' + cell.replace('"', '""') + '"' if "\n" in cell else cell
        for cell in cells
    }
    lines = [
        ",".join(map(escaped.get, row)) + rng.choice(["\n", "\r\n", "\n\r\n"])
        for row in records
    ]
    header = '\N{BYTE ORDER MARK}\n\r\n\n"a\r\n\nheader",b,c\r\n'
    (tmp_path / "a.csv").write_bytes(
        "".join([header, *lines, '1,2,"cut\noff']).encode()
    )
    raw_df = read_raw(spark, str(tmp_path))
    assert raw_df.columns == ["a_header", "b", "c"]
    assert sorted(raw_df.collect()) == sorted([*records, ("1", "2", "cut\noff")])


@pytest.mark.parametrize("whole_file_bytes", [folders.WHOLE_FILE_BYTES, 0])
def test_clean_zone_quarantines_invalid_files_and_malformed_lines(
    spark, mixed_zone, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", whole_file_bytes)
    (mixed_zone / "2024-04/twice.csv").write_bytes(f"\r\n{HEADER},PDQ\r\n1,2".encode())
    reordered_csv = "pdq,quart,date,categorie,longitude,latitude\n8,,2024,,-74,46"
    (mixed_zone / "2024-04/reordered.csv").write_text(reordered_csv)
    (mixed_zone / "2024-04/cut.json").write_text("[{")
    (mixed_zone / "2024-04/clash.ndjson").write_text(
        json.dumps(record(9)) + '\n{"pdq": 9}'
    )

    table = clean_zone(
        read_raw_zone(spark, str(mixed_zone), "crime"), f"{tmp_path}/out", [CRIME]
    )["crime"]

    assert stations(table.read()) == ["007", "1", "2", "3", "4", "5", "6", "8"]
    assert table.read_metrics() == {"dataset": "crime", "row_count": 8}
    rejected_rows = (
        Table(spark, f"{tmp_path}/out/refused/crime", ("reason",)).read().collect()
    )
    assert sorted(
        (row.file_path.split("/")[-1], row.reason, row.line) for row in rejected_rows
    ) == [
        ("b.jsonl", "malformed_line", "<html>"),
        ("clash.ndjson", "collision", None),
        ("cut.json", "unreadable", None),
        ("twice.csv", "collision", None),
    ]
