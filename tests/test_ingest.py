"""Tests for ingesting portal resources into the raw zone. The portal and all its responses are mocked."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from geoevents.filesystem import FileSystem
from geoevents.jobs.ingest import archive_records, ingest, read_landed_records
from geoevents.schemas import PORTAL_PAGES, PORTAL_PULLS, PULL_REQUESTS
from geoevents.sinks.snapshots import read_snapshots
from geoevents.sources.portal import scan_downloads, scan_pages, extract_record_fields
from geoevents.sources.portal_client import PortalClient, http_get
from tests.builders import crime, make_df, page, pull, make_raw_crimes_df


def run_ingest(spark, root: Path, pulls: list[dict], pages: list[dict]):
    input_dfs = make_df(spark, pulls, PORTAL_PULLS), make_df(spark, pages, PORTAL_PAGES)
    return ingest(*input_dfs, str(root))


def test_snapshot_preserves_fields_verbatim_and_problems_are_reported(spark, tmp_path):
    record = '{"PDQ":7,"X":1.50,"RUE":"Côte","NOTE":null,"MORE":{"a":true}}'
    body = f'{{"success": true, "result": {{"records": [{record}]}}}}'
    pulls = [pull(1, filters=["junk"]), pull(2, show_status=403)]
    pages = [
        page(1, 0, None, page_body=body),
        page(2, 0, [{}]),
        page(2, 1, None, http_status=503),
    ]

    result = run_ingest(spark, tmp_path, pulls, pages)

    [part_file] = tmp_path.glob("raw/*/*/*/part-*")
    assert part_file.parent == tmp_path / "raw/crime/2024-03/set1-2024-03-28.ndjson"
    assert part_file.read_text(encoding="utf-8").endswith(f",{record[1:]}\n")
    assert result.row_count == 1
    assert sorted(
        spark.read.json(result.report_path)
        .select("pull_id", "problem", "detail")
        .collect()
    ) == [
        (1, "ignored_filter", "junk"),
        (2, "failed_page", "1"),
        (2, "no_file", "the metadata call failed"),
    ]


def test_run_without_records_writes_no_snapshot(spark, tmp_path):
    assert run_ingest(
        spark, tmp_path, [pull(1, file_content=None)], []
    ).problem_counts == {"no_file": 1}
    assert read_landed_records(spark, str(tmp_path)).collect() == []


def test_paged_records_are_checkpointed_exactly_once(spark, tmp_path, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_dfs = []

    def spy_checkpoint(df):
        checkpointed_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    assert (
        run_ingest(
            spark, tmp_path, [pull(1)], [page(1, 0, [{"CATEGORIE": "from a page"}])]
        ).row_count
        == 1
    )
    assert sum("from a page" in str(df.collect()) for df in checkpointed_dfs) == 1


def test_snapshot_uses_latest_non_empty_pull_from_pages_or_file_fallback(
    spark, tmp_path
):
    pulls = [
        pull(1, dataset_name="kept"),
        pull(2, dataset_name="kept", max_rows=0),
        pull(3, dataset_name="kept", filters=["PDQ=absent"]),
        pull(4, dataset_name="replaced"),
        pull(5, dataset_name="replaced"),
        pull(6, filters=["PDQ=page 1"]),
        pull(7, max_rows=2),
    ]
    pages = [
        page(pull_id, offset, [{"PDQ": f"page {offset}"}])
        for pull_id in range(1, 8)
        for offset in (0, 1)
    ]
    failed_pages = [page(pull_id, 2, None, http_status=503) for pull_id in (5, 7)]

    run_ingest(spark, tmp_path, pulls, pages + failed_pages)

    assert sorted(
        read_landed_records(spark, str(tmp_path))
        .select("pull_id", "record_no", "origin", "pdq")
        .collect()
    ) == [
        (1, 1, "pages", "page 0"),
        (1, 2, "pages", "page 1"),
        (5, 1, "file", "1"),
        (5, 2, "file", "2"),
        (6, 1, "pages", "page 1"),
        (7, 1, "pages", "page 0"),
        (7, 2, "pages", "page 1"),
    ]


def test_rerun_overwrites_only_matching_snapshot_date(spark, tmp_path):
    root = str(tmp_path / "a zone")
    other_day = date(2024, 3, 29)
    first_batch = [
        crime(record_id=1),
        crime(record_id=2),
        crime(record_id=3, snapshot_date=other_day),
    ]
    for records in (first_batch, [crime(record_id=4)]):
        archive_records(make_raw_crimes_df(spark, records), root, "raw/crime", "crime")
    assert sorted(read_snapshots(spark, root, "record_id bigint").collect()) == [
        ("raw/crime/2024-03/crime-2024-03-28.ndjson", "2024-03", 4),
        ("raw/crime/2024-03/crime-2024-03-29.ndjson", "2024-03", 3),
    ]


@pytest.mark.parametrize(("moves", "visible"), [(0, [1, 2]), (1, [3])])
def test_interrupted_overwrite_leaves_one_complete_snapshot(
    spark, tmp_path, monkeypatch, moves, visible
):
    def archive(*record_ids: int) -> None:
        records_df = make_raw_crimes_df(
            spark, [crime(record_id=record_id) for record_id in record_ids]
        )
        archive_records(records_df, str(tmp_path), "raw/crime", "crime")

    def read_record_ids() -> list[int]:
        return sorted(
            row.record_id
            for row in read_snapshots(
                spark, str(tmp_path), "record_id bigint"
            ).collect()
        )

    archive(1, 2)
    allowed_moves = [FileSystem.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(FileSystem, "move", lambda *args: allowed_moves.pop()(*args))
        archive(3)
    assert read_record_ids() == visible
    archive(4)
    assert read_record_ids() == [4]


def test_unsafe_names_cannot_cause_path_traversal_or_hidden_snapshots(spark, tmp_path):
    root = str(tmp_path / "zone")
    archive_records(
        make_raw_crimes_df(spark, [crime()]), root, "/raw/../../", "_a:b%2E"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["zone"]
    [record] = read_snapshots(spark, root, "record_id bigint").collect()
    assert record.snapshot_path == "/raw/../..//2024-03/_a:b%2E-2024-03-28.ndjson"


def test_client_paginates_in_parallel_and_downloads_files_only_as_fallback(
    spark, tmp_path
):
    download_log = tmp_path / "downloads"

    def fake_download(url: str, timeout_s: float) -> list[bytes]:
        with download_log.open("a") as log:
            log.write(urlsplit(url).path)
        return [b"PDQ\nfrom file\n"]

    def fake_get(url: str, timeout_s: float) -> tuple[int, str]:
        action = urlsplit(url).path
        query = dict(parse_qsl(urlsplit(url).query))
        if action == "/api/resource_show":
            result = {"url": f"https://portal.example/{query['id']}.csv"}
        elif query["resource_id"] == "resource-4":
            return 404, "not in the data store"
        else:
            records = [{"PDQ": i, "QUART": ("jour", "nuit")[i % 2]} for i in range(250)]
            filters = json.loads(query["filters"]).items()
            matching = [record for record in records if filters <= record.items()]
            # Cap the page size regardless of the requested limit, as real portals do.
            result = {
                "records": matching[int(query["offset"]) :][
                    : min(int(query["limit"]), 3)
                ]
            }
            if query["resource_id"] != "resource-3":
                result["total"] = len(matching)
        return 200, json.dumps({"success": True, "result": result})

    pulls = [
        pull(1, page_size=5),
        pull(2, filters=["QUART=nuit"], max_rows=51),
        pull(3),
        pull(4),
    ]
    requests_df = make_df(spark, pulls, PULL_REQUESTS)
    client = PortalClient(
        "https://portal.example/api/", pause_s=0, get=fake_get, download=fake_download
    )
    result = ingest(
        requests_df,
        client.fetch_pages(requests_df),
        f"{tmp_path}/zone",
        client.with_files,
    )

    rows = read_landed_records(spark, f"{tmp_path}/zone").orderBy("record_no").collect()
    pdqs_by_pull = {
        pull_id: [row.pdq for row in rows if row.pull_id == pull_id]
        for pull_id in (1, 2, 3, 4)
    }
    all_pdqs = list(map(str, range(250)))
    assert pdqs_by_pull == {
        1: all_pdqs,
        2: all_pdqs[1:102:2],
        3: all_pdqs,
        4: ["from file"],
    }
    assert download_log.read_text() == "/resource-4.csv"
    assert result.problem_counts == {"failed_page": 1, "cut_at_cap": 1}


def test_retries_transient_page_failures(spark, tmp_path):
    def fake_get(url: str, timeout_s: float) -> tuple[int | None, str | None]:
        offset = int(dict(parse_qsl(urlsplit(url).query))["offset"])
        with (tmp_path / f"calls-{offset}").open("a") as call_log:
            call_log.write(".")
            if offset == 1 and call_log.tell() <= 3:
                return [None, 503, 429][call_log.tell() - 1], None
        return 200, json.dumps(
            {"success": True, "result": {"records": [{"PDQ": offset}][: offset < 3]}}
        )

    requests_df = make_df(spark, [pull(1, page_size=1)], PULL_REQUESTS)
    scan = scan_pages(
        PortalClient("https://portal.example", pause_s=0, get=fake_get).fetch_pages(
            requests_df
        )
    )
    assert scan.records.count() == 3 and scan.problems.isEmpty()


def test_downloads_use_bounded_chunks_and_discard_incomplete_files(spark, tmp_path):
    notes = [f"note\n{i}" for i in range(300)]
    files = {
        "1.csv": "\N{BYTE ORDER MARK}PDQ,QUART\n"
        + "".join(f'"{note}",été\r\n' for note in notes),
        "2.ndjson": "\n".join(json.dumps({"PDQ": note}) for note in notes),
        "3.json": json.dumps([{"PDQ": note} for note in notes], indent=1),
        "4.csv": "PDQ\n" + "never complete\n" * 300,
    }

    def fake_get(url: str, timeout_s: float) -> tuple[int, str]:
        name = next(name for name in files if name[0] == url[-1])
        return 200, json.dumps(
            {"success": True, "result": {"url": f"https://portal.example/{name}"}}
        )

    def fake_download(url: str, timeout_s: float) -> Iterator[bytes]:
        name = url.rsplit("/", 1)[1]
        data = files[name].encode()
        failure_marker = tmp_path / name
        for start in range(0, len(data), 7):
            if start > 2000 and (name == "4.csv" or not failure_marker.exists()):
                failure_marker.touch()
                raise ConnectionResetError
            yield data[start : start + 7]

    client = PortalClient(
        "https://portal.example",
        pause_s=0,
        piece_bytes=100,
        get=fake_get,
        download=fake_download,
    )
    downloads_df = client.with_files(
        make_df(
            spark, [pull(1), pull(2, max_rows=299), pull(3), pull(4)], PULL_REQUESTS
        )
    )
    assert (
        max(
            len(row.file_content)
            for row in downloads_df.filter("pull_id < 3").collect()
        )
        < 150
    )

    scan = scan_downloads(downloads_df)
    rows = (
        extract_record_fields(scan.records)
        .select("pull_id", "record_no", "pdq")
        .collect()
    )
    row_counts = {1: 300, 2: 299, 3: 300}
    assert sorted(rows) == [
        (pull_id, i + 1, notes[i])
        for pull_id, count in row_counts.items()
        for i in range(count)
    ]
    assert sorted(scan.problems.collect()) == [
        (2, "cut_at_cap", "299"),
        (4, "no_file", "the file is unreadable"),
    ]


def test_preserves_reserved_characters_in_values(spark, tmp_path):
    values = ["\ufdd07", '"\ufdd0x"', "\ufdd1", "\ufdd1\ufdd0\ufdd1", "\\ufdd0"]
    records = [{"PDQ": value, "X": 1.5} for value in values]
    unescaped_body = json.dumps(
        {"success": True, "result": {"records": records}}, ensure_ascii=False
    )
    csv_content = "PDQ\n" + "\n".join(
        '"' + value.replace('"', '""') + '"' for value in values
    )
    pulls = [pull(1), pull(2), pull(3, file_content=csv_content)]
    run_ingest(
        spark,
        tmp_path,
        pulls,
        [page(1, 0, records), page(2, 0, None, page_body=unescaped_body)],
    )
    landed_df = read_landed_records(spark, str(tmp_path)).orderBy(
        "pull_id", "record_no"
    )
    assert [row.pdq for row in landed_df.collect()] == values * 3


def test_http_get_rejects_local_file_urls():
    assert http_get(Path(__file__).as_uri(), 1) == (None, None)
