"""Tests for reading and writing raw zones with many snapshots. All test records are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from geoevents import mounted
from geoevents.filesystem import FileSystem
from geoevents.sinks import snapshots
from geoevents.sinks.snapshots import read_snapshots, write_snapshots
from tests.builders import make_df

LARGE_SNAPSHOT_COUNT = 150
LINES_SCHEMA = "snapshot_path string, line string"


def make_snapshot_path(name: object) -> str:
    return f"raw/crime/2024-03/{name}-2024-03-28.ndjson"


def make_snapshot_lines(names, *notes: str) -> list[tuple[str, str]]:
    return [
        (make_snapshot_path(name), json.dumps({"note": note}, ensure_ascii=False))
        for name in names
        for note in notes
    ]


def read_snapshot_lines(spark, root: object) -> list[tuple[str, str]]:
    return sorted(
        read_snapshots(spark, str(root)).select("snapshot_path", "value").collect()
    )


def test_writes_and_replaces_many_snapshots_without_driver_side_renames(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(FileSystem, "move")
    old_rows = make_snapshot_lines(range(LARGE_SNAPSHOT_COUNT + 1), "old", "old")
    new_rows = make_snapshot_lines(range(LARGE_SNAPSHOT_COUNT), "new")

    assert write_snapshots(
        make_df(spark, old_rows, LINES_SCHEMA), str(tmp_path)
    ) == len(old_rows)
    assert read_snapshot_lines(spark, tmp_path) == sorted(old_rows)
    assert write_snapshots(
        make_df(spark, new_rows, LINES_SCHEMA), str(tmp_path)
    ) == len(new_rows)
    assert read_snapshot_lines(spark, tmp_path) == sorted(
        new_rows + make_snapshot_lines([LARGE_SNAPSHOT_COUNT], "old", "old")
    )
    assert (
        len(list(tmp_path.glob("_superseded/*/raw/*/*/*/part-*")))
        == LARGE_SNAPSHOT_COUNT
    )
    assert not list(tmp_path.glob("_staging/*"))


def test_executor_side_listing_handles_special_characters_in_names(spark, tmp_path):
    root = f"{tmp_path}/a zone%20"
    notes = ["", "été\r\n 😀", "\x85"]
    names = [
        *range(LARGE_SNAPSHOT_COUNT),
        "_a:b%2E",
        "../c d+e",
        "*[f]?",
        "version-1/g",
        "version-2/g",
        "Côte",
    ]
    write_snapshots(
        make_df(spark, make_snapshot_lines(names, *notes), LINES_SCHEMA), root
    )

    records_df = read_snapshots(spark, root, "note string")

    assert records_df.inputFiles() == []
    assert sorted(records_df.select("snapshot_path", "note").collect()) == sorted(
        (make_snapshot_path(name), note) for name in names for note in notes
    )


def test_executor_side_read_matches_spark_text_reader(spark, tmp_path, monkeypatch):
    contents = {
        f"{make_snapshot_path('ranges')}/part-0.txt": b"".join(
            b"x" * size + b"\n" for size in range(40)
        ),
        f"{make_snapshot_path('endings')}/part-0.txt": "﻿é\r\nb\rc\n\nlast line, unended".encode(),
        f"{make_snapshot_path('packed')}/part-0.txt.gz": gzip.compress(b"one\ntwo\n"),
        f"{make_snapshot_path('empty')}/part-0.txt": b"",
        f"{make_snapshot_path('stopped')}/part-0.txt": b"oldest\n",
        f"{make_snapshot_path('stopped')}/version-9/part-0.txt": b"older\n",
        f"{make_snapshot_path('stopped')}/version-10/part-0.txt": b"newest\n",
        "_staging/stopped/part-0.txt": b"unpublished\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = sorted(read_snapshots(spark, str(tmp_path)).collect())

    monkeypatch.setattr(snapshots, "FEW_FILES", 0)
    monkeypatch.setattr(mounted, "RANGE_BYTES", 7)
    assert sorted(read_snapshots(spark, str(tmp_path)).collect()) == expected
    assert len(expected) == 48


def test_snapshot_written_by_multiple_tasks_is_complete(spark, tmp_path, monkeypatch):
    rows = make_snapshot_lines(["large"], *map(str, range(200))) + make_snapshot_lines(
        range(LARGE_SNAPSHOT_COUNT), "small"
    )
    lines_df = make_df(spark, rows, LINES_SCHEMA)
    monkeypatch.setattr(type(lines_df), "hint", lambda df, *_: df.repartition(4))
    write_snapshots(lines_df, str(tmp_path))
    assert len(list((tmp_path / make_snapshot_path("large")).iterdir())) == 4
    assert read_snapshot_lines(spark, tmp_path) == sorted(rows)


@pytest.mark.parametrize("is_present", [False, True])
@pytest.mark.parametrize("moves", range(4))
def test_retried_task_completes_interrupted_commit(tmp_path, is_present, moves):
    class InterruptedFileSystem(mounted.MountedFileSystem):
        left = moves

        def move(self, source: str, target: str) -> None:
            self.left -= 1
            if self.left >= 0:
                super().move(source, target)

    for name in [
        "_staging/0/part-a",
        "_staging/1/part-b",
        *[f"{make_snapshot_path(1)}/part-old"] * is_present,
    ]:
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).touch()
    staged_snapshot = make_snapshot_path(1), [
        f"{tmp_path}/_staging/0",
        f"{tmp_path}/_staging/1",
    ]
    for fs in (InterruptedFileSystem(), mounted.MountedFileSystem()):
        snapshots._commit_snapshot(fs, staged_snapshot, str(tmp_path), "write")

    def list_part_files(folder: Path) -> list[str]:
        return sorted(part.name for part in folder.rglob("part-*"))

    assert list_part_files(tmp_path / "raw") == ["part-a", "part-b"]
    assert list_part_files(tmp_path / "_superseded") == ["part-old"] * is_present


def test_supports_raw_zone_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.snapshots.link./lake", tmp_path.as_uri()
    )
    root = "viewfs://snapshots/lake/zone"
    for rows in (make_snapshot_lines([1, 2], "old"), make_snapshot_lines([2], "new")):
        assert write_snapshots(make_df(spark, rows, LINES_SCHEMA), root) == len(rows)
    assert read_snapshot_lines(spark, root) == make_snapshot_lines(
        [1], "old"
    ) + make_snapshot_lines([2], "new")
