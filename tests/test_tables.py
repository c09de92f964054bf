"""Tests for table reads and writes, including recovery from interrupted jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from geoevents.jobs.compact import compact
from geoevents.sinks.tables import Table
from tests.builders import make_df

SCHEMA = "id int, value string, year string, month string"
ROWS = [(1, "old", "2024", "03"), (None, "old", "2024", "03"), (3, "old", "2024", "04")]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(table.read().collect(), key=repr)


def list_partition_files(table: Table, month: str) -> list[Path]:
    return sorted(Path(table.path, "year=2024", f"month={month}").glob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"))
    table.replace(make_df(spark, ROWS, SCHEMA))
    return table


@pytest.fixture
def stop_while_swapping(monkeypatch, tmp_path):
    """Return a function that makes the next partition overwrite crash.

    The crash occurs after the March partition is removed and before its replacement is written.
    """

    def drop_partition_and_crash(table: Table, *_, **__) -> None:
        monkeypatch.undo()
        Path(table.path, "year=2024/month=03").rename(tmp_path / "dropped")
        raise SimulatedCrash

    return lambda: monkeypatch.setattr(Table, "_write", drop_partition_and_crash)


def test_replace_overwrites_entire_table(spark, table):
    assert table.replace(make_df(spark, ROWS[2:], SCHEMA)) == {"row_count": 1}
    assert read_sorted_rows(table) == ROWS[2:]
    assert table.replace(make_df(spark, [], SCHEMA)) == {"row_count": 0}
    assert read_sorted_rows(table) == []


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "crime.csv").write_text("pdq")
    with pytest.raises(FileExistsError, match="crime.csv"):
        Table(spark, str(tmp_path)).replace(make_df(spark, ROWS, SCHEMA))
    assert (tmp_path / "crime.csv").exists()


def test_read_preserves_zero_padded_months_in_externally_written_table(spark, tmp_path):
    path = str(tmp_path / "foreign")
    make_df(spark, ROWS, SCHEMA).write.partitionBy("year", "month").parquet(path)
    assert set(read_sorted_rows(Table(spark, path))) == set(ROWS)


def test_append_rejects_mismatched_columns(spark, table):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_df(spark, ROWS, SCHEMA).drop("value"))


def test_read_prunes_unrequested_partitions(table):
    # Corrupt the March file so that the read fails if that partition is scanned.
    list_partition_files(table, "03")[0].write_text("not Parquet")
    assert table.read(["2024-04"]).collect() == ROWS[2:]


def test_append_missing_is_idempotent(spark, table):
    batch_df = make_df(
        spark, [(None, "new", "2024", "03"), (4, "new", "2024", "05")], SCHEMA
    )
    for _ in range(2):
        assert table.append_missing(batch_df, ["id"]).partitions == [
            "2024-03",
            "2024-05",
        ]
        assert [row.value for row in read_sorted_rows(table)] == [
            "old",
            "old",
            "new",
            "old",
        ]


def test_retry_of_interrupted_append_creates_no_duplicates(spark, table):
    batch_df = make_df(spark, [(4, "new", "2024", "03")], SCHEMA)
    committed_task_path = f"{table.path}/_temporary/0/task_202401010000_0001_m_000000"
    batch_df.write.partitionBy("year", "month").parquet(committed_task_path)
    table.append_missing(batch_df, ["id"])
    assert table.read().count() == 4


def test_retry_of_interrupted_upsert_loses_no_rows(spark, table, stop_while_swapping):
    updates = [(1, "new", "2024", "03"), (4, "new", "2024", "05")]
    april_files = list_partition_files(table, "04")

    stop_while_swapping()
    with pytest.raises(SimulatedCrash):
        table.upsert(table.prepare(make_df(spark, updates, SCHEMA)), ["id"])
    table.upsert(table.prepare(make_df(spark, updates, SCHEMA)), ["id"])

    assert read_sorted_rows(table) == [updates[0], ROWS[2], updates[1], ROWS[1]]
    assert list_partition_files(table, "04") == april_files


def test_recover_does_not_reapply_recovered_write(spark, table, stop_while_swapping):
    stop_while_swapping()
    with pytest.raises(SimulatedCrash):
        table.rewrite_partitions(table.read())
    table.upsert(
        table.prepare(make_df(spark, [(1, "new", "2024", "03")], SCHEMA)), ["id"]
    )
    table.recover()
    assert read_sorted_rows(table)[0].value == "new"


def test_retry_of_interrupted_compaction_neither_loses_nor_duplicates_rows(
    spark, table, stop_while_swapping
):
    table.append(make_df(spark, ROWS[:1], SCHEMA))
    rows_before = read_sorted_rows(table)
    april_files = list_partition_files(table, "04")

    stop_while_swapping()
    with pytest.raises(SimulatedCrash):
        compact(table)
    compact(table)

    assert read_sorted_rows(table) == rows_before
    assert len(list_partition_files(table, "03")) == 1
    assert list_partition_files(table, "04") == april_files


def test_compacts_large_partition_into_multiple_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    df = spark.range(0, 4000, 1, 20).selectExpr(
        "sha(string(id)) value", "'2024' year", "'03' month"
    )
    df.write.partitionBy("year", "month").parquet(table.path)
    partition_bytes = sum(
        file.stat().st_size for file in list_partition_files(table, "03")
    )

    assert compact(table, target_file_bytes=partition_bytes // 3) == {"2024-03": 20}
    assert 1 < len(list_partition_files(table, "03")) <= 4
    assert read_sorted_rows(table) == sorted(df.collect(), key=repr)
