"""Tests for streaming jobs across failures and restarts. All test records are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.operators.enrichment import build_borough_index
from geoevents.plans.inputs import InputTables
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.schemas import RAW_ACCIDENTS, RAW_CRIME, STORED_SCORES
from geoevents.sinks import layered
from geoevents.sinks.layered import RunningTotals
from geoevents.sinks.tables import Table
from geoevents.sources.folders import to_raw_files, read_documents
from geoevents.streaming.alerts import CellAlerts, CrimeBursts
from geoevents.streaming.base import StreamingTableJob
from geoevents.streaming.curation import CuratedEvents, LabelledReports, RawZoneLoader
from geoevents.streaming.runner import run_until_caught_up, replay
from geoevents.streaming.scores import (
    AreaScoreUpdater,
    LatestScoreUpdater,
    build_event_stream,
)
from tests.builders import (
    TWO_BOROUGHS,
    accident,
    make_borough_layer,
    crime,
    make_df,
    raw_accidents,
    make_raw_crimes_df,
)


class FileStreamSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def deliver(self, *rows: dict) -> None:
        make_df(self._spark, rows, self._schema).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def crimes(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "crimes", RAW_CRIME)


@pytest.fixture
def stop_and_resume(monkeypatch) -> Callable[[StreamingTableJob, DataFrame], None]:
    """Return a function that runs a job, fails it right after its first write, and restarts it."""
    original_write = Table._write

    def write_then_fail(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        raise OSError("stopped")

    def run_with_restart(job: StreamingTableJob, stream: DataFrame) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            run_until_caught_up(job.follow(stream))
        run_until_caught_up(job.follow(stream))

    return run_with_restart


def test_replay_splits_single_file_into_multiple_batches(spark, tmp_path):
    spark.range(0, 90, 1, 1).write.parquet(f"{tmp_path}/table")
    batch_sizes = []
    writer = replay(spark, f"{tmp_path}/table", "id bigint").writeStream
    run_until_caught_up(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 90


def test_deduplicates_events_regardless_of_lateness(
    spark, crimes, tmp_path, stop_and_resume
):
    job = CuratedEvents(spark, f"{tmp_path}/job", CRIME)
    crimes.deliver(crime(date="2001-01-01", pdq=None), crime(date="2025-01-01"))
    run_until_caught_up(job.follow(crimes.stream))
    crimes.deliver(
        crime(date="2001-01-01", pdq=None, quart="nuit"), crime(date="2001-01-02")
    )
    stop_and_resume(job, crimes.stream)
    event_dates = sorted(str(row.event_date) for row in job.events.read().collect())
    assert event_dates == ["2001-01-01", "2001-01-02", "2025-01-01"]


def test_keeps_duplicate_reports_without_adding_more_on_restart(
    spark, tmp_path, stop_and_resume
):
    accidents = FileStreamSource(spark, tmp_path / "accidents", RAW_ACCIDENTS)
    borough_index = build_borough_index(make_borough_layer(spark, TWO_BOROUGHS))
    job = LabelledReports(spark, f"{tmp_path}/job", ACCIDENTS, borough_index)
    accidents.deliver(accident(), accident(), accident(mrc=None))
    stop_and_resume(job, accidents.stream)
    assert [row.borough_name for row in job.reports.read().collect()] == [
        "East",
        "East",
    ]


def test_late_events_rescore_past_month_against_new_maximum(
    spark, crimes, tmp_path, stop_and_resume
):
    accidents = FileStreamSource(spark, tmp_path / "accidents", RAW_ACCIDENTS)
    stream = build_event_stream({"crime": crimes.stream, "accidents": accidents.stream})
    job = AreaScoreUpdater(
        spark, f"{tmp_path}/job", make_borough_layer(spark, TWO_BOROUGHS)
    )
    crimes.deliver(crime(), crime(date="2024-04-01", latitude="46"))
    run_until_caught_up(job.follow(stream))
    accidents.deliver(accident(), accident(), accident(gravite="Fatal"))
    stop_and_resume(job, stream)
    assert sorted(job.scores.read().collect()) == [
        ("E", "2024-03", 0.0, "red", 0, 2),
        ("E", "2024-04", 100.0, "green", 0, 0),
        ("W", "2024-03", 50.0, "yellow", 1, 0),
        ("W", "2024-04", 100.0, "green", 0, 0),
    ]


def test_late_crime_triggers_alert_for_window_spanning_two_months(
    spark, crimes, tmp_path, stop_and_resume
):
    job = CellAlerts(spark, f"{tmp_path}/job")
    crimes.deliver(
        *[
            crime(date=day)
            for day in ("2023-12-11", "2023-12-12", "2024-02-24", "2024-02-25")
        ]
    )
    run_until_caught_up(job.follow(crimes.stream))
    assert job.alerts.read().isEmpty()
    crimes.deliver(crime(date="2024-01-07"), crime(date="2024-01-29"))
    stop_and_resume(job, crimes.stream)
    assert sorted(row[1:5] for row in job.alerts.read().collect()) == [
        (date(2023, 12, 11), date(2024, 1, 8), 3, date(2024, 1, 7)),
        (date(2024, 1, 29), date(2024, 2, 26), 3, date(2024, 2, 25)),
    ]


def test_late_crime_merges_two_bursts(spark, crimes, tmp_path, stop_and_resume):
    job = CrimeBursts(spark, f"{tmp_path}/job")
    crimes.deliver(
        *[
            crime(date=day)
            for day in ("2024-01-27", "2024-01-28", "2024-02-03", "2024-02-04")
        ]
    )
    run_until_caught_up(job.follow(crimes.stream))
    assert job.bursts.read().count() == 2
    crimes.deliver(crime(date="2024-01-31"))
    stop_and_resume(job, crimes.stream)
    assert [row[1:4] for row in job.bursts.read().collect()] == [
        (date(2024, 1, 27), date(2024, 2, 4), 5)
    ]


def test_stale_score_does_not_overwrite_newer_score(spark, tmp_path, stop_and_resume):
    def make_score(area_id: str, period: str, day: int) -> dict:
        audit_fields = {"updated_at": datetime(2025, 1, day), "run_id": f"r{day}"}
        return {"area_id": area_id, "period": period, **audit_fields}

    scores = FileStreamSource(spark, tmp_path / "writes", STORED_SCORES)
    job = LatestScoreUpdater(spark, f"{tmp_path}/job")
    scores.deliver(
        make_score("a", "2024-02", 2),
        make_score("b", "2024-01", 2),
        make_score("c", "2024-01", 2),
    )
    run_until_caught_up(job.follow(scores.stream))
    scores.deliver(
        make_score("a", "2024-02", 1),
        make_score("a", "2024-01", 3),
        make_score("b", "2024-01", 3),
    )
    stop_and_resume(job, scores.stream)
    assert sorted(job.serving.read().select("pk", "sk", "run_id").collect()) == [
        ("AREA#a", "PERIOD#202402", "r2"),
        ("AREA#b", "PERIOD#202401", "r3"),
        ("AREA#c", "PERIOD#202401", "r2"),
    ]


def test_logs_each_ingested_file_exactly_once(spark, tmp_path, stop_and_resume):
    month_dir = tmp_path / "raw/2024-03"
    month_dir.mkdir(parents=True)
    (month_dir / "good.csv").write_text(
        ",".join(CRIME.required) + "\nVol,2024,jour,7,45.5,-73.7\nVol\n"
    )
    (month_dir / "cut.json").write_text('[{"pdq"')
    job = RawZoneLoader(spark, f"{tmp_path}/job")
    stop_and_resume(
        job, to_raw_files(read_documents(spark.readStream, f"{tmp_path}/raw"), "crime")
    )
    assert sorted(row[1:4] for row in job.load_log.read().collect()) == [
        ("ok", 2, 1),
        ("unreadable", 0, 0),
    ]
    assert [row.reason for row in job.refused.read().collect()] == ["unreadable"]
    assert job.curated(CRIME).read().count() == 1


def test_running_totals_are_idempotent_and_limit_layer_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered, "LAYERS", 2)
    totals = RunningTotals(spark, str(tmp_path), ["name"])
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        increments_df = make_df(
            spark, [(None, 1), (f"only in {batch_id}", 5)], "name string, amount bigint"
        )
        assert totals.add(increments_df, batch_id, {"amount": F.sum}).count() == 2
    expected = {None: 5, **{f"only in {batch_id}": 5 for batch_id in range(5)}}
    assert dict(totals.read().drop("batch_id").collect()) == expected
    assert len(list(tmp_path.glob("layer=*"))) == 3


@pytest.mark.parametrize(
    "kind", [AreaScoreUpdater, CellAlerts, CrimeBursts, LatestScoreUpdater]
)
def test_single_row_after_backfill_has_low_write_amplification(
    spark, data_root, tmp_path, kind
):
    inputs = InputTables(spark, str(data_root / "sf0.01"))
    batches = [inputs.raw(CRIME), make_raw_crimes_df(spark, [crime(longitude="-73.6")])]
    if kind is AreaScoreUpdater:
        batches = [
            build_event_stream({"crime": raw_df, "accidents": raw_accidents(spark, [])})
            for raw_df in batches
        ]
    if kind is LatestScoreUpdater:
        batches = [
            inputs.table("stored_scores"),
            inputs.table("stored_scores").limit(1),
        ]
    job = kind(spark, str(tmp_path), *[inputs.boroughs][: kind is AreaScoreUpdater])

    job.process(batches[0], 0)
    old_counts = {
        path: pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    }
    job.process(batches[1], 1)

    new_counts = {
        path: pq.read_metadata(path).num_rows
        for path in set(tmp_path.rglob("*.parquet")) - set(old_counts)
    }
    assert new_counts
    for table_dir in tmp_path.iterdir():
        new_total, old_total = (
            sum(n for path, n in counts.items() if table_dir in path.parents)
            for counts in (new_counts, old_counts)
        )
        assert new_total <= 0.1 * old_total, table_dir.name
