"""Streaming jobs that clean and enrich incoming records and files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.operators.cleaning import union_datasets, clean, valid_records
from geoevents.operators.containment import ShapeIndex
from geoevents.operators.enrichment import enrich
from geoevents.profiles import PROFILES, EventProfile
from geoevents.sinks.tables import Table
from geoevents.sources.raw_files import check_files, file_records, refusals
from geoevents.streaming.base import StreamingTableJob
from geoevents.workspace import run_concurrently, materialize

BATCH_PARTITION_COLUMNS = ("batch",)


def _write_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write rows to a per-batch partition, which is overwritten if the batch is replayed."""
    table.replace_partitions(rows.withColumn("batch", F.lit(str(batch_id))))


@dataclass(frozen=True)
class CuratedEvents(StreamingTableJob):
    """Cleans and deduplicates a stream of raw records into the month-partitioned `events` table."""

    profile: EventProfile

    @property
    def events(self) -> Table:
        return self.table("events")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append_missing(clean(batch, self.profile), self.profile.key)


@dataclass(frozen=True)
class LabelledReports(StreamingTableJob):
    """Appends every valid raw record to `reports` with its borough and grid cell, without deduplicating."""

    profile: EventProfile
    index: ShapeIndex

    @property
    def reports(self) -> Table:
        return self.table("reports", BATCH_PARTITION_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = [
            "record_id",
            "snapshot_date",
            self.profile.kind,
            "event_date",
            "lat",
            "lon",
        ]
        enriched_df = enrich(
            valid_records(batch, self.profile).select(columns), self.index
        )
        _write_batch(self.reports, enriched_df.drop("bin_x", "bin_y"), batch_id)


@dataclass(frozen=True)
class RawZoneLoader(StreamingTableJob):
    """Cleans incoming files of any format, loads them into the curated tables, and logs each file once."""

    def curated(self, profile: EventProfile) -> Table:
        return self.table(profile.name)

    @property
    def load_log(self) -> Table:
        return self.table("load_log", BATCH_PARTITION_COLUMNS)

    @property
    def refused(self) -> Table:
        return self.table("refused", BATCH_PARTITION_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checked_files = materialize(check_files(batch))
        records = materialize(file_records(checked_files))

        def get_dataset_records(profile: EventProfile) -> DataFrame:
            return records.filter(F.col("dataset") == profile.name).drop("dataset")

        valid_df = union_datasets(
            lambda profile: valid_records(get_dataset_records(profile), profile)
        )
        writes = [
            partial(
                self.curated(profile).append_missing,
                clean(get_dataset_records(profile), profile),
                profile.key,
            )
            for profile in PROFILES
        ]
        writes.append(
            partial(_write_batch, self.refused, refusals(checked_files), batch_id)
        )
        run_concurrently(self.spark, lambda write: write(), writes)
        # Write the log last, so that a file is only logged once it has been loaded.
        _write_batch(
            self.load_log, _build_log_entries(checked_files, valid_df), batch_id
        )


def _build_log_entries(checked_files: DataFrame, valid_df: DataFrame) -> DataFrame:
    file_stats = valid_df.groupBy("file_path").agg(
        F.count("*").alias("valid_records"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    files = checked_files.selectExpr(
        "file_path", "status", "if(status = 'ok', size(parsed.records), 0L) AS records"
    )
    return files.join(file_stats, "file_path", "left").fillna({"valid_records": 0})
