"""Partitioned Parquet tables with crash-recoverable writes, built on Spark's native writer.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geoevents.filesystem import FileSystem
from geoevents.functions.binding import quoted
from geoevents.functions.calendar import MONTH_COLUMNS
from geoevents.operators.keys import filter_new_rows, anti_join
from geoevents.workspace import materialize_with_metrics, observe_metrics

SCHEMA_FILE = "_schema.json"
METRICS_FILE = "_metrics/metrics.json"
PENDING_FOLDER = "_pending"
FILE_NO_COLUMN = "_file_no"


@dataclass(frozen=True)
class Batch:
    """Materialized rows to write to a table, with the labels of the affected partitions."""

    rows: DataFrame
    row_count: int
    partitions: list[str]


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by low-cardinality string columns."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = MONTH_COLUMNS

    def label(self) -> Column:
        """Return a row's partition label: its partition values joined by '-', e.g. yyyy-MM for a monthly table."""
        return F.concat_ws("-", *self.partition_by)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally pruning to the partitions with the given labels."""
        schema = self._schema()
        df = (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(quoted, schema.names))
        )
        return (
            df if partitions is None else df.filter(self.label().isin(list(partitions)))
        )

    def create_or_check(self, schema: StructType) -> None:
        """Create an empty table, or validate that the existing table has the same column names."""
        has_data = any(
            not name.startswith(("_", ".")) for name in self._files.names_in(self.path)
        )
        if not has_data:
            self._declare(schema)
        elif set(columns := self._schema().names) != set(schema.names):
            raise ValueError(
                f"{self.path} has the columns {columns}, not {schema.names}"
            )

    def replace(
        self,
        df: DataFrame,
        shuffle: bool = True,
        unstored: Sequence[str] = (),
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite the whole table and return `row_count` and the `metrics` observed during the write.

        `shuffle` can be disabled for rows read directly from a table with the same partitioning. The
        `unstored` columns are available to the metrics but are not written.
        """
        self._files.require_replaceable(self.path, self.partition_by)
        observed_df, observation = observe_metrics(
            self._balanced(df) if shuffle else df, **metrics
        )
        output_df = observed_df.drop(*unstored)
        self._write(output_df, "overwrite", partitionOverwriteMode="static")
        self._declare(output_df.schema)
        return observation.get

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Use only for data that a rerun can recompute."""
        self.create_or_check(df.schema)
        self._write(self._balanced(df), "overwrite", partitionOverwriteMode="dynamic")

    def rewrite_partitions(self, df: DataFrame, file_count: int | None = None) -> None:
        """Overwrite the partitions present in `df` via staging. Use for data derived from this table.

        Spark deletes a partition before moving its replacement in, so a crash in between would lose
        data. The rows are therefore fully staged first, and `recover` can resume from that copy.
        Spark sizes the files unless `file_count` is set, in which case each row needs a `FILE_NO_COLUMN`
        value less than `file_count`.
        """
        with self._files.staging_folder(f"{self.path}/{PENDING_FOLDER}") as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            manifest = {"schema": df.schema.jsonValue(), "file_count": file_count}
            self._files.write_text(f"{staging_dir}/ready.json", json.dumps(manifest))
            self._apply(staging_dir)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.create_or_check(df.schema)
        self._write(self._balanced(df), "append")

    def prepare(self, df: DataFrame) -> Batch:
        """Materialize `df` as a batch to merge, and create or recover the table."""
        materialized_df, metrics = materialize_with_metrics(
            df, partitions=F.collect_set(self.label())
        )
        self.create_or_check(df.schema)
        self.recover()
        return Batch(
            materialized_df, metrics["row_count"], sorted(metrics["partitions"])
        )

    def missing(self, batch: Batch, key: Sequence[str]) -> DataFrame:
        """Return the batch rows whose key is not in the table. A key must always map to the same partition."""
        return filter_new_rows(
            batch.rows, batch.row_count, self.read(batch.partitions), key
        )

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> Batch:
        """Append the rows whose key is not yet in the table. `df` must be unique on `key`.

        This is idempotent and never rewrites existing files.
        """
        batch = self.prepare(df)
        if batch.partitions:
            self.append(self.missing(batch, key))
        return batch

    def upsert(self, updates: Batch, key: Sequence[str]) -> None:
        """Upsert a prepared batch, replacing rows that match on `key` and inserting the rest."""
        unchanged_df = anti_join(self.read(updates.partitions), updates.rows, key)
        self.rewrite_partitions(unchanged_df.unionByName(updates.rows))

    def recover(self) -> None:
        """Complete any interrupted writes. Call this before computing changes from the table's contents."""
        pending_dir = f"{self.path}/{PENDING_FOLDER}"
        for name in self._files.names_in(pending_dir):
            self._apply(f"{pending_dir}/{name}")
        if self._files.exists(f"{self.path}/_temporary"):
            # The next commit would pick up the completed task output of a killed append. Trigger that
            # now with an empty append, so those rows are visible when checking for existing keys.
            self._write(self.read().limit(0), "append")

    def write_metrics(self, metrics: Mapping[str, Any]) -> None:
        self._files.write_text(
            f"{self.path}/{METRICS_FILE}", json.dumps(metrics) + "\n"
        )

    def read_metrics(self) -> dict[str, Any]:
        """Return the metrics of the last job that wrote the table, or an empty dict if there are none."""
        return self._files.read_json(f"{self.path}/{METRICS_FILE}") or {}

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _schema(self) -> StructType:
        schema_json = self._files.read_json(f"{self.path}/{SCHEMA_FILE}")
        if schema_json:
            return StructType.fromJson(schema_json)
        # Partition type inference would otherwise read month=03 as the integer 3.
        return StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in self.partition_by
                    else field
                )
                for field in self.spark.read.parquet(self.path).schema
            ]
        )

    def _declare(self, schema: StructType) -> None:
        """Persist the schema so that the table is readable even when empty."""
        self._files.write_text(f"{self.path}/{SCHEMA_FILE}", schema.json())

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition becomes one file and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df.write.mode(mode).options(**options).partitionBy(*self.partition_by).parquet(
            self.path
        )

    def _apply(self, staging_dir: str) -> None:
        """Commit a staged write to the table, unless it is incomplete or already applied."""
        manifest = self._files.read_json(f"{staging_dir}/ready.json")
        if manifest is None:
            return
        schema = StructType.fromJson(manifest["schema"])
        df = self.spark.read.schema(schema).parquet(f"{staging_dir}/rows")
        if manifest["file_count"]:
            df = df.repartitionById(manifest["file_count"], FILE_NO_COLUMN).drop(
                FILE_NO_COLUMN
            )
        else:
            df = self._balanced(df)
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        self._files.move(f"{staging_dir}/ready.json", f"{staging_dir}/applied.json")
