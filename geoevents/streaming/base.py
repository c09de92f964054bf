"""Base class for the streaming jobs.

Records may arrive years late, and duplicates must be detected no matter how far apart they arrive.
No watermark could ever evict such state, so instead of Spark's state store the jobs use their
month-partitioned events table. Each batch appends the events missing from that table, adds only those
to the running totals, and writes the results that depend on the changed totals. Every step is
idempotent, so a job can be stopped at any point and restarted without losing or duplicating data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from geoevents.functions.calendar import MONTH_COLUMNS
from geoevents.sinks.layered import RunningTotals
from geoevents.sinks.tables import Table

CHECKPOINT_FOLDER = "checkpoint"


@dataclass(frozen=True)
class StreamingTableJob(ABC):
    """A streaming job that maintains its tables and its checkpoint under `folder`."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as a batch may be replayed."""

    def follow(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that runs this job on `stream`, ready for a trigger and `start()`."""
        checkpoint_path = f"{self.folder}/{CHECKPOINT_FOLDER}"
        return stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint_path
        )

    def table(self, name: str, partition_by: tuple[str, ...] = MONTH_COLUMNS) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    def totals(self, *key: str) -> RunningTotals:
        return RunningTotals(self.spark, f"{self.folder}/totals", key)

    def new_events(
        self, events: DataFrame, key: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Append and return the events not seen in earlier batches. A replayed batch returns the same events."""
        table = self.table("events")
        batch_id_col = F.lit(batch_id).cast("bigint")
        append_result = table.append_missing(
            events.withColumn("batch_id", batch_id_col), key
        )
        return table.read(append_result.partitions).filter(
            F.col("batch_id") == batch_id_col
        )
