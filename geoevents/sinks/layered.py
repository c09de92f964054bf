"""Merge-on-read tables for streaming upserts, whose write cost scales with the size of the batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.sinks.tables import Table
from geoevents.workspace import materialize, materialize_with_metrics, apply_join_hint

LAYERS = 16


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that keeps the row with the highest `version` for each `key`.

    Each batch writes only its own rows to one of a fixed set of layer partitions, assigned round-robin.
    All layers are compacted into a base layer before any is reused, so the layer count stays bounded.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    version: Sequence[str]

    def read(self) -> DataFrame:
        return self._newest(self._files.read())

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Must be called for every batch, in order; replaying a batch is idempotent."""
        self._open(rows)
        self._files.replace_partitions(
            self._newest(rows).withColumn("layer", F.lit(str(batch_id % LAYERS)))
        )
        if batch_id % LAYERS == LAYERS - 1:
            self._files.rewrite_partitions(
                self.read().withColumn("layer", F.lit("base"))
            )

    @property
    def _files(self) -> Table:
        return Table(self.spark, self.path, ("layer",))

    def _open(self, rows: DataFrame) -> None:
        self._files.create_or_check(rows.withColumn("layer", F.lit("")).schema)
        self._files.recover()

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = rows.drop(*self.key, *self.version, "layer").columns
        latest_df = rows.groupBy(*self.key).agg(
            F.max(F.struct(*self.version, *value_cols)).alias("winner")
        )
        return latest_df.select(*self.key, "winner.*").select(
            rows.drop("layer").columns
        )


@dataclass(frozen=True)
class RunningTotals(LayeredTable):
    """Cumulative aggregates per `key`, versioned by the `batch_id` that last updated them."""

    version: Sequence[str] = ("batch_id",)

    def add(
        self,
        increments: DataFrame,
        batch_id: int,
        merge_fns: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Idempotently merge a batch's partial aggregates and return the updated totals for its keys."""
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        increments, metrics = materialize_with_metrics(
            increments.select(*self.key, *merge_fns, batch_id_col)
        )
        self._open(increments)
        key_hashes = apply_join_hint(
            increments.select(F.xxhash64(*self.key).alias("wanted")),
            metrics["row_count"],
        )
        existing_df = self._newest(
            self._files.read().join(
                key_hashes, F.xxhash64(*self.key) == key_hashes.wanted, "left_semi"
            )
        )

        already_applied = {
            name: F.max(F.when(F.col("batch_id") == batch_id, F.col(name)))
            for name in merge_fns
        }
        agg_exprs = [
            F.coalesce(already_applied[name], merge_fn(name)).alias(name)
            for name, merge_fn in merge_fns.items()
        ]
        combined_df = existing_df.unionByName(
            increments.drop("batch_id"), allowMissingColumns=True
        )
        totals_df = materialize(
            combined_df.groupBy(*self.key).agg(*agg_exprs, batch_id_col)
        )
        self.put(totals_df, batch_id)
        return totals_df
