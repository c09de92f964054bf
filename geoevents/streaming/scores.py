"""Update scores incrementally from streams of raw records and score writes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.analytics.score_store import STORE_COLUMNS, WRITE_ORDER
from geoevents.functions.calendar import month_columns, partition_period
from geoevents.operators.cleaning import union_datasets, valid_records
from geoevents.operators.containment import ShapeLayer, ShapeIndex
from geoevents.operators.enrichment import build_borough_index, enrich
from geoevents.operators.scoring import (
    SCORE_KEY,
    event_counts,
    fill_gaps,
    score_totals,
    unweighted_risk,
)
from geoevents.profiles import EVENT_KEY
from geoevents.sinks.layered import LayeredTable
from geoevents.sinks.tables import Table
from geoevents.streaming.base import StreamingTableJob


def build_event_stream(raw_streams: dict[str, DataFrame]) -> DataFrame:
    """Union the valid records of every dataset's raw stream and select the event key columns."""
    valid_df = union_datasets(
        lambda profile: valid_records(raw_streams[profile.name], profile)
    )
    return valid_df.select(*EVENT_KEY)


@dataclass(frozen=True)
class AreaScoreUpdater(StreamingTableJob):
    """Adds new events from `build_event_stream` to the running totals and rescores the affected months."""

    boroughs: ShapeLayer

    @property
    def scores(self) -> Table:
        return self.table("scores", ("period",))

    @cached_property
    def _index(self) -> ShapeIndex:
        return build_borough_index(self.boroughs).materialized()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = self.new_events(
            batch.distinct().withColumns(month_columns()), EVENT_KEY, batch_id
        )
        group_keys = F.col("borough_code").alias("area_id"), partition_period().alias(
            "period"
        )
        increments = (
            enrich(events, self._index, grid=None)
            .groupBy(*group_keys)
            .agg(*event_counts())
        )
        totals = self.totals(*SCORE_KEY)
        updated_totals = totals.add(
            increments, batch_id, {"crimes": F.sum, "accidents": F.sum}
        )

        periods = updated_totals.agg(F.collect_set("period")).first()[0]
        counts = totals.read().filter(F.col("period").isin(periods))
        filled_counts = fill_gaps(
            counts, self.boroughs, "period", F.lit(periods).cast("array<string>")
        )
        self.scores.replace_partitions(
            score_totals(filled_counts.withColumn("risk", unweighted_risk()))
        )


@dataclass(frozen=True)
class LatestScoreUpdater(StreamingTableJob):
    """Upserts each area's latest score into `serving` from score writes that may arrive out of order.

    `pk` and `sk` are the partition key and sort key for a key-value store. Each batch writes only its
    own latest row per area.
    """

    @property
    def serving(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.folder}/serving", ("area_id",), ("period", *WRITE_ORDER)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key_exprs = (
            "concat('AREA#', area_id) AS pk",
            "concat('PERIOD#', replace(period, '-', '')) AS sk",
        )
        self.serving.put(batch.selectExpr(*STORE_COLUMNS, *key_exprs), batch_id)
