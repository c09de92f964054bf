"""Detect grid cells with high crime counts in a stream of raw crime records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.analytics.cells import group_by_cell
from geoevents.functions.calendar import week_start
from geoevents.functions.grid import CELL_COLUMNS, CITY_GRID, bin_id
from geoevents.operators.cleaning import clean
from geoevents.profiles import CRIME
from geoevents.sinks.layered import LayeredTable
from geoevents.sinks.tables import Table
from geoevents.streaming.base import StreamingTableJob
from geoevents.workspace import materialize_with_metrics, apply_join_hint

WINDOW_WEEKS = 4


@dataclass(frozen=True)
class CellAlerts(StreamingTableJob):
    """Maintains `alerts`: one row per cell and sliding four-week window with at least `min_crimes` crimes.

    A window starts every Monday. Each batch adds its new crimes to the running totals per window, and
    upserts alerts only for the windows that changed.
    """

    min_crimes: int = 3

    @property
    def alerts(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.folder}/alerts", ("bin_id", "window_start"), ("crimes",)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        crimes = self.new_events(clean(batch, CRIME), CRIME.key, batch_id)
        window_starts = [
            week_start(F.col("event_date")) - 7 * weeks for weeks in range(WINDOW_WEEKS)
        ]
        windows = group_by_cell(
            crimes.withColumn("window_start", F.explode(F.array(*window_starts))),
            CITY_GRID,
            "window_start",
        )
        increments = windows.agg(
            F.count("*").alias("crimes"), F.max("event_date").alias("last_date")
        )
        totals = self.totals(*CELL_COLUMNS, "window_start")
        updated_totals = totals.add(
            increments, batch_id, {"crimes": F.sum, "last_date": F.max}
        )

        window_end = F.date_add("window_start", 7 * WINDOW_WEEKS).alias("window_end")
        alerts_df = updated_totals.filter(F.col("crimes") >= self.min_crimes)
        self.alerts.put(
            alerts_df.select(
                bin_id(), "window_start", window_end, "crimes", "last_date"
            ),
            batch_id,
        )


@dataclass(frozen=True)
class CrimeBursts(StreamingTableJob):
    """Maintains `bursts`: each cell's sessions of crimes with gaps of at most `max_gap_days`.

    A burst can span any number of months, and a late record can merge two bursts. Each batch therefore
    adds its new crimes to the daily totals per cell and sessionizes them again, but only in the regions
    (squares of `region_cells` cells per side) where a total changed.
    """

    max_gap_days: int = 3
    min_crimes: int = 2
    region_cells: int = 16

    @property
    def bursts(self) -> Table:
        return self.table("bursts", ("region",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        crimes = self.new_events(clean(batch, CRIME), CRIME.key, batch_id)
        increments = group_by_cell(crimes, CITY_GRID, "event_date").agg(
            F.count("*").alias("crimes")
        )
        daily_totals = self.totals(*CELL_COLUMNS, "event_date")
        updated_totals = daily_totals.add(increments, batch_id, {"crimes": F.sum})

        regions, metrics = materialize_with_metrics(
            updated_totals.select(self._region()).distinct()
        )
        affected_df = daily_totals.read().select("*", self._region())
        affected_df = affected_df.join(
            apply_join_hint(regions, metrics["row_count"]), "region", "left_semi"
        )
        self.bursts.replace_partitions(self._chain(affected_df))

    def _chain(self, daily_totals: DataFrame) -> DataFrame:
        """Sessionize each cell's daily totals into bursts. Window partitions hold at most one row per day."""
        cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("event_date")
        gap_days = F.datediff("event_date", F.lag("event_date").over(cell_window))
        return (
            daily_totals.withColumn("breaks", gap_days > self.max_gap_days)
            .withColumn("chain_no", F.count_if("breaks").over(cell_window))
            .groupBy(*CELL_COLUMNS, "chain_no")
            .agg(
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
                F.sum("crimes").alias("crimes"),
            )
            .filter(F.col("crimes") >= self.min_crimes)
            .select(bin_id(), "first_date", "last_date", "crimes", self._region())
        )

    def _region(self) -> Column:
        return F.expr(
            f"concat(bin_x div {self.region_cells}, '_', bin_y div {self.region_cells}) AS region"
        )
