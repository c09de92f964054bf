"""Build and incrementally update the enriched monthly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.calendar import MONTH_COLUMNS
from geoevents.functions.grid import CITY_GRID, Grid
from geoevents.operators.cleaning import clean, require_columns
from geoevents.operators.containment import BroadcastIndex, ShapeIndex
from geoevents.operators.enrichment import (
    MATCHED_COLUMN,
    enrich,
    enrich_with_match_flag,
    filter_valid_points,
)
from geoevents.profiles import EventProfile
from geoevents.sinks.tables import Table
from geoevents.workspace import materialize_with_metrics


def enrich_table(
    curated: Table, index: ShapeIndex, output: str, grid: Grid | None = CITY_GRID
) -> Table:
    """Run `enrich_points` on a table partitioned by month. A broadcast index needs no shuffle."""
    return enrich_points(
        curated.read(), curated.path, index, output, grid, by_month=True
    )


def enrich_points(
    points: DataFrame,
    source: str,
    index: ShapeIndex,
    output: str,
    grid: Grid | None = CITY_GRID,
    by_month: bool = False,
) -> Table:
    """Overwrite `output` with the points enriched with their borough and, unless `grid` is None, grid cell.

    `points` must have `lat`, `lon`, `year` and `month`. Other columns pass through, and rows with
    invalid coordinates are dropped. The metrics record the `source`, the output row count
    (`rows_joined`) and how many of those rows matched an area (`rows_matched`). Set `by_month` if the
    input is already clustered so that each task holds only a few months.
    """
    require_columns(points, ("lat", "lon", *MONTH_COLUMNS), source)
    table = Table(points.sparkSession, output)
    enriched = enrich_with_match_flag(filter_valid_points(points), index, grid)
    preserves_partitioning = by_month and isinstance(index, BroadcastIndex)
    counts = table.replace(
        enriched,
        not preserves_partitioning,
        unstored=[MATCHED_COLUMN],
        matched=F.count_if(MATCHED_COLUMN),
    )
    table.write_metrics(
        {
            "source": source,
            "rows_joined": counts["row_count"],
            "rows_matched": counts["matched"],
        }
    )
    return table


def merge_snapshot(
    table: Table,
    raw: DataFrame,
    profile: EventProfile,
    index: ShapeIndex,
    grid: Grid | None = CITY_GRID,
) -> DataFrame:
    """Append the events from `raw` that are not yet in the enriched table, and return them.

    Late-arriving records go to the partition of their event month. The merge is append-only, so no file
    is rewritten, an interruption loses no data, and a rerun adds only the rows still missing.
    """
    batch = table.prepare(enrich(clean(raw, profile), index, grid))
    new_events, counts = materialize_with_metrics(table.missing(batch, profile.key))
    table.append(new_events)

    metrics = table.read_metrics()
    rows_joined = table.read().count()
    if metrics.get("rows_joined") == rows_joined - counts["row_count"]:
        rows_matched = metrics["rows_matched"] + _count_matched(new_events, index)
    else:
        # A previous merge was interrupted before updating the metrics, so recount the whole table.
        rows_matched = _count_matched(table.read(), index)
    table.write_metrics(
        {**metrics, "rows_joined": rows_joined, "rows_matched": rows_matched}
    )
    return new_events


def _count_matched(points: DataFrame, index: ShapeIndex) -> int:
    return (
        enrich_with_match_flag(points.select("lat", "lon"), index, grid=None)
        .filter(MATCHED_COLUMN)
        .count()
    )
