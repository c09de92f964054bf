"""Police station imputation, with territories inferred from crime locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.profiles import CRIME
from geoevents.workspace import materialize, materialize_with_metrics, apply_join_hint

# Cell sizes in degrees, from a city block to a large borough.
GRID_CELL_SIZES = (0.002, 0.005, 0.01, 0.02, 0.04, 0.1)
# Each grid is repeated at these offsets, so a border rarely crosses every cell containing a location.
GRID_OFFSETS = (0.0, 0.5)
# Pseudocount added to each cell's vote total, so cells with few votes get lower confidence.
VOTE_SMOOTHING = 1.0


def impute_stations(crimes: DataFrame, holdout_start: date) -> DataFrame:
    """Return `predicted_pdq` for crimes with no station ('filled') and for the holdout set ('held_out').

    Crimes before `holdout_start` vote for their station in the cells of several grids. Each location gets
    the top station of its highest-confidence cell: a large cell deep inside a territory, or a small
    one near a border. Locations with no votes fall back to the most frequent station citywide.
    Training is a count aggregation, so it is fully deterministic.
    """
    is_missing = F.coalesce("pdq", F.lit("")) == ""
    row_use = F.when(is_missing, "filled").when(
        F.col("event_date") >= holdout_start, "held_out"
    )
    tagged_df = materialize(crimes.select(*CRIME.key, row_use.alias("row_use")))
    predict_df = tagged_df.filter("row_use IS NOT NULL")

    train_df = tagged_df.filter("row_use IS NULL")
    fallback_station = (
        train_df.groupBy("pdq").count().agg(F.expr("max((count, pdq)).pdq")).first()[0]
    )
    location_counts = train_df.groupBy("lat", "lon", "pdq").count()
    top_stations, metrics = materialize_with_metrics(
        _explode_grid_cells(location_counts)
        .groupBy("cell", "pdq")
        .agg(F.sum("count").alias("votes"))
        .groupBy("cell")
        .agg(
            F.expr("max((votes, pdq)).pdq AS pdq"),
            (F.max("votes") / (F.sum("votes") + VOTE_SMOOTHING)).alias("confidence"),
        )
    )
    predictions = (
        _explode_grid_cells(predict_df.select("lat", "lon").distinct())
        .join(apply_join_hint(top_stations, metrics["row_count"]), "cell")
        .groupBy("lat", "lon")
        .agg(F.expr("max((confidence, pdq)).pdq AS predicted_pdq"))
    )
    predicted_pdq = F.coalesce("predicted_pdq", F.lit(fallback_station)).alias(
        "predicted_pdq"
    )
    return predict_df.join(materialize(predictions), ["lat", "lon"], "left").select(
        *predict_df.columns, predicted_pdq
    )


def _explode_grid_cells(locations: DataFrame) -> DataFrame:
    """Return one row per location and grid. `cell` encodes the grid, column and row as one integer."""
    grids = ", ".join(
        f"({size}D AS size, {shift}D AS shift)"
        for size in GRID_CELL_SIZES
        for shift in GRID_OFFSETS
    )
    column = "floor((lon + 180) / grid.size + grid.shift)"
    row = "floor((lat + 90) / grid.size + grid.shift)"
    return locations.selectExpr(
        "*", f"posexplode(array({grids})) AS (grid_no, grid)"
    ).selectExpr(
        *locations.columns, f"(grid_no * 1000000L + {column}) * 1000000 + {row} AS cell"
    )
