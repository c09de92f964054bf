"""Event count forecasts, each returned with the actual count and a naive baseline."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.analytics.cells import group_by_cell
from geoevents.functions.calendar import to_month_index
from geoevents.functions.grid import (
    CELL_COLUMNS,
    CITY_GRID,
    Grid,
    bin_id,
    explode_neighbor_offsets,
)
from geoevents.operators.scoring import unweighted_risk
from geoevents.workspace import materialize, materialize_with_metrics, apply_join_hint

# The full history is used, with event weights decaying exponentially at this half-life.
HALF_LIFE_MONTHS = 24
# Prior standard deviation of the relative monthly change in an area's share. A trend that the
# area's own counts estimate less precisely than this is shrunk toward zero.
TYPICAL_DRIFT = 0.005

# Weights are quantized to multiples of 1 / WEIGHT_STEPS, so their sums are exact in any order.
WEIGHT_STEPS = 2**16
CELL_FEATURES = ("last_year", "long_run", "around")


def forecast_areas(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast each area's event count for every month of `year` from earlier `monthly` totals.

    Seasonality and the overall trend are fitted citywide, where counts are large. The city forecast is
    scaled by each area's share, with a regularized trend in that share. The baseline is the same
    month of the previous year.
    """
    series = materialize(
        monthly.select(
            "area_id",
            (to_month_index(F.col("period")) - year * 12).cast("int").alias("t"),
            unweighted_risk().alias("events"),
        )
    )
    t, events = F.col("t"), F.col("events")
    is_training = t < 0
    totals = dict(
        series.filter(is_training)
        .groupBy("t")
        .agg(F.sum("events"))
        .orderBy("t")
        .collect()
    )
    city_forecast = F.get(F.lit(_forecast_city_totals(totals).tolist()), t)

    city_total = F.map_from_arrays(
        F.lit(list(totals)).cast("array<int>"), F.lit(list(totals.values()))
    )[t]
    weight = F.pow(2.0, t / HALF_LIFE_MONTHS)
    weighted_month = F.struct(
        t, (events * weight).alias("events"), (city_total * weight).alias("city")
    )
    history = F.sort_array(F.collect_list(F.when(is_training, weighted_month)))
    actuals_by_month = F.map_from_entries(
        F.collect_list(F.when(t.between(-12, 11), F.struct(t, events)))
    )

    def sum_history(term: str) -> str:
        return f"aggregate(history, 0D, (sum, m) -> sum + {term})"

    return (
        series.groupBy("area_id")
        .agg(history.alias("history"), actuals_by_month.alias("known"))
        .selectExpr(
            "*",
            f"try_divide({sum_history('m.events')}, {sum_history('m.city')}) AS share",
            f"try_divide({sum_history('m.city * m.t')}, {sum_history('m.city')}) AS middle",
        )
        .selectExpr(
            "*",
            f"""{sum_history("m.events * (m.t - middle)")}
                / (share * {sum_history("m.city * pow(m.t - middle, 2)")} + {TYPICAL_DRIFT**-2}D) AS drift""",
            "explode(sequence(0, 11)) AS t",
        )
        .select(
            "area_id",
            F.format_string(f"{year:04d}-%02d", t + 1).alias("period"),
            F.expr("zeroifnull(known[t]) AS actual"),
            F.expr("zeroifnull(known[t - 12]) AS baseline"),
            F.greatest(
                city_forecast * F.expr("share * (1 + drift * (t - middle))"), F.lit(0.0)
            ).alias("forecast"),
        )
    )


def _forecast_city_totals(totals: dict[int, int]) -> np.ndarray:
    """Forecast citywide event counts for the next twelve months from historical monthly `totals`.

    Fits a ridge regression of the log totals on a trend and two yearly harmonics. Months are weighted
    by count and recency, so a month with only a few stray records has negligible influence.
    """
    t = np.array([*totals, *range(12)])
    counts = np.array([totals.get(month, 0) for month in t.tolist()], float)
    weights = counts * 2 ** (t / HALF_LIFE_MONTHS)
    if not weights.any():
        return np.zeros(12)
    harmonics = [
        trig_fn(2 * np.pi * frequency * t / 12)
        for frequency in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    design = np.column_stack([np.ones(len(t)), t / 12, *harmonics])
    penalty = np.diag([0.0, 100.0, 50.0, 50.0, 400.0, 400.0])
    weighted_design = design.T * weights
    coefficients = np.linalg.solve(
        weighted_design @ design + penalty,
        weighted_design @ np.log(np.maximum(counts, 1)),
    )
    return np.exp(design[-12:] @ coefficients)


def forecast_cells(crimes: DataFrame, start: date, grid: Grid = CITY_GRID) -> DataFrame:
    """Forecast crimes per previously seen cell for the three months from `start`, the first day of a month.

    A linear model combines the cell's mean over the last year, its long-run mean and its neighbors'
    long-run mean. It is trained on the same quarter of the previous year, which also captures seasonality.
    The baseline is the previous quarter.
    """
    month_offset = F.months_between(F.trunc("event_date", "month"), F.lit(start))
    counts = materialize(
        group_by_cell(crimes, grid, F.floor(month_offset / 3).alias("quarter")).count()
    )
    features, metrics = materialize_with_metrics(
        _build_cell_features(counts, targets=[-4, 0]),
        examples=F.count_if(F.col("target") < 0),
    )
    forecast = F.col("last_year")
    if metrics["examples"] > len(CELL_FEATURES):
        forecast = _fit_linear_model(features.filter("target < 0"))
    return features.filter("target = 0").select(
        bin_id(),
        "actual",
        "baseline",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def _build_cell_features(counts: DataFrame, targets: list[int]) -> DataFrame:
    """Build lagged features and the `actual` label per target quarter and cell with an earlier crime."""

    def sum_crimes_between(first: int, last: int) -> Column:
        return F.expr(f"sum(if(quarter - target BETWEEN {first} AND {last}, count, 0))")

    decay_weight = (
        f"ceil({WEIGHT_STEPS} * pow(2, (quarter - target) * 3 / {HALF_LIFE_MONTHS}))"
    )
    cell_stats = materialize(
        counts.withColumn("target", F.explode(F.lit(targets)))
        .groupBy("target", *CELL_COLUMNS)
        .agg(
            F.expr("any(quarter < target) AS known"),
            sum_crimes_between(0, 0).alias("actual"),
            sum_crimes_between(-1, -1).alias("baseline"),
            sum_crimes_between(-4, -1).alias("last_year"),
            F.expr(f"sum(if(quarter < target, count * {decay_weight}, 0)) AS long_run"),
        )
        .filter("known")
    )
    passthrough_columns = ("actual", "baseline", "last_year", "long_run")
    # Apply each cell's share of the decayed total to the city's last year, so history length is not needed.
    city_scale = cell_stats.groupBy("target").agg(
        F.expr("sum(last_year) / sum(long_run) / 4 AS scale")
    )
    quarterly_means = {
        "last_year": "last_year / 4",
        "long_run": "long_run * scale",
        "around": "around * scale / 8",
    }
    return (
        cell_stats.select("*", explode_neighbor_offsets())
        .groupBy("target", F.expr("bin_x + dx AS bin_x"), F.expr("bin_y + dy AS bin_y"))
        .agg(
            *[
                F.expr(f"max({name}) FILTER (WHERE dx = 0 AND dy = 0) AS {name}")
                for name in passthrough_columns
            ],
            F.expr("sum(if(dx = 0 AND dy = 0, 0, long_run)) AS around"),
        )
        .filter("actual IS NOT NULL")
        .join(apply_join_hint(city_scale, len(targets)), "target")
        .withColumns({name: F.expr(mean) for name, mean in quarterly_means.items()})
    )


def _fit_linear_model(train_df: DataFrame) -> Column:
    """Fit a linear model and return its prediction expression. Weights assume variance equal to the mean."""
    assembler = VectorAssembler(inputCols=list(CELL_FEATURES), outputCol="features")
    weighted_df = assembler.transform(
        train_df.withColumn("weight", 1 / (F.col("long_run") + 1))
    )
    estimator = LinearRegression(
        labelCol="actual", weightCol="weight", solver="normal", regParam=1e-3
    )
    model = estimator.fit(weighted_df)
    # Round the coefficients to remove floating-point noise caused by summation order.
    terms = [
        F.col(name) * round(float(coef), 6)
        for name, coef in zip(CELL_FEATURES, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, 6)))
