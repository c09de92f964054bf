"""Monthly safety scores.

A score ranks raw event counts within one month. It is not normalized by population or land area, so it
compares areas with one another and does not measure absolute safety.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.calendar import to_period
from geoevents.operators.containment import ShapeLayer
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.workspace import materialize, materialize_with_metrics

SCORE_KEY = ("area_id", "period")
SCORE_VALUES = ("safety_score", "color", "crimes", "accidents")
SCORE_COLUMNS = (*SCORE_KEY, *SCORE_VALUES)


@dataclass(frozen=True)
class Weights:
    """Per-event contributions to an area's risk. Integer weights keep the color thresholds exact.

    `by_severity` overrides `accident` for the given severities, ignoring case and surrounding spaces.
    """

    crime: int = 1
    accident: int = 1
    by_severity: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if min(self.crime, self.accident, *self.by_severity.values()) < 0:
            raise ValueError(f"weights must not be negative, got {self}")

    def of_event(self) -> Column:
        weight = F.when(F.col("dataset") == CRIME.name, self.crime)
        for severity, value in self.by_severity.items():
            weight = weight.when(F.lower(F.trim("kind")) == severity.lower(), value)
        return weight.otherwise(self.accident)


EQUAL_WEIGHTS = Weights()


def event_counts() -> list[Column]:
    """Return aggregates that count `crimes` and `accidents` over events from both datasets."""
    return [
        F.count_if(F.col("dataset") == CRIME.name).alias("crimes"),
        F.count_if(F.col("dataset") == ACCIDENTS.name).alias("accidents"),
    ]


def summed_counts() -> list[Column]:
    """Return aggregates that sum pre-aggregated `crimes` and `accidents` counts."""
    return [F.sum(name).alias(name) for name in ("crimes", "accidents")]


def unweighted_risk() -> Column:
    """Return a row's risk with `crimes` and `accidents` weighted equally."""
    return F.col("crimes") + F.col("accidents")


def grade_risk(risk: Column, max_risk: Column) -> dict[str, Column]:
    """Return `safety_score` (0 at the maximum risk, 100 at zero risk) and `color` by thirds of the maximum."""
    return {
        "safety_score": F.coalesce(
            F.try_divide((max_risk - risk) * 100, max_risk), F.lit(100.0)
        ),
        "color": F.when(risk * 3 <= max_risk, "green")
        .when(risk * 3 <= max_risk * 2, "yellow")
        .otherwise("red"),
    }


def distinct_area_ids(boroughs: ShapeLayer) -> DataFrame:
    """Return the distinct non-null borough codes as `area_id`. Shapes that share a code are one area."""
    return (
        boroughs.shapes.select(F.col("borough_code").alias("area_id"))
        .dropna()
        .distinct()
    )


def fill_gaps(
    counts: DataFrame, boroughs: ShapeLayer, bucket_col: str, buckets: Column
) -> DataFrame:
    """Zero-fill `counts` for every area and every `bucket_col` value in the array `buckets`."""
    spine = distinct_area_ids(boroughs).withColumn(bucket_col, F.explode(buckets))
    return spine.join(counts, ["area_id", bucket_col], "left").fillna(0)


def monthly_totals(
    events: DataFrame, boroughs: ShapeLayer, **measures: Column
) -> DataFrame:
    """Count `crimes` and `accidents` and sum each measure per area, for every month that has events.

    Events without a borough code are not attributed to any area, but their month is still scored.
    """
    keys = (
        F.col("borough_code").alias("area_id"),
        F.trunc("event_date", "month").alias("period"),
    )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    totals = events.groupBy(*keys).agg(*event_counts(), *sums)
    materialized, metrics = materialize_with_metrics(
        totals.withColumn("period", to_period(F.col("period"))),
        periods=F.collect_set("period"),
    )
    periods = F.lit(sorted(metrics["periods"])).cast("array<string>")
    return fill_gaps(materialized, boroughs, "period", periods)


def period_max_risk(risk_col: str) -> Column:
    """Return the maximum risk across all areas in the row's period."""
    return F.max(risk_col).over(Window.partitionBy("period"))


def score_totals(totals: DataFrame) -> DataFrame:
    """Compute scores from totals, which must include the `risk` of every area in each period."""
    return totals.withColumns(
        grade_risk(F.col("risk"), period_max_risk("risk"))
    ).select(*SCORE_COLUMNS)


def score_areas(
    events: DataFrame, boroughs: ShapeLayer, weights: Weights = EQUAL_WEIGHTS
) -> DataFrame:
    """Compute counts, safety score and color for every borough and month of the enriched events."""
    return score_totals(monthly_totals(events, boroughs, risk=weights.of_event()))


def score_active_places(events: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Score high-cardinality places, such as grid cells, with one row per place and month with events.

    `safer_share` is the fraction of the month's places with fewer events. A month may have millions of
    places but few distinct counts, so the window functions run over the distinct counts only.
    """
    counts = events.groupBy(
        *place_cols, to_period(F.col("event_date")).alias("period")
    ).agg(*event_counts())
    risks = materialize(counts.withColumn("risk", unweighted_risk()))
    period_window = Window.partitionBy("period")
    safer_count = F.sum("count").over(period_window.orderBy("risk")) - F.col("count")
    grades = (
        risks.groupBy("period", "risk")
        .count()
        .withColumns(grade_risk(F.col("risk"), period_max_risk("risk")))
        .withColumn("safer_share", safer_count / F.sum("count").over(period_window))
    )
    return risks.join(grades, ["period", "risk"]).select(
        *counts.columns, "safety_score", "color", "safer_share"
    )


def with_run_metadata(
    scores: DataFrame, run_id: str, updated_at: datetime
) -> DataFrame:
    """Add the ID and timestamp of the run that computed the scores."""
    return scores.withColumns(
        {"updated_at": F.lit(updated_at), "run_id": F.lit(run_id)}
    )
