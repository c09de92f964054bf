"""Reports that compare monthly borough scores across periods, risk weights and neighboring boroughs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.calendar import to_month_index
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.scoring import (
    SCORE_KEY,
    Weights,
    grade_risk,
    monthly_totals,
    period_max_risk,
    unweighted_risk,
)

SEVERITY_WEIGHTS = Weights(by_severity={"fatal": 10, "grave": 5})


def compare_weights(
    events: DataFrame, boroughs: ShapeLayer, weights: Weights
) -> DataFrame:
    """Compute risk, score and color using `weights`, with the unweighted `plain_color` as a baseline."""
    totals = monthly_totals(events, boroughs, risk=weights.of_event())
    return (
        totals.withColumn("plain", unweighted_risk())
        .withColumns(grade_risk(F.col("risk"), period_max_risk("risk")))
        .withColumn(
            "plain_color", grade_risk(F.col("plain"), period_max_risk("plain"))["color"]
        )
        .select(*SCORE_KEY, "risk", "safety_score", "color", "plain_color")
    )


def compute_risk_trends(monthly_scores: DataFrame) -> DataFrame:
    """Compute each area's prior-month, prior-year and trailing 12-month risk, YoY change and rank.

    Windows use range frames over calendar months, so a missing month is never replaced by an earlier row.
    """
    area_window = Window.partitionBy("area_id").orderBy(to_month_index(F.col("period")))
    rank_window = Window.partitionBy("period").orderBy(F.desc("risk"))

    def sum_risk_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("risk").over(area_window.rangeBetween(start_offset, end_offset))

    prev_year_risk = sum_risk_between(-12, -12)
    return monthly_scores.withColumn("risk", unweighted_risk()).select(
        *SCORE_KEY,
        "risk",
        sum_risk_between(-1, -1).alias("prev_month_risk"),
        prev_year_risk.alias("prev_year_risk"),
        F.try_divide(F.col("risk") - prev_year_risk, prev_year_risk).alias(
            "year_change"
        ),
        sum_risk_between(-11, 0).alias("trailing_risk"),
        F.rank().over(rank_window).cast("bigint").alias("risk_rank"),
    )


def compare_with_neighbors(scores: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return each score with the number of adjacent areas, their mean score and how many have lower risk."""
    area_scores = scores.select(
        *SCORE_KEY, "safety_score", unweighted_risk().alias("risk")
    )
    neighbor_scores = area_scores.toDF(
        "neighbor_id", "period", "their_score", "their_risk"
    )
    return (
        area_scores.join(
            neighbor_scores.join(adjacency, "neighbor_id"), list(SCORE_KEY), "left"
        )
        .groupBy(*SCORE_KEY, "safety_score")
        .agg(
            F.count("neighbor_id").alias("neighbors"),
            F.avg("their_score").alias("neighbor_score"),
            F.count_if(F.col("their_risk") < F.col("risk")).alias("safer_neighbors"),
        )
    )
