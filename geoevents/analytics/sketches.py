"""Approximate aggregations using bounded-size sketches that can be merged across tasks and over time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.calendar import to_period

# 2^14 registers give HyperLogLog a standard error of 0.8% in at most 16 kB.
LOCATION_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
DELAY_PERCENTILES = (50, 90, 99)
# Number of intermediate groups used when merging the per-task frequent-items sketches.
SKETCH_GROUPS = 512


def location_sketches(crimes: DataFrame) -> DataFrame:
    """Compute the exact `crimes` count and a HyperLogLog `sketch` of locations per station and month."""
    return crimes.groupBy("pdq", to_period(F.col("event_date")).alias("period")).agg(
        F.count("*").alias("crimes"),
        F.hll_sketch_agg(F.xxhash64("lat", "lon"), LOCATION_SKETCH_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per station and month, with station and grand total rollups."""
    rollup_level = F.expr(
        "element_at(array('month', 'station', 'total'), bit_count(grouping_id()) + 1)"
    )
    return (
        sketches.rollup("pdq", "period")
        .agg(
            rollup_level.alias("tier"),
            F.sum("crimes").alias("crimes"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations"),
        )
        .select("tier", "pdq", "period", "crimes", "locations")
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in days from `event_date` to `arrival`, per dataset and borough."""
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    delay_quantiles = F.percentile_approx(
        F.datediff("arrival", "event_date"), probabilities, QUANTILE_ACCURACY
    )
    return events.groupBy("dataset", "borough_code").agg(
        F.count("*").alias("event_count"),
        *[
            delay_quantiles[i].alias(f"p{percentile}_days")
            for i, percentile in enumerate(DELAY_PERCENTILES)
        ],
    )


def find_frequent_points(points: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every location with at least `share` of the rows, and none below `share / 2`.

    Frequent-items sketches are built in a single pass and merged in two stages so that no task receives
    all of them. The error in `estimated_rows` is less than `share * total_rows / 4`.
    """
    # The sketch's maximum error is 3.5 * total_rows / max_items_tracked.
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    # Adding zero normalizes -0.0 to 0.0.
    location_key = "concat(lat + 0D, ' ', lon + 0D)"
    return (
        points.groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate({location_key}, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Combining zero sketches fails, so group by a constant: empty input then produces no groups.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * share))
        .selectExpr(
            "double(split_part(item, ' ', 1)) AS lat",
            "double(split_part(item, ' ', 2)) AS lon",
            "count AS estimated_rows",
            "total_rows",
        )
    )
