"""Per-borough reports on enriched events.

Every report computes counts with partial aggregation before ranking or comparing them, which avoids
data skew when one borough contains most of the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.grid import CELL_COLUMNS, bin_id
from geoevents.operators.containment import ShapeLayer
from geoevents.operators.keys import null_safe_join
from geoevents.operators.measures import compute_area_and_centroid
from geoevents.operators.scoring import event_counts, summed_counts
from geoevents.profiles import CRIME
from geoevents.workspace import materialize

SHIFTS = ("jour", "soir", "nuit")


def _filter_with_borough_code(events: DataFrame) -> DataFrame:
    return events.filter(F.col("borough_code").isNotNull())


def _count_by(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(F.count("*").alias("event_count"))


def _join_group_aggregates(
    counts: DataFrame, group_keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, a join can split a skewed group across tasks."""
    aggregated = counts.groupBy(group_keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return null_safe_join(counts, aggregated, group_keys)


def count_monthly_crimes(crimes: DataFrame) -> DataFrame:
    """Count crimes and distinct locations per borough and month. Null codes form their own group."""
    return crimes.groupBy("borough_code", "year", "month").agg(
        F.count("*").alias("crimes"), F.count_distinct("lat", "lon").alias("locations")
    )


def rollup(events: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Roll up event and active-day counts to area, parent and total level, per year and for all years."""
    grouped = _filter_with_borough_code(events).groupBy(
        F.col("borough_code").alias("area_id"), "year", "event_date"
    )
    daily_counts = grouped.agg(*event_counts()).join(
        area_dim.select("area_id", "parent"), "area_id"
    )
    tiers = (["parent", "area_id"], ["parent"], [])
    grouping_sets = [
        tier_keys + year_keys for tier_keys in tiers for year_keys in (["year"], [])
    ]
    tier = F.expr(
        """CASE WHEN grouping(area_id) = 0 THEN 'area'
                          WHEN grouping(parent) = 0 THEN 'parent' ELSE 'total' END AS tier"""
    )
    return (
        daily_counts.groupingSets(grouping_sets, "parent", "area_id", "year")
        .agg(
            tier, *summed_counts(), F.count_distinct("event_date").alias("active_days")
        )
        .fillna({"year": "all"})
        .select(
            "tier", "parent", "area_id", "year", "crimes", "accidents", "active_days"
        )
    )


def compute_yearly_density(
    monthly_totals: DataFrame, boroughs: ShapeLayer
) -> DataFrame:
    """Compute yearly crimes and accidents per square kilometre from each area's monthly totals."""
    grouped = monthly_totals.groupBy(
        "area_id", F.substring("period", 1, 4).alias("year")
    )
    area_sizes = compute_area_and_centroid(
        boroughs.shapes.withColumnRenamed("borough_code", "area_id"), "area_id"
    )
    densities = {
        f"{name}_per_km2": F.when(
            F.col("area_km2") > 0, F.col(name) / F.col("area_km2")
        )
        for name in ("crimes", "accidents")
    }
    return (
        grouped.agg(*summed_counts())
        .join(
            area_sizes.selectExpr("area_id", "area_m2 / 1e6 AS area_km2"),
            "area_id",
            "left",
        )
        .fillna({"area_km2": 0.0})
        .withColumns(densities)
    )


def compute_location_quotients(events: DataFrame) -> DataFrame:
    """Compare each kind's share of a borough's events to its overall share, and rank it in the borough."""
    borough_keys = ["dataset", "borough_code"]
    counts = materialize(
        _count_by(_filter_with_borough_code(events), *borough_keys, "kind")
    )
    total = F.sum("event_count")

    # `kind` is free text and may have high cardinality, so rank the few distinct counts instead.
    borough_window = Window.partitionBy(borough_keys)
    cumulative_kinds = F.sum("count").over(
        borough_window.orderBy(F.desc("event_count"))
    )
    ranks = (
        counts.groupBy(*borough_keys, "event_count")
        .count()
        .withColumn("kind_rank", cumulative_kinds - F.col("count") + 1)
        .withColumn(
            "borough_total", F.expr("sum(event_count * count)").over(borough_window)
        )
    )
    return (
        _join_group_aggregates(counts, ["dataset", "kind"], kind_total=total)
        .join(counts.groupBy("dataset").agg(total.alias("dataset_total")), "dataset")
        .join(ranks, [*borough_keys, "event_count"])
        .selectExpr(
            *counts.columns,
            "event_count / borough_total AS area_share",
            "event_count / borough_total / (kind_total / dataset_total) AS concentration",
            "kind_rank",
        )
    )


def count_by_weekday_and_shift(crimes: DataFrame) -> DataFrame:
    """Count crimes per borough and weekday (1 is Monday), with one column per shift."""
    shift = F.coalesce(F.lower(CRIME.detail), F.lit(""))
    return crimes.groupBy(
        "borough_code", (F.weekday("event_date") + 1).alias("weekday")
    ).agg(
        *[F.count_if(shift == name).alias(name) for name in SHIFTS],
        F.count_if(~shift.isin(*SHIFTS)).alias("other_shift"),
    )


def detect_daily_spikes(
    events: DataFrame, baseline_days: int = 28, factor: int = 3, min_events: int = 3
) -> DataFrame:
    """Return the days on which a borough's count is at least `factor` times its trailing daily mean."""
    baseline_window = (
        Window.partitionBy("borough_code")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    scaled_count = F.col("event_count") * baseline_days
    baseline_count = F.col("baseline_count")
    return (
        _count_by(_filter_with_borough_code(events), "borough_code", "event_date")
        .withColumn(
            "baseline_count", F.zeroifnull(F.sum("event_count").over(baseline_window))
        )
        .filter(
            (F.col("event_count") >= min_events)
            & (scaled_count >= baseline_count * factor)
        )
        .withColumn("ratio", F.try_divide(scaled_count, baseline_count))
    )


def build_unit_crosswalk(events: DataFrame) -> DataFrame:
    """Break down each station's or municipality's events by borough and flag its main borough."""
    counts = materialize(_count_by(events, "dataset", "unit_code", "borough_code"))
    main_borough = F.expr(
        "min((-event_count, borough_code)) FILTER (WHERE borough_code IS NOT NULL)"
    )
    return _join_group_aggregates(
        counts,
        ["dataset", "unit_code"],
        unit_total=F.sum("event_count"),
        main=main_borough,
    ).selectExpr(
        *counts.columns,
        "event_count / unit_total AS unit_share",
        "coalesce(borough_code = main.borough_code, false) AS is_main",
    )


def top_cells(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top grid cells by event count per borough and year, with their share of its events."""
    group_keys = ["borough_code", "year"]
    counts = materialize(
        _count_by(_filter_with_borough_code(events), *group_keys, *CELL_COLUMNS)
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("event_count"), *CELL_COLUMNS
    )
    totals = counts.groupBy(group_keys).agg(F.sum("event_count").alias("total"))
    share = F.expr("event_count / total AS area_share")
    return (
        counts.withColumn("cell_rank", F.row_number().over(rank_window))
        .filter(F.col("cell_rank") <= limit)
        .join(totals, group_keys)
        .select(*group_keys, "cell_rank", bin_id(), "event_count", share)
    )


def stratified_sample(crimes: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Sample up to `size` crimes per borough and year, with weights that sum to the stratum size.

    Crimes are ordered by a hash of their key, so the sample is deterministic. Spark keeps only each
    task's first `size` rows per stratum before the shuffle.
    """
    stratum_keys = ["borough_code", "year"]
    crime_keys = materialize(crimes.select(*stratum_keys, *CRIME.key))
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *CRIME.key), *CRIME.key
    )
    ranked = crime_keys.withColumn("sample_no", F.row_number().over(sample_window))
    stratum_sizes = crime_keys.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_crimes")
    )
    weight = F.col("stratum_crimes") / F.least("stratum_crimes", F.lit(size))
    return null_safe_join(
        ranked.filter(F.col("sample_no") <= size), stratum_sizes, stratum_keys
    ).select(
        *stratum_keys, "sample_no", "stratum_crimes", weight.alias("weight"), *CRIME.key
    )
