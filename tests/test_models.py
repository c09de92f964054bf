"""Tests that models and samples are deterministic and do not leak future data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.analytics.boroughs import stratified_sample
from geoevents.analytics.layers import to_canonical_events
from geoevents.models.forecasts import forecast_areas, forecast_cells
from geoevents.models.place_types import place_types
from geoevents.models.severity import score_severity
from geoevents.models.stations import impute_stations
from geoevents.operators.cleaning import to_event_schema
from geoevents.operators.scoring import monthly_totals
from geoevents.plans.inputs import InputTables
from geoevents.plans.predictions import cell_profile_clusters
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.workspace import materialize
from tests.comparison import assert_same_rows

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def inputs(spark, data_root) -> InputTables:
    return InputTables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def crimes(inputs) -> DataFrame:
    return materialize(inputs.enriched(CRIME))


def shuffle_rows(df: DataFrame) -> DataFrame:
    return df.repartition(5).sortWithinPartitions(F.rand(1))


def collect_as_set(df: DataFrame) -> set:
    return set(df.collect())


@pytest.mark.parametrize(
    "compute",
    [
        stratified_sample,
        lambda df: forecast_cells(df, CUTOFF),
        lambda df: impute_stations(df, CUTOFF),
        lambda df: place_types(df).cells.drop("distance"),
    ],
    ids=["sample", "cell forecast", "stations", "place types"],
)
def test_crime_results_do_not_depend_on_row_order_or_partitioning(crimes, compute):
    assert collect_as_set(compute(crimes)) == collect_as_set(
        compute(shuffle_rows(crimes))
    )


def test_accident_severity_does_not_depend_on_row_order_or_partitioning(inputs):
    raw_df = inputs.raw(ACCIDENTS)
    assert collect_as_set(score_severity(raw_df, CUTOFF)) == collect_as_set(
        score_severity(shuffle_rows(raw_df), CUTOFF)
    )


def test_forecasts_ignore_events_after_cutoff(inputs, crimes):
    def compute_forecasts(history_df: DataFrame) -> tuple[set, set]:
        areas_df = forecast_areas(
            monthly_totals(to_event_schema(history_df, CRIME), inputs.boroughs),
            CUTOFF.year,
        )
        return collect_as_set(areas_df.drop("actual")), collect_as_set(
            forecast_cells(history_df, CUTOFF).drop("actual")
        )

    assert compute_forecasts(crimes) == compute_forecasts(
        crimes.filter(F.col("event_date") < CUTOFF)
    )


def test_event_id_does_not_depend_on_other_events_or_boundaries(crimes):
    events_df = to_event_schema(crimes, CRIME)
    reassigned_df = events_df.filter("year = '2024'").withColumn(
        "borough_code", F.lit("new")
    )
    before, after = (
        collect_as_set(to_canonical_events(df).drop("borough_code"))
        for df in (events_df, reassigned_df)
    )
    assert after < before


def test_forecasts_train_on_full_history(inputs, crimes):
    def compute_forecasts(history_df: DataFrame) -> list[dict]:
        areas_df = forecast_areas(
            monthly_totals(to_event_schema(history_df, CRIME), inputs.boroughs), 2026
        )
        cells_df = forecast_cells(history_df, date(2026, 1, 1))
        return [
            {row[:-3]: row.forecast for row in df.collect()}
            for df in (areas_df, cells_df)
        ]

    for full, recent in zip(
        compute_forecasts(crimes),
        compute_forecasts(crimes.filter("event_date >= '2022-06-01'")),
    ):
        assert (
            sum(full[key] != forecast for key, forecast in recent.items())
            > len(recent) / 2
        )


def test_clustering_distinguishes_two_hundred_categories(spark):
    """All cells share 195 common categories, and differ only in which of five rarer ones they have."""
    crimes_df = spark.range(50 * 199).selectExpr(
        "45.5001D AS lat",
        "-73.5999 + id div 199 * 0.0025D AS lon",
        "if(id % 199 < 195, 'common ' || id % 199, 'rare ' || id div 199 % 5) AS categorie",
    )
    clusters = place_types(crimes_df)
    assert [row.distance for row in clusters.cells.collect()] == pytest.approx(
        [0] * 50, abs=1e-6
    )
    assert clusters.mean_profiles.select("categorie").distinct().count() == 200


def test_stored_profiles_equal_cluster_means(spark, inputs, crimes, tmp_path):
    cells_df = cell_profile_clusters(spark, inputs.folder, f"{tmp_path}/profiles")
    cluster_sizes_df = cells_df.groupBy("cluster_no").count()
    joined_df = (
        crimes.filter("categorie != ''")
        .join(cells_df, "bin_id")
        .join(cluster_sizes_df, "cluster_no")
    )
    expected_df = joined_df.groupBy("cluster_no", "categorie").agg(
        F.expr("sum(1 / crimes / count)")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/profiles").collect(), expected_df.collect()
    )
