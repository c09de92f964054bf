"""Tests for the physical plan properties that determine how the core jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from geoevents.plans.catalog import discover_queries
from geoevents.plans.inputs import InputTables
from geoevents.profiles import CRIME
from geoevents.sources.portal import scan_pages


@pytest.fixture
def inputs(spark, data_root) -> InputTables:
    return InputTables(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_and_enrichment_use_one_scan_and_one_shuffle(inputs, plan_of):
    plan = plan_of(inputs.enriched(CRIME))
    events_subplan = plan[: plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in events_subplan
    assert events_subplan.count("Exchange") == events_subplan.count("FileScan") == 1
    assert "partial_min" in events_subplan
    assert "remarque" not in plan


def test_coordinates_are_parsed_once(inputs, plan_of):
    assert plan_of(inputs.curated(CRIME)).count("try_cast(latitude") == 1


def test_page_validation_does_not_shuffle_records(inputs, capsys):
    scan_pages(inputs.pages(), inputs.pulls()).problems.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs
    assert not re.search(r"\brecords#", "".join(exchange_inputs))


def test_lookup_filter_is_pushed_down_to_scan(spark, inputs, plan_of):
    assert "EqualTo(area_id,7)" in plan_of(
        discover_queries()["latest_scores"](spark, inputs.folder, "7")
    )


@pytest.mark.parametrize("name", ["top_cells", "map_point_sample"])
def test_top_n_per_group_is_applied_before_shuffle(spark, inputs, plan_of, name):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(discover_queries()[name](spark, inputs.folder)),
    )


@pytest.mark.parametrize(
    "name",
    ["crimes_by_area_month", "area_trends", "near_repeat_crimes", "validate_zones"],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, inputs, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, inputs.folder))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )
