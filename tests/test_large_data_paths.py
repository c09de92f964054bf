"""Tests that query results are unchanged when size limits are lowered to force the large-data code paths."""

from __future__ import annotations

from geoevents import workspace
from geoevents.operators import components, containment, keys, proximity
from geoevents.plans.catalog import discover_queries
from tests.expectations import check_result

LOW_LIMITS = [
    (components, "LINKS_PER_TASK", 40),
    (containment, "FIRST_WAVE", 1),
    (containment, "MAX_BROADCAST_ENTRIES", 0),
    (containment, "PLACES_PER_SALT", 20),
    (keys, "MAX_BROADCAST_ROWS", 0),
    (proximity, "CROWD_SIZE", 2),
    (proximity, "PAIRS_PER_SITE", 0),
    (proximity, "PROBES_PER_SALT", 5),
    (workspace, "MAX_BROADCAST_ROWS", 0),
]
AFFECTED_QUERIES = (
    "accident_blackspots",
    "assign_zones",
    "crime_series",
    "crimes_near_accidents",
    "incremental_curated_merge",
    "near_duplicate_crimes",
    "near_repeat_crimes",
    "points_within_areas",
    "stage_metrics",
)


def test_results_do_not_depend_on_size_limits(spark, odd_folder, monkeypatch):
    for limit in LOW_LIMITS:
        monkeypatch.setattr(*limit)

    def check_query(name: str) -> None:
        check_result(
            name, discover_queries()[name](spark, odd_folder).toArrow(), odd_folder
        )

    workspace.run_concurrently(spark, check_query, AFFECTED_QUERIES)
