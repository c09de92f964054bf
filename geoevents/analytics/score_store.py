"""Queries over the score store, a log of every write from every scoring run.

The latest write is selected with an aggregation rather than a window function, so writes to a hot
key are partially aggregated map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.calendar import PERIOD_PATTERN, in_period_range, to_month_index
from geoevents.functions.json_text import as_integer, members, parse_json
from geoevents.operators.scoring import SCORE_COLUMNS, SCORE_KEY, SCORE_VALUES
from geoevents.schemas import CODE_VERSION_MARKER

WRITE_ORDER = ("updated_at", "run_id")
STORE_COLUMNS = (*SCORE_COLUMNS, *WRITE_ORDER)


def _get_latest_writes(
    writes: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    latest_writes = writes.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *SCORE_VALUES)).alias("write")
    )
    return latest_writes.select(*key_cols, "write.*").select(*STORE_COLUMNS)


def _filter_by_area(writes: DataFrame, area_id: str | None) -> DataFrame:
    return writes if area_id is None else writes.filter(F.col("area_id") == area_id)


def current_scores(writes: DataFrame) -> DataFrame:
    """Return the latest write per area and period, breaking timestamp ties by highest run ID."""
    return _get_latest_writes(writes, SCORE_KEY, WRITE_ORDER)


def latest_scores(writes: DataFrame, area_id: str | None = None) -> DataFrame:
    """Return the current score for each area's latest period, optionally filtered to one area."""
    return _get_latest_writes(
        _filter_by_area(writes, area_id), ["area_id"], ["period", *WRITE_ORDER]
    )


def score_history(
    writes: DataFrame,
    first_period: str | None = None,
    last_period: str | None = None,
    area_id: str | None = None,
) -> DataFrame:
    """Collect each area's current scores in an inclusive period range into a sorted `items` array."""
    filtered_writes = _filter_by_area(writes, area_id).filter(
        in_period_range(F.col("period"), first_period, last_period)
    )
    return (
        current_scores(filtered_writes)
        .groupBy("area_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sort_array(F.collect_list(F.struct("period", *SCORE_VALUES))).alias(
                "items"
            ),
        )
    )


def resolve_rollback(writes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest write from a successful run and the rollback `outcome` per area and period.

    The outcome is 'kept' if that write is already current. Otherwise `bad_run_id` is the run being rolled
    back, and the outcome is 'restored', or 'deleted' (with null values) if no successful write exists.
    """
    successful_runs = runs.filter("status = 'SUCCESS'").select(
        "run_id", F.lit(True).alias("succeeded")
    )
    write_struct = F.struct(*WRITE_ORDER, *SCORE_VALUES)
    return (
        writes.join(successful_runs, "run_id", "left")
        .groupBy(*SCORE_KEY)
        .agg(
            F.max(F.struct(*WRITE_ORDER))["run_id"].alias("last_run"),
            F.max(F.when(F.col("succeeded"), write_struct)).alias("good"),
        )
        .selectExpr(
            *SCORE_KEY,
            "nullif(last_run, good.run_id) AS bad_run_id",
            """CASE WHEN good IS NULL THEN 'deleted'
                    WHEN good.run_id = last_run THEN 'kept' ELSE 'restored' END AS outcome""",
            *[f"good.{name}" for name in (*SCORE_VALUES, *WRITE_ORDER)],
        )
    )


def audit_runs(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Reconcile the reported, written and current score counts of each run in the ledger or the store."""
    written_keys = (
        writes.select(*SCORE_KEY, "run_id")
        .distinct()
        .withColumn("current", F.lit(False))
    )
    current_keys = current_scores(writes).select(
        *SCORE_KEY, "run_id", F.lit(True).alias("current")
    )
    store_counts = (
        written_keys.unionByName(current_keys)
        .groupBy("run_id")
        .agg(
            F.expr("count_if(NOT current) AS written"),
            F.expr("count_if(current) AS held"),
        )
    )
    ledger = runs.select(
        "run_id",
        F.lit(True).alias("listed"),
        "status",
        F.expr(
            "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6 AS duration_seconds"
        ),
        as_integer(members(parse_json(F.col("row_counts")))["scores"]).alias(
            "reported_scores"
        ),
    )
    return ledger.join(store_counts, "run_id", "full").selectExpr(
        "run_id",
        "listed IS NOT NULL AS in_ledger",
        "status",
        "duration_seconds",
        "reported_scores",
        "zeroifnull(written) AS written_scores",
        "zeroifnull(held) AS current_scores",
        "reported_scores <=> zeroifnull(written) AS counts_agree",
    )


def get_run_provenance(runs: DataFrame) -> DataFrame:
    """Return each run's `status` and `outputs`, with `inputs` parsed into `code_version` and `input_paths`."""
    parts = F.split("inputs", CODE_VERSION_MARKER, 2)
    paths = F.array_remove(F.split(parts[0], ","), "").alias("input_paths")
    return runs.select(
        "run_id", "status", "outputs", F.get(parts, 1).alias("code_version"), paths
    )


def build_score_lineage(writes: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each current score to its run's provenance and to the write it superseded.

    Each task shuffles only its two latest writes per area and period.
    """
    recency_window = Window.partitionBy(*SCORE_KEY).orderBy(*map(F.desc, WRITE_ORDER))
    ranked = writes.withColumn("age", F.dense_rank().over(recency_window)).filter(
        "age <= 2"
    )
    current_and_previous = ranked.groupBy(*SCORE_KEY).agg(
        F.expr("max(run_id) FILTER (WHERE age = 1) AS run_id"),
        F.expr("max(safety_score) FILTER (WHERE age = 1) AS safety_score"),
        F.expr("max(run_id) FILTER (WHERE age = 2) AS previous_run_id"),
        F.expr("max(safety_score) FILTER (WHERE age = 2) AS previous_score"),
    )
    provenance = get_run_provenance(runs)
    previous_versions = provenance.selectExpr(
        "run_id AS previous_run_id", "code_version AS previous_code_version"
    )
    return (
        current_and_previous.join(provenance, "run_id", "left")
        .join(previous_versions, "previous_run_id", "left")
        .selectExpr(
            *SCORE_KEY,
            "run_id",
            "safety_score",
            *provenance.drop("run_id").columns,
            "previous_run_id",
            "previous_score",
            "previous_code_version",
            "(code_version != previous_code_version) IS TRUE AS code_changed",
        )
    )


def find_color_streaks(writes: DataFrame) -> DataFrame:
    """Find each area's streaks of consecutive same-color months, with the preceding month's color."""
    monthly_scores = (
        current_scores(writes.filter(F.col("period").rlike(PERIOD_PATTERN)))
        .filter("color IS NOT NULL")
        .withColumn("month_no", to_month_index(F.col("period")))
    )
    area_window = Window.partitionBy("area_id").orderBy("month_no")
    is_consecutive = F.lag("month_no").over(area_window) == F.col("month_no") - 1
    return (
        monthly_scores.withColumn(
            "before", F.when(is_consecutive, F.lag("color").over(area_window))
        )
        .withColumn(
            "streak", F.expr("count_if(NOT before <=> color)").over(area_window)
        )
        .groupBy("area_id", "streak", "color")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("month_count"),
            F.min_by("before", "month_no").alias("previous_color"),
        )
        .select(
            "area_id",
            "first_period",
            "last_period",
            "color",
            "month_count",
            "previous_color",
        )
    )
