"""Joins and prefix sums that handle null or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.binding import quoted
from geoevents.workspace import (
    MAX_BROADCAST_ROWS,
    repartition_for_parallelism,
    materialize_with_metrics,
    apply_join_hint,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. The join key columns appear once in the result."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def anti_join(rows: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not appear in `right`, using null-safe equality."""
    return null_safe_join(rows, right.select(*key), key, "left_anti")


def filter_new_rows(
    batch: DataFrame, batch_size: int, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join a materialized batch against a much larger set of existing rows.

    An anti-join cannot broadcast its left side. For a small batch, the key hashes are broadcast to
    prefilter `existing`, so that only rows with a matching hash are shuffled.
    """
    if batch_size <= MAX_BROADCAST_ROWS:
        key_hashes = F.broadcast(batch.select(F.xxhash64(*key).alias("_key_hash")))
        existing = existing.join(
            key_hashes, F.xxhash64(*key) == F.col("_key_hash"), "left_semi"
        )
    return anti_join(batch, existing, key)


class HotKeySalter:
    """Salts join keys that have more than `rows_per_salt` rows, to spread them across multiple tasks.

    AQE detects skew by size in bytes, which triggers too late when each match is expensive to evaluate.
    `rows` is read once on construction and once per join.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], rows_per_salt: int) -> None:
        salt_counts = rows.groupBy(*key).agg(
            F.ceil(F.count("*") / rows_per_salt).alias("_salts")
        )
        self._salts, metrics = materialize_with_metrics(
            salt_counts.filter("_salts > 1")
        )
        self._rows = rows
        self._key = list(key)
        self.count = metrics["row_count"]

    def join(self, right: DataFrame) -> DataFrame:
        """Inner-join the rows to `right` with a sort-merge join, salting any hot keys."""
        left, join_key = self._rows, self._key
        if self.count:
            left = self._salted(
                left, F.pmod(F.xxhash64(*map(quoted, left.columns)), "_salts")
            )
            right = self._salted(right, F.expr("explode(sequence(0L, _salts - 1))"))
            join_key = [*join_key, "_salt"]
        return (
            repartition_for_parallelism(left, *join_key)
            .join(right.hint("merge"), join_key)
            .drop("_salt")
        )

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            apply_join_hint(self._salts, self.count), self._key, "left"
        )
        return (
            with_salt_counts.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_salts")
        )


def with_prefix_sums(
    rows: DataFrame, group_column: str, order: str, block_size: int, **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each amount within its group, ordered by the integer column `order`.

    A window partitioned only by group would process a skewed group in a single task. Instead, rows are
    summed within blocks of `block_size` order values, and only the block totals are accumulated across
    the group. `rows` is read twice.
    """
    with_blocks = rows.withColumn("_block", F.floor(F.col(order) / block_size))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(group_column).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(group_column, "_block")
        .orderBy(order)
        .rowsBetween(*preceding_frame)
    )

    block_totals = with_blocks.groupBy(group_column, "_block").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    block_offsets = [
        F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(name) for name in amounts
    ]
    sums_within_block = {
        name: F.sum(amount).over(preceding_rows) for name, amount in amounts.items()
    }
    return (
        with_blocks.withColumns(sums_within_block)
        .join(
            block_totals.select(
                group_column, "_block", F.struct(*block_offsets).alias("_start")
            ),
            [group_column, "_block"],
        )
        .withColumns(
            {name: F.col(f"_start.{name}") + F.zeroifnull(name) for name in amounts}
        )
        .drop("_block", "_start")
    )
