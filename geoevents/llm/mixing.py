"""Mixing sources to target weights by hierarchical budgeting, in built-in functions only.

A token budget flows down a tree, such as domain, language and source. Every node shares its budget among
its children by weight, and gives none more than its subtree can supply. What a leaf lacks thus goes to
its siblings first, and reaches other branches only once the whole parent is exhausted. Each leaf then
reads its documents epoch after epoch, in a seeded order, until its budget is met.

Only counts are shuffled. A leaf's prefix is described by one cutoff, so texts are selected where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.llm.corpus import (
    KEY_COLUMNS,
    join_as_struct,
    document_key,
    text_size_weight,
    unique_column_name,
    document_text,
)
from geoevents.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Mixture:
    """The mix to aim for.

    `levels` name and compute the levels of the tree, from the root down. `weights` are relative to
    siblings, and keyed by level and then by value, or by a whole path like "web/en", which prevails.
    Anything else, null included, weighs `default_weight`, and a weight of 0 shuts a branch out.
    The budget is `tokens`, or else as many tokens as the corpus has. No document is used more than
    `max_epochs` times, so a budget that is out of reach yields all that there is.
    """

    levels: Mapping[str, Column]
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            self.default_weight,
            *(each for level in self.weights.values() for each in level.values()),
        ]
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        if not self.levels or not set(self.weights) <= set(self.levels):
            raise ValueError(
                "weights must belong to levels, of which there is at least one"
            )
        if self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError("max_epochs must be positive, and tokens not negative")


def count_words() -> Column:
    """The default measure of a document: its runs of characters other than ASCII white space."""
    return F.regexp_count(document_text(), F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """One row per use of a document in the mix, with its `n_tokens` and its `epoch`, from 0.

    `tokens` measures a document, in words by default. Documents of any length stay whole: a leaf ends
    with the one that meets its budget. The result depends on the seed, but not on the partitioning.

    Null and empty texts cost nothing, and a leaf without tokens yields no rows. Null is a value of its
    own at every level, and ids may be null. Repeated rows all count, and are taken or left together.
    Columns with the two new names are replaced, and all others pass through. No rows give no rows.
    """
    tokens = F.greatest(count_words() if tokens is None else tokens, F.lit(0)).cast(
        "long"
    )
    leaf = F.array(*[level.cast("string") for level in mixture.levels.values()])
    key = document_key()
    narrow = docs.select(
        leaf.alias("path"),
        tokens.alias("tokens"),
        *[key[part].alias(part) for part in KEY_COLUMNS],
    )
    narrow = materialize(narrow)
    supply = narrow.groupBy("path").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
    )
    plan = _build_sampling_plan(
        narrow, allocate_leaf_budgets(supply, mixture), mixture.seed
    )

    name = unique_column_name(docs, "_plan")
    whole_epochs = F.col(name)["whole_epochs"]
    cutoff = F.col(name)["cutoff"]
    in_prefix = _shuffle_key(mixture.seed, whole_epochs, *key.values()) <= cutoff
    uses = (whole_epochs + F.when(in_prefix, 1).otherwise(0)).cast("int")
    chosen = join_as_struct(
        docs, plan, name, {"path": leaf}, _path_size_weight()
    ).filter(uses > 0)
    counted = chosen.withColumn(
        name, F.struct(uses.alias("uses"), tokens.alias("tokens"))
    )
    repeated = counted.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col(name)["uses"] - 1))
    )
    return repeated.withColumn("n_tokens", F.col(name)["tokens"]).drop(name)


def allocate_leaf_budgets(supply: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the whole-number `budget` to leaves given as `path`, an array of level values, and `tokens`.

    Leaves that are shut out or have no tokens are left out.
    """
    supply, measures = materialize_with_metrics(
        supply, tokens=F.zeroifnull(F.sum("tokens"))
    )
    depths = range(1, len(mixture.levels) + 1)
    weights = F.array(*[_weight_at_depth(mixture, depth) for depth in depths])
    leaves = supply.withColumn("weights", weights).filter(
        "tokens > 0 AND array_min(weights) > 0"
    )

    budgets = None
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("capacity"),
            F.max(F.col("weights")[depth - 1]).alias("weight"),
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth - 1))
        if budgets is None:
            total = measures["tokens"] if mixture.tokens is None else mixture.tokens
            budgets = _allocate_to_children(
                nodes.withColumn("inherited", F.lit(total).cast("long"))
            )
        else:
            budgets = _allocate_to_children(
                nodes.join(budgets.toDF("parent", "inherited"), "parent")
            )
    return supply.join(budgets, "path")


def _weight_at_depth(mixture: Mixture, depth: int) -> Column:
    """The weight of the node at `depth` on a leaf's `path`."""
    named = mixture.weights.get(list(mixture.levels)[depth - 1], {})
    table = F.map_from_arrays(
        F.lit(list(named)).cast("array<string>"),
        F.lit([*map(float, named.values())]).cast("array<double>"),
    )
    names = F.array_join(F.slice("path", 1, depth), "/", ""), F.col("path")[depth - 1]
    return F.coalesce(
        *[F.try_element_at(table, name) for name in names],
        F.lit(mixture.default_weight),
    )


def _allocate_to_children(nodes: DataFrame) -> DataFrame:
    """Share each `parent`'s `inherited` budget among its children by `weight`, up to their `capacity`.

    Children fill up in the order of capacity per weight. Supposing that all before a child are full gives
    a rate of tokens per weight for the rest, and the greatest such rate is the true one. Tokens that are
    lost to rounding go to the largest remainders.
    """
    siblings = Window.partitionBy("parent")
    filling = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    draining = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    left_over = F.col("inherited") - F.sum("capacity").over(filling) + F.col("capacity")
    by_remainder = siblings.orderBy(F.col("whole") - F.col("share"), "path")
    rounds_up = F.row_number().over(by_remainder) <= F.col("inherited") - F.sum(
        "whole"
    ).over(siblings)
    return (
        nodes.withColumn("rate", left_over / F.sum("weight").over(draining))
        .withColumn(
            "share", F.least("capacity", F.col("weight") * F.max("rate").over(siblings))
        )
        .withColumn("whole", F.floor("share"))
        .select(
            "path",
            F.least("capacity", F.col("whole") + rounds_up.cast("long")).alias(
                "budget"
            ),
        )
    )


def _shuffle_key(seed: int, epoch: Column, *key: Column | str) -> Column:
    """A document's place in the seeded order of an epoch, from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, *key), 1)


def _path_size_weight() -> Column:
    return text_size_weight(F.array_join("path", ""))


def _build_sampling_plan(narrow: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Per leaf, its `whole_epochs` and the `cutoff`: the last draw to take of the next epoch, if any.

    A leaf of n documents is never sorted as a whole. Its order is cut into √n slices, their totals tell
    in which one the budget ends, and only that slice is sorted.
    """
    leaves = materialize(
        budgets.selectExpr(
            "path",
            "budget div tokens AS whole_epochs",
            "budget % tokens AS needed",
            "ceil(sqrt(documents)) AS slices",
        )
    )
    drawn = join_as_struct(
        narrow, leaves, "leaf", {"path": F.col("path")}, _path_size_weight()
    ).filter("leaf.needed > 0")
    drawn = drawn.withColumn(
        "draw", _shuffle_key(seed, F.col("leaf.whole_epochs"), *KEY_COLUMNS)
    )
    drawn = drawn.withColumn(
        "slice", F.floor(F.col("draw") / float(2**63) * F.col("leaf.slices"))
    )

    last_slices = _find_budget_cutoff(
        drawn.withColumn("needed", F.col("leaf.needed")), "slice"
    )
    on = {"path": F.col("path"), "slice": F.col("slice")}
    in_last_slice = join_as_struct(
        drawn, last_slices, "last", on, _path_size_weight()
    ).filter("last IS NOT NULL")
    last_draws = _find_budget_cutoff(
        in_last_slice.withColumn("needed", F.col("last.needed")), "draw"
    )
    return leaves.join(last_draws, "path", "left").selectExpr(
        "path", "whole_epochs", "draw AS cutoff"
    )


def _find_budget_cutoff(rows: DataFrame, step: str) -> DataFrame:
    """Per leaf, the `step` at which the running tokens reach `needed`, and what is `needed` of that step."""
    totals = rows.groupBy("path", "needed", step).agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy(step)) - F.col(
        "tokens"
    )
    remaining = totals.withColumn("needed", F.col("needed") - before)
    return remaining.filter("needed BETWEEN 1 AND tokens").select(
        "path", step, "needed"
    )
