"""URL allow/block filtering via a sort-merge range join against the rules, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form one
interval in sort order. These intervals nest, so a sweep over the sorted rules and URLs only needs a stack
of open intervals. The first sweep finds the rule hosts that match each URL, and the second finds the
longest matching rule path for each of those hosts. Neither side of the join has to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.llm.corpus import (
    ascii_lower,
    join_as_struct,
    text_size_weight,
    unique_column_name,
)
from geoevents.workspace import materialize, materialize_with_metrics

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
PREFIX_END_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    The host follows the first `://` and has A-Z lowercased; the path ends before any `?` or `#`. A rule
    (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest rule takes precedence, with ties going to the longer host and then to "block". If no
    rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. URLs can be any length, and duplicate rows
    are preserved. A rule without a path matches all paths, and one without a host matches nothing. A verdict
    not in `VERDICTS` raises ValueError. Existing columns with the four output names are overwritten; other
    columns pass through, including nulls. Empty input returns an empty result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    parsed = pages.withColumns({"host": host, "path": path})
    best_matches = _resolve_matching_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules, default)
    )

    temp_col = unique_column_name(pages, "_winner")
    # There are about as many matches as pages, so always use a shuffle join rather than a broadcast.
    best_matches = materialize(best_matches.select(F.struct("*").alias(temp_col))).hint(
        "shuffle_hash"
    )
    joined = parsed.join(
        best_matches,
        [F.col(key) == F.col(temp_col)[key] for key in ("host", "path")],
        "left",
    )
    verdict_cols = {
        "rule": F.col(temp_col)["rule"],
        "verdict": F.coalesce(F.col(temp_col)["verdict"], F.lit(default)),
    }
    return joined.withColumns(verdict_cols).drop(temp_col)


def with_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's string `key` with `stack`, the array of `prefixes` it starts with, shortest first.

    Open prefixes all differ in length, so the stack is a bitset with one slot per length. Both endpoints of
    an interval toggle its bit, and the sweep is a running XOR. Events are range-partitioned, and each
    partition starts from the state left by the preceding ones. Rows with a hot key span multiple partitions.
    Only the distinct lengths are collected to the driver, and the longest prefix bounds their count.
    """
    prefixes = (
        prefixes.toDF("prefix").distinct().withColumn("length", F.length("prefix"))
    )
    lengths = sorted(
        row.length for row in prefixes.select("length").distinct().collect()
    )
    slot_lengths = F.lit(lengths).cast("array<int>")
    bitset_cols = [f"bits_{i}" for i in range(len(lengths) // 64 + 1)]

    lower_bound = F.col("prefix").cast("binary")
    slot = (F.array_position(slot_lengths, F.col("length")) - 1).cast("int")
    boundary_events = prefixes.select(
        F.explode(
            F.array(lower_bound, F.concat(lower_bound, F.lit(PREFIX_END_SENTINEL)))
        ).alias("at"),
        slot.alias("slot"),
    ).selectExpr(
        "at",
        *[
            f"if(slot div 64 = {i}, shiftleft(1L, slot % 64), 0) AS {name}"
            for i, name in enumerate(bitset_cols)
        ],
    )
    lookup_events = df.select(
        F.col("key").cast("binary").alias("at"), F.struct("*").alias("point")
    )
    # Boundary events have a null `turn`, so they sort before lookup events with the same key.
    events = boundary_events.unionByName(
        lookup_events.withColumn("turn", F.xxhash64("point")), allowMissingColumns=True
    )
    partitioned = materialize(
        events.repartitionByRange("at", "turn").withColumn(
            "range", F.spark_partition_id()
        )
    )

    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_state = partitioned.groupBy("range").agg(
        *[F.bit_xor(name).alias(name) for name in bitset_cols]
    )
    initial_state = initial_state.withColumns(
        {name: F.bit_xor(name).over(preceding_partitions) for name in bitset_cols}
    )
    sweep_window = (
        Window.partitionBy("range")
        .orderBy("at", "turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_bitset = partitioned.unionByName(
        initial_state, allowMissingColumns=True
    ).select(
        "point",
        F.array(*[F.bit_xor(name).over(sweep_window) for name in bitset_cols]).alias(
            "bits"
        ),
    )

    open_lengths = F.filter(
        slot_lengths,
        lambda _, i: F.getbit(F.col("bits")[F.shiftright(i, 6)], i % 64) == 1,
    )
    stack = F.transform(open_lengths, lambda length: F.left("point.key", length))
    return (
        with_bitset.filter("point IS NOT NULL")
        .select("point.*", stack.alias("stack"))
        .drop("key")
    )


def _host_key(host: Column) -> Column:
    """`www.example.net` as `net.example.www.`; the last dot keeps `example` from fitting `examples`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key_col: str, path_col: str) -> Column:
    """Build a composite host and path key. It is unambiguous because hosts never contain a slash."""
    return F.concat(host_key_col, F.lit("/"), path_col)


def _normalize_rules(rules: DataFrame, default: str) -> DataFrame:
    """Normalize, deduplicate and validate the rules, and add their join keys."""
    normalized = rules.filter(F.col("host") != "").select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_unknown = ~F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False))
    deduplicated = normalized.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"), F.bool_or(is_unknown).alias("is_unknown")
    )
    keyed = deduplicated.withColumn("host_key", _host_key(F.col("host")))
    keyed, metrics = materialize_with_metrics(keyed, unknown=F.count_if("is_unknown"))
    if metrics["unknown"] or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    return keyed.withColumn("key", _path_key("host_key", "path"))


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `host` and `path` that matches a rule."""
    by_host = with_matching_prefixes(
        urls.withColumn("key", _host_key(F.col("host"))), rules.select("host_key")
    )
    host_matches = by_host.select("host", "path", F.explode("stack").alias("host_key"))
    keyed = materialize(
        host_matches.select("host", "path", _path_key("host_key", "path").alias("key"))
    )
    path_matches = with_matching_prefixes(keyed, rules.select("key")).filter(
        F.size("stack") > 0
    )

    rule = F.concat("host", "path")
    ranked_rules = rules.select(
        F.length(rule).alias("length"),
        F.length("host").alias("depth"),
        "verdict",
        rule.alias("rule"),
        "key",
    )
    longest_prefix_key = {"key": F.try_element_at("stack", F.lit(-1))}
    candidates = join_as_struct(
        path_matches,
        ranked_rules,
        "fit",
        longest_prefix_key,
        text_size_weight(F.concat("rule", "key")),
    )
    best_matches = candidates.groupBy("host", "path").agg(F.max("fit").alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")
