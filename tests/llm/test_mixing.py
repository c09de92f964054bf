from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoevents.llm.mixing import Mixture, allocate_leaf_budgets, mix_sources
from geoevents.workspace import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, domain string, lang string, source string"


def make_mixture(**settings):
    return Mixture(
        {name: F.col(name) for name in ("domain", "lang", "source")}, **settings
    )


def compute_budgets(spark, supply, **settings):
    leaves = [(path.split("/"), tokens) for path, tokens in supply.items()]
    budgets_df = allocate_leaf_budgets(
        create_local_df(spark, leaves, "path array<string>, tokens long"),
        make_mixture(**settings),
    )
    return {"/".join(row.path): row.budget for row in budgets_df.collect()}


def test_weights_multiply_across_hierarchy_levels(spark):
    supply = dict.fromkeys(
        ["web/en/a", "web/en/b", "web/fr/a", "books/en/c", "books/fr/c", "spam/en/d"],
        1000,
    )
    weights = {"domain": {"web": 3, "spam": 0}, "lang": {"en": 2, "books/en": 4}}
    assert compute_budgets(spark, supply, weights=weights, tokens=1200) == {
        **{"web/en/a": 300, "web/en/b": 300, "web/fr/a": 300},
        **{"books/en/c": 240, "books/fr/c": 60},
    }


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ([10, 1000, 1000, 1000], [10, 190, 200, 400]),
        ([10, 40, 1000, 1000], [10, 40, 350, 400]),
        ([10, 40, 50, 1000], [10, 40, 50, 700]),
        ([10, 40, 50, 60], [10, 40, 50, 60]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(spark, supply, expected):
    paths = ["web/en/a", "web/en/b", "web/fr/a", "books/en/c"]
    assert compute_budgets(spark, dict(zip(paths, supply)), tokens=800) == dict(
        zip(paths, expected)
    )


def test_rounding_preserves_total_token_budget(spark):
    rng = random.Random(8)
    supply = {f"{i % 3}/{i % 7}/{i}": rng.randint(1, 10**12) for i in range(100)}
    budgets = compute_budgets(
        spark,
        supply,
        tokens=7 * 10**13 + 1,
        max_epochs=2,
        weights={"lang": {"0": 0.1, "1": 9}},
    )
    assert sum(budgets.values()) == 7 * 10**13 + 1
    assert all(0 < budgets[path] <= 2 * tokens for path, tokens in supply.items())


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(
    spark, as_if_large
):
    rng = random.Random(9)
    settings = {"tokens": 9000, "max_epochs": 3, "seed": 11}
    doc_paths = rng.choices(
        ["web/en/hot", "web/en/b", "web/fr/b", "books/en/c"], [60, 10, 1, 20], k=900
    )
    rows = [
        (i, "word " * rng.randrange(25), *path.split("/"))
        for i, path in enumerate(doc_paths)
    ]
    docs_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    sort_key_cols = [
        F.shiftrightunsigned(F.expr(f"xxhash64(11, {e}L, doc_id, xxhash64(text))"), 1)
        for e in range(3)
    ]

    candidates_by_path = defaultdict(list)
    supply = defaultdict(int)
    for doc_id, text, *sort_keys in docs_df.select(
        "doc_id", "text", *sort_key_cols
    ).collect():
        candidates_by_path[doc_paths[doc_id]] += [
            (*epoch_and_key, doc_id, len(text.split()))
            for epoch_and_key in enumerate(sort_keys)
        ]
        supply[doc_paths[doc_id]] += len(text.split())
    expected = []
    for path, remaining_budget in compute_budgets(spark, supply, **settings).items():
        for epoch, _, doc_id, tokens in sorted(candidates_by_path[path]):
            if remaining_budget > 0 and tokens:
                expected.append((doc_id, epoch, tokens))
            remaining_budget -= tokens

    mixed_df = mix_sources(docs_df.repartition(5), make_mixture(**settings)).filter(
        "n_tokens > 0"
    )
    assert_same_rows(mixed_df.select("doc_id", "epoch", "n_tokens").collect(), expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_edge_case_rows(spark):
    sampled_rows = [
        (1, "a b", None, None, None),
        (2, None, None, None, None),
        *[(None, "same row", "web", None, "x")] * 2,
        (3, "long " * 200_000, "web", "en", ""),
    ]
    docs_df = create_local_df(
        spark, [*sampled_rows, (4, "", "web", "en", "no tokens")], DOCUMENTS_SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df).withColumn("epoch", F.lit("old"))
    mixed_rows = mix_sources(
        docs_df, make_mixture(tokens=10**9, max_epochs=2)
    ).collect()
    expected = [
        (*row, epoch, len((row[1] or "").split()))
        for row in sampled_rows
        for epoch in (0, 1)
    ]
    assert_same_rows(
        [(*row[:5], row.epoch, row.n_tokens) for row in mixed_rows], expected
    )
    assert_conflicting_columns_preserved(mixed_rows)


def test_empty_corpus(spark):
    assert (
        mix_sources(
            create_local_df(spark, [], DOCUMENTS_SCHEMA), make_mixture()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"lang": {"en": -1}}}, {"weights": {"genre": {}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_settings(spark, settings):
    with pytest.raises(ValueError):
        make_mixture(**settings)
