from __future__ import annotations

import random

import pytest

from geoevents.llm.simhash import (
    RangeJoinGrid,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from geoevents.workspace import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import (
    find_near_duplicate_pairs,
    find_connected_components,
    reference_fingerprint,
    signed,
)


@pytest.mark.parametrize(
    ("max_distance", "grid"),
    [
        *[(0, None), (4, None), (7, None)],
        *[
            (4, RangeJoinGrid(tile_points=3)),
            (4, RangeJoinGrid(groups=1, segment_bits=16)),
            (4, RangeJoinGrid(5, 2)),
            (4, RangeJoinGrid(10, 6)),
        ],
    ],
)
def test_grid_join_components_match_brute_force(spark, as_if_large, max_distance, grid):
    rng = random.Random(3)
    unsigned_fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        unsigned_fingerprints.append(
            rng.choice(unsigned_fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        )
    fingerprints = set(map(signed, unsigned_fingerprints))
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, max_distance, grid).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_cost_per_fingerprint_scales_sublinearly_with_corpus_size():
    small_corpus_cost, large_corpus_cost = (
        RangeJoinGrid.suited_to(num_points, 4).cost_per_point(num_points, 4)
        for num_points in (10**5, 5 * 10**10)
    )
    assert large_corpus_cost < 20 * small_corpus_cost


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    fingerprints = {
        1 << high_bit | 1 << low_bit
        for high_bit in range(50)
        for low_bit in range(high_bit)
    }
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 4).collect()
    assert find_connected_components(fingerprints, edges)[3] == fingerprints
    assert len(edges) < 10 * len(fingerprints)


def make_edge_case_rows():
    base_text = generate_text("base", 1500)
    return [
        *[
            (9, None),
            (8, ""),
            (7, " \t"),
            (10, "One"),
            (11, "ONE\n"),
            (12, "É b c"),
            (13, "é b c"),
        ],
        *[
            (21, base_text),
            (21, base_text),
            (20, base_text + " more"),
            (None, base_text),
            (22, "x " + base_text),
            (22, "a b c d e"),
        ],
        *[
            (None, "no id"),
            (None, "no id"),
            (30, "twice"),
            (30, "twice"),
            (40, generate_text("long", 70_000)),
        ],
    ]


def test_groups_edge_case_rows(spark):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_same_rows(
        find_near_duplicates(
            with_conflicting_columns(make_corpus_df(spark, make_edge_case_rows()))
        ).collect(),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = with_conflicting_columns(make_corpus_df(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [row[:1] for row in rows],
        [(doc_id,) for doc_id in (7, 10, 12, 13, 20, 22, None, 30, 40)],
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_corpus(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []
