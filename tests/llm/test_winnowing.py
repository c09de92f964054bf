from __future__ import annotations

import random
from collections import defaultdict

import pytest

from geoevents.llm.winnowing import (
    ShortRunThresholds,
    select_fingerprint_positions,
    remove_repeated_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus_df,
    with_conflicting_columns,
)


def brute_force(rows, window):
    """Yield deduplicated texts by comparing every line window with all earlier ones, without winnowing."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(*[non_blank_indices[offset:] for offset in range(window)]):
            run = tuple(lines[i].strip() for i in indices)
            if run in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize("window", [1, 3, 5])
def test_removes_every_repeated_window(spark, as_if_large, window):
    rng = random.Random(window)
    lines = ["a", "b", " b\r", "c", "dé", "e", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(80)
    ]
    result = remove_repeated_lines(make_corpus_df(spark, rows), window).collect()
    assert_same_rows([row[:2] for row in result], brute_force(rows, window))
    assert any(row.removed_lines for row in result)


@pytest.mark.parametrize("window", [1, 3, 5])
def test_removes_short_runs_meeting_word_count_or_document_frequency_threshold(
    spark, as_if_large, window
):
    rng = random.Random(window)
    thresholds = ShortRunThresholds(min_words=5, min_documents=14)
    line_pool = [" \t".join([f"w{i}"] * (1 + i % 5)) for i in range(30)] + [
        "",
        " ",
        " w0\r",
    ]
    doc_lines = [rng.choices(line_pool, k=rng.randrange(12)) for _ in range(80)]
    occurrences_by_run = defaultdict(list)
    removed_indices = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for length in range(1, window + 1):
            for indices in zip(
                *[non_blank_indices[offset:] for offset in range(length)]
            ):
                occurrences_by_run[tuple(lines[i].strip() for i in indices)].append(
                    (doc_id, indices)
                )
    for run, occurrences in occurrences_by_run.items():
        if (
            len(run) == window
            or len(" ".join(run).split()) >= thresholds.min_words
            or len(dict(occurrences)) >= thresholds.min_documents
        ):
            for doc_id, indices in occurrences[1:]:
                removed_indices[doc_id].update(range(indices[0], indices[-1] + 1))
    expected_lines = [
        [line for i, line in enumerate(lines) if i not in removed_indices[doc_id]]
        for doc_id, lines in enumerate(doc_lines)
    ]

    duplicated_df = make_corpus_df(
        spark, 2 * list(enumerate(map("\n".join, doc_lines)))
    )
    result = remove_repeated_lines(
        duplicated_df, window, short_runs=thresholds
    ).collect()
    assert_same_rows(
        [row[:2] for row in result], 2 * list(enumerate(map("\n".join, expected_lines)))
    )


def test_fingerprint_density_is_about_two_over_window_plus_one(spark):
    text = "\n".join(f"line {i}" for i in range(4000))
    assert select_fingerprint_positions(
        make_corpus_df(spark, [(1, text)]), window=9
    ).count() == pytest.approx(800, rel=0.1)


def test_merges_overlapping_matches_into_one_run(spark):
    shared_text = "\n".join(f"shared {i}" for i in range(40))
    rows = [
        (1, f"x\n{shared_text}\ny"),
        (2, f"p\nq\n{shared_text}\nr"),
        (3, "shared 1\nshared 2\nz"),
    ]
    result = (
        remove_repeated_lines(make_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.removed_lines for row in result] == [[], [(2, 42)], []]


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, "\n\n\n\n", "\n\n\n\n"),
            (4, "\n\n\n\n", "\n\n\n\n"),
        ],
        *[
            (5, "a\nb\nc", "a\nb\nc"),
            (5, "a\nb\nc", "a\nb\nc"),
            (None, "a\nb\nc\nd", "d"),
            (None, "e", "e"),
        ],
        *[
            (6, "a\n\nb\nc", ""),
            (6, "a\n\nb\nc", ""),
            (6, "kept", "kept"),
            (7, "z\nz\nz\nz\nz", "z"),
        ],
        *[(8, f"{long_text}\n{long_text}", long_text)],
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(make_corpus_df(spark, [case[:2] for case in cases]))
    ).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus_df(spark, [])).collect() == []
