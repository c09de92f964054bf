from __future__ import annotations

import random
import re

import pytest

from geoevents.llm.decontamination import drop_contaminated, find_contamination
from geoevents.llm.inverted_index import InvertedIndex
from geoevents.workspace import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        candidates = enumerate(words[start : start + len(phrase) + slop], start)
        positions = [
            next((pos for pos, word in candidates if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1


def reference_report(rows, items):
    windows = [
        (item_id, words[start : start + 10])
        for item_id, words in (
            (item_id, reference_words(text)) for item_id, text in items
        )
        for start in range(max(len(words) - 9, 1))
    ]
    for doc_id, words in ((doc_id, reference_words(text)) for doc_id, text in rows):
        matches = [
            (item_id, match)
            for item_id, window in windows
            for match in reference_matches(words, window, 0)
        ]
        hit_positions = {pos for _, match in matches for pos in range(*match)}
        yield doc_id, len(words), len(hit_positions), sorted(
            {str(item_id) for item_id, _ in matches if item_id is not None}
        )


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_full_scan(spark, as_if_large, tmp_path, slop):
    rng = random.Random(5)

    def random_words(count):
        return rng.choices(
            ["a", "b", "c", "é", "rare", "7"], [9, 6, 4, 2, 0.2, 1], k=count
        )

    texts = [random_words(rng.randrange(30)) for _ in range(60)]
    phrases = [
        *(random_words(rng.randint(1, 6)) for _ in range(80)),
        [],
        ["a", "absent"],
        ["a"] * 4,
    ]
    docs_df = make_corpus_df(spark, enumerate(map(" ".join, texts)))
    InvertedIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=200)
    phrases_df = create_local_df(
        spark, enumerate(phrases), "phrase_id long, words array<string>"
    )
    matches_df = InvertedIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slop
    )
    expected = [
        (phrase_id, doc_id, *match)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for match in reference_matches(text, phrase, slop)
    ]
    assert_same_rows(
        matches_df.select("phrase_id", "doc_id", "start", "stop").collect(), expected
    )


def make_edge_case_tables():
    question = generate_text("question", 25)
    other_question = generate_text("other", 12)
    first_nine = " ".join(question.split()[:9])
    next_nine = " ".join(question.split()[9:18])
    items = [
        (10, question),
        (10, question),
        (9, question),
        (2, "Ça va"),
        (None, other_question),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, first_nine),
            (4, next_nine),
            (5, f"So: {question.upper().replace(' ', ' - ')}"),
        ],
        *[
            (6, "Ça, va"),
            (6, "Ça, va"),
            (6, "ça va"),
            (None, other_question),
            (None, "clean"),
        ],
        *[(7, f"{generate_text('long', 30_000)} {question} {question[:90]}")],
    ]
    return rows, items


def test_report_handles_edge_case_rows(spark):
    rows, items = make_edge_case_tables()
    benchmark_df = with_conflicting_columns(
        create_local_df(spark, items, BENCHMARK_SCHEMA)
    )
    report_df = find_contamination(
        with_conflicting_columns(make_corpus_df(spark, rows, partitions=1)),
        benchmark_df,
    )
    assert_same_rows(
        report_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        reference_report(rows, items),
    )


def test_drops_only_contaminated_rows(spark):
    rows, items = make_edge_case_tables()
    clean_df = drop_contaminated(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
    )
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(rows, reference_report(rows, items))
        if not n_hit
    ]
    assert_same_rows([row[:2] for row in clean_df.collect()], expected)
    assert_conflicting_columns_preserved(clean_df.collect())


def test_slop_matches_item_with_inserted_words(spark):
    benchmark_df = create_local_df(
        spark, [(1, "a b c d e f g h i j")], BENCHMARK_SCHEMA
    )
    docs_df = make_corpus_df(
        spark,
        [(1, "x a b c um d e f g er h i j y"), (2, "a b c um um um d e f g h i j")],
    )
    report_df = find_contamination(docs_df, benchmark_df, slop=2).select(
        "doc_id", "hits", "near_hits", "n_near"
    )
    assert sorted(report_df.collect()) == [(1, [], [(1, 13)], 12), (2, [], [], 0)]
    assert [
        drop_contaminated(docs_df, benchmark_df, slop=slop).count() for slop in (0, 2)
    ] == [2, 1]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []),
            create_local_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    report_df = find_contamination(
        make_corpus_df(spark, [(1, "a b")]),
        create_local_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert report_df.select("n_words", "n_hit", "item_ids").collect() == [(2, 0, [])]
