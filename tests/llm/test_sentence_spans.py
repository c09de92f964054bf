from __future__ import annotations

import itertools
import random
import re

import pytest

from geoevents.llm.sentence_spans import MinSpanSize, remove_repeated_spans
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, min_size):
    """Yield deduplicated texts by comparing every sentence span that meets ``min_size`` with all earlier spans."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences = re.findall(r"\S[^\n]*?(?:[.!?](?!\S)|(?=\s*\n)|\Z)\s*", text)
        removed_indices = set()
        for start, stop in itertools.combinations(range(len(sentences) + 1), 2):
            span = tuple(tuple(sentence.split()) for sentence in sentences[start:stop])
            word_count = sum(map(len, span))
            if word_count >= min_size.words_alone or (
                len(span) >= min_size.sentences and word_count >= min_size.words
            ):
                if span in seen:
                    removed_indices.update(range(start, stop))
                seen.add(span)
        yield doc_id, "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )


@pytest.mark.parametrize(
    "size", [MinSpanSize(3, 1, 99), MinSpanSize(3, 8, 11), MinSpanSize(2, 6, 4)]
)
def test_matches_brute_force(spark, as_if_large, size):
    rng = random.Random(1)
    sentences = [
        "Oui.",
        "Ça va?",
        "No way!",
        "One two three.",
        "A b c d e f.",
        "v1.2 is out.",
    ]

    def make_random_text():
        return "".join(
            rng.choice(sentences) + rng.choice([" ", "  ", "\n"])
            for _ in range(rng.randrange(12))
        )

    rows = [(doc_id, make_random_text()) for doc_id in range(120)]
    result = remove_repeated_spans(make_corpus_df(spark, rows), size).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in result], brute_force(rows, size)
    )
    assert 0 < sum(bool(row.removed_spans) for row in result) < len(rows)


def test_removes_passage_starting_mid_sentence_from_all_but_first_document(spark):
    passage = generate_text("passage", 60)
    rows = [
        (i, f"{generate_text(i, 40)} Quote {i}: {passage} End {i}.") for i in range(300)
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_spans(make_corpus_df(spark, rows)).collect()
    }
    complete_sentences = passage.split(". ", 1)[1] + " "
    assert result[0].text == rows[0][1] and result[0].removed_spans == []
    for doc_id, text in rows[1:]:
        assert result[doc_id].text == text.replace(complete_sentences, "")
        assert [text[start:stop] for start, stop in result[doc_id].removed_spans] == [
            complete_sentences
        ]


def test_edge_case_rows(spark):
    shared_text = generate_text("shared", 30)
    long_text = generate_text("long", 400_000, vocabulary=300)
    cases = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, " \n", " \n"),
            (4, "Yes. No. Yes.", "Yes. No. Yes."),
        ],
        *[
            (5, "Yes. No. Yes.", "Yes. No. Yes."),
            (6, shared_text, shared_text),
            (6, shared_text, shared_text),
            (None, shared_text, ""),
        ],
        *[(7, f" {shared_text}\nÉté.", " Été."), (7, "Other.", "Other.")],
        *[(8, f"{long_text} {long_text}", f"{long_text} ")],
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [case[:2] for case in cases])
    )
    result = remove_repeated_spans(docs_df).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_corpus(spark):
    assert remove_repeated_spans(make_corpus_df(spark, [])).collect() == []
