from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import pytest

from geoevents.llm.block_naming import find_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_corpus_df, generate_text, with_conflicting_columns


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_distinguishes_all_short_texts_over_small_alphabet(
    spark, as_if_large, block_bytes
):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("ab ", repeat=length)
    ]
    rows = list(enumerate(texts + texts[::5]))
    assert_same_rows(
        find_exact_duplicates(make_corpus_df(spark, rows), block_bytes).collect(),
        brute_force(rows),
    )


def test_edge_case_rows(spark):
    long_text = generate_text("long", 20_000)
    rows = [
        *[(5, None), (4, ""), (6, " "), (7, "\t\r\n\x0b\x0c")],
        *[
            (1, "é a"),
            (1, "é a"),
            (None, "é \n a"),
            (2, "é\N{NO-BREAK SPACE}a"),
            (3, "é a "),
            (3, "É a"),
        ],
        *[(None, "no id"), (None, "no  id"), (-9, "a\x00"), (-8, "a")],
        *[
            (10, long_text),
            (9, long_text.replace(" ", "  ")),
            (11, long_text + "x"),
            (12, long_text[:-1]),
        ],
    ]
    assert_same_rows(
        find_exact_duplicates(
            with_conflicting_columns(make_corpus_df(spark, rows))
        ).collect(),
        brute_force(rows),
    )


def test_empty_corpus(spark):
    assert find_exact_duplicates(make_corpus_df(spark, [])).collect() == []
