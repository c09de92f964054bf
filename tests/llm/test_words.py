from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from geoevents.llm.arrays import duplicate_mask, argsort_with_run_starts
from geoevents.llm.words import TokenizedTexts, iter_text_chunks

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab é\n\x0b\x1c\N{NO-BREAK SPACE}"))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_chunks_contain_each_text_exactly_once_without_splitting(texts, chunk_size):
    chunks = list(iter_text_chunks(pa.array(texts, pa.string()), chunk_size))
    assert [text for row_slice, _ in chunks for text in texts[row_slice]] == texts
    assert [text.decode() for _, chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenizes_on_ascii_whitespace(texts):
    encoded = [(text or "").encode() for text in texts]
    tokenized = TokenizedTexts(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in encoded]
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == expected
    assert [
        tokenized.data[start:stop]
        for start, stop in zip(tokenized.starts, tokenized.stops)
    ] == expected


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**32 - 1])] * 4)))
def test_argsort_run_starts_select_distinct_keys_in_order(keys):
    order, starts = argsort_with_run_starts(np.array(keys, np.uint32).reshape(-1, 4).T)
    assert [keys[i] for i in order] == sorted(keys)
    assert [keys[i] for i in order[starts]] == sorted(set(keys))


@given(st.lists(st.integers(0, 5)))
def test_duplicate_mask_flags_all_but_first_occurrence(values):
    assert duplicate_mask(np.array(values)).tolist() == [
        value in values[:i] for i, value in enumerate(values)
    ]
