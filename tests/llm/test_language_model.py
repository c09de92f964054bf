from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from geoevents.llm import count_shuffle, ngram_model
from geoevents.llm.hash_arrays import (
    HashArray,
    as_matrix,
    compress_records,
    decompress_records,
)
from geoevents.llm.ngram_counts import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_ngram_model,
)
from geoevents.llm.ngram_model import MemoryMappedModel, open_ngram_model
from geoevents.llm.perplexity import score_perplexity, compute_token_probabilities
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import ReferenceKneserNeyModel


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def assert_scores_match(spark, model, train_texts, texts):
    reference = ReferenceKneserNeyModel(train_texts, model.order)
    scored_df = score_perplexity(make_corpus_df(spark, enumerate(texts)), model)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_same_rows(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect(),
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order):
    # Split every context across shards, and force repeated partial aggregation and a multi-stage shuffle.
    monkeypatch.setattr(ngram_model, "FOLLOWERS_PER_GROUP", 4)
    monkeypatch.setattr(count_shuffle, "RECORDS_AT_ONCE", 20)
    monkeypatch.setattr(count_shuffle, "MAX_DESTINATIONS", 3)
    train_texts = generate_zipf_texts(1, 200)
    model = train_ngram_model(
        make_corpus_df(spark, enumerate(train_texts)),
        str(tmp_path),
        order,
        text_bytes_per_shard=1250,
    )
    assert model.shards > 9
    assert list(model.discounts[-1]) != list(FALLBACK_DISCOUNTS)
    assert_scores_match(
        spark, model, train_texts, train_texts[:20] + generate_zipf_texts(2, 30)
    )


def test_saved_model_is_normalized_and_prefers_training_word_order(spark, tmp_path):
    texts = [*generate_zipf_texts(3, 100), *["the cat sat on the mat"] * 3]
    train_ngram_model(
        make_corpus_df(spark, enumerate(texts)), str(tmp_path / "a model #1")
    )
    mmap_model = MemoryMappedModel(
        open_ngram_model(spark, str(tmp_path / "a model #1"))
    )
    next_words = [*{word for text in texts for word in text.split()}, "unknown", ""]
    for context in ("", "w1", "w1 w2", "the cat", "never seen"):
        tokens = mmap_model.tokens(
            [f"{context} {next_word}".encode() for next_word in next_words]
        )
        next_word_positions = tokens.offsets[:-1] + 2 + len(context.split())
        assert compute_token_probabilities(mmap_model, tokens)[
            next_word_positions
        ].sum() == pytest.approx(1)

    docs_df = make_corpus_df(
        spark, [(1, "the cat sat on the mat"), (2, "mat the on sat cat the")]
    )
    in_order, shuffled = (
        score_perplexity(docs_df, mmap_model.model).orderBy("doc_id").collect()
    )
    assert in_order.perplexity == pytest.approx(10 ** (-in_order.score / 7))
    assert 10 * in_order.perplexity < shuffled.perplexity


def test_scores_with_model_on_unmounted_filesystem(spark, tmp_path):
    mount_link_key = "fs.viewfs.mounttable.models.link./store"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_link_key, tmp_path.as_uri())
    train_texts = generate_zipf_texts(4, 30)
    model = train_ngram_model(
        make_corpus_df(spark, enumerate(train_texts)), "viewfs://models/store/trigrams"
    )
    assert not model.is_mounted()
    assert_scores_match(spark, model, train_texts, generate_zipf_texts(5, 10))


def test_edge_case_rows(spark, tmp_path):
    long_text = generate_text("long", 500, vocabulary=50) * 1000
    rows = [
        (1, None),
        (2, ""),
        (None, "É a\x0bB"),
        (3, "é A b"),
        (3, "é A b"),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    texts = [text for _, text in rows]
    model = train_ngram_model(docs_df, str(tmp_path))
    assert_scores_match(spark, model, texts, [*texts, "all new words"])
    assert_conflicting_columns_preserved(score_perplexity(docs_df, model).collect())
    assert score_perplexity(make_corpus_df(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        train_ngram_model(docs_df, str(tmp_path))


def test_model_trained_on_empty_corpus(spark, tmp_path):
    assert_scores_match(
        spark,
        train_ngram_model(make_corpus_df(spark, []), str(tmp_path)),
        [],
        ["a b", None],
    )


def test_discounts_match_closed_form():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 90, 1])
        == FALLBACK_DISCOUNTS
    )


@given(
    st.lists(
        st.tuples(*[st.integers(0, 3) | st.integers(0, 2**64 - 1)] * 3), min_size=1
    )
)
def test_record_compression_round_trip(records):
    matrix = as_matrix(np.array(records, np.uint64).T)
    assert np.array_equal(decompress_records(compress_records(matrix)), matrix)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_memory_mapped_hash_array_finds_only_stored_keys(tmp_path: Path, size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=size + 500, dtype=np.uint64)
    values = rng.integers(1, 70_000, (2, size))
    (tmp_path / "shard").write_bytes(
        HashArray.build(hashes[:size], values, np.uint32).to_bytes()
    )
    actual = HashArray.memory_map(str(tmp_path / "shard")).look_up(hashes, 2)
    assert np.array_equal(actual, np.pad(values, [(0, 0), (0, 500)]))
