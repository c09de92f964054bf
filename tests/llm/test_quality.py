from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoevents.llm import attention
from geoevents.llm.attention import Bags, GatedAttention, TrainingConfig
from geoevents.llm.passages import NUM_FEATURES, PASSAGE_WORDS, extract_passage_features
from geoevents.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from geoevents.workspace import create_local_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=300)


def page(doc_id):
    """Return an eight-passage text and the index of its synthetic spam passage (None for even IDs)."""
    passages = [generate_text((doc_id, i), PASSAGE_WORDS) for i in range(8)]
    spam_index = random.Random(doc_id).randrange(8) if doc_id % 2 else None
    if spam_index is not None:
        passages[spam_index] = passages[spam_index].upper().replace(" ", "!! ")
    return " ".join(passages), spam_index


@pytest.fixture(scope="module")
def pages(spark):
    return make_corpus_df(spark, [(doc_id, page(doc_id)[0]) for doc_id in range(300)])


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(pages, labels):
    return fit_quality_model(pages, labels, training=FAST_TRAINING_CONFIG)


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "TERMS", 7)
    rng = np.random.default_rng(0)
    network = GatedAttention(5, TrainingConfig(hidden_units=4, attention_units=3))
    network.weights = {
        name: rng.normal(size=weights.shape)
        for name, weights in network.weights.items()
    }
    bags = Bags(
        rng.normal(size=(8, 5)), rng.integers(1, 7, (8, 3)), np.array([1, 3, 4])
    )
    labels = np.array([1.0, 0.0, 1.0])

    def compute_perturbed_loss(name, index, delta):
        network.weights[name][index] += delta
        score = network.forward(bags).score
        network.weights[name][index] -= delta
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in network.gradients(bags, labels).items():
        for index in np.ndindex(gradient.shape):
            numerical_gradient = (
                compute_perturbed_loss(name, index, 1e-6)
                - compute_perturbed_loss(name, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_attention_identifies_spam_passage_in_held_out_pages(pages, model):
    held_out = score_quality(pages.filter("doc_id >= 200"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in held_out])
        >= 0.95
    )
    assert (
        np.mean(
            [
                np.argmax(row.attention) == page(row.doc_id)[1]
                for row in held_out
                if row.doc_id % 2
            ]
        )
        >= 0.9
    )


def test_passage_features_are_independent_of_batching():
    texts = [b"a a a", b"", b" a a a\n", page(1)[0].encode(), b"a"]
    unbatched_features = map(
        np.concatenate, zip(*[extract_passage_features([text]) for text in texts])
    )
    assert all(map(np.array_equal, extract_passage_features(texts), unbatched_features))


def test_encoder_learns_single_word_signal():
    labels = np.arange(800) % 2
    texts = [
        f"{generate_text(i, 90)} {'tomato' if label else 'casino'} {generate_text(-i, 90)}"
        for i, label in enumerate(labels)
    ]
    train_bags, held_out_bags = (
        extract_passage_features([text.encode() for text in split])
        for split in (texts[:600], texts[600:])
    )
    network = GatedAttention(NUM_FEATURES, FAST_TRAINING_CONFIG)
    network.fit(train_bags, labels[:600])
    assert np.mean(network.forward(held_out_bags).score.round() == labels[600:]) >= 0.9


def test_training_sample_is_bounded_and_ignores_partitioning_and_unusable_labels(
    spark, pages, labels, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        GatedAttention, "fit", lambda _, bags, targets: samples.append((*bags, targets))
    )
    unusable_labels_df = create_local_df(
        spark, [(None, 1), (250, None), (251, 7), (999, 0), (0, 1)], LABELS_SCHEMA
    )
    fit_quality_model(pages, labels, max_documents=50, max_passages=325)
    duplicated_pages_df = with_conflicting_columns(pages.union(pages).repartition(5))
    fit_quality_model(
        duplicated_pages_df,
        labels.union(unusable_labels_df),
        max_documents=50,
        max_passages=325,
    )
    fit_quality_model(pages, labels, max_documents=30)
    assert [len(targets) for *_, targets in samples] == [40, 40, 30]
    assert all(map(np.array_equal, samples[0], samples[1]))


def test_edge_case_rows(spark, model):
    trailing_spam_text = f"{generate_text('long', 40 * PASSAGE_WORDS)} {page(0)[0].upper().replace(' ', '!! ')}"
    rows = [
        (1, None),
        (2, ""),
        (3, page(0)[0]),
        (3, page(0)[0]),
        (4, trailing_spam_text),
        (None, page(0)[0]),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*rows, (5, "x" * 3_000_000)])
    ).withColumn("score", F.lit("old"))
    scored_rows = (
        score_quality(docs_df, model).orderBy(F.asc_nulls_last("doc_id")).collect()
    )
    (
        null_text_score,
        empty_score,
        clean_score,
        duplicate_score,
        spam_score,
        one_word_score,
        null_id_score,
    ) = [row.score for row in scored_rows]
    assert (
        0 <= null_text_score == pytest.approx(empty_score) and 0 <= one_word_score <= 1
    )
    assert spam_score < 0.5 < clean_score and [
        duplicate_score,
        null_id_score,
    ] == pytest.approx([clean_score, clean_score])
    assert_conflicting_columns_preserved(scored_rows)

    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.score >= 0.5 for row in scored_rows
    )


def test_empty_tables(spark, pages, labels):
    untrained_model = fit_quality_model(
        pages, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert {row.score for row in score_quality(pages, untrained_model).collect()} == {
        0.5
    }
    assert (
        score_quality(
            make_corpus_df(spark, []),
            fit_quality_model(make_corpus_df(spark, []), labels),
        ).collect()
        == []
    )
