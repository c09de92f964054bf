"""Score texts with an interpolated modified Kneser-Ney model that is memory-mapped on the workers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.llm.corpus import unique_column_name, document_text
from geoevents.llm.ngram_model import (
    START_ID,
    VOCABULARY_TABLE,
    MemoryMappedModel,
    NgramModel,
    Tokens,
)
from geoevents.llm.words import limit_arrow_batch_size, iter_text_chunks

BASE_SMOOTHING = 0.1
SCORE_FIELD_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


def score_perplexity(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add `score`, each text's log10 probability under the model, and its per-token `perplexity`.

    Also adds `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score`, the log10 probability
    under a unigram baseline with additive smoothing of `BASE_SMOOTHING`.

    Each row is scored in full and independently, without a shuffle, so null ids and duplicate rows are allowed.
    A null or empty text is scored as only the end token. Existing columns with the five output names are
    overwritten; all others are preserved. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    for table in (VOCABULARY_TABLE, model.order):
        model.make_available(docs.sparkSession, table)

    @F.arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in SCORE_FIELD_TYPES.items()
        )
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapped_model = MemoryMappedModel(model)
        for texts in batches:
            chunks = iter_text_chunks(texts, model.chunk_bytes())
            yield pa.concat_arrays(
                [_score_texts(mapped_model, chunk) for _, chunk in chunks]
            )

    temp_col = unique_column_name(docs, "_scores")
    scored = docs.withColumn(temp_col, score_batches(document_text()))
    return scored.withColumns(
        {field: F.col(temp_col)[field] for field in SCORE_FIELD_TYPES}
    ).drop(temp_col)


def compute_token_probabilities(
    mapped_model: MemoryMappedModel, tokens: Tokens
) -> np.ndarray:
    """Return the probability of each token given its context. Values at start tokens are undefined.

    Each order is interpolated with the next lower order, and unigrams with a uniform distribution over
    the vocabulary plus one unknown word. An n-gram is also the context of the next token, so one lookup
    per token and order is enough.
    """
    model = mapped_model.model
    ids = tokens.ids[tokens.codes]
    probability = np.full(len(ids), 1 / (model.vocabulary_size + 1))
    stats = np.array(model.root)[:, None]
    for length, discounts in enumerate(model.discounts, 1):
        context_total = np.roll(stats[1], 1)
        backoff_mass = np.roll(np.dot(discounts, stats[2:]), 1)
        if length == 1:
            stats = mapped_model.statistics([tokens.ids]).take(tokens.codes, axis=1)
        else:
            stats = mapped_model.statistics(
                [np.roll(ids, lag) for lag in reversed(range(length))]
            )
        discounted_count = stats[0] - np.array([0, *discounts])[stats[0].clip(max=3)]
        probability = np.where(
            context_total > 0,
            (discounted_count + backoff_mass * probability) / context_total.clip(1),
            probability,
        )
    return probability


def _score_texts(
    mapped_model: MemoryMappedModel, texts: Sequence[bytes]
) -> pa.StructArray:
    model = mapped_model.model
    tokens = mapped_model.tokens(texts)
    is_scored = (tokens.ids != START_ID)[tokens.codes]

    def sum_per_text(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(np.where(is_scored, values, 0), tokens.offsets[:-1])

    smoothed_total = model.train_tokens + BASE_SMOOTHING * (model.vocabulary_size + 1)
    base_score = sum_per_text(
        np.log10((tokens.counts + BASE_SMOOTHING) / smoothed_total)[tokens.codes]
    )
    n_tokens = sum_per_text(1)
    n_known = sum_per_text((tokens.counts > 0)[tokens.codes])
    score = sum_per_text(np.log10(compute_token_probabilities(mapped_model, tokens)))
    return pa.StructArray.from_arrays(
        [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)],
        [*SCORE_FIELD_TYPES],
    )
