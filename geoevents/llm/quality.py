"""Score document quality with attention-based multiple instance learning over passages.

Each document is a bag of passages with one label, so the model learns which passages matter: a spam
paragraph can lower a page's score while a footer is ignored. Features are extracted on the executors. A small
network is trained on a bounded sample of labelled documents, and then scores the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geoevents.llm.arrays import lengths_to_offsets
from geoevents.llm.attention import Bags, GatedAttention, TrainingConfig
from geoevents.llm.corpus import select_keyed_texts, unique_column_name, document_text
from geoevents.llm.passages import NUM_FEATURES, PASSAGE_WORDS, extract_passage_features
from geoevents.llm.words import limit_arrow_batch_size, iter_text_chunks
from geoevents.workspace import materialize, apply_join_hint

MAX_TRAINING_DOCUMENTS = 12_000
MAX_TRAINING_PASSAGES = 120_000
QUALITY_THRESHOLD = 0.5
EXAMPLE_SCHEMA = (
    "draw long, variant long, target double, size long, features binary, terms binary"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    training: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Train a quality classifier from `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    The model is fitted on a seeded sample of at most `max_documents` whole documents, with at most
    `max_passages` passages of about 250 bytes each. Only this sample is collected to the driver.

    Labels with a null id, no matching document or a value other than 0 or 1 are ignored. Multiple labels for
    an id are averaged, and documents are deduplicated. With no valid labels, every text scores 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", F.col("quality").try_cast("double")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    hashed_targets = targets.withColumn(
        "draw", F.xxhash64(F.lit(training.seed), "doc_id")
    )
    sampled_targets = apply_join_hint(
        hashed_targets.orderBy("draw").limit(max_documents), max_documents
    )
    featurized = (
        select_keyed_texts(docs)
        .join(sampled_targets, "doc_id")
        .mapInArrow(_featurize_examples, EXAMPLE_SCHEMA)
    )

    model = GatedAttention(NUM_FEATURES, training)
    if sample := _sample_training_examples(featurized, max_documents, max_passages):
        instances = np.frombuffer(
            b"".join(example.features for example in sample), np.float16
        )
        terms = np.frombuffer(b"".join(example.terms for example in sample), np.uint16)
        sizes = np.array([example.size for example in sample])
        bags = Bags(
            instances.reshape(-1, NUM_FEATURES), terms.reshape(-1, PASSAGE_WORDS), sizes
        )
        model.fit(bags, np.array([example.target for example in sample]))
    return model


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add `score`, the probability that a text is good, and `attention`, the weight of each passage.

    A score depends only on the row's full text, so null ids and duplicate rows are allowed. A null or
    empty text is treated as one empty passage. Existing `score` and `attention` columns are overwritten;
    all others are preserved. Empty input gives empty output.
    """
    temp_col = unique_column_name(docs, "_quality")
    scored = docs.withColumn(temp_col, _predict_quality(docs.sparkSession, model))
    return scored.withColumns(
        {field: F.col(temp_col)[field] for field in ("score", "attention")}
    ).drop(temp_col)


def filter_by_quality_score(
    docs: DataFrame, model: GatedAttention, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, without adding columns."""
    return docs.filter(_predict_quality(docs.sparkSession, model)["score"] >= threshold)


def _sample_training_examples(
    featurized: DataFrame, max_documents: int, max_passages: int
) -> list[Row]:
    """Collect deduplicated examples in seeded hash order, up to `max_documents` and `max_passages`."""
    examples = materialize(
        featurized.filter(F.col("size") <= max_passages).dropDuplicates(
            ["draw", "variant"]
        )
    )
    sort_key = F.array("draw", "variant")
    candidates = (
        examples.select(sort_key.alias("place"), "size")
        .orderBy("place")
        .take(max_documents)
    )
    sample_size = np.searchsorted(
        np.cumsum([example.size for example in candidates]), max_passages, "right"
    )
    if not sample_size:
        return []
    return sorted(
        examples.filter(sort_key <= F.lit(candidates[sample_size - 1].place)).collect()
    )


def _predict_quality(spark: SparkSession, model: GatedAttention) -> Column:
    limit_arrow_batch_size(spark)

    @F.arrow_udf("score double, attention array<float>")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for _, chunk in iter_text_chunks(texts):
            bags = extract_passage_features(chunk)
            result = model.forward(bags)
            attention = pa.ListArray.from_arrays(
                lengths_to_offsets(bags.sizes), result.attention.astype(np.float32)
            )
            predictions.append(
                pa.StructArray.from_arrays(
                    [result.score, attention], ["score", "attention"]
                )
            )
        return pa.concat_arrays(predictions)

    return predict(document_text())


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            *matrices, sizes = extract_passage_features(texts)
            features, terms = (
                [
                    bag.tobytes()
                    for bag in np.split(matrix, lengths_to_offsets(sizes)[1:-1])
                ]
                for matrix in matrices
            )
            passthrough_columns = {
                name: batch[name][rows] for name in ("draw", "variant", "target")
            }
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    "size": sizes,
                    "features": features,
                    "terms": terms,
                }
            )
