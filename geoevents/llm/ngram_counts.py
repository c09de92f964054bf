"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with Spark.

Words are counted first and assigned ids by frequency. The highest-order n-grams are then counted from the
texts, and each lower order is derived from the distinct n-grams of the order above, with one shuffle per order.
No pruning is applied. Tasks pre-aggregate their counts and shuffle them as compressed blocks. Shards are
written through Spark, so failed or duplicate task attempts do not affect the output.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem
from geoevents.llm.arrays import hash_columns
from geoevents.llm.corpus import document_text
from geoevents.llm.count_shuffle import (
    SHARD_BLOCK_SCHEMA,
    CountShuffle,
    make_shard_block,
)
from geoevents.llm.hash_arrays import HashArray, as_matrix
from geoevents.llm.ngram_model import (
    FIRST_WORD_ID,
    START_ID,
    VOCABULARY_TABLE,
    MemoryMappedModel,
    NgramModel,
    tokenize_and_hash,
    save_model_metadata,
)
from geoevents.llm.words import limit_arrow_batch_size, iter_text_chunks

DEFAULT_ORDER = 3
TEXT_BYTES_PER_SHARD = 8 * 2**20
# Used when an order's counts are too sparse or irregular to give valid discount estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = DEFAULT_ORDER,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Count all n-grams of up to `order` tokens in the `text` column and write the model to a new `folder`.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended to each.
    A null or empty text yields only the end token, duplicate rows all count, and no other column is read.
    Empty input gives an empty model. Each task holds one shard, so `text_bytes_per_shard` bounds task
    memory. All executors must be able to read `folder`.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, folder)
    if order < 1:
        raise ValueError("order must be positive")
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    limit_arrow_batch_size(spark)
    texts = docs.select(document_text())
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_shards = max(
        math.ceil(text_bytes / text_bytes_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    model = NgramModel(fs.qualified(folder), uuid.uuid4().hex, order, num_shards)
    _write_vocabulary(model, texts)
    _write_ngrams(model, texts)
    model = _with_global_statistics(spark, model)
    save_model_metadata(spark, model)
    return model


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _write_vocabulary(model: NgramModel, texts: DataFrame) -> None:
    shuffle = CountShuffle(1, 1, model.shards, lambda keys: model.word_shards(keys[0]))
    shuffled_counts = shuffle.deliver(
        texts.mapInArrow(
            lambda batches: shuffle.send(_count_batch_words(batches)),
            SHARD_BLOCK_SCHEMA,
        )
    )
    _write_tables(
        model,
        {
            VOCABULARY_TABLE: shuffle.per_shard(
                shuffled_counts, partial(_build_vocabulary_shard, model)
            )
        },
    )


def _write_ngrams(model: NgramModel, texts: DataFrame) -> None:
    """Write all orders in one job. Each shuffle is read twice: to build its table and to derive the next lower order."""
    shuffles = {
        length: CountShuffle(
            length, model.statistics_kept(length), model.shards, model.ngram_shards
        )
        for length in range(model.order, 0, -1)
    }
    highest_order_shuffle = shuffles[model.order]
    tables = {}
    blocks = texts.mapInArrow(
        lambda batches: highest_order_shuffle.send(
            _extract_highest_order_ngrams(model, batches)
        ),
        SHARD_BLOCK_SCHEMA,
    )
    for length, shuffle in shuffles.items():
        shuffled_counts = shuffle.deliver(blocks)
        tables[length] = shuffle.per_shard(
            shuffled_counts, partial(_build_ngram_shard, length)
        )
        if length > 1:
            blocks = shuffle.per_shard(
                shuffled_counts,
                partial(_derive_lower_order_counts, shuffles[length - 1]),
            )
    _write_tables(model, tables)


def _write_tables(model: NgramModel, tables: dict[int, DataFrame]) -> None:
    """Write each shard's bytes to a separate file. The text writer only adds a trailing newline."""
    table_dfs = [
        shards.select(
            F.lit(table).alias("table"), "shard", F.col("block").cast("string")
        )
        for table, shards in tables.items()
    ]
    writer = reduce(DataFrame.union, table_dfs).write.partitionBy("table", "shard")
    writer.text(model.tables_folder(min(tables)), compression="none")
    model.make_available(table_dfs[0].sparkSession, min(tables))


def _with_global_statistics(spark: SparkSession, model: NgramModel) -> NgramModel:
    """Return a copy of the model with statistics aggregated across all shards."""
    shard_stats = spark.range(model.shards).mapInArrow(
        partial(_compute_shard_statistics, model), "table long, tally array<long>"
    )
    table_stats = shard_stats.groupBy("table").agg(
        F.array(*[F.sum(F.col("tally")[i]) for i in range(6)])
    )
    stats_by_table = dict(table_stats.collect())
    total, n_distinct, n_singletons, n_doubletons, *_ = stats_by_table[1]
    return replace(
        model,
        train_tokens=stats_by_table[VOCABULARY_TABLE][0],
        vocabulary_size=stats_by_table[VOCABULARY_TABLE][1],
        discounts=[
            list(estimate_discounts(stats_by_table[length][2:]))
            for length in range(1, model.order + 1)
        ],
        root=[
            0,
            total,
            n_singletons,
            n_doubletons,
            n_distinct - n_singletons - n_doubletons,
        ],
    )


def _compute_shard_statistics(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the total count, number of nonzero counts and counts-of-counts for 1 to 4, per table and shard."""
    mapped_model = MemoryMappedModel(model)
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for table in range(model.order + 1):
            counts = mapped_model.shard(table, shard).first_field()
            stats = [
                int(values.sum())
                for values in (counts, counts > 0, *(counts == k for k in (1, 2, 3, 4)))
            ]
            yield pa.record_batch({"table": [table], "tally": [stats]})


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            words, hashes = tokenize_and_hash(texts)
            yield as_matrix([hashes, np.append(np.bincount(words.codes), len(texts))])


def _extract_highest_order_ngrams(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    mapped_model = MemoryMappedModel(model)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], model.chunk_bytes()):
            tokens = mapped_model.tokens(texts)
            ids = as_matrix([tokens.ids])[0, tokens.codes]
            end_positions = np.flatnonzero(ids != START_ID)
            yield as_matrix(
                [
                    *(ids[end_positions - lag] for lag in reversed(range(model.order))),
                    np.ones_like(end_positions),
                ]
            )


def _build_vocabulary_shard(
    model: NgramModel, shard: int, records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign word ids interleaved across shards, most frequent first, because small ids compress well."""
    hashes, counts = records[:, np.lexsort(records)[::-1]]
    ids = FIRST_WORD_ID + shard + model.shards * np.arange(len(counts))
    if ids.max(initial=0) >= 2**32:
        raise OverflowError("a model holds about four billion distinct words at most")
    yield make_shard_block(
        shard,
        HashArray.build(
            hashes.astype(np.uint64), as_matrix([counts, ids]), np.uint64
        ).to_bytes(),
    )


def _build_ngram_shard(
    length: int, shard: int, records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield make_shard_block(
        shard,
        HashArray.build(
            hash_columns(records[:length]), records[length:], np.uint32
        ).to_bytes(),
    )


def _derive_lower_order_counts(
    shorter: CountShuffle, _: int, records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct n-gram's contribution to the `STATISTIC_FIELDS` of its context and its suffix.

    Suffixes use continuation counts (the number of distinct preceding words), so n-gram frequency is ignored.
    """
    ngrams = records[: shorter.keys + 1]
    counts = records[shorter.keys + 1]
    zeros = np.zeros_like(counts)
    contexts = [*ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    suffixes = [*ngrams[1:], counts > 0, zeros, zeros, zeros, zeros]
    for fields in (contexts, suffixes):
        yield from shorter.send([as_matrix(fields)])
