"""Storage format of an n-gram model, and worker-side lookup of words and n-grams.

The model folder contains `model.json` and one table per n-gram order, each sharded into sorted
hash arrays. Table 0 is the vocabulary, with each word's count and id. Table n stores the
`STATISTIC_FIELDS` of each n-gram, both as a prediction and as the context of higher-order n-grams.
The highest-order table stores only counts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from geoevents.filesystem import FileSystem
from geoevents.llm.arrays import (
    group_indices_by_label,
    hash_columns,
    lengths_to_offsets,
    ranges,
)
from geoevents.llm.hash_arrays import HashArray
from geoevents.llm.words import CHUNK_BYTES, TokenizedTexts, hash_words

VOCABULARY_TABLE = 0
# Id 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_WORD_ID = 1, 2
# Words never contain whitespace, so a newline is safe to use as the end token.
END_OF_TEXT = b"\n"
# An n-gram's count, the total count of its extensions, and the number of extensions with counts of 1, 2 and 3+.
STATISTIC_FIELDS = ("count", "total", "once", "twice", "more")
FOLLOWERS_PER_GROUP = 2**16
MAX_OPEN_SHARDS = 2**15
CHUNK_BYTES_PER_SHARD = 2**14


@dataclass(frozen=True)
class NgramModel:
    """A model's location and global statistics, small enough to serialize with every task.

    `discounts[n - 1]` holds the discounts for n-grams with counts of 1, 2 and 3+, and `root`
    holds the `STATISTIC_FIELDS` of the empty context.
    """

    folder: str
    name: str
    order: int
    shards: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: Sequence[Sequence[float]] = ()
    root: Sequence[int] = ()

    def tables_folder(self, table: int) -> str:
        """Return the folder containing `table`. Its name is unique, as Spark's file cache requires."""
        return f"{self.folder}/{'words' if table == VOCABULARY_TABLE else 'ngrams'}-{self.name}"

    def make_available(self, spark: SparkSession, table: int) -> None:
        """Distribute the table's folder to each executor, unless it is mounted and can be memory-mapped in place."""
        if not self.is_mounted():
            spark.sparkContext.addFile(self.tables_folder(table), recursive=True)

    def is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def statistics_kept(self, length: int) -> int:
        return 1 if length == self.order else len(STATISTIC_FIELDS)

    def chunk_bytes(self) -> int:
        """Return the maximum text bytes per lookup chunk, sized so that each shard lookup batches many tokens."""
        return max(CHUNK_BYTES, self.shards * CHUNK_BYTES_PER_SHARD)

    def word_shards(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % self.shards

    def ngram_shards(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Assign shards, co-locating n-grams with the same context in groups of at most `FOLLOWERS_PER_GROUP`."""
        return (
            hash_columns([*ngrams[:-1], ngrams[-1] // FOLLOWERS_PER_GROUP])
            % self.shards
        )


def save_model_metadata(spark: SparkSession, model: NgramModel) -> None:
    """Write `model.json`, which also serves as the model's completion marker."""
    FileSystem(spark, model.folder).write_text(
        f"{model.folder}/model.json", json.dumps(asdict(model))
    )


def open_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load model metadata from `folder`, which may differ from the original training location."""
    fs = FileSystem(spark, folder)
    metadata = fs.read_json(f"{folder}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"{folder} holds no finished model")
    return NgramModel(**{**metadata, "folder": fs.qualified(folder)})


class Tokens(NamedTuple):
    """Concatenated token sequences. Each text has `order - 1` start tokens, its words and an end token.

    Text `t` is `codes[offsets[t]:offsets[t + 1]]`. Codes index into `ids` and `counts`, which hold the
    vocabulary id and training count of each distinct token.
    """

    codes: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def tokenize_and_hash(texts: Sequence[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased, tokenized texts and their distinct word hashes, with the end token's hash appended."""
    words = TokenizedTexts([text.lower() for text in texts])
    return words, np.append(words.distinct_hashes(), hash_words([END_OF_TEXT]))


class MemoryMappedModel:
    """Per-task model reader. Shards are memory-mapped lazily instead of being loaded into memory."""

    def __init__(self, model: NgramModel) -> None:
        self.model = model
        self.shard = lru_cache(MAX_OPEN_SHARDS)(partial(_memory_map_shard, model))

    def tokens(self, texts: Sequence[bytes]) -> Tokens:
        words, hashes = tokenize_and_hash(texts)
        counts, ids = self._look_up(
            VOCABULARY_TABLE, self.model.word_shards(hashes), hashes, 2
        )
        end_code = len(hashes) - 1
        start_code = len(hashes)
        offsets = lengths_to_offsets(words.counts + self.model.order)
        codes = np.full(offsets[-1], start_code)
        codes[ranges(offsets[:-1] + self.model.order - 1, words.counts)] = words.codes
        codes[offsets[1:] - 1] = end_code
        return Tokens(codes, offsets, np.append(ids, START_ID), np.append(counts, 0))

    def statistics(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Look up the `STATISTIC_FIELDS` of n-grams, given as one array of word ids per position."""
        shard_ids = self.model.ngram_shards(ngrams)
        hashes = hash_columns(ngrams)
        return self._look_up(
            len(ngrams), shard_ids, hashes, self.model.statistics_kept(len(ngrams))
        )

    def _look_up(
        self, table: int, shard_ids: np.ndarray, hashes: np.ndarray, num_fields: int
    ) -> np.ndarray:
        values = np.empty((num_fields, len(hashes)), np.int64)
        for shard, indices in group_indices_by_label(shard_ids):
            values[:, indices] = self.shard(table, shard).look_up(
                hashes[indices], num_fields
            )
        return values


def _memory_map_shard(model: NgramModel, table: int, shard: int) -> HashArray:
    source_path = Path(model.tables_folder(table).removeprefix("file:"))
    local_path = (
        source_path if model.is_mounted() else Path(SparkFiles.get(source_path.name))
    )
    part_files = list((local_path / f"table={table}" / f"shard={shard}").glob("part-*"))
    if len(part_files) != 1:
        raise FileNotFoundError(
            f"shard {shard} of table {table} is missing from {local_path}"
        )
    return HashArray.memory_map(str(part_files[0]))
