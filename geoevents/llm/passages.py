"""Split texts into passages and extract numeric features that do not require a language model."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from geoevents.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    parent_indices,
    ranges,
    duplicate_mask,
)
from geoevents.llm.attention import TERMS, Bags
from geoevents.llm.words import TokenizedTexts

PASSAGE_WORDS = 64
WORD_LENGTH_BINS = 16
# Each entry defines one byte class. Unlisted bytes fall into a final catch-all class.
BYTE_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase,
    string.digits,
    *" \n",
    *string.punctuation,
)
BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
NUM_REPETITION_FEATURES = 3
NUM_FEATURES = len(BYTE_CLASSES) + 1 + WORD_LENGTH_BINS + NUM_REPETITION_FEATURES + 1


def extract_passage_features(texts: Sequence[bytes]) -> Bags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and featurize them.

    An empty text yields one passage. A passage's terms are its distinct words, hashed. Its features are the square
    roots of its byte class and word length proportions, repetition rates, and word count relative to `PASSAGE_WORDS`.
    """
    words = TokenizedTexts(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passage_counts)
    text_idx = parent_indices(words.counts)
    passage_idx = (
        passage_offsets[text_idx]
        + ranges(0, words.counts) * passage_counts[text_idx] // words.counts[text_idx]
    )
    word_counts = np.bincount(passage_idx, minlength=passage_offsets[-1])

    byte_offsets = np.append(words.starts, len(words.data))[
        lengths_to_offsets(word_counts)
    ]
    byte_offsets[passage_offsets] = words.text_offsets
    byte_classes = np.frombuffer(words.data.translate(BYTE_TO_CLASS), np.uint8)

    hashes = words.distinct_hashes()[words.codes]
    lagged_hashes = [
        np.where(ranges(0, words.counts) < lag, 0, np.roll(hashes, lag))
        for lag in (1, 2)
    ]
    seen_in_passage = duplicate_mask(passage_idx << 32 | words.codes)
    repetition_masks = (
        hashes == lagged_hashes[0],
        seen_in_passage,
        duplicate_mask(hash_columns([text_idx, hashes, *lagged_hashes])),
    )
    terms = np.zeros((len(word_counts), PASSAGE_WORDS), np.uint16)
    terms[passage_idx, ranges(0, word_counts)] = np.where(
        seen_in_passage, 0, 1 + hashes % (TERMS - 1)
    )
    proportions = [
        _class_proportions(np.diff(byte_offsets), byte_classes, len(BYTE_CLASSES) + 1),
        _class_proportions(
            word_counts,
            (words.stops - words.starts).clip(max=WORD_LENGTH_BINS) - 1,
            WORD_LENGTH_BINS,
        ),
        *[_class_proportions(word_counts, mask, 2)[:, 1] for mask in repetition_masks],
        word_counts / PASSAGE_WORDS,
    ]
    return Bags(
        np.sqrt(np.column_stack(proportions)).astype(np.float16), terms, passage_counts
    )


def _class_proportions(
    lengths: np.ndarray, class_ids: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the proportion of each class in each list, given the list lengths and their concatenated class ids."""
    flat_indices = np.repeat(np.arange(len(lengths)) * num_classes, lengths)
    flat_indices += class_ids
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]
