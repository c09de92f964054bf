"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.workspace import create_local_df

# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMN_NAMES = """
    doc variant span start stop ranges fingerprint count first name path tokens leaf draw key stack at point
    range term segment size row identity component a.b _cuts _runs _plan _scores _quality _surplus _winner
    _contaminated
""".split()


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (`doc_id`, `text`) rows with the given number of partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES if name not in but}
    )


def assert_conflicting_columns_preserved(
    rows: Sequence, but: Sequence[str] = ()
) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in but
    )


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))

    def random_word() -> str:
        word_rng = random.Random(rng.randrange(vocabulary))
        syllables = range(word_rng.randint(1, 4))
        return "".join(
            word_rng.choice("bdfgklmnprst") + word_rng.choice("aeiou")
            for _ in syllables
        )

    return " ".join(
        random_word() + ("." if i == n_words - 1 or rng.random() < 0.12 else "")
        for i in range(n_words)
    )


def split_ascii_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@contextmanager
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE partition coalescing and automatic broadcast joins to simulate large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
