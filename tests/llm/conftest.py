from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from geoevents.llm import corpus
from tests.llm.corpora import many_partitions


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the query plans used for large data by disabling broadcasts and shuffle partition coalescing."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    with many_partitions(spark):
        yield
