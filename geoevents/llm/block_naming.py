"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns identical blocks the same integer ID (`name`).
Adjacent IDs are then paired and each distinct pair gets a new ID, level by level, until every document has
one content ID (`identity`). IDs come from comparing content rather than hashing it, so different texts
cannot collide. The text is shuffled once; each later level shuffles a few integers per block, about half
as many as the previous level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.llm.corpus import join_as_struct, document_text, temp_directory
from geoevents.llm.words import (
    BATCH_BYTES,
    WHITESPACE,
    limit_arrow_batch_size,
    iter_text_chunks,
)
from geoevents.workspace import materialize, materialize_with_metrics

BLOCK_BYTES = 1024
NO_BLOCK_ID = -1
WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
# Each row is a document or a block, with `ticket` as its surrogate key. Documents list their blocks in `tickets`.
BLOCK_ROWS_SCHEMA = (
    "ticket long, doc_id long, text_sha256 string, tickets array<long>, block binary"
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest ID), `group_size`, `kept`
    and `text_sha256`, a digest of the normalized text that is not used for grouping.

    Null text is treated as empty, and empty texts form one group. Longer texts just need more levels.
    Exactly one row per group is kept, even among fully duplicate rows. A row with a null ID is kept only if
    all IDs in its group are null. Other columns are ignored, and an empty corpus returns no rows.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    split_blocks = partial(
        _split_into_blocks,
        block_bytes,
        to_arrow_schema(StructType.fromDDL(BLOCK_ROWS_SCHEMA)),
    )
    with temp_directory(spark) as temp_dir:
        # Surrogate keys depend on row order, so write them to storage before anything uses them.
        texts = docs.select(F.col("doc_id").cast("long"), document_text())
        texts.mapInArrow(split_blocks, BLOCK_ROWS_SCHEMA).write.parquet(
            f"{temp_dir}/pieces", compression="zstd"
        )
        staged_rows = spark.read.schema(BLOCK_ROWS_SCHEMA).parquet(f"{temp_dir}/pieces")
        doc_rows = (
            staged_rows.where("text_sha256 IS NOT NULL")
            .drop("block")
            .withColumnRenamed("ticket", "row")
        )
        doc_rows = materialize(doc_rows)
        block_ids = materialize(
            _assign_block_ids(staged_rows.where("text_sha256 IS NULL"))
        )

    blocks = doc_rows.selectExpr(
        "row", "size(tickets) AS length", "posexplode(tickets) AS (position, ticket)"
    )
    content_ids = _reduce_to_content_ids(
        blocks.join(block_ids, "ticket").drop("ticket")
    )
    members = materialize(doc_rows.drop("tickets").join(content_ids, "row"))
    groups = members.groupBy("identity").agg(
        F.count("*").alias("size"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"),
    )
    return join_as_struct(
        members, groups.where("size > 1"), "copies", {"identity": F.col("identity")}
    ).selectExpr(
        "doc_id",
        "coalesce(copies.first.doc_id, doc_id) AS keep_id",
        "coalesce(copies.size, 1) AS group_size",
        "coalesce(copies.first.row = row, true) AS kept",
        "text_sha256",
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Sort blocks by content and use the smallest surrogate key among identical blocks as their ID.

    A block has one surrogate key per chunk it appears in, regardless of how many documents contain it.
    """
    return blocks.select(
        "ticket", F.min("ticket").over(Window.partitionBy("block")).alias("name")
    )


def _reduce_to_content_ids(ids: DataFrame) -> DataFrame:
    """Reduce each `row`'s sequence of `length` IDs pairwise until one pair remains. That pair and its level
    form the row's content ID (`identity`), and the row is excluded from later levels.
    """
    finished_dfs = []
    for level in count():
        pairs, metrics = materialize_with_metrics(
            _pair_adjacent_ids(ids), unfinished=F.count_if(F.col("length") > 1)
        )
        content_id = F.struct(F.lit(level).alias("level"), "left", "right").alias(
            "identity"
        )
        finished_dfs.append(pairs.where("length = 1").select("row", content_id))
        if not metrics["unfinished"]:
            return reduce(DataFrame.unionByName, finished_dfs)
        ids = _assign_pair_ids(pairs.where("length > 1"))


def _assign_pair_ids(pairs: DataFrame) -> DataFrame:
    """Replace `left` and `right` with `name`, a unique ID assigned over the sorted distinct pairs."""
    distinct_pairs = (
        pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    )
    pair_ids = materialize(
        distinct_pairs.withColumn("name", F.monotonically_increasing_id())
    )
    return pairs.join(pair_ids, ["left", "right"]).drop("left", "right")


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Pair each ID at an even position (`left`) with the next one (`right`)."""
    group_cols = [
        F.shiftright("position", 1).alias("pair"),
        F.shiftright(F.col("length") + 1, 1).alias("length"),
    ]
    agg_exprs = [
        F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(
                NO_BLOCK_ID
            )
        ).alias(side)
        for parity, side in enumerate(("left", "right"))
    ]
    return (
        ids.groupBy("row", *group_cols)
        .agg(*agg_exprs)
        .withColumnRenamed("pair", "position")
    )


def _normalize_whitespace(text: bytes) -> bytes:
    text = text.translate(WHITESPACE_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _split_into_blocks(
    block_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per document and per distinct block in a chunk, each with a surrogate key unique across tasks."""
    key_counter = count(TaskContext.get().partitionId() << 36)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], BATCH_BYTES):
            block_keys, records = {}, []
            for doc_id, text in zip(
                batch["doc_id"][row_slice].to_pylist(),
                map(_normalize_whitespace, texts),
            ):
                blocks = [
                    text[offset : offset + block_bytes]
                    for offset in range(0, len(text) or 1, block_bytes)
                ]
                records.append(
                    {
                        "ticket": next(key_counter),
                        "doc_id": doc_id,
                        "text_sha256": hashlib.sha256(text).hexdigest(),
                        "tickets": [
                            block_keys.setdefault(block, next(key_counter))
                            for block in blocks
                        ],
                    }
                )
            records += [
                {"ticket": key, "block": block} for block, key in block_keys.items()
            ]
            yield pa.RecordBatch.from_pylist(records, schema)
