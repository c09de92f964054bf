"""Sparse feature vectors with one dimension per distinct value of a free-text column."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoevents.workspace import materialize_with_metrics, apply_join_hint


def index_column_values(
    df: DataFrame, column: str, train_df: DataFrame
) -> tuple[DataFrame, int]:
    """Add `value_no`, each value's index in the sorted vocabulary of `train_df`; also return the vocabulary size.

    Indexing runs in a single task, which is acceptable as a fitted model holds one coefficient per value anyway.
    """
    index = F.row_number().over(Window.orderBy(column)) - 1
    vocab, metrics = materialize_with_metrics(
        train_df.select(column).dropna().distinct().withColumn("value_no", index)
    )
    return (
        df.join(apply_join_hint(vocab, metrics["row_count"]), column, "left"),
        metrics["row_count"],
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values.

    A JSON round trip is the only way to construct one without a Python UDF.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *[field.alias(name) for name, field in fields.items()]
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]
