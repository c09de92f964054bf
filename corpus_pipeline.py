"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one, and all but the last preserve their input columns.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. Nulls, empty and long
texts, ties, duplicate rows and extra columns are handled as documented by each stage's operator. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.llm import recipe
from geoevents.llm.corpus import unique_column_name
from geoevents.llm.decontamination import drop_contaminated
from geoevents.llm.mixing import mix_sources
from geoevents.llm.quality import filter_by_quality_score
from geoevents.llm.simhash import drop_near_duplicates
from geoevents.llm.winnowing import remove_repeated_lines
from geoevents.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled ones. Without labels, keep all."""
    return filter_by_quality_score(docs, recipe.train_quality_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines. Update `n_chars` for edited documents and drop those left blank."""
    removed_lines_col = unique_column_name(docs, "removed_lines")
    is_edited = F.size(removed_lines_col) > 0
    deduplicated = remove_repeated_lines(
        docs, output=removed_lines_col, short_runs=recipe.SHORT_RUNS
    )
    deduplicated = deduplicated.filter(~is_edited | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn(
            "n_chars", F.when(is_edited, F.length("text")).otherwise(F.col("n_chars"))
        )
    return deduplicated.drop(removed_lines_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target weights, adding `epoch` and `n_tokens`."""
    return mix_sources(docs, recipe.build_target_mixture())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = recipe.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = new_scratch_path(spark, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
