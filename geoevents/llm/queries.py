"""Predefined queries, each applying one operator to a full input table with the settings in `recipe`.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url), each stored as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.llm import recipe
from geoevents.llm.block_naming import find_exact_duplicates
from geoevents.llm.corpus import total_length
from geoevents.llm.decontamination import find_contamination
from geoevents.llm.mixing import mix_sources
from geoevents.llm.ngram_counts import train_ngram_model
from geoevents.llm.perplexity import score_perplexity
from geoevents.llm.quality import QUALITY_THRESHOLD, score_quality
from geoevents.llm.recipe import read_documents, read_table
from geoevents.llm.sentence_spans import remove_repeated_spans
from geoevents.llm.simhash import find_near_duplicates
from geoevents.llm.url_rules import apply_url_rules
from geoevents.llm.winnowing import remove_repeated_lines
from geoevents.workspace import new_scratch_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from each document and count the spans and bytes removed."""
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed_spans").alias("n_removed_spans"),
        total_length(F.col("removed_spans")).alias("n_removed_bytes"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, recipe.train_quality_model(docs, data_dir)).select(
        "doc_id",
        recipe.in_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on a 90% split."""
    docs = read_documents(spark, data_dir)
    held_out = recipe.in_language_model_holdout()
    model = train_ngram_model(
        docs.filter(~held_out), new_scratch_path(spark, "language-model")
    )
    return score_perplexity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and count the runs and lines removed."""
    return remove_repeated_lines(
        read_documents(spark, data_dir), short_runs=recipe.SHORT_RUNS
    ).select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_runs"),
        total_length(F.col("removed_lines")).alias("n_removed_lines"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in exact and near benchmark matches, with a digest of the matched item ids."""
    report = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule and allow/block verdict."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), recipe.build_url_rules(spark)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the target mixture, with its levels, epoch and token count."""
    mixture = recipe.build_target_mixture()
    level_cols = [level.alias(name) for name, level in mixture.levels.items()]
    return mix_sources(read_documents(spark, data_dir), mixture).select(
        "doc_id", *level_cols, "epoch", "n_tokens"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical document, size and digest of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))
