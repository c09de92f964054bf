"""Tests for the predefined corpus queries and the corpus pipeline, run on the sample tables."""

from __future__ import annotations

import hashlib
import os
import re
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoevents.llm import queries, recipe
from geoevents.llm.sql import build_query
from geoevents.workspace import materialize, create_local_df
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import (
    ReferenceKneserNeyModel,
    find_near_duplicate_pairs,
    find_connected_components,
    reference_fingerprint,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PYTHON_WORKER_QUERIES = """
    substring_dedup quality_scores language_model_scores simhash_groups benchmark_contamination secret_spans
    exact_dedup
""".split()
NATIVE_QUERIES = ["line_dedup", "url_verdicts", "source_mix"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_sql(query_name, folder):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(build_query(query_name)).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["exact_dedup", "url_verdicts", "benchmark_contamination", "line_dedup"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert_same_table(
        getattr(queries, name)(spark, folder).drop("n_near").toArrow(),
        run_sql(name, folder),
    )


def test_substring_dedup_empties_later_duplicates_and_leaves_most_documents_unchanged(
    spark, folder
):
    texts = read_column_by_id(folder, "documents", "text")
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    rows = queries.substring_dedup(spark, folder).collect()
    duplicates = [
        row
        for row in rows
        if first_id_by_text[texts[row.doc_id]] < row.doc_id
        and len(texts[row.doc_id]) > 300
    ]
    assert duplicates and all(row.text == "" for row in duplicates)
    assert all(
        len(texts[row.doc_id].encode()) - len(row.text.encode()) == row.n_removed_bytes
        for row in rows
    )
    assert sum(row.n_removed_spans == 0 for row in rows) > 0.7 * len(texts)


def test_line_dedup_removes_duplicate_paragraphs_and_boilerplate_but_keeps_incidental_repeats(
    spark, tmp_path
):
    # This test uses synthetic texts.
    paragraph = generate_text("paragraph", 52)
    line_pair = "one two three four\nfive six seven eight"
    first_text = f"{paragraph}\nYes.\n{line_pair}\nShare this"
    cases = [
        (first_text, first_text),
        (paragraph, ""),
        (f"a\n{paragraph}\nb", "a\nb"),
        (f"{line_pair}\nc", "c"),
    ]
    cases += [
        ("d\nYes.", "d\nYes."),
        *[(f"page {number}\nShare this", f"page {number}") for number in range(9)],
    ]
    docs_df = create_local_df(
        spark,
        [(i, text, "en", "src0", len(text)) for i, (text, _) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, expected_text) for doc_id, (_, expected_text) in enumerate(cases)
    ]

    assert_same_rows(
        [row[:2] for row in queries.line_dedup(spark, str(tmp_path)).collect()],
        expected,
    )
    stage_output = corpus_pipeline.deduplicate_lines(
        spark, docs_df, str(tmp_path)
    ).collect()
    assert_same_rows(
        [row[:2] for row in stage_output], [row for row in expected if row[1]]
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (get_fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_language_model_is_fit_on_training_split_only(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if get_fold(doc_id, 10)], order=3
    )
    rows = queries.language_model_scores(spark, folder).collect()
    assert {(row.doc_id, row.held_out) for row in rows} == {
        (i, get_fold(i, 10) == 0) for i in texts
    }
    assert {row.train_tokens for row in rows} == {reference_model.words.total()}
    for held_out in (False, True):
        row = min(
            (row for row in rows if row.held_out == held_out),
            key=lambda row: abs(row.n_tokens - 50),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference_model.scores(texts[row.doc_id])
        )


def test_simhash_groups_match_brute_force(spark, folder):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 4)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, folder).collect(), expected)


def test_source_mix_matches_target_weights(spark, data_root):
    mixed_df = queries.source_mix(spark, str(data_root / "sf0.1"))
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    percentages = {
        domain: 100 * count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(recipe.TARGET_WEIGHTS["domain"], abs=1)


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_query_plans_have_no_python_udfs_or_cartesian_joins(
    spark, folder, monkeypatch, capsys, name
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    getattr(queries, name)(spark, folder).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, folder
):
    mixed_rows = corpus_pipeline.run(spark, folder).where("epoch = 0").collect()
    labels = read_column_by_id(folder, "labels", "quality")
    retained_ids = {row.doc_id for row in mixed_rows}
    contamination_report = run_sql("benchmark_contamination", folder).to_pylist()
    texts = read_column_by_id(folder, "documents", "text")
    unmodified_ids = {row.doc_id for row in mixed_rows if row.text == texts[row.doc_id]}
    assert (
        len(retained_ids)
        == len({row.text for row in mixed_rows})
        > len(contamination_report) / 2
    )
    assert not any(labels.get(doc_id) == 0 for doc_id in retained_ids)
    assert not unmodified_ids & {
        row["doc_id"] for row in contamination_report if row["contaminated"]
    }
    assert not find_near_duplicate_pairs(
        {reference_fingerprint(row.text) for row in mixed_rows}, 4
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_each_stage_handles_edge_case_rows_and_applies_its_changes(spark, tmp_path):
    """With no labels the first stage retains every row, so all edge cases reach the downstream stages."""
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_local_df(
        spark, [(1, "leaked item")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (4, "a\nb\nc\n"),
        (5, "a\nb\nc\nrest"),
    ]
    texts += [
        (6, "A leaked item!"),
        (None, "no id"),
        (7, " ".join(map(str, range(200_000)))),
    ]
    docs_df = create_local_df(
        spark, [(*row, None, None, None) for row in texts], DOCUMENTS_SCHEMA
    )
    docs_df = input_df = with_conflicting_columns(docs_df).withColumn(
        "removed_lines", F.lit("mine")
    )

    retained_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        assert stage(spark, docs_df.limit(0), str(tmp_path)).collect() == []
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        retained_ids_per_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert retained_ids_per_stage == [
        [0, 1, 2, 3, 3, 4, 5, 6, 7],
        [0, 1, 2, 3, 3, 5, 6, 7],
        [0, 1, 3, 5, 6, 7],
        [0, 1, 3, 5, 7],
        [0, 1, 3, 5, 7],
    ]
    assert docs_df.where("doc_id = 5").select(
        "text", "n_chars", "removed_lines"
    ).collect() == [("rest", 4, "mine")]
    assert_conflicting_columns_preserved(docs_df.collect())
