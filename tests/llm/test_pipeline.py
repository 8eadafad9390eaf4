"""Tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from churnhouse.llm.scratch import materialize
from tests.llm.corpus import random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "kept score row rest n_words n_lines row_key length"
FOOTER = random_text(900, 12)


def write_corpus(spark, data_dir, docs, labels):
    spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    texts = [(n, random_text(n, 120)) for n in range(30)] + [
        (n, random_text(n, 120).replace(" ", "# ")) for n in range(30, 45)
    ]
    texts += [
        (50, None),
        (51, ""),
        (52, "123 456"),
        (53, random_text(53, 10)),
        (54, random_text(54, 30_000)),
    ]
    texts += [(n, f"{random_text(n, 100)}\n{FOOTER}") for n in (60, 61, 62)]
    texts += [
        (70, random_text(0, 120) + " more"),
        (1, random_text(1, 120)),
        (None, random_text(80, 120)),
    ]
    docs = [
        (doc_id, text, None if doc_id == 2 else "aa", None, len(text or ""))
        for doc_id, text in texts
    ]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        [(n, int(n < 30)) for n in range(40)],
    )

    df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), CONFLICTING_COLUMNS
    )
    stage_outputs = {"input": df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = df = materialize(stage(spark, df, data_dir), name)
    return stage_outputs


def ids(df):
    return {row.doc_id for row in df.collect()}


def test_filter_stages_drop_expected_rows_and_leave_others_unchanged(results):
    for previous_stage, stage, dropped_ids in [
        ("input", "language_id", {50, 51, 52}),
        ("language_id", "quality_rules", {53, *range(30, 45)}),
        ("line_dedup", "near_dedup", {1, 70}),
    ]:
        assert ids(results[previous_stage].exceptAll(results[stage])) == dropped_ids
        assert results[stage].count() == results[previous_stage].count() - len(
            dropped_ids
        )


def test_line_dedup_removes_common_lines_and_updates_n_chars(results):
    changed_rows = (
        results["line_dedup"]
        .exceptAll(results["quality_rules"])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (n, random_text(n, 100), len(random_text(n, 100))) for n in (60, 61)
    ]


def test_stages_before_packing_preserve_schema(results):
    assert all(
        results[name].dtypes == results["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_all_remaining_documents_are_fully_packed(results):
    assert (
        ids(results["packing"])
        == ids(results["near_dedup"])
        == {*range(30), 54, 60, 61, 62, None}
    )
    token_totals = (
        results["packing"].groupBy("doc_id", "doc_tokens").sum("length").collect()
    )
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_totals
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
