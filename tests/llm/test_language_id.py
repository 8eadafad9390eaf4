"""Tests for PPM code lengths against a reference implementation, and language predictions on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnhouse.errors import DataQualityError
from churnhouse.llm import ppm, queries
from churnhouse.llm.batches import RaggedArray
from churnhouse.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_models,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Alphabets for two synthetic languages.
LETTERS_BY_LANGUAGE = {"aa": "aeiklmnst", "zz": "äöüklmnrz"}


def reference_code_length(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for sample in map(str.encode, training_texts):
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                counts_by_context[sample[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = {
                b: n
                for b, n in counts_by_context[data[pos - length : pos]].items()
                if b not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def compute_code_lengths(texts, tree):
    return ppm.code_lengths(RaggedArray.of_binary(pa.array(texts)), [tree])[
        :, 0
    ].tolist()


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, random_text(n, 200, LETTERS_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(["aa", "zz"] * 20)
    ]
    edge_cases = [
        (None, random_text(99, 50, LETTERS_BY_LANGUAGE["aa"]), "aa"),
        (90, None, "xx"),
        (91, "", "xx"),
        (92, "qqq", None),
        rows[0],
    ]
    return train_language_models(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA),
            "draw rank_no gram seen",
        )
    )


@pytest.mark.parametrize("order", [0, 3, ppm.MAX_ORDER])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    training_texts = ["abracadabra", "a", "ab", random_text(1, 300, "abcdé")]
    docs = spark.createDataFrame(
        [(n, text, "aa") for n, text in enumerate(training_texts)], LABELLED_SCHEMA
    )
    tree = train_language_models(docs, order)["aa"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a",
        "b",
        "abracadabrx",
        random_text(2, 100, "abcdéf"),
    ]
    expected = pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )
    assert compute_code_lengths(texts, tree) == expected
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", 5)
    assert compute_code_lengths(texts, tree) == expected


def test_pruned_tree_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame(
        [(n, random_text(n, 100, "abcd"), "aa") for n in range(9)], LABELLED_SCHEMA
    )
    tree = train_language_models(docs, max_documents=4, max_grams=60)["aa"]
    for context in (b"", b"abc", b"zzz", b"d a"):
        context_bits, *extended_bits = compute_code_lengths(
            [context, *(context + bytes([byte]) for byte in range(256))], tree
        )
        assert sum(
            2 ** (context_bits - bits) for bits in extended_bits
        ) == pytest.approx(1)


def test_handles_edge_case_rows(spark, models):
    assert set(models) == {"aa", "zz"}
    mostly_zz_text = f"{random_text(1, 100_000, LETTERS_BY_LANGUAGE['aa'])} {random_text(2, 300_000, LETTERS_BY_LANGUAGE['zz'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 = ?"),
        (None, "sink"),
        (4, "röz"),
        (4, "röz"),
        (5, mostly_zz_text),
    ]
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows), "lang score computed"), models
    )
    assert to_sorted_tuples(
        predictions_df.select("doc_id", "lang_pred", F.round("score", 1), "computed")
    ) == to_sorted_tuples(
        (*row, "computed")
        for row in [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (None, "aa", 1.0),
            (5, "zz", 1.0),
        ]
        + [(4, "zz", 1.0)] * 2
    )


def test_breaks_ties_by_language_name(spark, models):
    identical_models = {"second": models["aa"], "first": models["aa"]}
    row = identify_language(documents(spark, [(1, "sink")]), identical_models).first()
    assert (row.lang_pred, row.score) == ("first", 0.5)


def test_filter_keeps_confident_predictions_for_requested_languages(spark, models):
    texts = [
        random_text(1, 50, LETTERS_BY_LANGUAGE["aa"]),
        random_text(2, 50, LETTERS_BY_LANGUAGE["zz"]),
        random_text(3, 50, "αβγδε"),
        "1234",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "row score lang_pred"
    )
    assert to_sorted_tuples(filter_by_language(docs, models)) == to_sorted_tuples(
        docs.filter("doc_id < 2")
    )
    assert to_sorted_tuples(
        filter_by_language(docs, models, ["zz"])
    ) == to_sorted_tuples(docs.filter("doc_id = 1"))


def test_predicts_undetermined_without_training_data(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert train_language_models(empty_df) == {}
    assert filter_by_language(empty_df, {}).collect() == []
    assert to_sorted_tuples(identify_language(documents(spark, [(1, "sink")]), {})) == [
        (1, "sink", "und", 0.0, None)
    ]


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(DataQualityError, match="250"):
        train_language_models(
            spark.range(300).selectExpr(
                "id AS doc_id", "'a' AS text", "string(id) AS lang"
            )
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)
