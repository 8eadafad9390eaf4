"""Tests for text quality metrics against a brute-force reference, and for decision lists on held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnhouse.llm import queries
from churnhouse.llm.decision_list import Condition, first_match, learn_rules
from churnhouse.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.comparing import executed_plan
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c\x01 y a b c",
        "x\n x\nx\n \n \n\n",
        "<#*$%&|>",
        half_repeated,
        half_repeated[:-1] + "?",
    ]
    texts += [
        random_text(3, 49),
        random_text(3, 50),
        half_repeated.replace(random_text(2, 30), random_text(2, 29)),
        "so it goes on\n" * 20_000,
    ]
    # This text has enough distinct trigrams to cause 32-bit hash collisions.
    texts += [random_text(4, 300_000)]
    rows = edge_case_rows() + list(
        enumerate(
            texts + [random_text(n, 300, "ab")[::2] for n in range(30)], start=100
        )
    )
    evaluated_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "n_words statistics kept"), []
    )
    assert to_sorted_tuples(evaluated_df.select(*METRIC_COLUMNS)) == to_sorted_tuples(
        reference_quality_metrics(*row) for row in rows
    )
    assert evaluated_df.filter(
        "kept = base_failed OR statistics != 'statistics'"
    ).isEmpty()


def test_query_metrics_match_reference(spark, sample_dir):
    evaluated_df = queries.quality_rules(spark, sample_dir)
    expected = (
        reference_quality_metrics(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")
    )
    assert to_sorted_tuples(evaluated_df.select(*METRIC_COLUMNS)) == to_sorted_tuples(
        expected
    )
    plan = executed_plan(evaluated_df.filter("kept"))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, table)
        for table in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    holdout_df = (
        evaluate_quality(docs_df, rules)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    )
    pass_rate_by_label = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.15


def test_learns_rule_for_each_defect_type_despite_invalid_labels(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "## ")]
    rows = [(n, transforms[n % 4](random_text(n, 80))) for n in range(100, 300)]
    labels = [(n, int(n % 4 < 2)) for n in range(100, 220)] + [
        (None, 0),
        (100, None),
        (101, 0),
        (9_999, 0),
        (102, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + rows[:8]), "quality is_bad kept row"
    )
    rules = learn_quality_rules(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=100
    )
    assert sorted(condition.feature for rule in rules for condition in rule) == [
        "capital_share",
        "symbols_per_word",
    ]
    assert to_sorted_tuples(filter_by_quality(docs_df, rules)) == to_sorted_tuples(
        docs_df.filter("doc_id % 4 < 2")
    )


def test_learns_no_rules_without_examples_of_both_classes(spark):
    docs_df = documents(spark, [(n, random_text(n, 80)) for n in range(20)])
    for labels in ([], [(n, 1) for n in range(20)], [(n, 0) for n in range(20)]):
        assert (
            learn_quality_rules(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
            == []
        )
    empty_df = documents(spark, [])
    assert (
        evaluate_quality(
            empty_df,
            learn_quality_rules(
                empty_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
            ),
        ).collect()
        == []
    )


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset(size):
        features = {name: rng.random(size) for name in "abcd"}
        return features, ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
            features["c"] > 0.9
        )

    features, true_labels = generate_dataset(6_000)
    rules = learn_rules(features, true_labels ^ (rng.random(6_000) < 0.03))
    features, true_labels = generate_dataset(6_000)
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.98
    assert len(rules) <= 5


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {name: rng.random(3_000) for name in "abc"}, rng.random(3_000) < 0.1
        )
        == []
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        (Condition("x", True, 2.5),),
        (Condition("x", True, 0.5), Condition("x", False, 3.5)),
    ]
    matches_df = spark.range(4).select("id", first_match(rules, {"x": F.col("id")}))
    assert to_sorted_tuples(matches_df) == [
        (0, None),
        (1, "x > 0.5 and x <= 3.5"),
        (2, "x > 0.5 and x <= 3.5"),
        (3, "x > 2.5"),
    ]
