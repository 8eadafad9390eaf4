"""Tests for exact deduplication and its Bloom filters."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnhouse.llm import queries
from churnhouse.llm.bloom import BloomFilter
from churnhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from churnhouse.llm.joins import salted_join
from churnhouse.operators.lookup import BROADCAST_SETTING
from tests.comparing import assert_same_rows, executed_plan, settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    run_reference_query,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for normalized_text, members in groups.items():
        ids = [member[-1] for member in sorted(members, key=lambda member: member[:3])]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [64 << 20, 64], ids=["roomy filter", "saturated filter"]
)
def test_duplicate_groups_match_brute_force(spark, broadcast_bytes):
    rows = edge_case_rows() + [(100 + n, random_text(n, 5)) for n in range(100, 700)]
    rows += [(1000 + n, "hot" + " " * (n % 7) + "text") for n in range(300)]
    rows += [
        (2001, "a tie"),
        (2000, "a\ttie"),
        (None, "a\ntie"),
        (2002, "A tie"),
        (2003, "a\u00a0tie"),
    ]
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert to_sorted_tuples(
            find_exact_duplicates(documents(spark, rows)).drop("row_key")
        ) == to_sorted_tuples(brute_force_dedup(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    names = "row_key kept rows digest serial salt word_number word_bits"
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (None, "f"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows), names)
    )
    expected_rows = [
        (2, "a  b"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (None, "f"),
        (4, None),
    ]
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*row, *names.split()) for row in expected_rows
    )
    assert "Python" not in executed_plan(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_duckdb(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        run_reference_query("exact_dedup", sample_dir),
    )


def test_bloom_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(spark):
    keys_df = (
        spark.range(20_000)
        .union(spark.range(500))
        .union(spark.range(5_000).select(F.lit(7).cast("long")))
    )
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, "id").split(
        keys_df, "id"
    )
    assert unique_df.filter("id < 500").isEmpty()
    assert candidates_df.filter("id >= 500").count() < 0.02 * 19_500
    assert "hashpartitioning" not in executed_plan(unique_df)


def test_bloom_filter_stays_within_broadcast_limit(spark):
    keys_df = spark.range(50_000)
    with settings(spark, {BROADCAST_SETTING: 32 * 1024}):
        bloom = BloomFilter.of(keys_df, "id")
    assert bloom.words.count() <= 1024
    assert bloom.possible(keys_df, "id").count() == 50_000


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(8_000).withColumn("key", F.col("id") % 1)
    lookup_df = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = (
            salted_join(skewed_df, lookup_df, ["key"], ["id"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size["count"] for size in partition_sizes) == 8_000
    assert max(size["count"] for size in partition_sizes) < 2_000
