"""Tests for near-duplicate detection against an all-pairs reference, plus MinHash sketches and connected components."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnhouse.llm import near_dedup, queries
from churnhouse.llm.components import connected_components
from churnhouse.llm.joins import SKEW_SPLIT_BYTES_CONF, skew_join
from churnhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from churnhouse.llm.similarity import Similarity
from churnhouse.operators.lookup import BROADCAST_SETTING
from tests.comparing import assert_same_rows, settings, collect_stage_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edge_case_rows,
    random_text,
    run_reference_query,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)

FOUR_GRAM_SIMILARITY = Similarity(shingle_words=4)


def build_shingle_set(text, width=4):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(edges):
    parents = {}

    def find_root(vertex):
        while vertex in parents:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {vertex: find_root(vertex) for vertex in parents}


def reference_near_dedup(rows):
    shingle_sets = [(doc_id, build_shingle_set(text)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    components = find_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(eligible_docs, 2)
        if 180 * len(left & right) >= 80 * (len(left) + len(right))
    )
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id, doc_id),
            doc_id not in components,
        )
        for doc_id, shingles in shingle_sets
    ]


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def generate_edge_case_texts():
    """Yield overlapping chains, pairs on either side of the threshold, loose clusters, and texts sharing a passage."""
    chain_words = random_text(1, 700).split()
    shared_passage = random_text(2, 100)
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)
    )
    for seed in range(100, 140):
        words = random_text(seed, 103).split()
        yield from (" ".join(words), " ".join(words[: 82 + seed % 2]))
    yield from (
        mutate_text(random_text(3, 200), seed, 1 + seed % 6) for seed in range(200)
    )
    yield from (mutate_text(random_text(4, 200), seed, 3) for seed in range(100))
    yield from (
        f"{shared_passage} {random_text(1000 + n, 8 + n % 40)}" for n in range(200)
    )
    yield from (
        random_text(5, 40).upper() if n % 2 else random_text(5, 40).replace(" ", "\n")
        for n in range(100)
    )
    yield from (
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    )


def test_components_match_all_pairs_reference(spark):
    texts = list(generate_edge_case_texts())
    rows = edge_case_rows() + list(
        zip(random.Random(0).sample(range(100, 10_000), len(texts)), texts)
    )
    rows += [
        (None, random_text(5, 40)),
        (20_000, random_text(60, 9)),
        (20_001, random_text(61, 9)),
    ]
    result_df = find_near_duplicates(documents(spark, rows), FOUR_GRAM_SIMILARITY)
    assert to_sorted_tuples(result_df.drop("row_key")) == to_sorted_tuples(
        reference_near_dedup(rows)
    )


def test_components_match_reference_when_all_groups_are_split_for_skew(spark):
    rows = list(enumerate(generate_edge_case_texts()))
    with settings(
        spark, {SKEW_SPLIT_BYTES_CONF: 128, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result_df = find_near_duplicates(documents(spark, rows), FOUR_GRAM_SIMILARITY)
        assert to_sorted_tuples(result_df.drop("row_key")) == to_sorted_tuples(
            reference_near_dedup(rows)
        )


def test_edge_cases_and_duplicates_match_reference_with_saturated_bloom_filters(spark):
    mutated_rows = list(
        enumerate(
            (
                mutate_text(random_text(3, 200), seed, 1 + seed % 6)
                for seed in range(60)
            ),
            100,
        )
    )
    rows = [
        *edge_case_rows(),
        *mutated_rows,
        *mutated_rows[::2],
        (None, mutated_rows[0][1]),
        (100, random_text(60, 9)),
    ]
    with settings(spark, {BROADCAST_SETTING: 1}):
        result_df = find_near_duplicates(documents(spark, rows), FOUR_GRAM_SIMILARITY)
        assert to_sorted_tuples(result_df.drop("row_key")) == to_sorted_tuples(
            reference_near_dedup(rows)
        )


def test_simple_near_duplicate_texts_are_shuffled_twice_without_auto_broadcast(
    spark, tmp_path
):
    rows = [(n, mutate_text(random_text(n // 2, 4_000), n, 5)) for n in range(60)]
    documents(spark, rows).write.parquet(input_path := str(tmp_path / "documents"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stages = collect_stage_metrics(
            spark,
            lambda: find_near_duplicates(spark.read.parquet(input_path)).collect(),
        )
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert 1 < shuffle_bytes / sum(len(text) for _, text in rows) < 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_balances_partitions_without_adaptive_execution(spark, how):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key"
    )
    lookup_df = spark.range(8_000).selectExpr("id % 7990 AS key", "id AS value")
    conf = {
        SKEW_SPLIT_BYTES_CONF: 1_024,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        joined_df = skew_join(skewed_df, lookup_df, ["key"], "id", how)
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            skewed_df.join(lookup_df, "key", how)
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.25 * sum(partition_sizes) / 8
    )


def test_finds_edges_not_covered_by_bucket_representatives(spark):
    class SingleBucketSimilarity(Similarity):
        def signatures(self, sets):
            return np.zeros((len(sets.sizes), 1), np.uint32)

    rows = list(enumerate(generate_edge_case_texts()))
    result_df = find_near_duplicates(
        documents(spark, rows), SingleBucketSimilarity(shingle_words=4, band_width=1)
    )
    assert to_sorted_tuples(result_df.drop("row_key")) == to_sorted_tuples(
        reference_near_dedup(rows)
    )


def test_borderline_texts_are_not_compared_with_every_cluster_member(
    spark, monkeypatch
):
    original_confirmed = near_dedup._confirmed
    pair_counts = []

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    original_text = random_text(1, 1_000)
    words = original_text.split()
    # With 107 words replaced, a text is still a near duplicate of the original but of almost none of its mutated copies.
    borderline_texts = [
        " ".join([*words[:start], random_text(start, 107), *words[start + 107 :]])
        for start in range(50, 850, 100)
    ]
    rows = list(
        enumerate(
            [
                original_text,
                *(mutate_text(original_text, seed, 1) for seed in range(100)),
                *borderline_texts,
            ]
        )
    )
    result_df = find_near_duplicates(documents(spark, rows), FOUR_GRAM_SIMILARITY)
    assert to_sorted_tuples(result_df.drop("row_key")) == to_sorted_tuples(
        reference_near_dedup(rows)
    )
    assert sum(pair_counts) < 100


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    column_names = "row_key size set_key buckets node component kept computed"
    text = random_text(1, 200)
    rows = [
        (2, text),
        (1, text + " more"),
        (1, text + " more"),
        (3, random_text(2, 50)),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), column_names)
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*row, *column_names.split()) for row in rows[2:]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_dedup(spark, sample_dir),
        run_reference_query("near_dedup", sample_dir),
    )


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_set_sizes_are_independent_of_other_rows_in_batch(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "x" * 100 + "a " + "x" * 100 + "b",
        "a\x00 a a\x00\x00",
    ]
    similarity = Similarity(shingle_words=width)
    batch_sets = similarity.sets(pa.array(texts))
    assert batch_sets.sizes.tolist() == [
        len(build_shingle_set(text, width)) for text in texts
    ]
    for text, row in zip(texts, batch_sets.rows()):
        assert similarity.sets(pa.array([text])).values.tolist() == row.tolist()
        assert similarity.sketch(pa.array([text]))[0].tolist() == [len(row)]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = [random_text(seed, 103) for seed in range(300)]
    prefixes = [" ".join(text.split()[:63]) for text in texts]
    full_signatures, prefix_signatures = (
        FOUR_GRAM_SIMILARITY.signatures(FOUR_GRAM_SIMILARITY.sets(pa.array(batch)))
        for batch in (texts, prefixes)
    )
    min_hash_matches, max_hash_matches = np.hsplit(
        full_signatures == prefix_signatures, 2
    )
    assert (min_hash_matches.mean(), max_hash_matches.mean()) == pytest.approx(
        (0.6, 0.6), abs=0.015
    )
    assert (full_signatures == prefix_signatures).mean(
        axis=1
    ).var() < 1.2 * 0.6 * 0.4 / full_signatures.shape[1]
    assert FOUR_GRAM_SIMILARITY.miss_probability() < 1e-5


def test_connected_components_resolves_long_chains_and_hubs_to_roots(spark):
    rng = random.Random(1)
    shuffled_vertices = rng.sample(range(1_000, 2_000), 300)
    edges = (
        [(n, n + 1) for n in range(200)]
        + list(zip(shuffled_vertices, shuffled_vertices[1:]))
        + [(7, 7), (1, 0)]
    )
    edges += [(5_000, n) for n in range(3_000, 4_000)]
    edges += [
        (rng.randrange(6_000, 6_500), rng.randrange(6_000, 6_500)) for _ in range(300)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert dict(components_df.collect()) == find_connected_components(edges)
