"""Near-duplicate detection with min-max hashing and LSH, without enumerating all pairs in a bucket.

1. Sketch every text in a single pass. Documents with identical shingle sets are linked and collapsed into one node.
2. Nodes that match on a band share a bucket. Each is compared, using full shingle sets, only with the bucket's leader:
   the member with the most band collisions, which is therefore central to its cluster.
3. A bucket is resolved if all its non-leader members now belong to one component. Members of the remaining buckets go
   through an exact prefix filter, which finds the cross-component links that the leader comparisons missed.

The resulting components match those of an all-pairs comparison within every bucket. Clusters of any size are reduced by
partial aggregation, and every join on a shingle set, bucket, leader or shingle salts its hot keys to handle skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.llm.batches import RaggedArray, with_computed_columns
from churnhouse.llm.bloom import BloomFilter
from churnhouse.llm.columns import row_key, text_or_empty
from churnhouse.llm.components import connected_components
from churnhouse.llm.joins import filter_kept_documents, skew_join
from churnhouse.llm.scratch import materialize
from churnhouse.llm.similarity import Similarity
from churnhouse.operators.ranking import keep_first

# Approximate size of two typical texts.
_PAIR_BYTES = 16 * 1024


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Texts are
    compared in full regardless of length, and only those that share a bucket are shuffled.

    A null, empty or blank text has no shingles and matches nothing. Rows with the same id are all returned and belong
    to the same component. A row with a null id is never linked: its ``component_id`` is null and it is kept.
    """
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), text_or_empty().alias("text")
    )
    sketched = with_computed_columns(
        texts,
        F.col("text"),
        "size long, set_key binary, buckets array<long>",
        similarity.sketch,
    )
    sketches = materialize(sketched.drop("text"), "sketches")
    nodes, duplicate_links = _deduplicate_shingle_sets(
        sketches.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
    )

    members = _bucket_members(nodes)
    candidates = _with_texts(nodes.join(_assign_bucket_roles(members), "node"), docs)
    leader_pairs = candidates.select(
        "node", "doc_id", "text", F.explode("leaders").alias("other")
    )
    leader_links = _verify_candidate_pairs(
        leader_pairs, candidates.filter("leads"), similarity
    )
    components = connected_components(duplicate_links.union(leader_links))

    followers = members.filter(F.col("node") != F.col("leader"))
    unresolved = _unresolved_candidates(followers, candidates, components)
    components = connected_components(
        components.union(_find_cross_component_links(unresolved, similarity))
    )

    return _with_component(sketches, components).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns. Identical rows are deduplicated."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one numbered node per distinct shingle set, and links from each set's documents to its smallest id."""
    representatives = keep_first(sketches, ["set_key"], ["doc_id"])
    nodes = materialize(
        representatives.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    first_ids = nodes.select("set_key", F.col("doc_id").alias("first_id"))
    return nodes, skew_join(sketches, first_ids, ["set_key"], "doc_id").select(
        "doc_id", "first_id"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for every member of a bucket with more than one node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1), "shared-buckets"
    )
    prefiltered = BloomFilter.of(shared_buckets, "bucket").possible(entries, "bucket")
    shared_entries = skew_join(
        prefiltered, shared_buckets, ["bucket"], "node", sizes=shared_buckets
    )
    by_node = shared_entries.groupBy("node").agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("own")
    )
    members = materialize(by_node, "members").select(
        "node", "company", F.explode("own").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("leader")
    )
    with_leader = skew_join(
        members.drop("company"),
        materialize(leaders, "leaders"),
        ["bucket"],
        "node",
        sizes=shared_buckets,
    )
    return materialize(with_leader, "led-members")


def _assign_bucket_roles(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``leaders`` (at most one per band) and whether it ``leads`` any bucket."""
    is_leader = F.col("node") == F.col("leader")
    leaders = F.collect_set(F.when(~is_leader, F.col("leader")))
    return members.groupBy("node").agg(
        leaders.alias("leaders"), F.bool_or(is_leader).alias("leads")
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to the nodes and materialize it with their roles, so it can be joined directly to the leaders."""
    candidates = materialize(
        nodes.select("node", "doc_id", "size", "leaders", "leads", "row_key"),
        "candidates",
    )
    # A materialized key has nullable fields. Match its type, or the join would add a cast and reshuffle the texts.
    key = row_key().cast(candidates.schema["row_key"].dataType)
    texts = BloomFilter.of(candidates, "row_key").possible(
        docs.select(key.alias("row_key"), "text"), "row_key"
    )
    return materialize(
        keep_first(texts, ["row_key"], ["text"])
        .join(candidates, "row_key")
        .drop("row_key"),
        "candidate-texts",
    )


def _confirmed(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the document ids of matching node pairs. A Bloom filter keeps most unrelated texts out of the shuffle."""
    distinct_pairs = materialize(pairs.toDF("node", "other").distinct(), "pairs")
    paired_nodes = materialize(
        distinct_pairs.select("node").union(distinct_pairs.select("other")).distinct(),
        "paired-nodes",
    )
    texts = BloomFilter.of(paired_nodes, "node").possible(
        nodes.select("node", "doc_id", "text"), "node"
    )
    pairs_with_text = skew_join(
        distinct_pairs, texts, ["node"], "other", row_bytes=_PAIR_BYTES
    )
    return _verify_candidate_pairs(
        pairs_with_text,
        texts,
        similarity,
        sizes=distinct_pairs.groupBy("other").count(),
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return both document ids for each pair whose ``text`` is a near duplicate of its ``other`` node's text."""
    other_nodes = nodes.select("node", "doc_id", "text").toDF(
        "other", "other_id", "other_text"
    )
    text_pairs = skew_join(
        pairs, other_nodes, ["other"], "node", sizes=sizes, row_bytes=_PAIR_BYTES
    )
    compared = with_computed_columns(
        text_pairs, F.struct("text", "other_text"), "linked boolean", similarity.linked
    )
    return compared.filter("linked").select("doc_id", "other_id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(
        components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _unresolved_candidates(
    followers: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the candidates, with their ``component``, that share a bucket with a follower from another component."""
    labels = _with_component(candidates.select("node", "doc_id"), components).drop(
        "doc_id"
    )
    labelled = materialize(
        followers.select("bucket", "node").join(labels, "node"), "labelled-members"
    )
    unresolved_buckets = _multi_component_keys(labelled, "bucket")
    unresolved_members = skew_join(
        labelled, unresolved_buckets, ["bucket"], "node", sizes=unresolved_buckets
    )
    unresolved_nodes = materialize(
        unresolved_members.select("node", "component").distinct(), "open-nodes"
    )
    texts = BloomFilter.of(unresolved_nodes, "node").possible(
        candidates.drop("leaders", "leads"), "node"
    )
    return materialize(texts.join(unresolved_nodes, "node"), "unsettled")


def _multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that occur in more than one ``component``, with their row ``count``."""
    spans_components = F.min("component") != F.max("component")
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("count"), spans_components.alias("mixed")
    )
    return materialize(key_stats.filter("mixed").drop("mixed"), f"mixed-{key}s")


def _find_cross_component_links(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the component pairs that have at least one link between their nodes.

    A text on the boundary of a large cluster passes the prefix filter with most of its members, so candidate pairs grow
    quadratically with cluster size. One link is enough to merge two components, so their most likely pair is verified
    first and the rest are generated only if it fails.
    """
    prefixes = _prefix_shingles(nodes, similarity)
    candidates = _candidate_components(prefixes)
    texts = nodes.withColumn("doc_id", F.col("component"))
    component_cols = ["component", "other_component"]
    total_reach = F.col("reach") + F.col("other_reach")
    best_candidates = candidates.groupBy(*component_cols).agg(
        *(F.max_by(name, total_reach).alias(name) for name in ("node", "other_node"))
    )
    best_pairs = materialize(best_candidates.drop(*component_cols), "likeliest-pairs")
    links = materialize(_confirmed(best_pairs, texts, similarity), "likeliest-links")

    symmetric_links = links.union(links.select("other_id", "doc_id")).toDF(
        *component_cols
    )
    unlinked = skew_join(
        candidates.select(*prefixes.columns, "other_component"),
        symmetric_links,
        component_cols,
        "node",
        "left_anti",
    )
    return links.union(
        _confirmed(
            _prefix_candidate_pairs(unlinked, prefixes).subtract(best_pairs),
            texts,
            similarity,
        )
    )


def _prefix_shingles(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's prefix shingles for cross-component prefix filtering (Xiao et al., 2008).

    Shingles are ordered from rarest to most frequent. The overlap of two sets is at most the number of shingles left in
    either one at their first shared shingle, which gives an upper bound (``reach``) on the size of a matching set.
    Common passages sort last, so they only produce candidates for texts that contain little else.
    """

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        hashes, bounds = similarity.sets(texts)
        return [RaggedArray(hashes.view(np.int64), bounds).to_lists()]

    shingle_sets = with_computed_columns(
        nodes, F.col("text"), "shingles array<long>", compute_shingles
    )
    shingles = shingle_sets.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = _multi_component_keys(shingles, "shingle")

    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    max_match_size = F.floor(
        suffix_length * (100 + similarity.percent) / similarity.percent
    ) - F.col("size")
    ranked = (
        skew_join(shingles, shared_shingles, ["shingle"], "node", sizes=shared_shingles)
        .withColumn("reach", max_match_size)
        .drop("count")
    )
    return materialize(
        ranked.filter(100 * F.col("reach") >= similarity.percent * F.col("size")),
        "prefixes",
    )


def _candidate_components(prefixes: DataFrame) -> DataFrame:
    """Join each prefix shingle to the other components that may contain a match, with their highest-``reach`` node.

    Nodes are joined only to per-component summaries, so members of the same component are never paired.
    """
    by_component = _smaller_set_prefixes(prefixes).groupBy("shingle", "other_component")
    summaries = by_component.agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
        F.max_by("other_node", "other_reach").alias("other_node"),
    )
    joined = skew_join(
        prefixes, materialize(summaries, "prefix-summaries"), ["shingle"], "node"
    )
    return materialize(
        joined.filter(
            _passes_size_filter() & (F.col("component") != F.col("other_component"))
        ),
        "approaches",
    )


def _prefix_candidate_pairs(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each node with members of its candidate components. The result is a superset of the true matches."""
    pairs = skew_join(
        candidates,
        _smaller_set_prefixes(prefixes),
        ["shingle", "other_component"],
        "node",
    )
    return pairs.filter(_passes_size_filter()).select("node", "other_node").distinct()


def _smaller_set_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefixes for the smaller (``other_*``) set of a pair, whose ``reach`` must be at least its size."""
    smaller = prefixes.filter(F.col("reach") >= F.col("size"))
    return smaller.withColumnsRenamed(
        {name: f"other_{name}" for name in ("node", "component", "size", "reach")}
    )


def _passes_size_filter() -> Column:
    """Check that the other set is smaller (ties broken by component) and each size is within the opposite ``reach``."""
    is_smaller = F.struct("other_size", "other_component") < F.struct(
        "size", "component"
    )
    return (
        is_smaller
        & (F.col("other_size") <= F.col("reach"))
        & (F.col("size") <= F.col("other_reach"))
    )
