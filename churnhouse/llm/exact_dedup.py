"""Exact document deduplication, ignoring whitespace, using two-pass Bloom filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.bloom import BloomFilter
from churnhouse.llm.columns import SPACES, row_key, text_or_empty
from churnhouse.llm.joins import filter_kept_documents, salted_join
from churnhouse.llm.scratch import materialize


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for every row.

    Texts are duplicates if they are identical after removing all ASCII whitespace, and ``text_sha256`` is the digest of
    that normalized text. ``keep_id`` is the group's canonical document: the longest, with ties broken by smallest id.

    Each text is read once in full, and only its digest is used afterwards. The first pass over the digests builds a
    Bloom filter of candidate duplicates. The second shuffles only the candidates to resolve their groups, while all
    other rows go straight to the output.

    Null, empty and blank texts form one group. Null ids sort last in ties. Fully identical rows all count towards the
    group size, and exactly one row per group is kept.
    """
    digests = materialize(_compute_digests(docs), "text-digests")
    candidates, unique_docs = BloomFilter.of_repeats(digests, "digest").split(
        digests, "digest"
    )
    sort_key = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "serial")
    groups = candidates.groupBy("digest").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("rows")
    )
    candidates_with_groups = salted_join(
        candidates, groups, ["digest"], spread_by=["serial"]
    )
    return _build_dedup_decisions(
        unique_docs, F.struct("doc_id", "serial"), F.lit(1)
    ).union(
        _build_dedup_decisions(candidates_with_groups, F.col("keeper"), F.col("rows"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Hash each normalized text. ``serial`` distinguishes identical rows and is stable only once materialized."""
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), SPACES, text_or_empty()
    )
    return docs.select(
        "doc_id",
        row_key().alias("row_key"),
        F.length(text_or_empty()).alias("length"),
        F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _build_dedup_decisions(
    digests: DataFrame, canonical_doc: Column, group_size: Column
) -> DataFrame:
    return digests.select(
        "doc_id",
        canonical_doc["doc_id"].alias("keep_id"),
        group_size.cast("long").alias("group_size"),
        (F.col("serial") == canonical_doc["serial"]).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )
