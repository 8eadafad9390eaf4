"""Skew-tolerant helpers for joining per-group and per-document results back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.bloom import BloomFilter
from churnhouse.llm.columns import row_key, unique_column_name
from churnhouse.llm.scratch import materialize
from churnhouse.operators.lookup import SALT, compute_salt_counts, salt_join_inputs

SKEW_SPLIT_BYTES_CONF = "spark.churnhouse.hotKeyPieceBytes"

_DEFAULT_SKEW_SPLIT_BYTES = 16 * 1024 * 1024
_NUM_SALTS = 1024


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join to a lookup table with one row per join key, salting each key across up to 1,024 tasks.

    Lookup rows are replicated only for the salts that occur in ``df``, which keeps small groups cheap. ``spread_by``
    lists the columns hashed into the salt, which should vary within a key. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*spread_by), F.lit(_NUM_SALTS)))
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    row_bytes: int = 64,
) -> DataFrame:
    """Inner or left join, salting the hottest keys of ``df`` into splits of about ``SKEW_SPLIT_BYTES_CONF`` bytes.

    Only the lookup rows for those keys are replicated, once per split, so they can be as wide as a full text. ``sizes``
    holds the row ``count`` per join key. If it is omitted, ``df`` is scanned a second time to compute it.
    """
    split_bytes = int(
        df.sparkSession.conf.get(SKEW_SPLIT_BYTES_CONF, str(_DEFAULT_SKEW_SPLIT_BYTES))
    )
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    salt_counts = compute_salt_counts(sizes, keys, max(split_bytes // row_bytes, 1))
    salted_df, replicated_df = salt_join_inputs(
        df, lookup_df, keys, [spread_by], salt_counts
    )
    return salted_df.join(replicated_df, [*keys, SALT], how).drop(SALT)


def filter_kept_documents(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``keep_flags_df``, which has a ``row_key`` and ``kept`` flag for each.

    Rows with the same id and text are deduplicated to an arbitrary one. Only rows matching a Bloom filter of dropped
    or duplicate keys are shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    key_stats_df = keep_flags_df.groupBy(F.col("row_key").alias(key_col)).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys_df = materialize(
        key_stats_df.filter(~F.col("kept") | (F.col("rows") > 1)), "contested-rows"
    )
    candidates_df, unaffected_df = BloomFilter.of(affected_keys_df, key_col).split(
        docs, row_key()
    )
    retained_df = candidates_df.withColumn(key_col, row_key()).join(
        affected_keys_df.filter(~F.col("kept")).select(key_col), key_col, "left_anti"
    )
    return unaffected_df.union(retained_df.dropDuplicates([key_col]).drop(key_col))
