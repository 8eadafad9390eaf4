"""Deduplication, top-N and exact ranking operators that never sort an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnhouse.operators.execution import materialize
from churnhouse.operators.gathering import reduce_by_key
from churnhouse.operators.lookup import LookupTable

Order = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID in its upper bits and the row number in this many lower bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank_no``. Null keys form their own group.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``limit`` rows per input partition.
    Spark's sort is only fast on the first column, so composite keys are prefixed with their hash.
    """
    sort_keys = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    rank = F.row_number().over(Window.partitionBy(*sort_keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_n_per_group(df, keys, order_by, 1).drop("rank_no")


def keep_first_within(
    df: DataFrame, key: str, subkeys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_first`` by ``key`` and ``subkeys``, which should have few values per key (e.g. dates).

    The result is partitioned by ``key`` and sorted by both, so a window over the key needs no further shuffle or sort.
    """

    def deduplicate(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *subkeys).orderBy(*order_by)
        )
        return (
            input_df.withColumn("rank_no", rank)
            .filter(F.col("rank_no") == 1)
            .drop("rank_no")
        )

    return reduce_by_key(df, key, order_by, deduplicate)


def top_n_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based ``rank_no`` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank_no"), "*")


def add_global_row_index(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's 0-based ``position`` in the global sort order, and the row count as ``total_rows``.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes go through a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", F.shiftright("_serial", _ROW_BITS))
    partition_sizes = numbered.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    partition_window = Window.orderBy("_range")
    offsets = partition_sizes.select(
        "_range",
        (
            F.sum("_rows").over(partition_window) - F.col("_rows") - F.col("_first")
        ).alias("_offset"),
        F.sum("_rows").over(with_unbounded_frame(partition_window)).alias("total_rows"),
    )
    with_offsets = LookupTable(offsets, ["_range"]).attach_to(
        numbered, spread_by=["_serial"]
    )
    return with_offsets.select(
        *df.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "total_rows",
    )


def assign_ntiles(
    df: DataFrame, order_by: Order, num_tiles: int, output_col: str
) -> DataFrame:
    """Add each row's 1-based n-tile in the global sort order as ``output_col``. Tile sizes differ by at most one."""
    ntile = F.expr(f"CAST(position * {num_tiles} DIV total_rows + 1 AS INT)")
    return add_global_row_index(df, order_by).select(
        *df.columns, ntile.alias(output_col)
    )


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int = 100
) -> DataFrame:
    """Return the ``value_rows``, ``rows_below`` and ``group_rows`` counts for each group and distinct numeric value.

    A partial aggregation collapses ties. The cumulative count then runs in two stages, within buckets of
    ``bucket_width`` and across buckets, so for values with cent precision a window holds at most
    ``100 * bucket_width`` rows regardless of group size.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("value_rows"))
    return rank_value_counts(materialize(counts), keys, value_col, bucket_width)


def rank_value_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int = 100
) -> DataFrame:
    """Compute ``value_ranks`` from a materialized table of ``value_rows`` counts per group and distinct value."""
    bucket = F.struct(
        *keys, F.floor(F.col(value_col).cast("double") / bucket_width).alias("_band_no")
    )
    bucketed = counts.withColumn("_band", bucket)
    bucket_window = Window.partitionBy(*(f"_band.{key}" for key in keys)).orderBy(
        "_band._band_no"
    )
    bucket_sizes = bucketed.groupBy("_band").agg(F.sum("value_rows").alias("_rows"))
    offsets = bucket_sizes.select(
        "_band",
        (F.sum("_rows").over(bucket_window) - F.col("_rows")).alias("_offset"),
        F.sum("_rows").over(with_unbounded_frame(bucket_window)).alias("group_rows"),
    )
    below_in_bucket = F.sum("value_rows").over(
        Window.partitionBy("_band").orderBy(value_col)
    ) - F.col("value_rows")
    ranked = bucketed.withColumn("_below", below_in_bucket).join(offsets, "_band")
    rows_below = F.col("_offset") + F.col("_below")
    return ranked.select(
        *keys, value_col, "value_rows", rows_below.alias("rows_below"), "group_rows"
    )


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the entire partition. The result reuses the ordered window's sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
