"""Approximate analytics using sketches and samples whose size does not grow with the input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions.cells import missing_to_null
from churnhouse.operators.execution import merge_partition_key
from churnhouse.operators.lookup import null_safe_join
from churnhouse.operators.ranking import top_n_per_group
from churnhouse.schema import BILLED, MEASURES

PERCENTILES = (1, 25, 50, 75, 90, 99)

# 2^15 registers give a standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def reach_sketches(history: DataFrame) -> DataFrame:
    """Return one row per snapshot with its exact row count and a HyperLogLog sketch of its customer ids."""
    sketch = F.hll_sketch_agg(missing_to_null(F.col("customerid")), _HLL_LOG_REGISTERS)
    return history.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"), sketch.alias("id_sketch")
    )


def customer_reach(sketches: DataFrame, recent_snapshots: int = 3) -> DataFrame:
    """Estimate distinct customers per snapshot, over a rolling window of snapshots, and cumulatively."""

    def estimate_distinct_since(frame_start: int) -> Column:
        window = Window.orderBy("snapshot_date").rowsBetween(
            frame_start, Window.currentRow
        )
        return F.hll_sketch_estimate(F.hll_union_agg("id_sketch").over(window))

    return sketches.select(
        "snapshot_date",
        "row_count",
        F.hll_sketch_estimate("id_sketch").alias("snapshot_customers"),
        estimate_distinct_since(1 - recent_snapshots).alias("recent_customers"),
        estimate_distinct_since(Window.unboundedPreceding).alias(
            "cumulative_customers"
        ),
    )


def customers_between(sketches: DataFrame, start_date: date, end_date: date) -> int:
    """Estimate distinct customers in an inclusive date range using only the snapshot sketches."""
    sketches_in_range = sketches.filter(
        F.col("snapshot_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("id_sketch"))
    ).first()[0]


def charge_quantiles(
    customers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of tenure and both charges per contract type. Each estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    array_type = f"array<{BILLED.simpleString()}>"
    quantiles = customers.groupBy("contract_type").agg(
        F.count("*").alias("row_count"),
        *(
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY)
            .cast(array_type)
            .alias(name)
            for name in MEASURES
        ),
    )
    unpivoted = quantiles.unpivot(
        ["contract_type", "row_count"], list(MEASURES), "measure_name", "estimates"
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
        "percentile", "estimate"
    )
    exploded = unpivoted.select("*", entries)
    return exploded.select(
        "contract_type", "measure_name", "percentile", "row_count", "estimate"
    )


def frequent_values(df: DataFrame, column: str, min_share: float = 0.0005) -> DataFrame:
    """Find heavy hitters among a column's non-null values in a single pass, using frequent-items sketches.

    The frequency error is less than ``min_share / 4``, so every value with a share of at least ``min_share`` is
    returned, and none with a share below ``min_share / 2``.
    """
    max_items_tracked = round(12 / min_share)
    top_k = round(2 / min_share)
    non_null_rows = df.filter(F.col(column).isNotNull())
    partial_sketches = non_null_rows.groupBy(merge_partition_key()).agg(
        F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketch to combine.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimated_counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
    )
    candidates = estimated_counts.toDF(column, "estimated_rows", "total_rows")
    return candidates.filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding ``stratum_size`` and an inverse-probability ``sample_weight``.

    Rows with the lowest hashes of the unique ``key`` are selected, so the sample does not depend on row order.
    """
    hash_order = ["_lot", key]
    hashed = df.withColumns(
        {"_lot": F.xxhash64(F.lit(seed), key), "_merge_task": merge_partition_key()}
    )
    candidates = top_n_per_group(hashed, [*strata, "_merge_task"], hash_order, size)
    sample = top_n_per_group(candidates, strata, hash_order, size).select(*df.columns)
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return null_safe_join(sample, stratum_sizes, strata).withColumn(
        "sample_weight", weight
    )
