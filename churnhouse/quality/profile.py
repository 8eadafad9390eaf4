"""Data profiling: missing values, distinct counts, sizes and inconsistent spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions.cells import missing_to_null
from churnhouse.functions.text import fold_spelling, join_matching_names
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import melt

CATEGORY_COLUMNS = ("gender", "internetservice", "contract", "paymentmethod", "churn")


def _value_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value per column, with missing values as null, so later steps run once per distinct value."""
    counts_df = (
        melt(raw_df, [], columns, "STRING", "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return counts_df.select(
        "column_name",
        missing_to_null(F.col("value")).alias("value"),
        F.col("count").alias("cells"),
    )


def column_profile(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: missing, blank and exact distinct counts, sizes and the most frequent value."""
    value, frequency = F.col("value"), F.col("cells")
    # Seed each column with a zero count so it still gets an output row when the table is empty.
    zero_counts_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("cells")
    )
    counts_df = _value_counts(raw_df, columns).unionByName(
        zero_counts_df, allowMissingColumns=True
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("fewer"), value))
    )
    return counts_df.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency)).alias("missing_count"),
        F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.coalesce(F.sum(F.octet_length(value) * frequency), F.lit(0)).alias(
            "total_bytes"
        ),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["fewer"], F.lit(0)).alias("top_count"),
    )


def table_profile(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile a raw table in one row: its shape, total size of its values, and the columns with missing values."""
    normalized_df = raw_df.select(
        *(missing_to_null(F.col(name)).alias(name) for name in columns)
    )
    null_columns = join_matching_names(
        {name: F.count(name) < F.count("*") for name in columns}
    )
    row_bytes = " + ".join(f"coalesce(octet_length({name}), 0)" for name in columns)
    return normalized_df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        F.lit(",".join(columns)).alias("column_names"),
        F.expr(f"coalesce(sum({row_bytes}), 0)").alias("total_bytes"),
        (null_columns != "").alias("has_nulls"),
        null_columns.alias("null_columns"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column that contains nulls, with its null count and the total across all columns."""
    counts_df = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in df.columns)
    )
    with_total_df = counts_df.withColumn("null_cells", F.expr(" + ".join(df.columns)))
    unpivoted_df = with_total_df.unpivot(
        "null_cells", df.columns, "column_name", "null_count"
    )
    return unpivoted_df.filter(F.col("null_count") > 0).select(
        "column_name", "null_count", "null_cells"
    )


def category_variants(
    raw_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Find values that differ only in case or whitespace, and pair each with its most frequent variant."""
    counts_df = _value_counts(raw_df, columns).filter(F.col("value").isNotNull())
    spellings_df = materialize(
        counts_df.withColumn("folded", fold_spelling(F.col("value")))
    )
    canonical_df = spellings_df.groupBy("column_name", "folded").agg(
        F.count("*").alias("spellings"),
        F.min_by("value", F.struct(-F.col("cells"), "value")).alias("preferred"),
    )
    variants_df = spellings_df.join(
        canonical_df.filter(F.col("spellings") > 1), ["column_name", "folded"]
    )
    return variants_df.selectExpr(
        "column_name", "value AS spelling", "folded", "preferred", "cells AS row_count"
    )
