"""Data quality queries. Each takes a Spark session and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import schema
from churnhouse.cleaning import customers as cleaning
from churnhouse.operators.reshape import union_all
from churnhouse.quality import constraints, load_effects, profile
from churnhouse.sources import inputs


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing values, distinct count, size and the most frequent value."""
    return profile.column_profile(
        inputs.raw_customers(spark, data_dir), schema.RAW_NAMES
    )


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export in one row: its shape, size and the columns with missing values."""
    return profile.table_profile(
        inputs.raw_customers(spark, data_dir), schema.RAW_NAMES
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each staged customer column that contains nulls."""
    return profile.null_counts(inputs.staged_customers(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of raw category values that would split a gold group."""
    return profile.category_variants(inputs.raw_customers(spark, data_dir))


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative tenures and charges in the deduplicated rows."""
    deduplicated_df = cleaning.deduplicate_and_parse(
        inputs.raw_customers(spark, data_dir)
    )
    return cleaning.mark_negatives(deduplicated_df).agg(*cleaning.negative_counts())


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows, excluding the first row for each customer ID."""
    keyed_df = cleaning.rename_and_parse_id(inputs.raw_customers(spark, data_dir))
    return keyed_df.agg(
        load_effects.duplicate_count("customer_id").alias("duplicate_rows")
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaning in one row: rows removed, values corrected, and remaining nulls and duplicates."""
    return load_effects.cleaning_summary(inputs.raw_customers(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the dropped duplicates that conflict with the retained row."""
    return load_effects.duplicate_conflicts(inputs.raw_customers(spark, data_dir))


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold revenue group back to its source files."""
    return load_effects.revenue_lineage(inputs.raw_customers(spark, data_dir))


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null customer IDs in each snapshot."""
    return constraints.snapshot_key_violations(inputs.bronze_history(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared constraints on the stored customers and on the incoming load that will replace them."""
    datasets = {
        "stored": inputs.staged_customers(spark, data_dir),
        "incoming": cleaning.clean_customers(inputs.raw_customers(spark, data_dir)),
    }
    return union_all(
        constraints.check_constraints(df).select(F.lit(name).alias("checked_set"), "*")
        for name, df in datasets.items()
    )


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that do not conform to their declared length, numeric type or allowed flag values."""
    return constraints.type_conformance(inputs.raw_customers(spark, data_dir))


def service_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose add-ons or lines contradict their internet or phone service."""
    return constraints.service_contradictions(inputs.raw_customers(spark, data_dir))
