"""Queries for the full cleaning pipeline and individual rules. Each takes a Spark session and the input directory.

Single-rule queries return raw and cleaned values side by side to show the rule's effect on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import schema
from churnhouse.cleaning import customers as cleaning
from churnhouse.functions.text import replace_value
from churnhouse.sources import inputs


def _select_raw_and_parsed(raw: DataFrame, *columns: str) -> DataFrame:
    raw_columns = {
        f"raw_{name}": F.col(schema.RAW_NAME_BY_COLUMN[name]) for name in columns
    }
    return cleaning.parse_raw_rows(raw.withColumns(raw_columns)).select(
        "row_id", *raw_columns, *columns
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per customer id, with source row and file lineage."""
    return cleaning.clean_customers(inputs.raw_customers(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by customer id, keeping the first in file order."""
    return cleaning.deduplicate_raw_rows(inputs.raw_customers(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns to match the silver schema."""
    return cleaning.rename_columns(inputs.raw_customers(spark, data_dir))


def replace_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total charges as strings, replacing the single-space placeholder for unbilled customers with 0."""
    raw_total = F.col("totalcharges")
    filled_total = replace_value(raw_total, " ", "0").alias("total_charges")
    return inputs.raw_customers(spark, data_dir).select(
        "row_id", raw_total.alias("raw_total_charges"), filled_total
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monthly and total charges, rounding to cents and defaulting unparseable values to 0."""
    return _select_raw_and_parsed(
        inputs.raw_customers(spark, data_dir), "monthly_charges", "total_charges"
    )


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tenure, truncating to whole months and defaulting unparseable values to 0."""
    return _select_raw_and_parsed(inputs.raw_customers(spark, data_dir), "tenure")


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the senior citizen flag from 1/0 to a boolean."""
    return _select_raw_and_parsed(
        inputs.raw_customers(spark, data_dir), "senior_citizen"
    )


def yes_no_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four yes/no columns to booleans, treating no phone or internet service as false."""
    return _select_raw_and_parsed(
        inputs.raw_customers(spark, data_dir), *schema.YES_NO_FLAGS
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the churn label as a boolean, or null if it is not exactly yes or no."""
    return _select_raw_and_parsed(inputs.raw_customers(spark, data_dir), "churned")


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the encoded churn label to the raw rows and drop the original string column."""
    label = cleaning.parse_cell("churned", F.col("churn"))
    return (
        inputs.raw_customers(spark, data_dir).withColumn("churned", label).drop("churn")
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert gender to title case, capitalising each run of letters."""
    return _select_raw_and_parsed(inputs.raw_customers(spark, data_dir), "gender")


def collapse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the no-service categories in multiple_lines and the add-on columns to a plain no."""
    return _select_raw_and_parsed(
        inputs.raw_customers(spark, data_dir), "multiple_lines", *schema.ADD_ONS
    )


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average monthly revenue alongside the measures it is derived from."""
    return cleaning.with_average_revenue(
        _select_raw_and_parsed(inputs.raw_customers(spark, data_dir), *schema.MEASURES)
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifecycle segment alongside the tenure it is derived from."""
    return cleaning.with_segment(
        _select_raw_and_parsed(inputs.raw_customers(spark, data_dir), "tenure")
    )


def clamp_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative tenure and monthly charges to 0."""
    return cleaning.clamp_negatives(
        _select_raw_and_parsed(
            inputs.raw_customers(spark, data_dir), *cleaning.CLAMPED_COLUMNS
        )
    )


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned customer's id with the ingestion timestamp shared by the whole load."""
    return cleaning.with_ingestion_timestamp(clean_customers(spark, data_dir)).select(
        "customer_id", "ingestion_timestamp"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform staged customers to the 24-column silver schema."""
    return cleaning.silver_from_staged(inputs.staged_customers(spark, data_dir))
