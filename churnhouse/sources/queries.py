"""File and storage queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnhouse import tables
from churnhouse.cleaning.customers import silver_from_raw, with_segment
from churnhouse.gold.models import SERVICE_CHURN_CORRELATION
from churnhouse.quality.load_effects import silver_report
from churnhouse.sources import inputs
from churnhouse.sources.database import JdbcDatabase
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.landing import count_lines, discover_files
from churnhouse.sources.versions import Table


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the CSV files found in each download, if any."""
    return discover_files(
        inputs.downloads(spark, data_dir), inputs.landing_lines(spark, data_dir)
    )


def raw_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines in each CSV file."""
    return count_lines(inputs.landing_lines(spark, data_dir))


def _roundtrip_through_database(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to the database and read it back.

    The rows are materialized first so that counting and copying them does not compute them twice.
    """
    spark = df.sparkSession
    database = JdbcDatabase.from_settings(spark) or JdbcDatabase.embedded(spark)
    database.replace_table(table.name, Lakehouse.scratch(spark).replace(table, df))
    return database.read_table(table.name)


def database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export to the configured relational database and read it back."""
    return _roundtrip_through_database(
        tables.CUSTOMERS, silver_from_raw(inputs.raw_customers(spark, data_dir))
    )


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged customers' service churn model to the database for BI tools and read it back."""
    model_df = SERVICE_CHURN_CORRELATION.over(inputs.staged_customers(spark, data_dir))
    return _roundtrip_through_database(tables.SERVICE_CHURN_CORRELATION, model_df)


def json_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged customers' validation report as nested JSON and read back its segment distribution."""
    report_df = silver_report(with_segment(inputs.staged_customers(spark, data_dir)))
    saved_df = Lakehouse.scratch(spark).replace(tables.SILVER_REPORT, report_df)
    return saved_df.selectExpr(
        "inline(segment_distribution) AS (customer_segment, customer_count)",
        "total_records",
    )
