"""Queries that run a streaming job over an input table in a scratch lakehouse and read back its output.

Each query takes a SparkSession and the input data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import tables
from churnhouse.sources.inputs import staged_customers, stream_input
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.streaming import layers, signals


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots into bronze and summarize the stored rows by snapshot and source file."""
    lake = Lakehouse.scratch(spark)
    layers.append_to_bronze(lake, stream_input(spark, data_dir, "bronze_history"))
    grouped_by_file = lake.read(tables.RAW_SNAPSHOTS).groupBy(
        "snapshot_date", "source_file"
    )
    return grouped_by_file.agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.max("landed_at").alias("last_landed_at"),
    )


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return the gold churn summary with its snapshot date."""
    lake = Lakehouse.scratch(spark)
    layers.refresh_on_arrival(lake, stream_input(spark, data_dir, "bronze_history"))
    snapshot_date = (
        F.lit(layers.get_latest_snapshot_date(lake)).cast("date").alias("snapshot_date")
    )
    return (
        lake.read(tables.CHURN_SUMMARY).select(snapshot_date, "*").drop("calculated_at")
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return each customer's latest state."""
    lake = Lakehouse.scratch(spark)
    layers.upsert_latest_customers(
        lake, stream_input(spark, data_dir, "bronze_history")
    )
    state_cols = [
        "tenure",
        "contract_type",
        "monthly_charges",
        "total_charges",
        "customer_segment",
        "churned",
    ]
    return lake.read(tables.LATEST_CUSTOMERS).select(
        "customer_id", "first_seen", "last_seen", "row_id", *state_cols
    )


def stream_revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw export and return the gold revenue model."""
    lake = Lakehouse.scratch(spark)
    layers.update_revenue_analysis(lake, stream_input(spark, data_dir, "raw_customers"))
    return lake.read(tables.REVENUE_ANALYSIS).drop("calculated_at")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return counts of invalid and late rows per landing hour."""
    lake = Lakehouse.scratch(spark)
    signals.monitor_quality(lake, stream_input(spark, data_dir, "bronze_history"))
    return lake.read(tables.HOURLY_QUALITY)


def stream_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return each customer's churn and reactivation events."""
    lake = Lakehouse.scratch(spark)
    signals.detect_churn_events(lake, stream_input(spark, data_dir, "bronze_history"))
    return lake.read(tables.CHURN_EVENTS)


def stream_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw export and return lost revenue alerts for previously retained staged customers."""
    lake = Lakehouse.scratch(spark)
    signals.alert_lost_revenue(
        lake,
        stream_input(spark, data_dir, "raw_customers"),
        staged_customers(spark, data_dir),
    )
    return lake.read(tables.LOST_REVENUE_ALERTS)
