"""Queries over the monthly bronze snapshots. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnhouse import tables
from churnhouse.history import changes, monitoring, revenue
from churnhouse.history.snapshots import Snapshots
from churnhouse.sources.inputs import bronze_history
from churnhouse.sources.lakehouse import Lakehouse


def _snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    return Snapshots.from_bronze(bronze_history(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-snapshot change feed of added, removed and changed customers."""
    return Lakehouse.scratch(spark).replace(
        tables.CUSTOMER_CHANGES, changes.change_feed(_snapshots(spark, data_dir))
    )


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension, which tracks plan, price and churn status."""
    versions = changes.customer_versions(_snapshots(spark, data_dir))
    return Lakehouse.scratch(spark).replace(tables.CUSTOMER_VERSIONS, versions)


def winback_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churn event with the date and price at which the customer was won back."""
    return changes.winback_spells(_snapshots(spark, data_dir))


def history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in tenure or total charges, and churned customers who were still billed."""
    return changes.find_invalid_transitions(bronze_history(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each snapshot's recurring revenue change by new, returning, repriced, churned and removed customers."""
    return revenue.revenue_bridge(_snapshots(spark, data_dir))


def contract_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between contract types and their effect on price."""
    return revenue.contract_migration(_snapshots(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and revenue that each cohort retains in later snapshots."""
    return revenue.cohort_retention(_snapshots(spark, data_dir))


def snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's customer count and churn rate, with alerts for sudden changes and late arrival."""
    return monitoring.snapshot_alerts(bronze_history(spark, data_dir))


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each attribute's distribution has drifted from the earliest snapshot."""
    return monitoring.attribute_drift(_snapshots(spark, data_dir))


def gold_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the gold KPIs as of the end of each landing day."""
    return monitoring.kpis_as_of(bronze_history(spark, data_dir))
