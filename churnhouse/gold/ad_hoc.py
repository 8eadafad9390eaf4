"""Ad hoc queries on staged customers, using the same measures as the gold models.

Each query takes a SparkSession and the directory containing the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.cleaning.customers import with_segment
from churnhouse.gold import measures, models
from churnhouse.gold.insights import descending_order
from churnhouse.gold.measures import compute_measures
from churnhouse.operators.ranking import top_n_rows
from churnhouse.sources.inputs import staged_customers


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer rows."""
    return compute_measures(
        staged_customers(spark, data_dir), [], total_records=measures.CUSTOMERS
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct non-null customer IDs."""
    return staged_customers(spark, data_dir).agg(
        F.count_distinct("customer_id").alias("unique_customers")
    )


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained customers. Null churn labels are excluded from both counts."""
    customers = staged_customers(spark, data_dir)
    return compute_measures(
        customers,
        [],
        churned_customers=measures.CHURNERS,
        retained_customers=measures.RETAINED,
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by lifecycle segment."""
    customers = with_segment(staged_customers(spark, data_dir))
    return compute_measures(
        customers, ["customer_segment"], customer_count=measures.CUSTOMERS
    )


def rate_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by contract type."""
    return compute_measures(
        staged_customers(spark, data_dir),
        ["contract_type"],
        churn_rate_percent=measures.CHURN_RATE,
    )


def sum_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly and lifetime revenue by payment method."""
    return compute_measures(
        staged_customers(spark, data_dir),
        ["payment_method"],
        total_monthly_revenue=measures.MONTHLY_REVENUE,
        total_lifetime_revenue=measures.LIFETIME_REVENUE,
    )


def avg_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average monthly charges and tenure by internet service."""
    return compute_measures(
        staged_customers(spark, data_dir),
        ["internet_service"],
        avg_monthly_charges=measures.MEAN_MONTHLY_CHARGES,
        avg_tenure_months=measures.MEAN_TENURE,
    )


def conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly and lifetime revenue from churned customers by contract type."""
    return compute_measures(
        staged_customers(spark, data_dir),
        ["contract_type"],
        at_risk_monthly_revenue=measures.CHURNED_MONTHLY_REVENUE,
        lost_lifetime_revenue=measures.CHURNED_LIFETIME_REVENUE,
    )


def multi_key_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and churned customers by contract type, payment method and internet service."""
    return compute_measures(
        staged_customers(spark, data_dir),
        ["contract_type", "payment_method", "internet_service"],
        customer_count=measures.CUSTOMERS,
        churned_count=measures.CHURNERS,
    )


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``multi_key_group`` to groups that meet the minimum sample size."""
    return multi_key_group(spark, data_dir).filter(
        F.col("customer_count") >= models.MIN_BUNDLE_CUSTOMERS
    )


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers. The predicate is pushed down to the Parquet scan."""
    return staged_customers(spark, data_dir).filter("churned")


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a non-null internet service, as required by the service churn model."""
    return staged_customers(spark, data_dir).filter(
        F.col("internet_service").isNotNull()
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn summary sorted by segment name."""
    summary = models.CHURN_SUMMARY.over(with_segment(staged_customers(spark, data_dir)))
    return summary.drop("calculated_at").orderBy(F.asc_nulls_last("customer_segment"))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue analysis sorted by monthly revenue, descending."""
    analysis = models.REVENUE_ANALYSIS.over(staged_customers(spark, data_dir))
    return analysis.drop("calculated_at").orderBy(
        *descending_order(models.REVENUE_ANALYSIS, "total_monthly_revenue")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five customers by ID for manual inspection."""
    return top_n_rows(
        staged_customers(spark, data_dir), [F.asc_nulls_last("customer_id")], 5
    )
