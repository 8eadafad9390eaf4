"""Statistical queries. Each takes a Spark session and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import tables
from churnhouse.analytics import association, bundles, estimates, revenue, survival
from churnhouse.cleaning.customers import clean_customers, with_segment
from churnhouse.sources.inputs import bronze_history, raw_customers, staged_customers
from churnhouse.sources.lakehouse import Lakehouse


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate of each frequent attribute value with the overall rate."""
    return association.churn_by_attribute(staged_customers(spark, data_dir))


def churn_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each attribute and churn."""
    return association.churn_association(staged_customers(spark, data_dir))


def addon_churn_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and adjusted churn odds ratios for each add-on."""
    return association.addon_churn_effect(
        with_segment(staged_customers(spark, data_dir))
    )


def measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations among churn, tenure, charges and add-on count."""
    return association.measure_correlation(staged_customers(spark, data_dir))


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival probability by month of tenure for each contract type."""
    return survival.survival_curves(staged_customers(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue from each retained customer over the next 36 months."""
    return survival.lifetime_values(staged_customers(spark, data_dir))


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime revenue and churn by customer revenue decile."""
    return revenue.revenue_deciles(staged_customers(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten retained customers by monthly charges per contract type and payment method."""
    return revenue.top_customers(staged_customers(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose total charges are outliers given their tenure and monthly charges."""
    return revenue.billing_outliers(staged_customers(spark, data_dir))


def frequent_service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent service combinations with their churn rates."""
    return bundles.frequent_bundles(staged_customers(spark, data_dir))


def bundle_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest bundle churn rates from the staged data against churn outcomes in the current export."""
    outcomes = clean_customers(raw_customers(spark, data_dir))
    return bundles.bundle_score_backtest(staged_customers(spark, data_dir), outcomes)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot, rolling and cumulative distinct customer counts from stored sketches."""
    sketches = estimates.reach_sketches(bronze_history(spark, data_dir))
    return estimates.customer_reach(
        Lakehouse.scratch(spark).replace(tables.REACH_SKETCHES, sketches)
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of tenure and charges per contract type."""
    return estimates.charge_quantiles(staged_customers(spark, data_dir))


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among raw customer ids, which indicate placeholder values."""
    return estimates.frequent_values(bronze_history(spark, data_dir), "customerid")


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 200 customers per segment and churn label."""
    customers_with_id = with_segment(staged_customers(spark, data_dir)).filter(
        F.col("customer_id").isNotNull()
    )
    customers = customers_with_id.select(
        "customer_id", "customer_segment", "churned", "monthly_charges"
    )
    return estimates.stratified_sample(
        customers, ["customer_segment", "churned"], "customer_id", 200
    )
