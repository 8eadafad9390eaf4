"""Gold model queries on staged customers. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnhouse import tables
from churnhouse.cleaning.customers import with_segment
from churnhouse.gold import insights, marts, models, report
from churnhouse.sources.inputs import staged_customers
from churnhouse.sources.lakehouse import Lakehouse


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn, charges and tenure by lifecycle segment."""
    return models.CHURN_SUMMARY.over(with_segment(staged_customers(spark, data_dir)))


def revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total revenue and revenue lost to churn by contract type and payment method."""
    return models.REVENUE_ANALYSIS.over(staged_customers(spark, data_dir))


def service_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by internet service, online security and tech support for bundles with at least ten customers."""
    return models.SERVICE_CHURN_CORRELATION.over(staged_customers(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of KPIs for the entire customer base."""
    return models.EXECUTIVE_SUMMARY.over(staged_customers(spark, data_dir))


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-segment metrics alongside overall metrics."""
    return insights.segment_insights(with_segment(staged_customers(spark, data_dir)))


def business_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with revenue at risk, the priority segment and the top revenue group."""
    return insights.business_insights(
        models.build_all_models(with_segment(staged_customers(spark, data_dir)))
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of monthly revenue from churned customers and the annualised revenue impact."""
    return insights.revenue_at_risk(executive_summary(spark, data_dir))


def highest_churn_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the highest churn rate."""
    return insights.priority_segment(churn_summary(spark, data_dir))


def top_revenue_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract type and payment method group with the highest monthly revenue."""
    return insights.highest_revenue_group(revenue_analysis(spark, data_dir))


def top_revenue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contract type and payment method groups by monthly revenue."""
    output_cols = [
        *models.REVENUE_ANALYSIS.keys,
        "customer_count",
        "total_monthly_revenue",
        "churn_rate_percent",
    ]
    return insights.top_revenue_groups(revenue_analysis(spark, data_dir)).select(
        "rank_no", *output_cols
    )


def top_churn_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten service bundles by churn rate."""
    output_cols = [
        *models.SERVICE_CHURN_CORRELATION.keys,
        "customer_count",
        "churn_rate_percent",
    ]
    return insights.top_churn_bundles(
        service_churn_correlation(spark, data_dir)
    ).select("rank_no", *output_cols)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the three gold tables."""
    return report.table_counts(
        models.build_all_models(with_segment(staged_customers(spark, data_dir)))
    )


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold report as a nested JSON document, then read it back and flatten it to one row per field."""
    document = report.gold_report(
        models.build_all_models(with_segment(staged_customers(spark, data_dir)))
    )
    return report.flatten_report(
        Lakehouse.scratch(spark).replace(tables.GOLD_REPORT, document)
    )


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the churn and revenue cube by segment, contract type, payment method and internet service."""
    cube = marts.churn_cube(with_segment(staged_customers(spark, data_dir)))
    return Lakehouse.scratch(spark).replace(tables.CHURN_CUBE, cube)
