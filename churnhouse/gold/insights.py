"""Business insights derived from the gold models: rankings, revenue at risk and retention priorities.

Ties are broken by the grouping columns, ascending with nulls last, so rankings are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions.numeric import percent
from churnhouse.gold import measures
from churnhouse.gold.models import (
    CHURN_SUMMARY,
    EXECUTIVE_SUMMARY,
    REVENUE_ANALYSIS,
    SERVICE_CHURN_CORRELATION,
    Model,
    ModelRows,
)
from churnhouse.operators.ranking import top_n_rows
from churnhouse.operators.reshape import combine_single_rows
from churnhouse.schema import REVENUE

MONTHS_PER_YEAR = 12


def descending_order(model: Model, measure: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, with the model's keys as tiebreakers."""
    return [F.desc(measure), *map(F.asc_nulls_last, model.keys)]


def top_revenue_groups(revenue_analysis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top contract type and payment method groups, ranked by monthly revenue."""
    return top_n_rows(
        revenue_analysis,
        descending_order(REVENUE_ANALYSIS, "total_monthly_revenue"),
        limit,
    )


def top_churn_bundles(service_churn: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top service bundles, ranked by rounded churn rate."""
    return top_n_rows(
        service_churn,
        descending_order(SERVICE_CHURN_CORRELATION, "churn_rate_percent"),
        limit,
    )


def revenue_at_risk(executive_summary: DataFrame) -> DataFrame:
    """Compute the percentage of monthly revenue from churned customers and the annualised revenue impact."""
    at_risk_ratio = F.try_divide("at_risk_revenue", "total_monthly_revenue").cast(
        "decimal(22,3)"
    )
    return executive_summary.select(
        (at_risk_ratio * 100).cast("decimal(22,1)").alias("at_risk_percent"),
        (F.col("at_risk_revenue") * MONTHS_PER_YEAR)
        .cast("decimal(24,2)")
        .alias("annual_revenue_impact"),
    )


def priority_segment(churn_summary: DataFrame) -> DataFrame:
    """Return the segment with the highest churn rate."""
    top_segment = churn_summary.orderBy(
        *descending_order(CHURN_SUMMARY, "churn_rate_percent")
    ).limit(1)
    return top_segment.selectExpr(
        "customer_segment AS priority_segment",
        "churn_rate_percent AS priority_churn_rate",
    )


def highest_revenue_group(revenue_analysis: DataFrame) -> DataFrame:
    """Return the contract type and payment method group with the highest monthly revenue."""
    return top_revenue_groups(revenue_analysis, 1).selectExpr(
        "contract_type AS top_contract_type",
        "payment_method AS top_payment_method",
        "total_monthly_revenue AS top_monthly_revenue",
    )


def business_insights(models: ModelRows) -> DataFrame:
    """Return one row with revenue at risk, the priority segment and the top revenue group; empty if no customers."""
    insights = combine_single_rows(
        revenue_at_risk(models[EXECUTIVE_SUMMARY.name]),
        priority_segment(models[CHURN_SUMMARY.name]),
        highest_revenue_group(models[REVENUE_ANALYSIS.name]),
    )
    return insights.filter(F.col("priority_segment").isNotNull())


def segment_insights(silver: DataFrame) -> DataFrame:
    """Compute customer count, churn rate, and average tenure and charges by segment, alongside overall metrics."""

    def grand_total(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy())

    return measures.aggregate_totals(silver, CHURN_SUMMARY.keys).select(
        "customer_segment",
        F.col("customers").alias("segment_customers"),
        F.expr(measures.CHURN_RATE).alias("churn_rate_percent"),
        F.expr(measures.MEAN_TENURE).alias("avg_tenure_months"),
        F.expr(measures.MEAN_MONTHLY_CHARGES).alias("avg_monthly_charges"),
        grand_total("customers").alias("overall_customers"),
        percent(grand_total("churners"), grand_total("customers")).alias(
            "overall_churn_rate"
        ),
        grand_total("monthly_revenue").cast(REVENUE).alias("overall_monthly_revenue"),
        grand_total("churned_monthly_revenue").cast(REVENUE).alias("at_risk_revenue"),
    )
