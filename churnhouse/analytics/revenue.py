"""Revenue analytics: concentration, top customers and billing outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.cleaning.customers import with_average_revenue
from churnhouse.operators.lookup import LookupTable, null_safe_join
from churnhouse.operators.ranking import (
    assign_ntiles,
    top_n_per_group,
    value_ranks,
    with_unbounded_frame,
)
from churnhouse.schema import BILLED, MEASURES


def revenue_deciles(customers: DataFrame) -> DataFrame:
    """Aggregate customers into exact deciles by descending total charges, with cumulative revenue share."""
    charges = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "total_charges", "churned"
    )
    ranked = assign_ntiles(
        charges, [F.desc("total_charges"), "customer_id"], 10, "decile"
    )
    deciles = ranked.groupBy("decile").agg(
        F.count("*").alias("customer_count"),
        F.count_if("churned").alias("churned_count"),
        F.min("total_charges").alias("min_total"),
        F.max("total_charges").alias("max_total"),
        F.sum("total_charges").alias("lifetime_revenue"),
    )
    window = Window.orderBy("decile")
    revenue = F.sum("lifetime_revenue")
    share = F.try_divide(
        revenue.over(window).cast("double"), revenue.over(with_unbounded_frame(window))
    )
    return deciles.withColumn("cumulative_share", share)


def top_customers(customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-paying retained customers per contract type and payment method, with group revenue share."""
    keys = ["contract_type", "payment_method"]
    retained = customers.filter(~F.col("churned") & F.col("customer_id").isNotNull())
    top_n = top_n_per_group(
        retained,
        keys,
        [F.desc("monthly_charges"), F.desc("total_charges"), "customer_id"],
        limit,
    )
    group_totals = retained.groupBy(*keys).agg(
        F.sum("monthly_charges").cast("double").alias("group_revenue")
    )
    share = F.try_divide("monthly_charges", "group_revenue").alias("revenue_share")
    return null_safe_join(top_n, group_totals, keys).select(
        *keys, "rank_no", "customer_id", *MEASURES, share
    )


def billing_outliers(
    customers: DataFrame, iqr_multiplier: int = 3, min_rows: int = 10
) -> DataFrame:
    """Find outliers in the gap between average monthly revenue and monthly charges, per contract type.

    An outlier lies more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3. Quartiles are exact.
    """
    billed_customers = customers.filter(
        F.col("customer_id").isNotNull() & (F.col("tenure") > 0)
    )
    gaps = with_average_revenue(billed_customers, BILLED).select(
        "customer_id",
        "contract_type",
        "monthly_charges",
        "avg_monthly_revenue",
        (F.col("avg_monthly_revenue") - F.col("monthly_charges")).alias("gap"),
    )

    def compute_quartile(quartile: int) -> Column:
        at_or_above_quartile = 4 * (
            F.col("rows_below") + F.col("value_rows")
        ) >= quartile * F.col("group_rows")
        return F.min(F.when(at_or_above_quartile, F.col("gap")))

    ranks = value_ranks(gaps, ["contract_type"], "gap").filter(
        F.col("group_rows") >= min_rows
    )
    stats = ranks.groupBy("contract_type").agg(
        compute_quartile(1).alias("gap_q1"), compute_quartile(3).alias("gap_q3")
    )
    q1, q3 = F.col("gap_q1"), F.col("gap_q3")
    margin = iqr_multiplier * (q3 - q1)
    gaps_with_quartiles = LookupTable(stats, ["contract_type"]).attach_to(
        gaps, spread_by=["customer_id"]
    )
    return gaps_with_quartiles.filter(~F.col("gap").between(q1 - margin, q3 + margin))
