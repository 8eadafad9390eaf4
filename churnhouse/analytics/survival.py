"""Survival analysis and customer lifetime value.

Customers are aggregated by contract type and month of tenure first, so window functions run only over those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.ranking import with_unbounded_frame


def survival_curves(customers: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves over tenure per contract type, treating retained customers as right-censored."""
    labelled = customers.filter(F.col("churned").isNotNull())
    counts = labelled.groupBy("contract_type", "tenure").agg(
        F.count_if("churned").alias("churned_count"),
        F.count_if(~F.col("churned")).alias("censored_count"),
    )
    window = Window.partitionBy("contract_type").orderBy("tenure")
    exit_count = F.col("churned_count") + F.col("censored_count")
    at_risk = (
        F.sum(exit_count).over(with_unbounded_frame(window))
        - F.sum(exit_count).over(window)
        + exit_count
    )
    risk_table = counts.select(
        "contract_type",
        "tenure",
        at_risk.alias("at_risk"),
        "churned_count",
        "censored_count",
    )
    hazards = risk_table.withColumn("hazard", F.col("churned_count") / F.col("at_risk"))
    return hazards.withColumn("survival", F.product(1 - F.col("hazard")).over(window))


def lifetime_values(customers: DataFrame, horizon_months: int = 36) -> DataFrame:
    """Estimate each retained customer's months and revenue within the horizon from their contract's survival curve."""
    window = Window.partitionBy("contract_type").orderBy("month")
    curves = survival_curves(customers).withColumn(
        "month", F.col("tenure").cast("long")
    )
    # The curve is a step function: each step extends to the next observed tenure, and the last is unbounded.
    steps = curves.withColumn(
        "step",
        F.struct("month", F.lead("month").over(window).alias("until"), "survival"),
    )
    steps_in_horizon = F.collect_list("step").over(
        window.rangeBetween(Window.currentRow, horizon_months)
    )
    start = F.col("month") + 1
    stop = F.col("month") + horizon_months + 1
    area_under_curve = F.aggregate(
        "steps",
        F.lit(0.0),
        lambda acc, step: acc
        + step.survival * (F.least(step.until, stop) - F.greatest(step.month, start)),
    )
    months = F.least(
        F.try_divide(area_under_curve, "survival"), F.lit(float(horizon_months))
    ).alias("expected_months")
    expected_lifetimes = steps.withColumn("steps", steps_in_horizon).select(
        "contract_type", "tenure", months
    )

    retained = customers.filter(~F.col("churned") & F.col("customer_id").isNotNull())
    charges = retained.select(
        "customer_id", "contract_type", "tenure", "monthly_charges"
    )
    joined = LookupTable(expected_lifetimes, ["contract_type", "tenure"]).attach_to(
        charges, spread_by=["customer_id"]
    )
    return joined.withColumn(
        "expected_revenue", F.col("expected_months") * F.col("monthly_charges")
    )
