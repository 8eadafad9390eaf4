"""Revenue movements, contract migration and cohort retention across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions.numeric import percent, revenue_sum
from churnhouse.history.snapshots import (
    Snapshots,
    previous_value,
    is_active,
    next_value,
)
from churnhouse.schema import REVENUE


def revenue_bridge(snapshots: Snapshots) -> DataFrame:
    """Reconcile each snapshot's opening and closing recurring revenue by movement type."""
    customers = snapshots.linked().withColumn(
        "active_charge", F.when(is_active(), F.col("monthly_charges"))
    )
    customers = customers.withColumns(
        {
            "charge_before": F.when(
                F.col("in_previous"), previous_value("active_charge")
            ),
            "first_listing": previous_value("snapshot_date").isNull(),
        }
    )
    current_charge = F.col("active_charge")
    previous_charge = F.col("charge_before")
    movements = customers.groupBy("snapshot_date").agg(
        revenue_sum(current_charge, F.col("first_listing")).alias("new_revenue"),
        revenue_sum(
            current_charge, previous_charge.isNull() & ~F.col("first_listing")
        ).alias("returned_revenue"),
        revenue_sum(
            current_charge - previous_charge, current_charge > previous_charge
        ).alias("expansion"),
        revenue_sum(
            previous_charge - current_charge, current_charge < previous_charge
        ).alias("contraction"),
        revenue_sum(previous_charge, current_charge.isNull()).alias("churned_revenue"),
        revenue_sum(current_charge, ~F.col("in_next")).alias("about_to_vanish"),
        revenue_sum(current_charge).alias("closing_revenue"),
    )
    date_window = Window.orderBy("snapshot_date")
    all_snapshots = snapshots.calendar.join(movements, "snapshot_date", "left").fillna(
        0
    )
    bridge = all_snapshots.select(
        "snapshot_date",
        F.lag("closing_revenue").over(date_window).alias("opening_revenue"),
        "new_revenue",
        "returned_revenue",
        "expansion",
        "contraction",
        "churned_revenue",
        F.lag("about_to_vanish").over(date_window).alias("vanished_revenue"),
        "closing_revenue",
    )
    return bridge.filter(F.col("opening_revenue").isNotNull())


def contract_migration(snapshots: Snapshots) -> DataFrame:
    """Aggregate retained customers' contract transitions between consecutive snapshots, including self-transitions."""
    transitions = snapshots.linked().select(
        "customer_id",
        F.col("contract_type").alias("from_contract"),
        next_value("contract_type").alias("to_contract"),
        next_value("churned").alias("churned_next"),
        (next_value("monthly_charges") - F.col("monthly_charges")).alias(
            "price_change"
        ),
        (F.col("in_next") & ~F.col("churned")).alias("is_step"),
    )
    grouped_transitions = transitions.filter("is_step").groupBy(
        "from_contract", "to_contract"
    )
    transition_stats = grouped_transitions.agg(
        F.count("*").alias("step_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_if("churned_next").alias("churned_steps"),
        revenue_sum(F.col("price_change")).alias("monthly_change"),
    )
    from_contract_total = F.sum("step_count").over(Window.partitionBy("from_contract"))
    return transition_stats.withColumn(
        "step_share", F.col("step_count") / from_contract_total
    )


def cohort_retention(snapshots: Snapshots) -> DataFrame:
    """Compute each cohort's retained customers and revenue in every snapshot since its members were first active."""
    first_active_date = F.min("snapshot_date").over(Window.partitionBy("customer_id"))
    active_customers = snapshots.customers.filter(is_active()).withColumn(
        "cohort_date", first_active_date
    )
    metrics = F.struct(
        F.count("*").alias("customers"), F.sum("monthly_charges").alias("revenue")
    )
    cohort_metrics = active_customers.groupBy("cohort_date", "snapshot_date").agg(
        metrics.alias("presence")
    )
    metrics_by_date = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "presence"))
    )
    cohorts = cohort_metrics.groupBy("cohort_date").agg(
        metrics_by_date.alias("by_date")
    )

    period_dates = F.filter(
        F.lit(snapshots.dates).cast("array<date>"),
        lambda day: day >= F.col("cohort_date"),
    )
    periods = cohorts.select(
        "*", F.posexplode(period_dates).alias("period_no", "snapshot_date")
    )
    cohort_size = F.try_element_at("by_date", "cohort_date")["customers"]
    retained = F.try_element_at("by_date", "snapshot_date")
    active_count = F.coalesce(retained["customers"], F.lit(0))
    return periods.select(
        "cohort_date",
        "snapshot_date",
        "period_no",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_customers"),
        F.coalesce(retained["revenue"], F.lit(0)).cast(REVENUE).alias("active_revenue"),
        percent(active_count, cohort_size).alias("retention_percent"),
    )
