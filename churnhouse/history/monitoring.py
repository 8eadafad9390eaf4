"""Snapshot monitoring: volume and churn alerts, attribute drift, and point-in-time KPIs.

Unpartitioned windows are only applied to aggregates with one row per date or per pair of dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.cleaning.customers import clean_customers
from churnhouse.functions.dates import is_late, utc_date
from churnhouse.functions.numeric import percent
from churnhouse.history.snapshots import Snapshots, snapshot_dates
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import melt
from churnhouse.schema import ATTRIBUTES, REVENUE

_SMOOTHING = 0.5


def snapshot_alerts(
    history: DataFrame,
    max_volume_change_percent: int = 10,
    max_rate_change_points: Decimal = Decimal(1),
) -> DataFrame:
    """Return one row per snapshot, flagging late arrival and volume or churn rate changes above the thresholds."""
    customers_by_snapshot = Snapshots.from_bronze(history).customers.groupBy(
        "snapshot_date"
    )
    metrics = customers_by_snapshot.agg(
        F.count("*").alias("customer_count"),
        percent(F.count_if("churned"), F.count("*")).alias("churn_rate_percent"),
    )
    landing_times = history.groupBy("snapshot_date").agg(
        F.max("landed_at").alias("last_landed_at")
    )
    date_window = Window.orderBy("snapshot_date")
    previous_count = F.lag("customer_count").over(date_window)
    customer_change = F.col("customer_count") - previous_count
    rate_change = F.col("churn_rate_percent") - F.lag("churn_rate_percent").over(
        date_window
    )
    all_snapshots = landing_times.join(metrics, "snapshot_date", "left").fillna(
        0, ["customer_count"]
    )
    return all_snapshots.select(
        "snapshot_date",
        "customer_count",
        "churn_rate_percent",
        customer_change.alias("customer_change"),
        rate_change.cast("decimal(5,2)").alias("rate_change"),
        (F.abs(customer_change) * 100 > previous_count * max_volume_change_percent)
        .eqNullSafe(True)
        .alias("volume_alert"),
        (F.abs(rate_change) > max_rate_change_points)
        .eqNullSafe(True)
        .alias("churn_alert"),
        "last_landed_at",
        is_late(F.col("last_landed_at"), F.col("snapshot_date")).alias("late_alert"),
    )


def attribute_drift(
    snapshots: Snapshots, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute each attribute's population stability index (PSI) per snapshot, against the first non-empty snapshot."""
    unpivoted = melt(
        snapshots.customers,
        ["snapshot_date"],
        attributes,
        "STRING",
        "attribute_name",
        "value",
    )
    counts = materialize(
        unpivoted.groupBy("attribute_name", "value", "snapshot_date").count()
    )
    baseline_date, *later_dates = snapshot_dates(counts) or [None]

    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "count"))
    )
    value_counts = counts.groupBy("attribute_name", "value").agg(
        counts_by_date.alias("by_date")
    )
    paired_counts = value_counts.withColumn(
        "snapshot_date", F.explode(F.lit(later_dates).cast("array<date>"))
    ).select(
        "snapshot_date",
        "attribute_name",
        F.try_element_at("by_date", "snapshot_date").alias("now"),
        F.try_element_at("by_date", F.lit(baseline_date).cast("date")).alias("then"),
    )
    observed_counts = paired_counts.dropna("all", subset=["now", "then"]).fillna(0)

    # Both distributions sum to 1, so the normalizing totals in the log ratio cancel and one aggregation is enough.
    current_count = F.col("now") + _SMOOTHING
    baseline_count = F.col("then") + _SMOOTHING
    log_ratio = F.log(current_count / baseline_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)
    return observed_counts.groupBy("snapshot_date", "attribute_name").agg(
        F.count("*").alias("value_count"),
        F.greatest(psi, F.lit(0.0)).alias("stability_index"),
    )


def kpis_as_of(history: DataFrame) -> DataFrame:
    """Compute KPIs as of the end of each landing day, from the rows of the latest snapshot that had landed by then.

    KPIs are running sums of the daily deltas in each customer's deduplicated record, so no day is recomputed in full.
    """
    dated_history = history.withColumn("as_of_date", utc_date(F.col("landed_at")))
    daily_records = clean_customers(
        dated_history, within=["snapshot_date", "as_of_date"]
    )
    customer_window = Window.partitionBy("customer_id", "snapshot_date").orderBy(
        "as_of_date"
    )
    record = F.struct("row_id", "churned", "monthly_charges")
    previous_record = F.min(record).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_changes = daily_records.withColumn("before", previous_record).withColumn(
        "after", F.least("before", record)
    )

    kpis_after = _kpi_contributions(F.col("after"))
    kpis_before = _kpi_contributions(F.col("before"))
    daily_deltas = record_changes.groupBy("snapshot_date", "as_of_date").agg(
        *(
            F.sum(kpis_after[name] - kpis_before[name]).alias(name)
            for name in kpis_after
        )
    )
    snapshot_window = Window.partitionBy("snapshot_date").orderBy("as_of_date")
    running_totals = F.struct(
        "snapshot_date",
        "as_of_date",
        *(F.sum(name).over(snapshot_window).alias(name) for name in kpis_after),
        F.lead("as_of_date").over(snapshot_window).isNull().alias("is_complete"),
    )
    latest_totals = F.max("standing").over(Window.orderBy("as_of_date"))
    daily_kpis = (
        daily_deltas.withColumn("standing", running_totals)
        .select("as_of_date", latest_totals.alias("shown"))
        .distinct()
    )
    return daily_kpis.select(
        "as_of_date",
        "shown.snapshot_date",
        "shown.total_customers",
        "shown.total_churned",
        F.col("shown.total_monthly_revenue")
        .cast(REVENUE)
        .alias("total_monthly_revenue"),
        F.col("shown.at_risk_revenue").cast(REVENUE).alias("at_risk_revenue"),
        "shown.is_complete",
    )


def _kpi_contributions(record: Column) -> dict[str, Column]:
    """Return a customer record's contribution to each KPI, or zeros if the record is null."""
    return {
        "total_customers": record.isNotNull().cast("int"),
        "total_churned": F.when(record["churned"], 1).otherwise(0),
        "total_monthly_revenue": F.coalesce(record["monthly_charges"], F.lit(0)),
        "at_risk_revenue": F.when(
            record["churned"], record["monthly_charges"]
        ).otherwise(0),
    }
