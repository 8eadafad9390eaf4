"""Streaming jobs for hourly data quality metrics, churn events and lost revenue alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse import schema, tables
from churnhouse.cleaning.customers import clean_rows
from churnhouse.functions.cells import is_missing, is_number
from churnhouse.functions.dates import is_late
from churnhouse.gold.insights import MONTHS_PER_YEAR
from churnhouse.operators.gathering import reduce_by_key
from churnhouse.operators.ranking import keep_first
from churnhouse.schema import NO, YES
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.upserts import UpsertLog
from churnhouse.streaming.sinks import run_available_now

_OBSERVATION_COLUMNS = ("snapshot_date", "row_id", "churned")


def monitor_quality(lake: Lakehouse, history: DataFrame) -> None:
    """Count incoming rows and data quality issues per UTC landing hour. Streaming state is one row per hour."""
    total_charges = F.col("totalcharges")
    has_valid_numbers = (
        is_number(F.col("tenure"))
        & is_number(F.col("monthlycharges"))
        & (is_number(total_charges) | (total_charges == " "))
    )
    hourly_df = history.groupBy(
        F.window("landed_at", "1 hour")["start"].alias("window_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_missing(F.col("customerid"))).alias("missing_ids"),
        F.count_if(~has_valid_numbers.eqNullSafe(True)).alias("bad_numbers"),
        F.count_if(~F.col("churn").isin(YES, NO).eqNullSafe(True)).alias("bad_labels"),
        F.count_if(is_late(F.col("landed_at"), F.col("snapshot_date"))).alias(
            "late_rows"
        ),
    )

    def write_metrics(metrics_df: DataFrame, _: int) -> None:
        lake.replace(tables.HOURLY_QUALITY, metrics_df.repartition(1))

    run_available_now(
        lake, "monitor_quality", hourly_df, write_metrics, mode="complete"
    )


def detect_churn_events(lake: Lakehouse, history: DataFrame) -> None:
    """Track churn and reactivation events from changes in each customer's churn label.

    A customer's timeline holds one observation per snapshot and the events between them. Each batch rebuilds only
    the timelines of the customers it contains, so late-arriving rows can add, move or retract events.
    """
    log = UpsertLog(lake, tables.CHURN_TIMELINES)

    def update_timelines(batch_df: DataFrame, _: int) -> None:
        # Partition by customer only, so that deduplicating and collecting observations share one shuffle.
        observations_df = reduce_by_key(
            batch_df, "customer_id", ["row_id"], _deduplicate_observations
        )
        if (existing_df := log.current_rows_for(batch_df)) is not None:
            merged_df = observations_df.unionByName(
                existing_df.select("customer_id", F.inline("listings"))
            )
            observations_df = _deduplicate_observations(
                merged_df.repartition("customer_id"), ["customer_id"]
            )
        log.upsert(_timelines(observations_df))
        events_query = f"SELECT customer_id, inline(events) FROM {tables.CHURN_TIMELINES.placeholder}"
        lake.publish_view(tables.CHURN_EVENTS, events_query)

    valid_df = clean_rows(history).filter(F.col("customer_id").isNotNull())
    run_available_now(
        lake,
        "detect_churn_events",
        valid_df.select("customer_id", *_OBSERVATION_COLUMNS),
        update_timelines,
    )


def _deduplicate_observations(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return keep_first(listings, [*keys, "snapshot_date"], ["row_id"])


def _timelines(listings: DataFrame) -> DataFrame:
    sorted_observations = F.sort_array(F.collect_list(F.struct(*_OBSERVATION_COLUMNS)))
    return (
        listings.groupBy("customer_id")
        .agg(sorted_observations.alias("listings"))
        .selectExpr(
            "*",
            "filter(listings, listing -> listing.churned IS NOT NULL) AS labelled",
            "transform(labelled, (this, nth) -> named_struct('this', this, 'before', get(labelled, nth - 1))) AS steps",
            """transform(
                filter(steps, step -> step.this.churned != step.before.churned),
                (turn, nth) -> named_struct(
                    'snapshot_date', turn.this.snapshot_date,
                    'event_kind', if(turn.this.churned, 'churned', 'returned'),
                    'previous_date', turn.before.snapshot_date,
                    'event_no', nth + 1
                )
            ) AS events""",
        )
        .select("customer_id", "listings", "events")
    )


def alert_lost_revenue(
    lake: Lakehouse, raw: DataFrame, customers: DataFrame | None = None
) -> None:
    """Append one alert per retained customer the first time an incoming row marks them as churned.

    Retained customers are read from ``customers``, which defaults to the silver table.
    """
    annual_impact = (
        (F.col("monthly_charges") * MONTHS_PER_YEAR)
        .cast(schema.BILLED)
        .alias("annual_revenue_impact")
    )
    retained_df = (
        lake.read(tables.CUSTOMERS) if customers is None else customers
    ).filter(~F.col("churned"))
    revenue_at_risk_df = retained_df.select(
        "customer_id", "contract_type", "tenure", "monthly_charges", annual_impact
    )
    churned_df = raw.filter((F.col("churn") == YES) & ~is_missing(F.col("customerid")))

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        alerts_df = revenue_at_risk_df.join(batch_df.distinct(), "customer_id")
        lake.append_new(tables.LOST_REVENUE_ALERTS, alerts_df, ["customer_id"])

    run_available_now(
        lake,
        "alert_lost_revenue",
        churned_df.selectExpr("customerid AS customer_id"),
        append_alerts,
    )
