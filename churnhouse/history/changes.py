"""Customer-level history: change feed, SCD Type 2 versions, churn and win-back periods, and invalid transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.cleaning.customers import deduplicate_raw_rows, parse_cell
from churnhouse.history.snapshots import (
    Snapshots,
    previous_value,
    next_value,
    customer_history_window,
)
from churnhouse.schema import DETAIL_NAMES

TRACKED_COLUMNS = (
    "contract_type",
    "payment_method",
    "internet_service",
    "monthly_charges",
    "churned",
)


def _explode_non_null(*structs: Column) -> Column:
    """Return a generator expression that emits one row per non-null struct."""
    return F.inline(F.array_compact(F.array(*structs)))


def change_feed(snapshots: Snapshots) -> DataFrame:
    """Return one row per snapshot for each customer added, removed or changed since the previous snapshot."""
    diff_sql = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in DETAIL_NAMES
    )
    df = snapshots.linked().withColumn(
        "before", previous_value(F.struct(*DETAIL_NAMES))
    )
    df = df.withColumn("differences", F.expr(f"concat_ws(',', {diff_sql})"))

    def event_if(condition: Column, date_col: str, kind: str, cols: Column) -> Column:
        fields = (
            F.col(date_col).alias("snapshot_date"),
            F.lit(kind).alias("change_kind"),
            cols.alias("changed_columns"),
        )
        return F.when(condition, F.struct(*fields))

    null_string = F.lit(None).cast("string")
    changes = _explode_non_null(
        event_if(
            ~F.col("in_previous") & F.col("previous_date").isNotNull(),
            "snapshot_date",
            "added",
            null_string,
        ),
        event_if(
            F.col("in_previous") & (F.col("differences") != ""),
            "snapshot_date",
            "changed",
            F.col("differences"),
        ),
        event_if(
            ~F.col("in_next") & F.col("next_date").isNotNull(),
            "next_date",
            "removed",
            null_string,
        ),
    )
    return df.select("customer_id", changes).select(
        "snapshot_date", "customer_id", "change_kind", "changed_columns"
    )


def customer_versions(
    snapshots: Snapshots, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 dimension, collapsing consecutive snapshots with the same tracked values into one version.

    ``valid_to`` is exclusive: it is the date of the first snapshot after the version, or null for a current version.
    """
    state = F.struct(*tracked)
    flagged_rows = snapshots.linked().withColumns(
        {
            "starts": ~(F.col("in_previous") & state.eqNullSafe(previous_value(state))),
            "ends": ~(F.col("in_next") & state.eqNullSafe(next_value(state))),
        }
    )
    cumulative_window = customer_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    version_boundaries = flagged_rows.filter(F.col("starts") | F.col("ends")).select(
        "customer_id",
        F.count_if("starts").over(cumulative_window).cast("int").alias("version_no"),
        F.max(F.when(F.col("starts"), F.col("snapshot_date")))
        .over(cumulative_window)
        .alias("valid_from"),
        F.col("next_date").alias("valid_to"),
        F.col("next_date").isNull().alias("is_current"),
        *tracked,
        "ends",
    )
    return version_boundaries.filter("ends").drop("ends")


def winback_spells(snapshots: Snapshots) -> DataFrame:
    """Return one row per retained-to-churned transition, with the win-back date and monthly charges, if any."""
    labelled = snapshots.customers.filter(F.col("churned").isNotNull())
    lagged = labelled.withColumns(
        {
            "was_churned": previous_value("churned"),
            "charges_before": previous_value("monthly_charges"),
        }
    )
    # Transitions alternate between churn and win-back, so the row after a churn event is its win-back.
    transitions = lagged.filter(F.col("churned") != F.col("was_churned")).select(
        "customer_id",
        F.col("snapshot_date").alias("churned_on"),
        F.col("tenure").alias("tenure_at_churn"),
        "charges_before",
        next_value("snapshot_date").alias("returned_on"),
        next_value("monthly_charges").alias("charges_after"),
        "churned",
    )
    return (
        transitions.filter("churned")
        .drop("churned")
        .withColumn("days_away", F.datediff("returned_on", "churned_on"))
    )


def find_invalid_transitions(history: DataFrame) -> DataFrame:
    """Return one row per customer, snapshot and rule violation.

    A violation is a decrease in tenure or total charges, or billing after churn. Values are parsed without the
    cleaning defaults, so an unparseable cell is treated as null rather than a decrease to 0.
    """
    deduped = deduplicate_raw_rows(history, within=["snapshot_date"]).filter(
        F.col("customer_id").isNotNull()
    )
    parsed = deduped.withColumns(
        {
            name: parse_cell(name, F.col(name))
            for name in ("tenure", "total_charges", "churned")
        }
    )
    deltas = parsed.select(
        "customer_id",
        "snapshot_date",
        previous_value("snapshot_date").alias("previous_date"),
        (F.col("tenure").cast("long") - previous_value("tenure"))
        .cast("decimal(13,2)")
        .alias("tenure_change"),
        (F.col("total_charges") - previous_value("total_charges")).alias(
            "total_change"
        ),
        (F.col("churned") & previous_value("churned")).alias("stayed_away"),
    )
    tenure_change = F.col("tenure_change")
    total_change = F.col("total_change")
    rules = {
        "tenure_fell": F.when(tenure_change < 0, tenure_change),
        "total_fell": F.when(total_change < 0, total_change),
        "billed_after_churn": F.when(
            F.col("stayed_away") & (total_change > 0), total_change
        ),
    }
    id_cols = ["customer_id", "snapshot_date", "previous_date"]
    rule_results = deltas.withColumns(rules).unpivot(
        id_cols, list(rules), "rule_name", "value_change"
    )
    violations = rule_results.filter(F.col("value_change").isNotNull())
    return violations.select(
        "customer_id", "snapshot_date", "rule_name", "previous_date", "value_change"
    )
