"""History tests on a small synthetic dataset with hand-computed expected results.

customer   January      February     March        April
back       50           50, churned  50, churned  40, Annual
gap        20           -            25           25
late       -            30           35           -
"""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from churnhouse.history import changes, monitoring, revenue
from churnhouse.history.snapshots import Snapshots
from tests.comparing import executed_plan, sorts_input_splits, collect_sorted_tuples
from tests.rows import create_input_df, history_row, month

JAN, FEB, MAR, APR = map(month, (1, 2, 3, 4))


@pytest.fixture(scope="module")
def snapshots(spark) -> Snapshots:
    rows = [
        history_row(1, 1, "back"),
        history_row(2, 2, "back", churn="Yes"),
        history_row(3, 3, "back", churn="Yes", monthlycharges="5e1"),
        history_row(4, 4, "back", monthlycharges="40", contract="Annual"),
        history_row(5, 1, "gap", monthlycharges="20"),
        history_row(6, 3, "gap", monthlycharges="25"),
        history_row(7, 4, "gap", monthlycharges="25"),
        history_row(8, 2, "late", monthlycharges="30"),
        history_row(9, 3, "late", monthlycharges="35"),
    ]
    ignored_rows = [
        rows[0],
        history_row(10, 3, "late", monthlycharges="99"),
        history_row(11, 2, None),
    ]
    return Snapshots.from_bronze(
        create_input_df(spark, "bronze_history", rows + ignored_rows)
    )


def test_change_feed(snapshots):
    assert collect_sorted_tuples(changes.change_feed(snapshots)) == [
        (FEB, "back", "changed", "churned"),
        (FEB, "gap", "removed", None),
        (FEB, "late", "added", None),
        (MAR, "gap", "added", None),
        (MAR, "late", "changed", "monthly_charges"),
        (APR, "back", "changed", "contract_type,monthly_charges,churned"),
        (APR, "late", "removed", None),
    ]


def test_scd2_versions_close_on_change_or_gap(snapshots):
    assert collect_sorted_tuples(
        changes.customer_versions(snapshots, tracked=["churned"])
    ) == [
        ("back", 1, JAN, FEB, False, False),
        ("back", 2, FEB, APR, False, True),
        ("back", 3, APR, None, True, False),
        ("gap", 1, JAN, FEB, False, False),
        ("gap", 2, MAR, None, True, False),
        ("late", 1, FEB, APR, False, False),
    ]


def test_winback_spells(snapshots):
    assert collect_sorted_tuples(changes.winback_spells(snapshots)) == [
        ("back", FEB, 10, 50, APR, 40, 60)
    ]


def test_revenue_bridge(snapshots):
    # Opening, new, reactivated, expansion, contraction, churned, removed-customer and closing revenue.
    assert collect_sorted_tuples(revenue.revenue_bridge(snapshots)) == [
        (FEB, 70, 30, 0, 0, 0, 50, 20, 30),
        (MAR, 30, 0, 25, 5, 0, 0, 0, 60),
        (APR, 60, 0, 40, 0, 0, 0, 35, 65),
    ]


def test_contract_migration_counts_only_retained_customers_in_consecutive_snapshots(
    snapshots,
):
    assert collect_sorted_tuples(revenue.contract_migration(snapshots)) == [
        ("Monthly", "Monthly", 3, 3, 1, 5, 1.0)
    ]


def test_cohort_retention_includes_empty_periods(snapshots):
    retention = collect_sorted_tuples(
        revenue.cohort_retention(snapshots),
        "cohort_date",
        "period_no",
        "retention_percent",
    )
    assert retention == [
        (JAN, 0, 100),
        (JAN, 1, 0),
        (JAN, 2, 50),
        (JAN, 3, 100),
        (FEB, 0, 100),
        (FEB, 1, 100),
        (FEB, 2, 0),
    ]


def test_unparseable_number_is_not_flagged_as_decrease(spark):
    rows = [
        history_row(1, 1, "A", churn="Yes"),
        history_row(2, 3, "A", churn="Yes", tenure="-1", totalcharges="510"),
        history_row(3, 4, "A", tenure="?", totalcharges=" "),
    ]
    assert collect_sorted_tuples(
        changes.find_invalid_transitions(create_input_df(spark, "bronze_history", rows))
    ) == [
        ("A", MAR, "billed_after_churn", JAN, 10),
        ("A", MAR, "tenure_fell", JAN, -11),
    ]


def test_late_arriving_row_with_lowest_row_id_changes_kpis_only_from_landing_date(
    spark,
):
    rows = [
        history_row(5, 1, "A"),
        history_row(
            1,
            1,
            "A",
            churn="Yes",
            monthlycharges="70",
            landed_at=datetime(2024, 1, 9, tzinfo=UTC),
        ),
        history_row(9, 2, "A"),
        history_row(2, 1, "B", landed_at=datetime(2024, 2, 5, tzinfo=UTC)),
    ]
    assert collect_sorted_tuples(
        monitoring.kpis_as_of(create_input_df(spark, "bronze_history", rows))
    ) == [
        (JAN, JAN, 1, 0, 50, 0, False),
        (date(2024, 1, 9), JAN, 1, 1, 70, 70, False),
        (FEB, FEB, 1, 0, 50, 0, True),
        (date(2024, 2, 5), FEB, 1, 0, 50, 0, True),
    ]


def test_change_feed_avoids_sorting_input_splits_and_reuses_cleaning_sort_order(
    snapshots,
):
    feed_df = changes.change_feed(snapshots)
    assert not sorts_input_splits(feed_df)
    for operator in ("Sort [", "Exchange hashpartitioning"):
        assert executed_plan(feed_df).count(operator) == executed_plan(
            snapshots.customers
        ).count(operator)
