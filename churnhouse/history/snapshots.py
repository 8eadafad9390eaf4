"""Cleaned snapshots and their calendar.

Each snapshot is deduplicated before any per-customer window is applied. Even a heavily skewed id then has at most one
row per snapshot, so window partitions are bounded by the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnhouse.cleaning.customers import clean_customers
from churnhouse.operators.reshape import create_local_dataframe


def customer_history_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by snapshot date."""
    return Window.partitionBy("customer_id").orderBy("snapshot_date")


def previous_value(column: Column | str) -> Column:
    """Return the value from the customer's previous row, which may not be in the adjacent snapshot."""
    return F.lag(column).over(customer_history_window())


def next_value(column: Column | str) -> Column:
    """Return the value from the customer's next row, which may not be in the adjacent snapshot."""
    return F.lead(column).over(customer_history_window())


def is_active() -> Column:
    """Return a predicate that is true when ``churned`` is false or null."""
    return ~F.col("churned").eqNullSafe(True)


def snapshot_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct snapshot dates. There is at most one per day, regardless of the row count."""
    return sorted(
        row.snapshot_date for row in rows.select("snapshot_date").distinct().collect()
    )


class Snapshots:
    """Silver rows with a ``snapshot_date``, such as those written by a backfill.

    ``customers`` excludes rows with a null id, which cannot be tracked across snapshots.
    ``date_loader`` is an optional, lazily called function that gets the dates more cheaply than scanning ``silver``.
    """

    def __init__(
        self, silver: DataFrame, date_loader: Callable[[], list[date]] | None = None
    ) -> None:
        self.customers = silver.filter(F.col("customer_id").isNotNull())
        self._find_dates = date_loader or partial(snapshot_dates, silver)

    @classmethod
    def from_bronze(cls, history: DataFrame) -> Snapshots:
        """Clean each snapshot of the bronze history independently."""
        return cls(
            clean_customers(history, within=["snapshot_date"]),
            partial(snapshot_dates, history),
        )

    @cached_property
    def dates(self) -> list[date]:
        """All snapshot dates in ascending order."""
        return self._find_dates()

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per snapshot, with its zero-based index and the previous and next snapshot dates."""
        rows = zip(
            self.dates,
            range(len(self.dates)),
            [None, *self.dates],
            [*self.dates[1:], None],
        )
        schema = (
            "snapshot_date date, snapshot_no int, previous_date date, next_date date"
        )
        return create_local_dataframe(self.customers.sparkSession, rows, schema)

    def on(self, snapshot_date: date) -> DataFrame:
        """Return the customers in the given snapshot."""
        return self.customers.filter(F.col("snapshot_date") == snapshot_date)

    def before(self, cutoff_date: date) -> Snapshots:
        """Return the snapshots dated strictly before ``cutoff_date``."""
        earlier_rows = self.customers.filter(F.col("snapshot_date") < cutoff_date)
        return Snapshots(
            earlier_rows, lambda: [day for day in self.dates if day < cutoff_date]
        )

    def transform(self, add_columns: Callable[[DataFrame], DataFrame]) -> Snapshots:
        """Apply ``add_columns`` to the customer rows, keeping the same snapshot dates."""
        return Snapshots(add_columns(self.customers), lambda: self.dates)

    def linked(self) -> DataFrame:
        """Join customers to the calendar and flag whether each also appears in the previous and next snapshots."""
        with_calendar = self.customers.join(F.broadcast(self.calendar), "snapshot_date")
        return with_calendar.withColumns(
            {
                "in_previous": (
                    previous_value("snapshot_date") == F.col("previous_date")
                ).eqNullSafe(True),
                "in_next": (
                    next_value("snapshot_date") == F.col("next_date")
                ).eqNullSafe(True),
            }
        )
