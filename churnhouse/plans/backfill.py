"""Backfill date-partitioned silver and gold tables from bronze snapshots."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse import schema, tables
from churnhouse.cleaning.customers import clean_customers, with_ingestion_timestamp
from churnhouse.gold.models import build_all_models
from churnhouse.history.snapshots import snapshot_dates
from churnhouse.operators.execution import run_concurrently
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.versions import Table


def backfill(
    lake: Lakehouse,
    history: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Overwrite the silver and gold partitions for snapshots from ``first`` to ``last`` inclusive (default: all).

    All dates are processed in one job. Other partitions are untouched, and an interrupted backfill is safe to rerun.
    """
    snapshot_date = F.col("snapshot_date")
    in_range = snapshot_date.between(first or snapshot_date, last or snapshot_date)
    customers = with_ingestion_timestamp(
        clean_customers(history.filter(in_range), within=["snapshot_date"])
    )
    silver_df = customers.select("snapshot_date", *schema.SILVER_CUSTOMERS.names)
    lake.replace_partitions(tables.CUSTOMER_SNAPSHOTS, silver_df)
    models = build_all_models(
        lake.read(tables.CUSTOMER_SNAPSHOTS).filter(in_range), per=["snapshot_date"]
    )

    def overwrite_partitions(table: Table) -> None:
        snapshot_table = tables.by_snapshot(table)
        model_df = models[table.name]
        stale_dates = set()
        if lake.exists(snapshot_table):
            # A model with a minimum group size may no longer produce any rows for a date, leaving a stale partition.
            stale_dates = set(
                snapshot_dates(lake.read(snapshot_table).filter(in_range))
            ) - set(snapshot_dates(model_df))
        lake.replace_partitions(snapshot_table, model_df, stale_dates)

    run_concurrently(
        lake.spark,
        *(partial(overwrite_partitions, table) for table in tables.GOLD_TABLES),
    )
