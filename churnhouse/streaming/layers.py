"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse import schema, tables
from churnhouse.cleaning import customers as cleaning
from churnhouse.gold import measures
from churnhouse.gold.models import (
    FINEST_GRAIN_KEYS,
    REVENUE_ANALYSIS,
    models_from_totals,
)
from churnhouse.operators.execution import run_concurrently, materialize, task_count
from churnhouse.operators.gathering import reduce_by_key
from churnhouse.operators.lookup import null_safe_join
from churnhouse.operators.ranking import keep_first
from churnhouse.operators.reshape import union_all
from churnhouse.plans.gold import publish_models
from churnhouse.plans.silver import current_layout
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.upserts import UpsertLog
from churnhouse.sources.versions import TableVersion
from churnhouse.streaming.sinks import run_available_now

_SEEN_TRACKING_EXPRS = (
    "snapshot_date AS first_seen",
    "snapshot_date AS last_seen",
    "row_id",
)


def append_to_bronze(lake: Lakehouse, history: DataFrame) -> None:
    """Append each ``row_id`` to the bronze snapshot table exactly once, even if it arrives late or is replayed.

    Rows are deduplicated against the table itself, which avoids unbounded streaming state. Each batch is compared
    only with existing ids in its own snapshot dates and id range.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        pruning_filter = (
            _date_and_id_range_filter(batch_df)
            if lake.exists(tables.RAW_SNAPSHOTS)
            else None
        )
        repartitioned_df = batch_df.repartition(
            task_count(lake.spark, batch_df.count()), "row_id"
        )
        lake.append_new(
            tables.RAW_SNAPSHOTS,
            keep_first(repartitioned_df, ["row_id"], ["landed_at"]),
            ["row_id"],
            pruning_filter,
        )

    run_available_now(lake, "append_to_bronze", history, append_batch)


def _date_and_id_range_filter(df: DataFrame) -> Column:
    dates, min_id, max_id = df.agg(
        F.collect_set("snapshot_date"), F.min("row_id"), F.max("row_id")
    ).first()
    return F.col("snapshot_date").isin(dates) & F.col("row_id").between(min_id, max_id)


def refresh_on_arrival(lake: Lakehouse, history: DataFrame) -> None:
    """Keep silver and gold in sync with the latest snapshot received.

    The snapshot's date and deduplicated rows are stored in a separate state table, so other silver loads cannot
    overwrite them. A late row for that snapshot upserts only the affected customer and adjusts the totals that feed
    gold. All tables in a batch are published atomically, so replaying a batch is a no-op.
    """

    def refresh_layers(batch_df: DataFrame, _: int) -> None:
        batch_date = batch_df.agg(F.max("snapshot_date")).first()[0]
        stored_date = get_latest_snapshot_date(lake)
        if lake.exists(tables.CUSTOMERS) and (
            batch_date is None or batch_date < (stored_date or batch_date)
        ):
            return
        latest_df = cleaning.clean_customers(
            batch_df.filter(F.col("snapshot_date") == batch_date)
        )
        customers_df = cleaning.conform_to_silver_schema(
            cleaning.with_ingestion_timestamp(latest_df), extra=["row_id"]
        )
        if stored_date and batch_date == stored_date:
            _merge_late_rows(lake, batch_date, materialize(customers_df))
        else:
            snapshot = UpsertLog(lake, tables.NEWEST_SNAPSHOT).stage_whole(customers_df)
            _publish_snapshot(
                lake,
                batch_date,
                snapshot,
                measures.aggregate_totals(
                    lake.read_version(snapshot), FINEST_GRAIN_KEYS
                ),
            )

    run_available_now(lake, "refresh_on_arrival", history, refresh_layers)


def get_latest_snapshot_date(lake: Lakehouse) -> date | None:
    """Return the date of the latest snapshot processed by ``refresh_on_arrival``, if any."""
    snapshot = lake.current(tables.NEWEST_SNAPSHOT)
    iso_date = snapshot and snapshot.facts["snapshot_date"]
    return iso_date and date.fromisoformat(iso_date)


def _merge_late_rows(lake: Lakehouse, snapshot_date: date, late_df: DataFrame) -> None:
    snapshot_log = UpsertLog(lake, tables.NEWEST_SNAPSHOT)
    upserts_df, deltas = _compute_upserts_and_deltas(
        snapshot_log, late_df, FINEST_GRAIN_KEYS
    )
    silver_in_sync = snapshot_log.version.facts["silver"] == lake.location(
        tables.CUSTOMERS
    )
    if silver_in_sync and upserts_df.isEmpty():
        return
    silver = (
        UpsertLog(lake, tables.CUSTOMERS).stage(upserts_df) if silver_in_sync else None
    )
    totals_df = _merge_totals(
        [lake.read(tables.SNAPSHOT_TOTALS), *deltas], FINEST_GRAIN_KEYS
    )
    _publish_snapshot(
        lake, snapshot_date, snapshot_log.stage(upserts_df), totals_df, silver
    )


def _publish_snapshot(
    lake: Lakehouse,
    snapshot_date: date | None,
    snapshot: TableVersion,
    totals_df: DataFrame,
    silver: TableVersion | None = None,
) -> None:
    """Atomically publish the snapshot state, totals, silver table and gold models.

    If no staged ``silver`` version is given, the silver table is replaced with the full snapshot.
    """
    silver, staged_totals = run_concurrently(
        lake.spark,
        lambda: silver
        or lake.stage(current_layout(lake), lake.read_version(snapshot).drop("row_id")),
        lambda: lake.stage(tables.SNAPSHOT_TOTALS, totals_df),
    )
    annotated_snapshot = snapshot.noting(
        snapshot_date=snapshot_date and snapshot_date.isoformat(), silver=silver.path
    )
    publish_models(
        lake,
        models_from_totals(lake.read_version(staged_totals)),
        annotated_snapshot,
        staged_totals,
        silver,
    )


def _compute_upserts_and_deltas(
    log: UpsertLog, incoming_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows to upsert and the resulting deltas to the totals.

    An incoming row is upserted if its customer is new or its ``row_id`` is lower than the existing row's.
    The deltas add the upserted rows and retract the rows they replace.
    """
    if log.version is None:
        return incoming_df, [measures.aggregate_totals(incoming_df, keys)]
    existing_df = log.rows_near(incoming_df).select(
        "customer_id", F.struct("*").alias("displaced")
    )
    joined_df = null_safe_join(incoming_df, existing_df, ["customer_id"], "left")
    changes_df = materialize(
        joined_df.filter("displaced IS NULL OR row_id < displaced.row_id")
    )
    upserts_df = changes_df.drop("displaced")
    replaced_df = changes_df.filter("displaced IS NOT NULL").select("displaced.*")
    return upserts_df, [
        measures.aggregate_totals(upserts_df, keys),
        measures.negate_totals(measures.aggregate_totals(replaced_df, keys)),
    ]


def _merge_totals(totals_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return measures.roll_up(union_all(totals_dfs), keys).filter(F.col("customers") > 0)


def upsert_latest_customers(lake: Lakehouse, history: DataFrame) -> None:
    """Upsert each customer's latest state: their first row in the most recent snapshot that contains them."""
    log = UpsertLog(lake, tables.LATEST_CUSTOMERS)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        observations_df = cleaning.rename_and_parse_id(batch_df).filter(
            F.col("customer_id").isNotNull()
        )
        timestamped_df = cleaning.with_ingestion_timestamp(
            observations_df.selectExpr(*_SEEN_TRACKING_EXPRS, *schema.CUSTOMER_NAMES)
        )
        latest_df = reduce_by_key(
            timestamped_df, "customer_id", ["row_id"], _latest_state
        )
        states_df = latest_df.transform(cleaning.type_details).transform(
            cleaning.finish_rows
        )
        existing_df = log.current_rows_for(observations_df)
        log.upsert(
            states_df
            if existing_df is None
            else _latest_state(states_df.unionByName(existing_df), ["customer_id"])
        )

    run_available_now(lake, "upsert_latest_customers", history, upsert_batch)


def _latest_state(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record from the latest snapshot for each key, keeping the earliest ``first_seen``.

    Ties are broken by lowest row id, then earliest ingestion timestamp, so replays are idempotent.
    """
    record = F.struct(
        *(name for name in states.columns if name not in (*keys, "first_seen"))
    )
    latest = F.max_by(
        record,
        F.struct(
            "last_seen", F.bitwise_not("row_id"), -F.unix_micros("ingestion_timestamp")
        ),
    )
    merged_df = states.groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"), latest.alias("winner")
    )
    return merged_df.select(*keys, "first_seen", "winner.*")


def update_revenue_analysis(lake: Lakehouse, raw: DataFrame) -> None:
    """Incrementally update the gold revenue model as an export arrives.

    Each batch adds its upserted rows to the running totals and retracts the rows they replace.
    Rows, totals and model are published atomically, so a replayed batch is not double-counted.
    """
    keys = REVENUE_ANALYSIS.keys

    def update_model(batch_df: DataFrame, _: int) -> None:
        log = UpsertLog(lake, tables.REVENUE_CONTRIBUTORS)
        upserts_df, deltas = _compute_upserts_and_deltas(
            log, materialize(keep_first(batch_df, ["customer_id"], ["row_id"])), keys
        )
        previous_totals = [lake.read(tables.REVENUE_TOTALS)] if log.version else []
        totals = lake.stage(
            tables.REVENUE_TOTALS, _merge_totals(previous_totals + deltas, keys)
        )
        model = lake.stage(
            tables.REVENUE_ANALYSIS,
            REVENUE_ANALYSIS.from_totals(lake.read_version(totals)),
        )
        lake.publish(log.stage(upserts_df), totals, model)

    contributions_df = cleaning.clean_rows(raw).select(
        "customer_id", "row_id", *keys, "churned", *schema.MEASURES
    )
    run_available_now(lake, "update_revenue_analysis", contributions_df, update_model)
