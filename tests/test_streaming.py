"""Tests that streaming output matches batch output regardless of row order, micro-batch boundaries or failures."""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from churnhouse import schema, tables
from churnhouse.crosscheck import duckdb_sql
from churnhouse.plans.silver import adopt_staged, upsert_silver
from churnhouse.sources.inputs import staged_customers, stream_input
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.versions import Table
from churnhouse.streaming import layers, signals
from tests.comparing import (
    assert_same_rows,
    data_files,
    executed_plan,
    rows_in,
    run_duckdb,
    sorts_input_splits,
    collect_sorted_tuples,
)
from tests.faults import stop_once, stop_once_before_commit
from tests.rows import create_arrow_table, create_input_df, history_row, month, raw_row

Job = Callable[[Lakehouse, DataFrame], None]


@dataclass
class Feed:
    """Appends files to a source table and runs a streaming job on it, one file per micro-batch."""

    lake: Lakehouse
    folder: Path
    table: str
    job: Job

    def deliver(self, *rows: dict) -> Feed:
        source_dir = self.folder / f"{self.table}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(self.table, rows),
            source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet",
        )
        return self

    def run(self) -> None:
        self.job(
            self.lake,
            stream_input(
                self.lake.spark, str(self.folder), self.table, files_per_batch=1
            ),
        )


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job with its source, output table, SQL for the expected result and the tables it writes."""

    job: Job
    source: str
    output: Table
    expected_sql: str
    writes: list[Table]


HISTORY = "bronze_history"
EXPORT = "raw_customers"
STREAMING_CASES = [
    StreamingCase(
        layers.append_to_bronze,
        HISTORY,
        tables.RAW_SNAPSHOTS,
        "SELECT DISTINCT * FROM bronze_history",
        [tables.RAW_SNAPSHOTS],
    ),
    StreamingCase(
        layers.refresh_on_arrival,
        HISTORY,
        tables.CHURN_SUMMARY,
        f"SELECT * EXCLUDE (snapshot_date) FROM ({duckdb_sql('refresh_on_arrival')})",
        [tables.CUSTOMERS, tables.NEWEST_SNAPSHOT, tables.REVENUE_ANALYSIS],
    ),
    StreamingCase(
        layers.upsert_latest_customers,
        HISTORY,
        tables.LATEST_CUSTOMERS,
        duckdb_sql("stream_silver_upsert"),
        [tables.LATEST_CUSTOMERS],
    ),
    StreamingCase(
        layers.update_revenue_analysis,
        EXPORT,
        tables.REVENUE_ANALYSIS,
        duckdb_sql("stream_revenue_analysis"),
        [tables.REVENUE_TOTALS, tables.REVENUE_CONTRIBUTORS, tables.REVENUE_ANALYSIS],
    ),
    StreamingCase(
        signals.monitor_quality,
        HISTORY,
        tables.HOURLY_QUALITY,
        duckdb_sql("stream_quality_monitor"),
        [tables.HOURLY_QUALITY],
    ),
    StreamingCase(
        signals.detect_churn_events,
        HISTORY,
        tables.CHURN_EVENTS,
        duckdb_sql("stream_churn_events"),
        [tables.CHURN_TIMELINES],
    ),
    StreamingCase(
        signals.alert_lost_revenue,
        EXPORT,
        tables.LOST_REVENUE_ALERTS,
        duckdb_sql("stream_lost_revenue"),
        [tables.LOST_REVENUE_ALERTS],
    ),
]


@pytest.mark.parametrize("case", STREAMING_CASES, ids=lambda case: case.job.__name__)
def test_out_of_order_stream_matches_batch_after_failure_at_each_step(
    spark, lake, tmp_path, monkeypatch, messy_dir, case
):
    adopt_staged(lake, staged_customers(spark, messy_dir))
    rows = pq.read_table(f"{messy_dir}/{case.source}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    fault_injectors = [
        *(partial(stop_once, table=table) for table in case.writes),
        stop_once_before_commit,
    ]
    num_batches = len(fault_injectors) + 2
    batches = (rows[start::num_batches] for start in range(num_batches))
    harness = Feed(lake, tmp_path, case.source, case.job)

    harness.deliver(*next(batches)).deliver().deliver(*next(batches)).run()
    for inject_fault in fault_injectors:
        inject_fault(monkeypatch)
        with pytest.raises(StreamingQueryException, match="Stopped before"):
            harness.deliver(*next(batches)).run()
        harness.run()

    expected = run_duckdb(case.expected_sql, messy_dir)
    assert_same_rows(
        spark.table(lake.name(case.output)).select(expected.column_names), expected
    )


def test_bronze_files_are_never_rewritten(lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, layers.append_to_bronze)
    harness.deliver(history_row(1, 1, "A")).run()
    files_before = data_files(lake, tables.RAW_SNAPSHOTS)
    harness.deliver(history_row(1, 1, "A"), history_row(2, 1, "A")).run()
    assert files_before < data_files(lake, tables.RAW_SNAPSHOTS)
    assert collect_sorted_tuples(lake.read(tables.RAW_SNAPSHOTS), "row_id") == [
        (1,),
        (2,),
    ]


def test_refresh_keeps_only_latest_snapshot(lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, layers.refresh_on_arrival)
    harness.deliver(history_row(1, 1, "gone")).run()
    harness.deliver(history_row(20, 3, "A")).run()
    location_before = lake.location(tables.CHURN_SUMMARY)
    harness.deliver(history_row(5, 2, "too old")).run()
    assert lake.location(tables.CHURN_SUMMARY) == location_before
    harness.deliver(history_row(10, 3, "A", churn="Yes")).run()
    assert collect_sorted_tuples(
        lake.read(tables.CUSTOMERS), "customer_id", "churned"
    ) == [("A", True)]
    assert collect_sorted_tuples(
        lake.read(tables.CHURN_SUMMARY), "total_customers", "churned_customers"
    ) == [(1, 1)]


def test_batch_load_preserves_stream_snapshot_state(spark, lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, layers.refresh_on_arrival)
    harness.deliver(history_row(30, 3, "A"), history_row(31, 3, "B")).run()
    assert (
        spark.table(lake.name(tables.CUSTOMERS)).columns
        == schema.SILVER_CUSTOMERS.names
    )
    upsert_silver(lake, create_input_df(spark, EXPORT, [raw_row(1, "merged")]))
    harness.deliver(history_row(10, 1, "too old")).run()
    assert collect_sorted_tuples(lake.read(tables.CUSTOMERS), "customer_id") == [
        ("A",),
        ("B",),
        ("merged",),
    ]
    harness.deliver(history_row(32, 3, "C")).run()
    assert collect_sorted_tuples(lake.read(tables.CUSTOMERS), "customer_id") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert collect_sorted_tuples(
        lake.read(tables.CHURN_SUMMARY), "total_customers"
    ) == [(3,)]


def test_late_update_writes_only_changed_row(spark, lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, layers.refresh_on_arrival)
    harness.deliver(*(history_row(100 + n, 3, f"C{n}") for n in range(20))).run()
    files_before = {
        table.name: data_files(lake, table)
        for table in (tables.CUSTOMERS, tables.NEWEST_SNAPSHOT)
    }
    harness.deliver(
        history_row(1, 3, "C0", churn="Yes"), history_row(200, 3, "C1", churn="Yes")
    ).run()
    for table in (tables.CUSTOMERS, tables.NEWEST_SNAPSHOT):
        assert rows_in(data_files(lake, table) - files_before[table.name]) == 1
    assert (
        spark.table(lake.name(tables.CUSTOMERS)).columns
        == schema.SILVER_CUSTOMERS.names
    )
    assert collect_sorted_tuples(
        lake.read(tables.EXECUTIVE_SUMMARY), "total_customers", "total_churned"
    ) == [(20, 1)]
    assert collect_sorted_tuples(
        lake.read(tables.SERVICE_CHURN_CORRELATION), "customer_count", "churned_count"
    ) == [(20, 1)]


def test_late_older_row_updates_only_first_seen(lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, layers.upsert_latest_customers)
    harness.deliver(history_row(9, 5, "A", contract="NA")).run()
    harness.deliver(history_row(1, 2, "A", contract="Annual")).run()
    latest_df = lake.read(tables.LATEST_CUSTOMERS)
    assert set(schema.SILVER_CUSTOMERS.names) < set(latest_df.columns)
    assert collect_sorted_tuples(
        latest_df, "first_seen", "last_seen", "contract_type"
    ) == [(month(2), month(5), None)]


def test_replay_preserves_row_and_ingestion_timestamp(lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, layers.upsert_latest_customers)
    harness.deliver(history_row(9, 5, "A")).run()
    rows_before = collect_sorted_tuples(lake.read(tables.LATEST_CUSTOMERS))
    harness.deliver(history_row(9, 5, "A")).run()
    assert collect_sorted_tuples(lake.read(tables.LATEST_CUSTOMERS)) == rows_before


def test_revenue_group_is_removed_when_its_only_row_is_superseded(lake, tmp_path):
    harness = Feed(lake, tmp_path, EXPORT, layers.update_revenue_analysis)
    harness.deliver(raw_row(5, None, contract="Annual")).run()
    assert collect_sorted_tuples(
        lake.read(tables.REVENUE_ANALYSIS), "contract_type", "customer_count"
    ) == [("Annual", 1)]
    harness.deliver(raw_row(2, "NA", contract="Monthly")).run()
    assert collect_sorted_tuples(
        lake.read(tables.REVENUE_ANALYSIS), "contract_type", "customer_count"
    ) == [("Monthly", 1)]


def test_late_rows_update_and_retract_churn_events(lake, tmp_path):
    harness = Feed(lake, tmp_path, HISTORY, signals.detect_churn_events)
    harness.deliver(history_row(10, 1, "A"), history_row(30, 3, "A", churn="Yes")).run()
    assert collect_sorted_tuples(lake.read(tables.CHURN_EVENTS)) == [
        ("A", month(3), "churned", month(1), 1)
    ]
    harness.deliver(history_row(20, 2, "A", churn="Yes")).run()
    assert collect_sorted_tuples(lake.read(tables.CHURN_EVENTS)) == [
        ("A", month(2), "churned", month(1), 1)
    ]
    harness.deliver(history_row(9, 1, "A", churn="unknown")).run()
    assert collect_sorted_tuples(lake.read(tables.CHURN_EVENTS)) == []


def detect_input_split_sorts(harness: Feed, monkeypatch) -> list[bool]:
    """Run the stream and return, for each staged table, whether its plan sorts entire input splits."""
    original_stage, sort_flags = Lakehouse.stage, []

    def spy_stage(lake, table, df):
        sort_flags.append(sorts_input_splits(df))
        return original_stage(lake, table, df)

    monkeypatch.setattr(Lakehouse, "stage", spy_stage)
    harness.run()
    return sort_flags


def test_upserts_latest_customers_without_sorting_input_splits(
    lake, tmp_path, monkeypatch
):
    harness = Feed(lake, tmp_path, HISTORY, layers.upsert_latest_customers)
    harness.deliver(
        *(history_row(n, 1 + n % 3, "hot") for n in range(60)),
        history_row(60, 2, "rare"),
    )
    assert detect_input_split_sorts(harness, monkeypatch) == [False]
    assert collect_sorted_tuples(
        lake.read(tables.LATEST_CUSTOMERS),
        "customer_id",
        "first_seen",
        "last_seen",
        "row_id",
    ) == [
        ("hot", month(1), month(3), 2),
        ("rare", month(2), month(2), 60),
    ]


def test_deduplicates_replayed_rows_without_sorting_input_splits(
    lake, tmp_path, monkeypatch
):
    harness = Feed(lake, tmp_path, HISTORY, layers.append_to_bronze)
    harness.deliver(*(history_row(n // 2, 1, "C1") for n in range(6)))
    assert detect_input_split_sorts(harness, monkeypatch) == [False]
    assert collect_sorted_tuples(lake.read(tables.RAW_SNAPSHOTS), "row_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_timeline_deduplication_and_aggregation_share_one_shuffle(
    lake, tmp_path, monkeypatch
):
    original_timelines, plans = signals._timelines, []

    def spy_timelines(*args):
        plans.append(executed_plan(timelines_df := original_timelines(*args)))
        return timelines_df

    monkeypatch.setattr(signals, "_timelines", spy_timelines)
    harness = Feed(lake, tmp_path, HISTORY, signals.detect_churn_events)
    assert detect_input_split_sorts(
        harness.deliver(history_row(1, 1, "A")), monkeypatch
    ) == [False]
    harness.deliver(history_row(2, 2, "A")).run()
    final_stages = [plan.partition("Exchange")[0] for plan in plans]
    assert [
        "collect_list" in stage and "row_number" in stage for stage in final_stages
    ] == [True, True]


def test_churn_events_handle_hot_keys_replays_and_nulls(lake, tmp_path):
    hot_key_rows = [
        history_row(100 + n, 1 + n % 3, "hot", churn="Yes" if n == 1 or n > 2 else "No")
        for n in range(300)
    ]
    regular_rows = [
        history_row(1_000 + n, 1 + n % 2, f"C{n // 2}") for n in range(5_000)
    ]
    edge_case_rows = [
        history_row(1, 1, None),
        history_row(2, 2, "NA", churn="Yes"),
        history_row(3, 1, "undated", snapshot_date=None),
        history_row(4, 2, "undated", churn="Yes"),
        history_row(5, 1, "unlabelled", churn="Yes"),
        history_row(6, 2, "unlabelled", churn=None),
        history_row(7, 2, "unlabelled"),
        history_row(8, 3, "unlabelled"),
    ]
    harness = Feed(lake, tmp_path, HISTORY, signals.detect_churn_events)
    harness.deliver(
        *hot_key_rows[2:], *regular_rows, *edge_case_rows[::2], *edge_case_rows[::2]
    ).run()
    harness.deliver(*hot_key_rows, *edge_case_rows).run()
    assert collect_sorted_tuples(lake.read(tables.CHURN_EVENTS)) == [
        ("hot", month(2), "churned", month(1), 1),
        ("hot", month(3), "returned", month(2), 2),
        ("undated", month(2), "churned", None, 1),
        ("unlabelled", month(3), "returned", month(1), 1),
    ]
    assert lake.read(tables.CHURN_TIMELINES).count() == 2_503
