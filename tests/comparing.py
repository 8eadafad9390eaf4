"""Helpers for comparing DataFrames with each other and with DuckDB results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from churnhouse.crosscheck import duckdb_sql, excluded_columns
from churnhouse.query_index import all_queries
from churnhouse.sources.inputs import SCHEMAS
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.versions import Table

QUERIES = all_queries()

_OMITTED_COLUMN_TYPES = {
    "at": "timestamp",
    "timestamp": "timestamp",
    "path": "string",
    "key": "bigint",
}
_RUN_TIMESTAMP_COLUMNS = {"calculated_at", "report_timestamp", "ingestion_timestamp"}


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC, make all columns nullable, and sort with floating-point columns as the last keys."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    left, right = (
        _normalize_table(side if isinstance(side, pa.Table) else side.toArrow())
        for side in (actual, expected)
    )
    assert list(left.schema) == list(right.schema)
    assert left.num_rows == right.num_rows
    for column in left.schema:
        expected_values = right[column.name].to_pylist()
        if pa.types.is_floating(column.type):
            expected_values = [
                value if value is None else pytest.approx(value, rel=1e-9, abs=1e-12)
                for value in expected_values
            ]
        assert left[column.name].to_pylist() == expected_values, column.name


def assert_matches_duckdb(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result matches the named DuckDB query, except for the columns that query omits.

    Omitted columns must be present, non-null and of the expected type. Run timestamps must be equal across all rows.
    """
    actual = result.toArrow()
    omitted_columns = excluded_columns(query_name)
    for name in omitted_columns:
        assert (
            dict(result.dtypes)[name] == _OMITTED_COLUMN_TYPES[name.rpartition("_")[2]]
        )
        assert actual[name].null_count == 0
        assert name not in _RUN_TIMESTAMP_COLUMNS or len(actual[name].unique()) <= 1
    assert_same_rows(
        actual.drop_columns(omitted_columns),
        run_duckdb(duckdb_sql(query_name), data_dir),
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def data_files(lake: Lakehouse, table: Table) -> set[Path]:
    """Return the data files in the table's current version."""
    folders = (
        Path(folder.removeprefix("file:")) for folder in lake.current(table).folders
    )
    return {file for folder in folders for file in folder.rglob("part-*")}


def rows_in(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the metrics for each of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sorts_input_splits(df: DataFrame) -> bool:
    """Return whether the plan sorts within the scan task, where the sort grows with the size of the input split."""
    return bool(
        re.search(r"\bSort \[((?!Exchange).)*Scan", executed_plan(df), re.DOTALL)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
