"""Readers for input tables, stored as Parquet files or directories named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from churnhouse import schema
from churnhouse.errors import DataQualityError, MissingInputError
from churnhouse.sources.filesystem import FileSystem

SCHEMAS = {
    "downloads": schema.DOWNLOADS,
    "landing_lines": schema.LANDING_LINES,
    "raw_customers": schema.RAW_CUSTOMERS,
    "staged_customers": schema.STAGED_CUSTOMERS,
    "bronze_history": schema.BRONZE_HISTORY,
}


def _require_input_path(spark: SparkSession, data_dir: str, table: str) -> str:
    path = f"{data_dir}/{table}.parquet"
    if not FileSystem(spark, path).exists(path):
        raise MissingInputError(f"Input table {table} not found at {path}")
    return path


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. Raise if it is missing or lacks a declared column, which would otherwise read as nulls."""
    df = spark.read.parquet(_require_input_path(spark, data_dir, table))
    require_columns(df, SCHEMAS[table].names)
    return df


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current export, with its fields as raw strings."""
    return read_input(spark, data_dir, "raw_customers")


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed customer records from the previous load."""
    return read_input(spark, data_dir, "staged_customers")


def bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of all monthly snapshots."""
    return read_input(spark, data_dir, "bronze_history")


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the download log, with one row per download of the export."""
    return read_input(spark, data_dir, "downloads")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the downloaded files, with one row per line."""
    return read_input(spark, data_dir, "landing_lines")


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    _require_input_path(spark, data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise before any Spark job starts if the DataFrame is missing a required column."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise DataQualityError(
            f"Required columns are missing: {', '.join(missing_columns)}"
        )
