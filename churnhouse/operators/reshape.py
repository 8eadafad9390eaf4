"""Helpers for unioning and unpivoting DataFrames and for building small result tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    unioned = union_all(dfs)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    dtype: str,
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` to long format, with names in ``name_col`` and values cast to ``dtype`` in ``value_col``."""
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST(`{column}` AS {dtype}) AS `{column}`" for column in columns)
    )
    return cast_df.unpivot(list(id_cols), list(columns), name_col, value_col)


def array_of_structs(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build an array with one struct per row, where each row maps field names to SQL expressions."""
    structs = (
        ", ".join(f"{expression} AS {name}" for name, expression in row.items())
        for row in rows
    )
    return F.expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")


def aggregate_to_rows(
    df: DataFrame, aggregations: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute multiple result rows in a single pass, each defined by a mapping of column names to SQL aggregates."""
    return df.agg(array_of_structs(aggregations).alias("results")).select(
        F.inline("results")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver. Using Arrow keeps Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
