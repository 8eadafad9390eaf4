"""Skew-aware reduction by key, with partition sizes that do not grow with the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.operators.execution import task_count
from churnhouse.operators.lookup import SALT

# With ten hot keys per task, any other key can account for only about a tenth of one task's rows.
_HOT_KEYS_PER_TASK = 10
_MAX_HOT_KEYS = 2_000


def find_hot_keys(df: DataFrame, key: str) -> tuple[int, Column]:
    """Return the required task count and a predicate matching null and the most frequent keys, in a single scan."""
    row_count, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}).item"
    ).first()
    num_tasks = task_count(df.sparkSession, row_count)
    hot_keys = [
        value
        for value in top_keys[: num_tasks * _HOT_KEYS_PER_TASK]
        if value is not None
    ]
    return num_tasks, F.col(key).isNull() | F.col(key).isin(hot_keys)


def reduce_by_key(
    df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Compute ``reduce_fn(df, [key])``, partitioned by ``key``, for reductions that need to sort wide rows.

    By default, Spark sorts each entire input split before the shuffle. Here rows are repartitioned across enough tasks
    before they are sorted. Hot keys and nulls are first salted by the ``spread_by`` columns and partially reduced, so
    ``reduce_fn`` must preserve the schema, and reducing partial results must be equivalent to reducing all the rows.
    The sketch that detects hot keys only affects how rows are routed, never the result.
    """
    num_tasks, is_hot = find_hot_keys(df, key)
    salted = df.filter(is_hot).withColumn(
        SALT, F.pmod(F.xxhash64(*spread_by), F.lit(num_tasks))
    )
    partial_results = reduce_fn(
        salted.repartition(num_tasks, key, SALT), [key, SALT]
    ).drop(SALT)
    return reduce_fn(
        df.filter(~is_hot).unionByName(partial_results).repartition(num_tasks, key),
        [key],
    )
