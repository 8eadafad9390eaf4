"""Helpers for checkpointing, caching, task sizing and running independent Spark jobs concurrently."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.errors import ChurnhouseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MERGE_TASKS = 256
# This many raw customer rows take about 100 MB during a sort, twenty times their size in Parquet.
_ROWS_PER_TASK = 250_000

Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory in storage shared by all executors, setting it if needed.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlsplit(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise ChurnhouseError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnhouse-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to average at most 250,000 rows each, with at least one task per core."""
    return max(
        math.ceil(row_count / _ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def merge_partition_key() -> Column:
    """Return a key for pre-aggregating per-partition results in up to 256 tasks, so no single task reads them all."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and wait for all of them. Re-raise the first error in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
