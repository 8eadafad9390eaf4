"""Intermediate tables stored in the directory shared by all executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnhouse.operators.execution import get_shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    Like a checkpoint, the result survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning, and gives Spark its actual size for planning downstream joins.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
