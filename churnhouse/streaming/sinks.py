"""A ``foreachBatch`` sink for writing streams to the lakehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from churnhouse.sources.lakehouse import Lakehouse


def run_available_now(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with this ``name`` in micro-batches, then return.

    After a failure, the unfinished batch is replayed with the same id and rows, so ``batch_fn`` must be idempotent.
    Spark does not prune the columns of a micro-batch, so ``stream_df`` should select only those ``batch_fn`` needs.
    The checkpoint is stored in the lakehouse because it is only valid together with the stream's output tables.
    """
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{lake.root}/checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
