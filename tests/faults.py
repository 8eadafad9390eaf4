"""Fault injection helpers that simulate a job crash at a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from churnhouse.sources import lakehouse
from churnhouse.sources.filesystem import FileSystem
from churnhouse.sources.versions import Table


class Interrupted(Exception):
    """Raised to simulate a job failure."""


def stop_once(
    monkeypatch: pytest.MonkeyPatch, table: Table, after_writes: int = 0
) -> None:
    """Fail a single write to the table after ``after_writes`` successful writes. Later writes succeed."""
    original_writer = lakehouse._writer
    outcomes = iter([True] * after_writes + [False])

    def failing_writer(target, df):
        if target.placeholder == table.placeholder and not next(outcomes, True):
            raise Interrupted(f"Stopped before writing {table.name}")
        return original_writer(target, df)

    monkeypatch.setattr(lakehouse, "_writer", failing_writer)


@contextmanager
def stopped_at(step: int, for_good: bool) -> Iterator[list[str]]:
    """Fail the block's marker write or catalog change at position ``step`` (1-based).

    If ``for_good`` is true, all later ones fail too. Yields the list of attempted operations.
    """
    original_create_text = FileSystem.create_text
    original_sql = SparkSession.sql
    attempts = []

    def record_and_maybe_fail(operation: str) -> None:
        attempts.append(operation)
        if len(attempts) == step or (for_good and len(attempts) > step):
            raise Interrupted(f"Stopped before {operation}")

    def failing_create_text(fs, path, text):
        record_and_maybe_fail(path)
        original_create_text(fs, path, text)

    def failing_sql(spark, query, *args, **kwargs):
        if query.startswith(("CREATE TABLE", "CREATE OR REPLACE", "ALTER", "DROP")):
            record_and_maybe_fail(query)
        return original_sql(spark, query, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, suppress(Interrupted):
        patch.setattr(FileSystem, "create_text", failing_create_text)
        patch.setattr(SparkSession, "sql", failing_sql)
        yield attempts


def stop_once_before_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the next micro-batch after it is processed but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    faults = iter([True])

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if next(faults, False):
                raise Interrupted("Stopped before the commit")

        return original_foreach_batch(writer, process_then_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
