"""Generic DataFrame operators match plain Python and Spark's single-partition window functions."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from churnhouse.errors import ChurnhouseError
from churnhouse.operators import execution, lookup, ranking
from churnhouse.operators.gathering import reduce_by_key
from churnhouse.operators.lookup import BROADCAST_SETTING, LookupTable
from churnhouse.operators.reshape import create_local_dataframe, combine_single_rows
from tests.comparing import executed_plan, settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def amounts() -> list[tuple]:
    """Return (id, group, amount) rows with a null group and skew in both group and amount."""
    rng = random.Random(5)
    groups = rng.choices(["hot", "cold", None], [6, 1, 2], k=600)
    cents = [rng.choice([0, 1, 1]) * rng.randrange(-50_000, 50_000) for _ in groups]
    return [(n, group, Decimal(cents[n]) / 100) for n, group in enumerate(groups)]


@pytest.fixture(scope="module")
def rows(spark, amounts):
    return create_local_dataframe(
        spark, amounts, "id int, grp string, amount decimal(10,2)"
    ).repartition(5)


@pytest.fixture
def labels(spark):
    return create_local_dataframe(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "grp string, label int"
    )


def test_top_n_per_group(rows, amounts):
    sorted_rows = sorted(amounts, key=lambda row: (-row[2], row[0]))
    top_ids = {
        group: [row[0] for row in sorted_rows if row[1] == group][:3]
        for group in ("hot", "cold", None)
    }
    expected = sorted(
        (row_id, rank_no)
        for ids in top_ids.values()
        for rank_no, row_id in enumerate(ids, start=1)
    )
    assert (
        collect_sorted_tuples(
            ranking.top_n_per_group(rows, ["grp"], [F.desc("amount"), "id"], 3),
            "id",
            "rank_no",
        )
        == expected
    )


def test_global_row_index_is_consecutive_across_range_partitions(spark, rows, amounts):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df = ranking.add_global_row_index(rows, ["amount", "id"])
        assert indexed_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(amounts, key=lambda row: (row[2], row[0]))
    assert collect_sorted_tuples(indexed_df, "position", "id", "total_rows") == [
        (n, row[0], 600) for n, row in enumerate(sorted_rows)
    ]


def test_value_ranks(rows, amounts):
    counts = Counter(row[1:] for row in amounts)
    expected = {
        (group, amount): (
            count,
            sum(row[1] == group and row[2] < amount for row in amounts),
            sum(row[1] == group for row in amounts),
        )
        for (group, amount), count in counts.items()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(ranking.value_ranks(rows, ["grp"], "amount"))
    } == expected


@pytest.mark.parametrize("limit", [1_000, 10], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_lookup_joins_are_null_safe(
    spark, monkeypatch, rows, amounts, labels, limit, how
):
    monkeypatch.setattr(lookup, "_ROWS_PER_SALT", 10)
    with settings(spark, {BROADCAST_SETTING: limit}):
        joined_df = LookupTable(labels, ["grp"]).attach_to(rows, ["id"], how)
    assert ("SortMergeJoin" in executed_plan(joined_df)) == (limit == 10)
    labelled_rows = [(*row, {"hot": 1, None: 2}.get(row[1])) for row in amounts]
    assert collect_sorted_tuples(joined_df) == [
        row for row in labelled_rows if row[-1] or how == "left"
    ]


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, monkeypatch, rows, labels
):
    monkeypatch.setattr(lookup, "_ROWS_PER_SALT", 10)
    with settings(spark, {BROADCAST_SETTING: 0, "spark.sql.adaptive.enabled": False}):
        joined_df = LookupTable(labels, ["grp"]).attach_to(rows, ["id"])
        partition_sizes = Counter(
            row.task
            for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
            if row.grp
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_reduce_by_key_bounds_partition_size_with_hot_key(spark, monkeypatch, hot_key):
    monkeypatch.setattr(execution, "_ROWS_PER_TASK", 500)
    df = spark.range(12_000, numPartitions=1).selectExpr(
        f"if(id < 6000, {hot_key}, string(id % 3000)) AS key", "id"
    )
    partition_sizes = []

    def aggregate_min_id(input_df, keys):
        partition_sizes.extend(
            size
            for _, size in input_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return input_df.groupBy(*keys).agg(F.min("id").alias("id"))

    assert collect_sorted_tuples(
        reduce_by_key(df, "key", ["id"], aggregate_min_id)
    ) == collect_sorted_tuples(df.groupBy("key").agg(F.min("id")))
    assert max(partition_sizes) < 2_000
    assert reduce_by_key(df.limit(0), "key", ["id"], aggregate_min_id).isEmpty()


def test_combine_single_rows_preserves_nulls_and_handles_empty_dataframe(spark):
    combined_df = combine_single_rows(
        spark.sql("SELECT 1 AS a, int(NULL) AS b"),
        spark.sql("SELECT 'x' AS c").limit(0),
    )
    assert collect_sorted_tuples(combined_df) == [(1, None, None)]


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock SparkSession running on a YARN cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ChurnhouseError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(mock_cluster_session({}))


def test_get_shared_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    execution.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
