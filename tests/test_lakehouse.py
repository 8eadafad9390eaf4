"""Tables are replaced atomically, and the catalog stays in sync with them."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from churnhouse.errors import ChurnhouseError, MissingInputError
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.versions import Table
from tests.comparing import data_files, collect_sorted_tuples

UNPARTITIONED_TABLE = Table(
    "silver", "plain", "It's plain, with a \\ in it.", column_notes={"id": "The key."}
)
PARTITIONED_TABLE = Table("silver", "dated", "By day.", partition_by=("day",))
TOTAL_TABLE = Table("gold", "total", "The sum of the ids.")


def create_daily_df(spark, *rows):
    return create_local_dataframe(spark, rows, "day string, id int")


def test_replace_keeps_existing_readers_on_previous_version(spark, lake):
    previous_df = lake.replace(UNPARTITIONED_TABLE, spark.range(2))
    previous_location = lake.location(UNPARTITIONED_TABLE)
    lake.replace(
        UNPARTITIONED_TABLE, previous_df.selectExpr("id + 10 AS id", "'new' AS note")
    )
    assert collect_sorted_tuples(previous_df) == [(0,), (1,)]
    assert (
        collect_sorted_tuples(lake.read(UNPARTITIONED_TABLE))
        == collect_sorted_tuples(spark.table(lake.name(UNPARTITIONED_TABLE)))
        == [(10, "new"), (11, "new")]
    )
    assert lake.superseded(UNPARTITIONED_TABLE) == [previous_location]


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.replace(UNPARTITIONED_TABLE, spark.range(2))
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    with pytest.raises(PySparkException, match="stop"):
        lake.replace(UNPARTITIONED_TABLE, failing_df)
    assert (
        collect_sorted_tuples(spark.table(lake.name(UNPARTITIONED_TABLE)))
        == collect_sorted_tuples(lake.read(UNPARTITIONED_TABLE))
        == [(0,), (1,)]
    )
    assert collect_sorted_tuples(lake.replace(UNPARTITIONED_TABLE, spark.range(1))) == [
        (0,)
    ]


def test_staged_version_is_not_visible_to_readers(spark, lake):
    lake.stage(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(MissingInputError):
        lake.read(UNPARTITIONED_TABLE)


def test_only_new_keys_are_appended(spark, lake):
    lake.append_new(PARTITIONED_TABLE, create_daily_df(spark, ("mon", 1)), ["id"])
    lake.append_new(
        PARTITIONED_TABLE,
        create_daily_df(spark, ("mon", 1), ("mon", 2), ("tue", 3)),
        ["id"],
    )
    assert collect_sorted_tuples(
        spark.table(lake.name(PARTITIONED_TABLE)), "day", "id"
    ) == [("mon", 1), ("mon", 2), ("tue", 3)]


def test_orphaned_task_output_from_killed_job_is_not_committed(spark, lake):
    lake.append_new(UNPARTITIONED_TABLE, spark.range(1), ["id"])
    spark.range(1, 3).write.parquet(
        f"{lake.location(UNPARTITIONED_TABLE)}/_temporary/0/task_of_a_killed_job"
    )
    lake.append_new(UNPARTITIONED_TABLE, spark.range(3), ["id"])
    assert collect_sorted_tuples(lake.read(UNPARTITIONED_TABLE)) == [(0,), (1,), (2,)]


def test_replace_partitions_preserves_other_partitions(spark, lake):
    lake.replace_partitions(
        PARTITIONED_TABLE, create_daily_df(spark, ("mon", 1), ("tue", 2), ("wed", 3))
    )
    unchanged_files = {
        path for path in data_files(lake, PARTITIONED_TABLE) if "day=mon" in str(path)
    }
    lake.replace_partitions(
        PARTITIONED_TABLE,
        create_daily_df(spark, ("tue", 4), ("thu", 5)),
        emptied=["wed"],
    )
    assert collect_sorted_tuples(lake.read(PARTITIONED_TABLE)) == [
        ("mon", 1),
        ("thu", 5),
        ("tue", 4),
    ]
    assert collect_sorted_tuples(
        spark.table(lake.name(PARTITIONED_TABLE)), "day", "id"
    ) == collect_sorted_tuples(lake.read(PARTITIONED_TABLE))
    assert unchanged_files and unchanged_files <= data_files(lake, PARTITIONED_TABLE)


def test_attach_registers_tables_views_and_descriptions_under_new_prefix(spark, lake):
    lake.replace(UNPARTITIONED_TABLE, spark.range(4))
    lake.publish_view(
        TOTAL_TABLE, f"SELECT sum(id) AS total FROM {UNPARTITIONED_TABLE.placeholder}"
    )
    reopened_lake = Lakehouse(spark, lake.root, prefix=f"{lake.prefix}again_").attach()
    assert collect_sorted_tuples(reopened_lake.sql("SELECT * FROM {gold}.total")) == [
        (6,)
    ]
    assert collect_sorted_tuples(reopened_lake.dictionary()) == [
        ("gold", "total", "", "view", TOTAL_TABLE.description),
        ("silver", "plain", "", "table", UNPARTITIONED_TABLE.description),
        ("silver", "plain", "id", "table", "The key."),
    ]


def test_attach_updates_only_stale_catalog_entries(spark, lake):
    other_lake = Lakehouse(spark, lake.root, prefix=f"{lake.prefix}other_")
    lake.replace(UNPARTITIONED_TABLE, spark.range(1))
    spark.sql(f"COMMENT ON TABLE {lake.name(UNPARTITIONED_TABLE)} IS 'Untouched.'")
    assert (
        spark.catalog.getTable(lake.attach().name(UNPARTITIONED_TABLE)).description
        == "Untouched."
    )
    other_lake.replace(UNPARTITIONED_TABLE, spark.range(2))
    assert spark.table(lake.attach().name(UNPARTITIONED_TABLE)).count() == 2


def test_report_is_single_json_document_with_nulls_preserved(spark, lake):
    report = Table("gold", "report", "A report.", format="json")
    lake.replace(
        report,
        spark.sql(
            "SELECT array(named_struct('a', 1.50, 'b', string(NULL))) AS entries"
        ),
    )
    (path,) = data_files(lake, report)
    assert json.loads(path.read_text()) == {"entries": [{"a": 1.5, "b": None}]}


def test_replace_does_not_overwrite_unrelated_table_with_same_name(spark, lake):
    lake.create_namespaces()
    spark.range(3).write.saveAsTable(lake.name(UNPARTITIONED_TABLE))
    with pytest.raises(ChurnhouseError, match="another prefix"):
        lake.replace(UNPARTITIONED_TABLE, spark.range(1))
    assert spark.table(lake.name(UNPARTITIONED_TABLE)).count() == 3


def test_root_path_supports_spaces_and_quotes(spark, tmp_path: Path):
    lake = Lakehouse(spark, str(tmp_path / "the team's lake"), prefix="spaced_")
    lake.replace(PARTITIONED_TABLE, create_daily_df(spark, ("mon", 1)))
    assert collect_sorted_tuples(spark.table(lake.name(PARTITIONED_TABLE))) == [
        (1, "mon")
    ]


@pytest.mark.parametrize("name", ["../up", "Upper", "a b", ""])
def test_rejects_path_traversal_and_invalid_table_names(name):
    with pytest.raises(ValueError, match="valid table name"):
        Table("gold", name, "")
