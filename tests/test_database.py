"""Tests for JDBC table reads and writes, using a database embedded in the test JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from churnhouse.cleaning.customers import silver_from_staged
from churnhouse.errors import ChurnhouseError
from churnhouse.sources.database import URL_SETTING, JdbcDatabase
from churnhouse.sources.inputs import staged_customers
from tests.comparing import assert_same_rows, settings, collect_sorted_tuples


@pytest.fixture
def database(spark) -> JdbcDatabase:
    return JdbcDatabase.embedded(spark)


def simulate_task_retries(monkeypatch, times: int) -> None:
    """Make the next ``times`` overwrites insert their rows twice, as if tasks were retried after committing."""
    original_write = DataFrameWriter.jdbc
    remaining_faults = iter(range(times, 0, -1))

    def faulty_write(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if mode == "overwrite" and next(remaining_faults, 0):
            original_write(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", faulty_write)


def test_replace_table_preserves_values_and_is_idempotent(spark, database, messy_dir):
    silver_df = silver_from_staged(staged_customers(spark, messy_dir))
    database.replace_table("customers", silver_df)
    database.replace_table("customers", silver_df)
    stored_df = database.read_table("customers")
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(stored_df, silver_df)
    assert stored_df.filter("customer_id = 'C1 '").count() == 1


def test_replace_table_batches_inserts_and_adds_no_columns(
    spark, database, monkeypatch
):
    original_write = DataFrameWriter.jdbc
    batch_sizes = set()

    def write_spy(writer, url, table, mode, properties):
        batch_sizes.add(properties["batchsize"])
        original_write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_spy)
    df = spark.range(-1_200, 1_200).selectExpr("nullif(id, 5) AS id")
    database.replace_table("gold.numbers", df)
    assert batch_sizes == {"1000"}
    assert spark.read.jdbc(database.url, "gold.numbers").columns == ["id"]
    assert_same_rows(database.read_table("gold.numbers"), df)


def test_long_text_round_trips(spark, database):
    df = spark.sql("SELECT repeat('é ', 50000) AS note UNION ALL SELECT NULL")
    database.replace_table("notes", df)
    assert_same_rows(database.read_table("notes"), df)


def test_replace_table_retries_after_duplicate_inserts(spark, database, monkeypatch):
    simulate_task_retries(monkeypatch, times=1)
    database.replace_table("numbers", spark.range(3))
    assert collect_sorted_tuples(database.read_table("numbers")) == [(0,), (1,), (2,)]


def test_existing_table_is_preserved_when_every_write_fails_row_count_check(
    spark, database, monkeypatch
):
    database.replace_table("numbers", spark.range(1))
    simulate_task_retries(monkeypatch, times=99)
    with pytest.raises(ChurnhouseError, match="exactly 3 rows"):
        database.replace_table("numbers", spark.range(3))
    assert collect_sorted_tuples(database.read_table("numbers")) == [(0,)]


def test_reads_connection_settings_from_environment_and_spark_conf(spark):
    # The host and credentials are dummy test values.
    environ = {
        "DB_HOST": "db.example",
        "DB_NAME": "churn",
        "DB_USER": "loader",
        "DB_PASSWORD": "made-up",
    }
    database = JdbcDatabase.from_settings(spark, environ)
    assert database.url == "jdbc:postgresql://db.example:5432/churn"
    assert database.credentials == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(database)
    assert JdbcDatabase.from_settings(spark, {}) is None
    with settings(spark, {URL_SETTING: "jdbc:other"}):
        assert JdbcDatabase.from_settings(spark, environ).url == "jdbc:other"
