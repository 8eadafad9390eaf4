"""Tests for batch job outputs, idempotency, failure recovery and handling of invalid input."""

from __future__ import annotations

import json
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from churnhouse import schema, tables
from churnhouse.cleaning.customers import silver_from_raw
from churnhouse.errors import ChurnhouseError, DataQualityError, MissingInputError
from churnhouse.gold import marts
from churnhouse.history.revenue import revenue_bridge
from churnhouse.history.snapshots import Snapshots
from churnhouse.operators import execution
from churnhouse.plans import gold, queries, silver
from churnhouse.plans.backfill import backfill
from churnhouse.plans.products import build_product
from churnhouse.quality.constraints import validate_raw_rows, snapshot_key_violations
from churnhouse.sources import inputs
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.landing import read_download
from tests.comparing import (
    assert_matches_duckdb,
    assert_same_rows,
    data_files,
    executed_plan,
    collect_sorted_tuples,
)
from tests.faults import Interrupted, stop_once
from tests.rows import create_input_df, history_row, month, raw_row, staged_row


def export(spark, *rows) -> silver.RawExport:
    return silver.RawExport(create_input_df(spark, "raw_customers", rows))


def load_staged_rows(lake, *rows) -> None:
    silver.adopt_staged(lake, create_input_df(lake.spark, "staged_customers", rows))


def read_json_document(lake, table) -> dict:
    (path,) = data_files(lake, table)
    return json.loads(path.read_text())


class TestSilver:
    def test_load_overwrites_table_and_writes_report(self, spark, lake, caplog):
        load_staged_rows(lake, staged_row("gone"))
        rows = (
            raw_row(1, "A", tenure="-3"),
            raw_row(2, "A", monthlycharges="-1"),
            raw_row(3, None, totalcharges="-1"),
        )
        silver.load_silver(lake, export(spark, *rows))
        assert collect_sorted_tuples(
            spark.table(lake.name(tables.CUSTOMERS)), "customer_id"
        ) == [(None,), ("A",)]
        report = read_json_document(lake, tables.SILVER_REPORT)
        assert (
            report.items()
            >= {
                "duplicates_removed": 1,
                "negative_tenures": 1,
                "negative_monthly_charges": 0,
            }.items()
        )
        assert [
            segment["customer_segment"] for segment in report["segment_distribution"]
        ] == ["New", "nan"]
        violated_rules = {
            rule for rule, row_count in report["failed_rows"].items() if row_count
        }
        assert violated_rules == {"id_not_null", "total_charges_not_negative"}
        assert "break constraints" in caplog.text

    def test_load_reports_null_unparseable_and_overlong_values(
        self, spark, lake, caplog
    ):
        malformed_row = raw_row(
            1, "A", monthlycharges="ten", partner="maybe", gender="x" * 11
        )
        missing_values_row = raw_row(
            2, "B", monthlycharges="0", totalcharges=" ", partner="NA"
        )
        silver.load_silver(lake, export(spark, malformed_row, missing_values_row))
        report = read_json_document(lake, tables.SILVER_REPORT)
        nonzero_counts = {
            section: {
                column: cell_count
                for column, cell_count in report[section].items()
                if cell_count
            }
            for section in ("null_cells", "unreadable_cells", "overlong_cells")
        }
        assert nonzero_counts == {
            "null_cells": {"partner": 2},
            "unreadable_cells": {"monthly_charges": 1, "partner": 1},
            "overlong_cells": {"gender": 1},
        }
        assert "could not be read" in caplog.text

    def test_enforced_constraints_fail_before_any_write(self, spark, lake):
        with pytest.raises(DataQualityError, match="total_charges_not_negative"):
            silver.load_silver(
                lake, export(spark, raw_row(1, "A", totalcharges="-1")), enforce=True
            )
        assert not Path(lake.root.removeprefix("file:")).exists()
        assert (
            silver.load_silver(
                lake, export(spark, raw_row(1, "A", tenure="-1")), enforce=True
            ).total_records
            == 1
        )

    def test_missing_input_or_columns_raise(self, spark, tmp_path):
        with pytest.raises(MissingInputError):
            queries.silver_load(spark, str(tmp_path))
        create_input_df(spark, "raw_customers", []).drop("tenure").write.parquet(
            str(tmp_path / "raw_customers.parquet")
        )
        with pytest.raises(DataQualityError, match="tenure"):
            queries.silver_load(spark, str(tmp_path))

    def test_declared_table_populates_ingestion_timestamp(self, spark, messy_dir):
        assert (
            queries.layer_tables(spark, messy_dir)
            .filter("ingestion_timestamp IS NULL")
            .isEmpty()
        )

    def test_every_raw_row_is_either_stored_or_quarantined(
        self, spark, lake, messy_dir
    ):
        raw_df = inputs.raw_customers(spark, messy_dir)
        silver.load_silver_strictly(
            lake,
            create_input_df(
                spark, "raw_customers", [raw_row(-99, None), raw_row(-98, "old")]
            ),
        )
        silver.load_silver_strictly(lake, raw_df)
        stored_df = lake.read(tables.CUSTOMERS).drop("ingestion_timestamp")
        quarantined_df = lake.read(tables.QUARANTINE)
        assert stored_df.count() + quarantined_df.count() == raw_df.count()
        assert stored_df.exceptAll(
            silver_from_raw(raw_df).drop("ingestion_timestamp")
        ).isEmpty()
        assert quarantined_df.select(raw_df.columns).exceptAll(raw_df).isEmpty()

    def test_strict_load_avoids_broadcast_and_scales_partitions_with_row_count(
        self, spark, monkeypatch
    ):
        cores = spark.sparkContext.defaultParallelism
        raw_df = create_input_df(
            spark,
            "raw_customers",
            [raw_row(n, f"C{n // 2}") for n in range(20 * cores)],
        )
        assert "Broadcast" not in executed_plan(validate_raw_rows(raw_df))
        monkeypatch.setattr(execution, "_ROWS_PER_TASK", 10)
        validated_df = validate_raw_rows(raw_df)
        assert validated_df.rdd.getNumPartitions() == 2 * cores
        assert "Broadcast" not in executed_plan(validated_df)
        expected = [(n, "duplicate_id" if n % 2 else None) for n in range(20 * cores)]
        assert collect_sorted_tuples(validated_df, "row_id", "reason") == expected

    def test_upsert_timestamps_only_changed_rows_and_is_idempotent(self, spark, lake):
        load_staged_rows(
            lake,
            staged_row("same"),
            staged_row("moved"),
            staged_row("quiet"),
            staged_row(None),
        )
        rows = [
            raw_row(1, "same"),
            raw_row(2, "moved", contract="NA"),
            raw_row(3, "new"),
            raw_row(4, ""),
        ]
        raw_df = create_input_df(spark, "raw_customers", rows)
        merged_df = silver.upsert_silver(lake, raw_df).withColumn(
            "restamped", F.year("ingestion_timestamp") > 2024
        )
        assert collect_sorted_tuples(
            merged_df, "customer_id", "merge_action", "contract_type", "restamped"
        ) == [
            ("moved", "updated", None, True),
            ("new", "inserted", "Monthly", True),
            ("quiet", "absent", "Monthly", False),
            ("same", "unchanged", "Monthly", False),
        ]
        assert set(read_json_document(lake, tables.MERGE_REPORT).values()) == {1}
        first_run_df = lake.read(tables.CUSTOMERS)
        assert first_run_df.columns == schema.SILVER_CUSTOMERS.names
        silver.upsert_silver(lake, raw_df)
        assert_same_rows(lake.read(tables.CUSTOMERS), first_run_df)

    def test_interrupted_upsert_leaves_table_unchanged(self, spark, lake, monkeypatch):
        load_staged_rows(lake, staged_row("A"))
        stop_once(monkeypatch, tables.MERGE_REPORT)
        with pytest.raises(Interrupted):
            silver.upsert_silver(lake, export(spark, raw_row(1, "B")).rows)
        assert collect_sorted_tuples(
            spark.table(lake.name(tables.CUSTOMERS)), "customer_id"
        ) == [("A",)]

    def test_segment_partitioning_preserves_rows_sorts_files_and_enables_pruning(
        self, spark, lake, messy_dir
    ):
        staged_df = inputs.staged_customers(spark, messy_dir)
        stored_df = silver.adopt_staged(lake, staged_df, tables.CUSTOMERS_BY_SEGMENT)
        assert_same_rows(stored_df.select(staged_df.columns), staged_df)
        for path in data_files(lake, tables.CUSTOMERS):
            file_df = spark.read.parquet(str(path)).select("churned", "contract_type")
            assert list(map(tuple, file_df.collect())) == collect_sorted_tuples(file_df)
        plan = executed_plan(silver.find_customers(stored_df, "New", churned=True))
        assert (
            "= New)"
            in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
        )


class TestGold:
    def test_rebuild_removes_stale_rows_and_writes_single_report(self, lake):
        load_staged_rows(lake, staged_row("A", contract_type="Old"))
        gold.build_gold(lake)
        load_staged_rows(lake, staged_row("A", contract_type=None, churned=True))
        assert lake.read(tables.EXECUTIVE_SUMMARY).first().total_churned == 1
        gold.build_gold(lake)
        assert collect_sorted_tuples(
            lake.sql("SELECT contract_type FROM {gold}.revenue_analysis")
        ) == [(None,)]
        report = read_json_document(lake, tables.GOLD_REPORT)
        assert report["insights"]["annual_revenue_impact"] == 600
        assert report["table_counts"] == {
            "churn_summary": 1,
            "revenue_analysis": 1,
            "service_churn_correlation": 0,
        }

    def test_no_model_is_replaced_if_one_fails(self, lake, monkeypatch):
        load_staged_rows(lake, staged_row("A"))
        gold.replace_gold_models(lake)
        locations_before = [lake.location(table) for table in tables.GOLD_TABLES]
        stop_once(monkeypatch, tables.SERVICE_CHURN_CORRELATION)
        with pytest.raises(Interrupted):
            gold.build_gold(lake)
        assert [
            lake.location(table) for table in tables.GOLD_TABLES
        ] == locations_before

    def test_data_dictionary_persists_across_reloads_and_catalogs(
        self, spark, lake, empty_dir
    ):
        entries = collect_sorted_tuples(queries.data_dictionary(spark, empty_dir))
        assert [entry[:4] for entry in entries] == [
            ("gold", "churn_summary", "", "table"),
            ("gold", "churn_summary", "churn_rate_percent", "table"),
            ("gold", "churn_summary", "customer_segment", "table"),
            ("gold", "executive_summary", "", "view"),
            ("gold", "revenue_analysis", "", "table"),
            ("gold", "revenue_analysis", "at_risk_monthly_revenue", "table"),
            ("gold", "revenue_analysis", "lost_lifetime_revenue", "table"),
            ("gold", "service_churn_correlation", "", "table"),
            ("gold", "service_churn_correlation", "churn_rate_percent", "table"),
            ("silver", "customers_staging", "", "table"),
            ("silver", "customers_staging", "avg_monthly_revenue", "table"),
            ("silver", "customers_staging", "churned", "table"),
            ("silver", "customers_staging", "customer_id", "table"),
            ("silver", "customers_staging", "customer_segment", "table"),
        ]
        for customer_id in "AB":
            load_staged_rows(lake, staged_row(customer_id))
            gold.replace_gold_models(lake)
        assert collect_sorted_tuples(lake.dictionary()) == entries
        assert (
            collect_sorted_tuples(
                Lakehouse(spark, lake.root, f"{lake.prefix}new_").attach().dictionary()
            )
            == entries
        )

    def test_custom_sql_model_cannot_modify_other_tables(self, lake):
        load_staged_rows(lake, staged_row("A"))
        query = "SELECT monthly_charges FROM {silver}.customers_staging;"
        stored_df = gold.build_sql_model(lake, "prices", query, "Mine.")
        assert collect_sorted_tuples(stored_df) == [(Decimal(50),)]
        with pytest.raises(ChurnhouseError, match="built-in"):
            gold.build_sql_model(lake, "churn_summary", "SELECT 1 AS one", "")
        with pytest.raises(ParseException):
            gold.build_sql_model(
                lake, "harm", "DROP TABLE {silver}.customers_staging", ""
            )
        assert lake.spark.catalog.tableExists(lake.name(tables.CUSTOMERS))

    def test_surrogate_keys_are_deterministic_and_unique_per_attribute_combination(
        self, spark, lake, messy_dir
    ):
        staged_df = inputs.staged_customers(spark, messy_dir)
        star = gold.build_star(lake, staged_df)
        expected_df = staged_df.filter("customer_id IS NOT NULL").select(
            *schema.CUSTOMER_NAMES
        )
        assert_same_rows(
            star.facts_with(*schema.ATTRIBUTES).select(expected_df.columns), expected_df
        )
        for key, attributes in marts.DIMENSIONS.items():
            assert (
                star.facts.select(key).distinct().count()
                == expected_df.select(*attributes).distinct().count()
            )
        assert_same_rows(
            gold.build_star(lake, staged_df.repartition(3)).facts, star.facts
        )

    def test_surrogate_key_collision_prevents_publishing(
        self, spark, lake, messy_dir, monkeypatch
    ):
        monkeypatch.setattr(
            marts, "_surrogate_key", lambda key: F.lit(7).cast("long").alias(key)
        )
        with pytest.raises(DataQualityError, match="dimension rows"):
            gold.build_star(lake, inputs.staged_customers(spark, messy_dir))
        assert not lake.exists(tables.CUSTOMER_FACTS)


class TestHistory:
    def test_reprocessing_one_date_replaces_only_its_rows(self, spark, lake):
        rows = [
            history_row(100 * month_no + n, month_no, f"C{n}")
            for month_no in (1, 2)
            for n in range(10)
        ]
        backfill(lake, create_input_df(spark, "bronze_history", rows))
        correlation_table = tables.by_snapshot(tables.SERVICE_CHURN_CORRELATION)
        january_files = {
            path
            for path in data_files(lake, tables.CUSTOMER_SNAPSHOTS)
            if "2024-01-01" in str(path)
        }

        late_row = history_row(150, 2, "C0", internetservice="Copper", churn="Yes")
        backfill(
            lake,
            create_input_df(spark, "bronze_history", [*rows, late_row]),
            first=month(2),
            last=month(2),
        )
        summary_df = lake.read(tables.by_snapshot(tables.CHURN_SUMMARY))
        counts = collect_sorted_tuples(
            summary_df, "snapshot_date", "total_customers", "churned_customers"
        )
        assert counts == [(month(1), 10, 0), (month(2), 10, 1)]
        assert collect_sorted_tuples(lake.read(correlation_table), "snapshot_date") == [
            (month(1),)
        ]
        assert january_files and january_files <= data_files(
            lake, tables.CUSTOMER_SNAPSHOTS
        )

    def test_interrupted_backfill_can_be_rerun(
        self, spark, lake, messy_dir, monkeypatch
    ):
        summary_table = tables.by_snapshot(tables.CHURN_SUMMARY)
        history_df = inputs.bronze_history(spark, messy_dir)
        stop_once(monkeypatch, summary_table)
        with pytest.raises(Interrupted):
            backfill(lake, history_df)
        backfill(lake, history_df)
        assert_matches_duckdb(
            lake.read(summary_table).drop("calculated_at"),
            "history_backfill",
            messy_dir,
        )
        snapshots = Snapshots(lake.read(tables.CUSTOMER_SNAPSHOTS))
        assert_matches_duckdb(revenue_bridge(snapshots), "revenue_bridge", messy_dir)

    def test_changes_are_partitioned_by_date_and_versioning_is_idempotent(
        self, spark, lake
    ):
        rows = [
            history_row(n, n, "A", contract=contract)
            for n, contract in enumerate(["Monthly", "Annual", "Biennial"], 1)
        ]
        backfill(lake, create_input_df(spark, "bronze_history", rows))
        for product in ("changes", "versions", "versions"):
            build_product(lake, product)
        partition_dirs = {
            path.parent.name for path in data_files(lake, tables.CUSTOMER_CHANGES)
        }
        assert partition_dirs >= {
            f"snapshot_date={month(2)}",
            f"snapshot_date={month(3)}",
        }
        assert lake.read(tables.CUSTOMER_VERSIONS).count() == 3

    def test_strict_key_check_raises_on_duplicate_key(self, spark):
        rows = [history_row(1, 1, "A"), history_row(2, 2, "A")]
        assert snapshot_key_violations(
            create_input_df(spark, "bronze_history", rows), strict=True
        ).isEmpty()
        with pytest.raises(DataQualityError, match="repeated_key"):
            snapshot_key_violations(
                create_input_df(
                    spark, "bronze_history", [*rows, history_row(3, 2, "A")]
                ),
                strict=True,
            )

    def test_key_violation_counts_are_consistent_for_rare_skewed_and_null_ids(
        self, spark
    ):
        def make_customer_rows(first_row_id, customer_id):
            id_file_pairs = [
                (first_row_id, "a"),
                (first_row_id, "a"),
                (first_row_id, "b"),
                (first_row_id + 1, None),
                (None, "a"),
                (None, "a"),
            ]
            duplicate_rows = [
                history_row(row_id, 1, customer_id, source_file=file)
                for row_id, file in id_file_pairs
            ]
            null_date_rows = [
                history_row(first_row_id + 2, 1, customer_id, snapshot_date=None)
            ] * 2
            return [*duplicate_rows, *null_date_rows, history_row(None, 2, customer_id)]

        unique_rows = [
            history_row(1_000 + n, 1 + n % 12, f"C{n // 12}") for n in range(12 * 2_000)
        ]
        hot_key_rows = [
            history_row(100 + n // 2, 3, "frequent", source_file=f"f{n // 50}")
            for n in range(200)
        ]
        rows = [
            *unique_rows,
            *hot_key_rows,
            *make_customer_rows(10, "frequent"),
            *make_customer_rows(20, "rare"),
            *make_customer_rows(30, "NA"),
        ]
        assert collect_sorted_tuples(
            snapshot_key_violations(create_input_df(spark, "bronze_history", rows))
        ) == [
            (None, None, "null_key", 2, 1, 1, 32),
            (None, "frequent", "repeated_key", 2, 1, 1, 12),
            (None, "rare", "repeated_key", 2, 1, 1, 22),
            (month(1), None, "null_key", 6, 4, 2, 30),
            (month(1), "frequent", "repeated_key", 6, 4, 2, 10),
            (month(1), "rare", "repeated_key", 6, 4, 2, 20),
            (month(2), None, "null_key", 1, 1, 1, None),
            (month(3), "frequent", "repeated_key", 200, 100, 4, 100),
        ]
