"""Tests for the end-to-end refresh, its audit trail and the CLI. All file content is synthetic."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import pytest

from churnhouse import cli, tables
from churnhouse.errors import ChurnhouseError, MissingInputError
from churnhouse.plans.audit import read_run_audit
from churnhouse.plans.refresh import (
    refresh_from_downloads,
    refresh_from_export,
    validate_layers,
)
from churnhouse.sources.database import URL_SETTING, JdbcDatabase
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.landing import read_download
from tests.comparing import (
    assert_same_rows,
    data_files,
    settings,
    collect_sorted_tuples,
)
from tests.faults import Interrupted, stop_once
from tests.rows import (
    HEADER,
    download_row,
    file_rows,
    create_input_df,
    month,
    raw_row,
    record,
)


def refresh(lake, downloads, lines):
    spark = lake.spark
    return refresh_from_downloads(
        lake,
        create_input_df(spark, "downloads", downloads),
        create_input_df(spark, "landing_lines", lines),
    )


def export(spark, contract: str):
    return create_input_df(
        spark, "raw_customers", [raw_row(1, "A", contract=contract), raw_row(2, "A")]
    )


def read_gold_contract_types(lake) -> list[str]:
    return [
        contract
        for (contract,) in collect_sorted_tuples(
            lake.read(tables.REVENUE_ANALYSIS), "contract_type"
        )
    ]


@pytest.fixture
def run(spark, lake):
    """Return a function that runs a CLI command against the test lakehouse and returns its exit code."""
    return lambda *args: cli.main(
        [*map(str, args), "--lake", lake.root, "--prefix", lake.prefix], spark
    )


def test_loads_latest_valid_download_in_file_order(lake, caplog):
    lines = [
        *file_rows(9, "old.csv", HEADER, record("old")),
        *file_rows(
            2, "a.csv", HEADER, record("A", contract="second"), record("B") + ",surplus"
        ),
        *file_rows(2, "Z.csv", HEADER, "", "", record("A", contract="first")),
        *file_rows(2, "lacking.csv", "customerID", "C"),
        *file_rows(3, "header_only.csv", HEADER),
    ]
    assert refresh(
        lake,
        [download_row(9, day=1), download_row(2, day=2), download_row(3, day=3)],
        lines,
    ).succeeded
    assert collect_sorted_tuples(
        lake.read(tables.CUSTOMERS), "customer_id", "contract_type"
    ) == [("A", "first")]
    assert collect_sorted_tuples(
        lake.read(tables.BAD_RECORDS), "file_name", "line_no"
    ) == [("a.csv", 3)]
    assert set(
        collect_sorted_tuples(lake.read(tables.HEADER_PROBLEMS), "file_name")
    ) == {("lacking.csv",)}
    assert all(
        map(
            lake.exists,
            [tables.BRONZE_REPORT, tables.SILVER_REPORT, tables.GOLD_REPORT],
        )
    )
    assert "Passing over download 3" in caplog.text


@pytest.mark.parametrize("lines_again", [True, False])
def test_download_with_late_metadata_gets_ingest_date_and_is_loaded(
    spark, lake, lines_again
):
    lines = [
        *file_rows(1, "a.csv", HEADER, record("old")),
        *file_rows(2, "a.csv", HEADER, record("new")),
    ]
    refresh(lake, [download_row(1, day=1)], lines).raise_on_failure()
    refresh(
        lake, [download_row(2, day=2)], lines if lines_again else []
    ).raise_on_failure()
    assert collect_sorted_tuples(lake.read(tables.CUSTOMERS), "customer_id") == [
        ("new",)
    ]
    expected_dates = [(1, date(2024, 3, 1)), (2, date(2024, 3, 2))]
    assert (
        collect_sorted_tuples(
            lake.read(tables.BRONZE_REPORT), "download_id", "ingest_date"
        )
        == expected_dates
    )
    assert collect_sorted_tuples(
        spark.table(lake.name(tables.LANDED_LINES)), "download_id", "ingest_date"
    ) == sorted(expected_dates * 2)
    assert [
        spark.read.parquet(entry.file_path).count()
        for entry in lake.read(tables.MANIFEST).collect()
    ] == [2, 2]


def test_run_without_valid_download_fails_at_silver(lake, caplog):
    result = refresh(lake, [download_row(1, day=1)], file_rows(1, "a.csv", HEADER))
    assert (result.failed_stage, type(result.error)) == ("silver", MissingInputError)
    assert collect_sorted_tuples(
        read_run_audit(lake, result.run_id), "stage_no", "stage_status"
    ) == [(1, "success"), (2, "failed")]
    assert (
        collect_sorted_tuples(validate_layers(lake), "metric_value") == [(None,)] * 10
    )
    assert "The gold layer cannot be checked" in caplog.text


def test_interrupted_run_preserves_gold_and_resumes_from_failed_stage(
    spark, lake, monkeypatch
):
    previous_run = refresh_from_export(lake, export(spark, "Old"))
    stop_once(monkeypatch, tables.CHURN_SUMMARY)
    failed_run = refresh_from_export(lake, export(spark, "New"))
    assert (
        failed_run.failed_stage,
        type(failed_run.error),
        read_gold_contract_types(lake),
    ) == ("gold", Interrupted, ["Old"])

    silver_location = lake.location(tables.CUSTOMERS)
    assert refresh_from_export(lake, export(spark, "New"), failed_run.run_id).succeeded
    assert (read_gold_contract_types(lake), lake.location(tables.CUSTOMERS)) == (
        ["New"],
        silver_location,
    )

    audit_rows = read_run_audit(lake, failed_run.run_id).orderBy("started_at").collect()
    assert [stage[1:5] for stage in audit_rows] == [
        ("bronze", 2, 2, "success"),
        ("silver", 2, 1, "success"),
        ("gold", None, None, "failed"),
        ("gold", 1, 2, "success"),
    ]
    assert (
        audit_rows[2].error_text == "Interrupted: Stopped before writing churn_summary"
    )
    timestamps = [
        timestamp
        for stage in audit_rows
        for timestamp in (stage.started_at, stage.finished_at)
    ]
    assert all(before <= after for before, after in pairwise(timestamps))
    assert read_run_audit(lake, previous_run.run_id).count() == 3


def test_superseded_run_restarts_instead_of_resuming(spark, lake, monkeypatch):
    stop_once(monkeypatch, tables.CHURN_SUMMARY)
    failed_run = refresh_from_export(lake, export(spark, "Mine"))
    refresh_from_export(lake, export(spark, "Other"))
    refresh_from_export(lake, export(spark, "Mine"), failed_run.run_id)
    assert read_gold_contract_types(lake) == ["Mine"]
    assert lake.read(tables.RAW_EXPORTS).count() == 4


def test_rejects_completed_run_id(spark, lake):
    refresh_from_export(lake, export(spark, "Old"), "nightly")
    with pytest.raises(ChurnhouseError, match="already finished"):
        refresh_from_export(lake, export(spark, "New"), "nightly")


def test_individual_cli_commands_match_full_refresh(spark, lake, run, tmp_path):
    for download_id, customer_ids in enumerate(["A", "BCB"]):
        (landing_dir := tmp_path / str(download_id)).mkdir()
        (landing_dir / "export.csv").write_text(
            "\n".join([HEADER, *map(record, customer_ids)])
        )
        assert (
            run("ingest", "--landing", landing_dir, "--download-id", download_id) == 0
        )
    assert (run("load-silver", "--by-segment"), run("build-gold")) == (0, 0)
    refreshed_lake = Lakehouse.scratch(spark)
    refresh_from_downloads(
        refreshed_lake, *read_download(spark, str(landing_dir), "customers")
    )
    for table in (tables.CUSTOMERS, *tables.GOLD_TABLES):
        assert_same_rows(
            *(
                lakehouse.read(table).drop("ingestion_timestamp", "calculated_at")
                for lakehouse in (lake, refreshed_lake)
            )
        )

    assert run("load-silver", "--mode", "quarantine") == 0
    quarantined_df = lake.read(tables.QUARANTINE)
    assert collect_sorted_tuples(quarantined_df, "row_id", "source_file", "reason") == [
        (2, "export.csv", "duplicate_id")
    ]
    assert run("load-silver", "--download-id", 0, "--mode", "merge") == 0
    assert collect_sorted_tuples(lake.read(tables.CUSTOMERS), "customer_id") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert run("load-silver", "--download-id", 7) == 1
    assert run("refresh", "--landing", landing_dir) == 0
    assert {path.parent.name for path in data_files(lake, tables.CUSTOMERS)} == {
        "customer_segment=New"
    }


def test_cli_refreshes_from_landing_directory(spark, lake, run, tmp_path, capsys):
    assert run("ingest", "--landing", tmp_path) == 1
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, record("A", churn="Yes"), record("B"), record("A")])
    )
    assert run("refresh", "--landing", tmp_path) == 0
    assert run("validate") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|raw_lines|4.00|" in stdout
    assert "|overall_churn_rate|50.00|" in stdout

    assert (
        run(
            "sql",
            "SELECT total_churned FROM {gold}.executive_summary",
            "--store-as",
            "leavers",
        )
        == 0
    )
    assert collect_sorted_tuples(lake.sql("TABLE {gold}.leavers")) == [(1,)]
    database = JdbcDatabase.embedded(spark)
    with settings(spark, {URL_SETTING: database.url}):
        assert run("export-database") == 0
    assert_same_rows(
        database.read_table("gold.churn_summary"), lake.read(tables.CHURN_SUMMARY)
    )
    assert_same_rows(
        database.read_table("silver.customers_staging"), lake.read(tables.CUSTOMERS)
    )
    assert database.read_table("gold.executive_summary").first().total_churned == 1


def test_cli_runs_individual_jobs(spark, lake, run, messy_dir, tmp_path):
    assert run("build-gold") == 1
    assert run("load-silver", "--data", messy_dir, "--mode", "enforce") == 1
    assert (
        run("load-silver", "--data", messy_dir, "--mode", "merge", "--by-segment") == 0
    )
    assert run("build-gold") == 0
    assert run("stream", "alerts", "--data", messy_dir) == 0
    assert run("backfill", "--data", messy_dir, "--first", "2024-10-01") == 0
    assert set(
        collect_sorted_tuples(lake.read(tables.CUSTOMER_SNAPSHOTS), "snapshot_date")
    ) == {(month(10),)}
    assert run("ingest", "--data", messy_dir, "--strict") == 1
    assert not lake.exists(tables.LANDED_LINES)
    assert run("build", "cube", "churn-model", "versions") == 0
    assert all(
        map(
            lake.exists,
            [tables.CHURN_CUBE, tables.CHURN_MODEL, tables.CUSTOMER_VERSIONS],
        )
    )
    assert (
        cli.main(
            [
                "query",
                "count_rows",
                "--data",
                messy_dir,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
