"""Check the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from churnhouse.history.snapshots import Snapshots
from churnhouse.operators.lookup import BROADCAST_SETTING
from churnhouse.operators.ranking import keep_first
from churnhouse.operators.statistics import correlations
from churnhouse.quality.constraints import snapshot_key_violations
from churnhouse.quality.load_effects import duplicate_conflicts
from churnhouse.sources.inputs import (
    bronze_history,
    downloads,
    landing_lines,
    raw_customers,
)
from tests.comparing import (
    QUERIES,
    executed_plan,
    count_rows_read,
    settings,
    collect_stage_metrics,
)
from tests.rows import month

# Methods that exceed this bytecode size are interpreted by the JVM instead of JIT-compiled.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, messy_dir):
    """Return a function that renders a query's physical plan as untruncated text."""

    def get_plan(query_name: str) -> str:
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": 10_000,
                "spark.sql.debug.maxToStringFields": 200,
            },
        ):
            return executed_plan(QUERIES[query_name](spark, messy_dir))

    return get_plan


def test_cleaning_shuffles_once_after_map_side_deduplication(plan_of):
    after_shuffle, before_shuffle = plan_of("clean_customers").split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "Python" not in after_shuffle + before_shuffle


def test_hot_key_shuffles_one_row_per_input_partition(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(pmod(id, 3) = 0, NULL, id) AS customer"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        deduplicated_df = keep_first(df, ["customer"], ["id"])
        deduplicated_df.collect()
    node = deduplicated_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 20_000 + 4


@pytest.mark.parametrize("name", ["winback_spells", "history_consistency"])
def test_customer_history_queries_add_one_shuffle_after_cleaning(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "name", ["service_consistency", "billing_outliers", "customer_lifetime_value"]
)
def test_row_level_queries_avoid_hash_shuffle(plan_of, name):
    assert "Exchange hashpartitioning" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("churn_summary", {"tenure", "monthly_charges", "total_charges", "churned"}),
        (
            "top_churn_bundles",
            {"internet_service", "online_security", "tech_support", "churned"},
        ),
        (
            "revenue_bridge",
            {"row_id", "snapshot_date", "customerid", "monthlycharges", "churn"},
        ),
        ("review_sample", {"customer_id", "tenure", "monthly_charges", "churned"}),
        ("approx_heavy_ids", {"customerid"}),
        ("raw_line_count", {"download_id", "file_name"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


def test_duplicate_conflicts_scans_input_at_most_three_times_without_broadcast(
    spark, sample_dir
):
    raw_df = raw_customers(spark, sample_dir)
    with settings(
        spark, {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        rows_read = count_rows_read(
            spark, lambda: duplicate_conflicts(raw_df).collect()
        )
    assert 1 < rows_read / raw_df.count() <= 3


def test_service_churn_correlation_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [IsNotNull(internet_service)]" in plan_of(
        "service_churn_correlation"
    )


def test_snapshot_filter_is_pushed_down_through_cleaning(spark, messy_dir):
    customers = Snapshots.from_bronze(bronze_history(spark, messy_dir)).on(month(3))
    assert "EqualTo(snapshot_date,2024-03-01)" in executed_plan(customers)


@pytest.mark.parametrize(
    "name",
    ["clean_customers", "cleaning_summary", "type_conformance", "churn_risk_scores"],
)
def test_wide_projection_codegen_stays_below_jit_limit(spark, messy_dir, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        QUERIES[name](spark, messy_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_correlations_scan_input_at_most_twice_regardless_of_column_count(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    columns = ["a", "b", "c", "d"]
    spark.range(10_000).selectExpr(
        "id", *(f"id % {n} AS {name}" for n, name in enumerate(columns, 2))
    ).write.save(path)
    df = spark.read.parquet(path)
    assert (
        count_rows_read(spark, lambda: correlations(df, columns, ["id"]).collect())
        < 21_000
    )


def test_snapshot_key_check_shuffles_valid_and_hot_key_rows_once(spark, tmp_path):
    path = str(tmp_path / "history")
    spark.range(30_000).selectExpr(
        "id AS row_id",
        "if(id % 5 = 0, 'hot', string(id)) AS customerid",
        "DATE '2024-01-01' AS snapshot_date",
        "'export.csv' AS source_file",
    ).write.parquet(path)
    stages = collect_stage_metrics(
        spark, lambda: snapshot_key_violations(spark.read.parquet(path)).collect()
    )
    assert 30_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 31_000
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 24_000
