"""Tests from raw data cleaning through the gold models, using edge cases with hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from churnhouse import schema
from churnhouse.cleaning import customers as cleaning
from churnhouse.gold import insights, models
from churnhouse.gold.report import check_models
from churnhouse.quality.constraints import check_constraints
from churnhouse.quality.load_effects import cleaning_summary
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.rows import create_input_df, raw_row, staged_row

# Synthetic rows: customer ID, gender, tenure, monthly charges, total charges and churn label.
EDGE_ROWS = [
    ("A", "fEMALE", "0", "20.00", " ", "No"),
    ("B", "male", "12", "50.00", "600.00", "Yes"),
    ("C", "non-binary", "13", "70.00", "1000.00", "No"),
    ("D", "Male", "36", "80.01", "2880.36", "Yes"),
    ("E", "Male", "37", "90.00", "abc", "No"),
    ("F", "Male", "100", "100.00", "10000.00", "yes"),
    ("G", "Male", "101", "10.00", "1010.00", "No"),
    ("H", "NA", "-3", "-5.00", "15.00", "Yes"),
    ("B", "Male", "50", "99.00", "4950.00", "No"),
    ("I", "Male", "12.7", "30.00", "-24.00", "No"),
]


def format_rows(df, *columns: str) -> list[str]:
    return [" ".join(map(str, row)) for row in collect_sorted_tuples(df, *columns)]


@pytest.fixture(scope="module")
def raw(spark):
    columns = (
        "customerid",
        "gender",
        "tenure",
        "monthlycharges",
        "totalcharges",
        "churn",
    )
    rows = [
        raw_row(row_id, **dict(zip(columns, values)))
        for row_id, values in enumerate(EDGE_ROWS)
    ]
    return create_input_df(spark, "raw_customers", reversed(rows))


@pytest.fixture(scope="module")
def silver(raw):
    return cleaning.silver_from_raw(raw)


def test_cleans_edge_case_rows(silver):
    columns = [
        "customer_id",
        "gender",
        *schema.MEASURES,
        "avg_monthly_revenue",
        "customer_segment",
        "churned",
    ]
    assert silver.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema.SILVER_CUSTOMERS
    ]
    assert format_rows(silver, *columns) == [
        "A Female 0 20.00 0.00 20.00 New False",
        "B Male 12 50.00 600.00 50.00 New True",
        "C Non-Binary 13 70.00 1000.00 76.92 Growing False",
        "D Male 36 80.01 2880.36 80.01 Growing True",
        "E Male 37 90.00 0.00 0.00 Loyal False",
        "F Male 100 100.00 10000.00 100.00 Loyal None",
        "G Male 101 10.00 1010.00 10.00 nan False",
        "H None 0 0.00 15.00 -5.00 nan True",
        "I Male 12 30.00 -24.00 -2.00 New False",
    ]


def test_reports_cleaning_summary_and_constraint_violations(raw, silver):
    assert collect_sorted_tuples(cleaning_summary(raw)) == [(10, 9, 1, 1, 1, 2, 0)]
    assert collect_sorted_tuples(check_constraints(silver).filter("NOT passed")) == [
        ("total_charges_not_negative", 9, 1, False)
    ]


def test_missing_ids_are_deduplicated_as_one_key(spark):
    raw = create_input_df(
        spark,
        "raw_customers",
        [raw_row(3, None), raw_row(2, "NA"), raw_row(4, ""), raw_row(5, " ")],
    )
    assert collect_sorted_tuples(
        cleaning.clean_customers(raw), "customer_id", "row_id"
    ) == [(None, 2), (" ", 5)]


def test_uses_explicit_ingestion_timestamp(raw):
    loaded_at = datetime(2024, 5, 6, 7, tzinfo=UTC)
    assert set(
        cleaning.silver_from_raw(raw, loaded_at)
        .toArrow()["ingestion_timestamp"]
        .to_pylist()
    ) == {loaded_at}


def test_churn_summary_rounds_half_cents_up(silver):
    assert format_rows(models.CHURN_SUMMARY.over(silver).drop("calculated_at")) == [
        "Growing 2 1 1 50.00 75.01 1940.18 24.5 150.01",
        "Loyal 2 0 1 0.00 95.00 5000.00 68.5 190.00",
        "New 3 1 2 33.33 33.33 192.00 8.0 100.00",
        "nan 2 1 1 50.00 5.00 512.50 50.5 10.00",
    ]


def test_executive_summary_and_insights(silver):
    model_dfs = models.build_all_models(silver)
    assert format_rows(model_dfs["executive_summary"].drop("report_timestamp")) == [
        "9 3 33.33 450.01 130.01 50.00 34.6"
    ]
    assert format_rows(insights.business_insights(model_dfs)) == [
        "28.9 1560.12 Growing 50.00 Monthly Card 450.01"
    ]


@pytest.mark.parametrize("model", models.ALL_MODELS, ids=lambda model: model.name)
def test_rollup_and_sql_match_direct_aggregation(spark, messy_dir, model):
    customers_df = cleaning.with_segment(
        spark.read.parquet(f"{messy_dir}/staged_customers.parquet")
    )
    columns = [*model.keys, *model.columns]
    expected_df = model.over(customers_df).select(columns)
    assert_same_rows(
        models.build_all_models(customers_df)[model.name].select(columns), expected_df
    )
    assert_same_rows(
        spark.sql(model.as_sql("{customers}"), customers=customers_df).select(columns),
        expected_df,
    )


def test_service_bundle_requires_ten_customers_and_non_null_internet_service(spark):
    services = ["Nine"] * 9 + ["Ten"] * 10 + [None] * 10
    rows = [
        staged_row(str(n), internet_service=service, tech_support=None)
        for n, service in enumerate(services)
    ]
    bundles_df = models.SERVICE_CHURN_CORRELATION.over(
        create_input_df(spark, "staged_customers", rows)
    )
    assert collect_sorted_tuples(
        bundles_df, "internet_service", "tech_support", "customer_count"
    ) == [("Ten", None, 10)]


def test_revenue_at_risk_percentage_is_null_for_zero_revenue(spark):
    customers_df = create_input_df(
        spark,
        "staged_customers",
        [staged_row("A", monthly_charges=Decimal(0), churned=True)],
    )
    assert collect_sorted_tuples(
        insights.revenue_at_risk(models.EXECUTIVE_SUMMARY.over(customers_df))
    ) == [(None, 0)]


def test_detects_duplicate_keys_in_gold_models(silver):
    model_dfs = dict(models.build_all_models(silver))
    model_dfs["churn_summary"] = model_dfs["churn_summary"].union(
        model_dfs["churn_summary"]
    )
    violations_df = check_models(model_dfs).filter("repeated_key_rows > 0")
    assert collect_sorted_tuples(violations_df, "model_name", "repeated_key_rows") == [
        ("churn_summary", 4)
    ]
