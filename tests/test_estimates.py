"""Sketch and sample estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnhouse.analytics import estimates, queries
from churnhouse.cleaning.customers import with_segment
from churnhouse.functions.cells import MISSING_TOKENS
from churnhouse.sources.inputs import bronze_history, staged_customers
from tests.comparing import assert_same_rows
from tests.rows import create_input_df, history_row, month


def test_customer_reach(spark, any_dir):
    ids_by_date = defaultdict(list)
    for day, customerid in (
        bronze_history(spark, any_dir).select("snapshot_date", "customerid").collect()
    ):
        ids_by_date[day].append(customerid)
    days = sorted(ids_by_date)
    reach = (
        queries.approx_customer_reach(spark, any_dir).orderBy("snapshot_date").collect()
    )
    assert [(row.snapshot_date, row.row_count) for row in reach] == [
        (day, len(ids_by_date[day])) for day in days
    ]
    for end, row in enumerate(reach, start=1):
        for estimate, window in [
            (row.snapshot_customers, 1),
            (row.recent_customers, 3),
            (row.cumulative_customers, end),
        ]:
            distinct_ids = {
                customerid
                for day in days[:end][-window:]
                for customerid in ids_by_date[day]
            }
            assert estimate == pytest.approx(
                len(distinct_ids - {None, *MISSING_TOKENS}), rel=0.03, abs=1
            )


def test_sketches_estimate_distinct_customers_for_date_range(spark):
    rows = [
        history_row(10 * n + k, n, f"C{n + k}") for n in (1, 2, 3, 4) for k in range(3)
    ]
    sketches = estimates.reach_sketches(create_input_df(spark, "bronze_history", rows))
    assert estimates.customers_between(sketches, month(2), month(3)) == 4
    assert estimates.customers_between(sketches, month(8), month(9)) == 0


def test_charge_quantiles(spark, any_dir):
    values = defaultdict(list)
    for row in staged_customers(spark, any_dir).collect():
        for measure in ("tenure", "monthly_charges", "total_charges"):
            values[row.contract_type, measure].append(row[measure])
    quantiles = queries.approx_charge_quantiles(spark, any_dir).collect()
    assert len({row[:3] for row in quantiles}) == len(quantiles) == 6 * len(values)
    for row in quantiles:
        sorted_values = sorted(values[row.contract_type, row.measure_name])
        quantile = row.percentile / 100
        assert row.row_count == len(sorted_values)
        assert row.estimate in sorted_values
        assert (
            bisect_left(sorted_values, row.estimate)
            <= (quantile + 0.001) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, row.estimate)
            >= (quantile - 0.001) * len(sorted_values) - 1
        )


def assert_heavy_hitters(result_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    rows_by_value = {row[0]: row for row in result_df.collect()}
    assert {
        value for value, count in exact_counts.items() if count >= 0.0005 * total
    } <= set(rows_by_value)
    for value, row in rows_by_value.items():
        assert exact_counts[value] >= 0.00025 * total
        assert abs(row.estimated_rows - exact_counts[value]) <= 0.00025 * total
        assert row.total_rows == total


def test_heavy_hitter_ids(spark, any_dir):
    id_rows = bronze_history(spark, any_dir).select("customerid").dropna().collect()
    assert_heavy_hitters(
        queries.approx_heavy_ids(spark, any_dir),
        Counter(row.customerid for row in id_rows),
    )


def test_heavy_hitters_near_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.expr(
        "CASE WHEN id < 60000 THEN id DIV 300 WHEN id < 90000 THEN id DIV 149 ELSE id END"
    )
    df = spark.range(600_000).select(value.cast("string").alias("value")).repartition(6)
    assert_heavy_hitters(
        estimates.frequent_values(df, "value"),
        Counter(df.toArrow()["value"].to_pylist()),
    )


def test_review_sample(spark, any_dir):
    strata = defaultdict(dict)
    sampled_rows = defaultdict(list)
    for row in (
        with_segment(staged_customers(spark, any_dir))
        .dropna(subset="customer_id")
        .collect()
    ):
        strata[row.customer_segment, row.churned][row.customer_id] = row.monthly_charges
    for row in queries.review_sample(spark, any_dir).collect():
        sampled_rows[row.customer_segment, row.churned].append(row)
    assert sampled_rows.keys() == strata.keys()
    for stratum, charges in strata.items():
        sample_charges = {
            row.customer_id: row.monthly_charges for row in sampled_rows[stratum]
        }
        assert (
            len(sample_charges) == len(sampled_rows[stratum]) == min(200, len(charges))
        )
        assert sample_charges.items() <= charges.items()
        assert {row[-2:] for row in sampled_rows[stratum]} == {
            (len(charges), len(charges) / len(sample_charges))
        }
        population, sample = sorted(charges.values()), sorted(sample_charges.values())
        cdf_diffs = (
            bisect_right(population, x) / len(population)
            - bisect_right(sample, x) / len(sample)
            for x in population
        )
        assert max(map(abs, cdf_diffs)) < 0.2


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1_000).selectExpr("id", "id < 300 AS stratum")
    sample_df = estimates.stratified_sample(df, ["stratum"], "id", 20)
    assert_same_rows(
        estimates.stratified_sample(df.repartition(7), ["stratum"], "id", 20), sample_df
    )
    assert (
        not estimates.stratified_sample(df, ["stratum"], "id", 20, seed=1)
        .exceptAll(sample_df)
        .isEmpty()
    )
