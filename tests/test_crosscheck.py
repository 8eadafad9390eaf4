"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest
from tests.comparing import QUERIES, assert_matches_duckdb, settings


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest, spark) -> dict[tuple[str, str], Future]:
    """Return a future for each selected case. Cases run concurrently because one small query leaves most cores idle."""

    def compare(query_name: str, data_dir: str) -> None:
        assert_matches_duckdb(
            QUERIES[query_name](spark, data_dir), query_name, data_dir
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (query_name, data_fixture): pool.submit(
                compare, query_name, request.getfixturevalue(data_fixture)
            )
            for query_name, data_fixture in selected_cases
        }


def test_sort_queries_return_rows_in_expected_order(spark, sample_dir):
    segments = [
        row.customer_segment
        for row in QUERIES["sort_by_key"](spark, sample_dir).collect()
    ]
    assert segments == ["Growing", "Loyal", "New", "nan"]
    revenues = [
        row.total_monthly_revenue
        for row in QUERIES["sort_by_measure"](spark, sample_dir).collect()
    ]
    assert len(set(revenues)) > 10 and revenues == sorted(revenues, reverse=True)
