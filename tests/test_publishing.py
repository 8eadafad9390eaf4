"""Tests that publishing tolerates a failure at any marker write or catalog statement."""

from __future__ import annotations

from itertools import count

import pytest

from churnhouse import tables
from churnhouse.plans import silver
from tests.comparing import collect_sorted_tuples
from tests.faults import stopped_at
from tests.rows import create_input_df, raw_row, staged_row


@pytest.mark.parametrize(
    "for_good", [False, True], ids=["an error", "a killed process"]
)
def test_gold_tables_are_published_atomically(spark, lake, for_good):
    def publish(version: int) -> None:
        lake.publish(
            *lake.stage_all(
                (table, spark.range(version, version + 1, 1, 1))
                for table in tables.GOLD_TABLES
            )
        )

    publish(current_version := 0)
    for step in count(1):
        with stopped_at(step, for_good) as attempted_steps:
            publish(step)
        stored_versions = {lake.read(table).first().id for table in tables.GOLD_TABLES}
        assert stored_versions in ({current_version}, {step})
        if for_good:
            lake.attach()
        assert {
            spark.table(lake.name(table)).first().id for table in tables.GOLD_TABLES
        } == stored_versions
        (current_version,) = stored_versions
        if len(attempted_steps) < step:
            break
    assert current_version == step == 8


@pytest.mark.parametrize("job", ["merge", "new layout"])
def test_silver_remains_readable_from_catalog_after_crash(spark, lake, job):
    old_df = create_input_df(
        spark, "staged_customers", [staged_row("A"), staged_row("B")]
    )
    for step in count(1):
        silver.adopt_staged(lake, old_df, tables.CUSTOMERS)
        with stopped_at(step, for_good=True) as attempted_steps:
            if job == "merge":
                silver.upsert_silver(
                    lake, create_input_df(spark, "raw_customers", [raw_row(1, "C")])
                )
            else:
                new_df = create_input_df(
                    spark, "staged_customers", map(staged_row, "ABC")
                )
                silver.adopt_staged(lake, new_df, tables.CUSTOMERS_BY_SEGMENT)
        customer_ids = "".join(
            customer_id
            for (customer_id,) in collect_sorted_tuples(
                spark.table(lake.name(tables.CUSTOMERS)), "customer_id"
            )
        )
        assert customer_ids in ("AB", "ABC")
        if len(attempted_steps) < step:
            break
    assert customer_ids == "ABC" and step > 4
