"""Tests that upsert I/O is proportional to the number of changed rows."""

from __future__ import annotations

from pathlib import Path

from churnhouse import tables
from churnhouse.plans import silver
from churnhouse.sources.versions import Table
from tests.comparing import rows_in, settings, collect_sorted_tuples
from tests.rows import create_input_df, raw_row, staged_row

LOG_TABLE = Table("silver", "log", "A log.", key="id")


def test_upsert_writes_only_changed_customers_and_rerun_writes_none(spark, lake):
    def list_customer_files() -> set[Path]:
        return set(
            Path(lake.location(tables.CUSTOMERS).removeprefix("file:")).parent.rglob(
                "part-*"
            )
        )

    silver.adopt_staged(
        lake,
        create_input_df(
            spark,
            "staged_customers",
            [staged_row(customer_id) for customer_id in [*"ABCDEF", None]],
        ),
    )
    raw_df = create_input_df(
        spark,
        "raw_customers",
        [raw_row(1, "A"), raw_row(2, "B", tenure="11"), raw_row(3, "G")],
    )
    files_before = list_customer_files()
    silver.upsert_silver(lake, raw_df)
    files_after = list_customer_files()
    assert rows_in(files_after - files_before) == 2
    assert collect_sorted_tuples(
        spark.table(lake.name(tables.CUSTOMERS)), "customer_id"
    ) == [(customer_id,) for customer_id in "ABCDEFG"]
    silver.upsert_silver(lake, raw_df)
    assert list_customer_files() == files_after
    assert collect_sorted_tuples(
        lake.read(tables.MERGE_REPORT), "inserted", "updated", "unchanged", "absent"
    ) == [(0, 0, 3, 4)]
