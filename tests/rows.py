"""Helpers for building small input tables. All customers and values are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from churnhouse import schema
from churnhouse.sources.inputs import SCHEMAS

HEADER = ",".join(schema.HEADER_NAMES)
DEFAULT_RAW_VALUES = {
    "gender": "Female",
    "seniorcitizen": "0",
    "partner": "Yes",
    "dependents": "No",
    "tenure": "10",
    "phoneservice": "Yes",
    "multiplelines": "No",
    "internetservice": "Fiber",
    **{schema.RAW_NAME_BY_COLUMN[name]: "No" for name in schema.ADD_ONS},
    "contract": "Monthly",
    "paperlessbilling": "Yes",
    "paymentmethod": "Card",
    "monthlycharges": "50.00",
    "totalcharges": "500.00",
    "churn": "No",
}
DEFAULT_STAGED_VALUES = {
    "gender": "Female",
    "senior_citizen": False,
    "partner": True,
    "dependents": False,
    "tenure": 10,
    "phone_service": True,
    "multiple_lines": "No",
    "internet_service": "Fiber",
    **dict.fromkeys(schema.ADD_ONS, "No"),
    "contract_type": "Monthly",
    "paperless_billing": True,
    "payment_method": "Card",
    "monthly_charges": Decimal("50.00"),
    "total_charges": Decimal("500.00"),
    "churned": False,
    "ingestion_timestamp": datetime(2024, 1, 1, tzinfo=UTC),
}


def raw_row(row_id: int, customerid: str | None, **cells: str | None) -> dict:
    """Build a raw customer row, overriding the default values with ``cells``."""
    return {
        "row_id": row_id,
        "source_file": "export.csv",
        "customerid": customerid,
        **DEFAULT_RAW_VALUES,
        **cells,
    }


def month(number: int) -> date:
    """Return the snapshot date for the given month of 2024."""
    return date(2024, number, 1)


def history_row(
    row_id: int, month_no: int, customerid: str | None, **cells: object
) -> dict:
    """Build a raw row for the given month's snapshot. ``landed_at`` defaults to an on-time arrival."""
    default_landed_at = datetime(2024, month_no, 1, 2, tzinfo=UTC)
    return {
        "snapshot_date": month(month_no),
        "landed_at": default_landed_at,
        **raw_row(row_id, customerid),
        **cells,
    }


def staged_row(customer_id: str | None, **values: object) -> dict:
    """Build a typed customer row. Defaults match a cleaned ``raw_row`` and are overridden by ``values``."""
    return {"customer_id": customer_id, **DEFAULT_STAGED_VALUES, **values}


def download_row(download_id: int, day: int, slug: str = "carrier/export") -> dict:
    """Build a download row for the given day of March 2024."""
    downloaded_at = datetime(2024, 3, day, 2, tzinfo=UTC)
    return dict(
        zip(schema.DOWNLOADS.names, (download_id, "portal", slug, downloaded_at))
    )


def record(customerid: str, **cells: str) -> str:
    """Build a CSV line with fields in ``HEADER`` order."""
    row = raw_row(0, customerid, **cells)
    return ",".join(row[name] for name in schema.RAW_NAMES)


def file_rows(download_id: int, file_name: str, *lines: str) -> list[dict]:
    """Build one ``landing_lines`` row for each line of a file."""
    file_key = {"download_id": download_id, "file_name": file_name}
    return [
        {**file_key, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def create_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the given input table's schema."""
    return spark.createDataFrame(create_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)
