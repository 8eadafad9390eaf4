"""Cleaning rules for the customer export.

Deduplication by id is the only step that shuffles; all other steps are projections.
Additional columns, such as lineage metadata, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from churnhouse import schema
from churnhouse.functions.cells import (
    missing_to_null,
    number_to_flag,
    to_decimal,
    to_truncated_int,
    word_to_flag,
)
from churnhouse.functions.numeric import bucketize, clamp_negative
from churnhouse.functions.text import replace_value, title_case
from churnhouse.operators.ranking import keep_first, keep_first_within
from churnhouse.schema import NO, NO_INTERNET, NO_PHONE, YES

CLAMPED_COLUMNS = ("tenure", "monthly_charges")
NEGATIVE_FLAG_COLUMNS = ("negative_tenures", "negative_monthly_charges")


def parse_cell(name: str, raw_value: Column) -> Column:
    """Parse a raw value to the type of the silver column ``name``. Missing or unparseable values become null."""
    match name:
        case "tenure":
            return to_truncated_int(raw_value)
        case "monthly_charges" | "total_charges":
            return to_decimal(raw_value, schema.SILVER_CUSTOMERS[name].dataType)
        case "senior_citizen":
            return number_to_flag(raw_value)
        case "churned":
            return word_to_flag(raw_value, [YES], [NO])
        case _ if name in schema.YES_NO_FLAGS:
            return word_to_flag(raw_value, [YES], [NO, NO_PHONE, NO_INTERNET])
        case "gender":
            return title_case(missing_to_null(raw_value))
        case "multiple_lines":
            return replace_value(missing_to_null(raw_value), NO_PHONE, NO)
        case _ if name in schema.ADD_ONS:
            return replace_value(missing_to_null(raw_value), NO_INTERNET, NO)
        case _:
            return missing_to_null(raw_value)


@cache
def _parse_column(name: str) -> Column:
    value = parse_cell(name, F.col(name))
    if name in schema.MEASURES:
        return F.coalesce(value, F.lit(0).cast(schema.SILVER_CUSTOMERS[name].dataType))
    return value


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename raw columns to match the silver schema."""
    return raw.withColumnsRenamed(dict(zip(schema.RAW_NAMES, schema.CUSTOMER_NAMES)))


def parse_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given string columns. Missing or unparseable values become 0 for measures and null otherwise."""
    return df.withColumns({name: _parse_column(name) for name in columns})


def rename_and_parse_id(raw: DataFrame) -> DataFrame:
    """Rename the columns and parse only ``customer_id``, converting missing ids to null."""
    return parse_columns(rename_columns(raw), ["customer_id"])


def type_details(identified: DataFrame) -> DataFrame:
    """Parse the columns that ``rename_and_parse_id`` leaves as raw strings."""
    return parse_columns(identified, schema.DETAIL_NAMES)


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Rename and parse all raw customer columns."""
    return type_details(rename_and_parse_id(raw))


def with_segment(customers: DataFrame, default: str = schema.NO_SEGMENT) -> DataFrame:
    """Add ``customer_segment`` by bucketing tenure into lifecycle stages."""
    return customers.withColumn(
        "customer_segment",
        bucketize(F.col("tenure"), 0, schema.SEGMENT_UPPER_BOUNDS, default),
    )


def with_average_revenue(
    customers: DataFrame, dtype: DecimalType = schema.PRICE
) -> DataFrame:
    """Add ``avg_monthly_revenue``: total charges divided by tenure, or monthly charges if tenure is not positive.

    Values that overflow ``dtype`` become null.
    """
    per_month = (F.col("total_charges") / F.col("tenure")).try_cast(dtype)
    average = F.when(F.col("tenure") > 0, per_month).otherwise(F.col("monthly_charges"))
    return customers.withColumn("avg_monthly_revenue", average)


def with_derived_columns(customers: DataFrame) -> DataFrame:
    """Add the derived silver columns ``avg_monthly_revenue`` and ``customer_segment``."""
    return with_segment(with_average_revenue(customers))


def clamp_negatives(customers: DataFrame) -> DataFrame:
    """Clamp negative tenure and monthly charges to 0. Negative total charges may be refunds, so they are kept."""
    return customers.withColumns(
        {name: clamp_negative(F.col(name)) for name in CLAMPED_COLUMNS}
    )


def mark_negatives(customers: DataFrame) -> DataFrame:
    """Add boolean columns flagging the values that ``clamp_negatives`` will clamp."""
    return customers.withColumns(
        {
            flag: F.col(name) < 0
            for name, flag in zip(CLAMPED_COLUMNS, NEGATIVE_FLAG_COLUMNS)
        }
    )


def negative_counts() -> list[Column]:
    """Return aggregate expressions counting the rows flagged by ``mark_negatives``, aliased to the flag names."""
    return [F.count_if(flag).alias(flag) for flag in NEGATIVE_FLAG_COLUMNS]


def deduplicate_raw_rows(
    raw: DataFrame, order: Sequence[str] = ("row_id",), within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per id by ``order``, with columns renamed and only the id parsed.

    All missing ids are treated as a single null id.

    ``within`` lists grouping columns, such as a snapshot date, whose groups are deduplicated separately. When it is
    set, ids are counted eagerly and each customer's output rows are contiguous and sorted by those columns.
    """
    if within:
        return keep_first_within(rename_and_parse_id(raw), "customer_id", within, order)
    return keep_first(rename_and_parse_id(raw), ["customer_id"], order)


def deduplicate_and_parse(
    raw: DataFrame, order: Sequence[str] = ("row_id",), within: Sequence[str] = ()
) -> DataFrame:
    """Apply ``deduplicate_raw_rows``, then parse without clamping. Dropped duplicates are never fully parsed."""
    return type_details(deduplicate_raw_rows(raw, order, within))


def finish_rows(typed: DataFrame) -> DataFrame:
    """Add derived columns before clamping negatives, so a clamped tenure is not segmented as a new customer."""
    return clamp_negatives(with_derived_columns(typed))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean raw rows without deduplicating them."""
    return finish_rows(parse_raw_rows(raw))


def clean_customers(
    raw: DataFrame, order: Sequence[str] = ("row_id",), within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, parse, add derived columns and clamp negatives. See ``deduplicate_raw_rows`` for the arguments."""
    return finish_rows(deduplicate_and_parse(raw, order, within))


def with_ingestion_timestamp(
    customers: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Set the same ``ingestion_timestamp`` on all rows, defaulting to the query execution time."""
    return customers.withColumn(
        "ingestion_timestamp", F.lit(loaded_at) if loaded_at else F.current_timestamp()
    )


def conform_to_silver_schema(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select and cast the silver columns in schema order, followed by the ``extra`` columns."""
    cast_exprs = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema.SILVER_CUSTOMERS
    )
    return df.selectExpr(*cast_exprs, *extra)


def silver_from_raw(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build silver customer rows from a raw export."""
    return conform_to_silver_schema(
        with_ingestion_timestamp(clean_customers(raw), loaded_at)
    )


def silver_from_staged(staged: DataFrame) -> DataFrame:
    """Build silver customer rows from a staging table that is already typed but lacks the derived columns."""
    return conform_to_silver_schema(with_derived_columns(staged))
