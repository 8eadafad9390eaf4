"""Audit metrics for the silver load: dropped rows, corrected values and statistics on the resulting table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse import schema
from churnhouse.cleaning import customers as cleaning
from churnhouse.functions.cells import is_missing, missing_to_null
from churnhouse.functions.numeric import percent, revenue_sum
from churnhouse.operators.execution import materialize
from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.ranking import keep_first
from churnhouse.operators.reshape import (
    aggregate_to_rows,
    combine_single_rows,
    union_all,
)
from churnhouse.quality.constraints import ROW_RULES

# Maps each column parsed from a string to the column that retains raw values that may have failed to parse.
SUSPECT_VALUE_COLUMNS = {
    column.name: f"raw_{column.name}"
    for column in schema.CUSTOMER_COLUMNS
    if not column.max_length
}


def duplicate_count(key: str) -> Column:
    """Return an aggregate that counts rows beyond the first per key, treating all nulls as one key."""
    return (
        F.count("*")
        - F.count_distinct(key)
        - (F.count("*") > F.count(key)).cast("long")
    )


def cleaning_summary(raw_df: DataFrame) -> DataFrame:
    """Summarize cleaning in one row: rows removed, negative values corrected, and remaining nulls and duplicates.

    Rows are projected down to a few metric columns before the deduplication shuffle.
    """
    null_count_sql = " + ".join(
        f"int({name} IS NULL)"
        for name in (*schema.CUSTOMER_NAMES, "avg_monthly_revenue")
    )
    parsed_df = (
        cleaning.parse_raw_rows(raw_df)
        .transform(cleaning.mark_negatives)
        .transform(cleaning.with_derived_columns)
    )
    metrics_df = parsed_df.selectExpr(
        "customer_id",
        "row_id",
        *cleaning.NEGATIVE_FLAG_COLUMNS,
        f"{null_count_sql} AS nulls",
    )
    summary_df = keep_first(metrics_df, ["customer_id"], ["row_id"]).agg(
        F.count("*").alias("final_rows"),
        *cleaning.negative_counts(),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_cells"),
        duplicate_count("customer_id").alias("remaining_duplicates"),
    )
    return combine_single_rows(
        raw_df.agg(F.count("*").alias("initial_rows")), summary_df
    ).selectExpr(
        "initial_rows",
        "final_rows",
        "initial_rows - final_rows AS rows_removed",
        "* EXCEPT (initial_rows, final_rows)",
    )


def silver_report(silver_df: DataFrame, flag_columns: Sequence[str] = ()) -> DataFrame:
    """Summarize a silver table in one nested row: ID counts, churn, segment distribution and violations per rule.

    True values in the additional boolean ``flag_columns`` are counted in the same pass.
    """
    conditions = {
        "churned": "churned",
        **ROW_RULES,
        **dict(zip(flag_columns, flag_columns)),
    }
    segment_counts_df = silver_df.groupBy("customer_segment").agg(
        F.count("*").alias("count"),
        *(F.expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()),
    )
    totals_df = segment_counts_df.agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("count", *conditions)
        ),
        F.sort_array(F.collect_list(F.struct("customer_segment", "count"))).alias(
            "segment_distribution"
        ),
    )
    duplicate_id_count = (
        F.col("count") - F.col("id_not_null") - F.col("unique_customers")
    )
    return combine_single_rows(
        totals_df,
        silver_df.agg(F.count_distinct("customer_id").alias("unique_customers")),
    ).select(
        F.col("count").alias("total_records"),
        "unique_customers",
        F.col("churned").alias("churned_count"),
        F.col("id_not_null").alias("null_check"),
        percent(F.col("churned"), F.col("count")).alias("churn_rate_percent"),
        "segment_distribution",
        F.struct(*ROW_RULES, duplicate_id_count.alias("id_unique")).alias(
            "failed_rows"
        ),
        *flag_columns,
    )


def parse_keeping_suspect_values(keyed_df: DataFrame) -> DataFrame:
    """Parse the non-key columns, retaining raw values that parsed to null or 0 in ``SUSPECT_VALUE_COLUMNS``."""
    parsed_df = cleaning.type_details(
        keyed_df.withColumns(
            {raw: F.col(name) for name, raw in SUSPECT_VALUE_COLUMNS.items()}
        )
    )
    is_suspect = {
        name: f"{name} = 0" if name in schema.MEASURES else f"{name} IS NULL"
        for name in SUSPECT_VALUE_COLUMNS
    }
    return parsed_df.withColumns(
        {
            raw: F.expr(f"if({is_suspect[name]}, {raw}, NULL)")
            for name, raw in SUSPECT_VALUE_COLUMNS.items()
        }
    )


def load_report(silver_df: DataFrame) -> DataFrame:
    """Build the ``silver_report`` for a load that retained its negative-value flags and suspect values.

    The same pass counts each column's ``null_cells``, ``unreadable_cells`` and ``overlong_cells``.
    """
    sections = {
        "null_cells": {name: F.isnull(name) for name in schema.SILVER_CUSTOMERS.names},
        "unreadable_cells": {
            name: ~is_missing(F.col(raw))
            & cleaning.parse_cell(name, F.col(raw)).isNull()
            for name, raw in SUSPECT_VALUE_COLUMNS.items()
        },
        "overlong_cells": {
            c.name: F.length(c.name) > c.max_length
            for c in schema.CUSTOMER_COLUMNS
            if c.max_length
        },
    }
    # The export uses a single space for total charges before the first bill, so that is not a parse failure.
    sections["unreadable_cells"]["total_charges"] &= (
        F.col(SUSPECT_VALUE_COLUMNS["total_charges"]) != " "
    )
    flags = {
        f"{section}_{name}": check
        for section, checks in sections.items()
        for name, check in checks.items()
    }
    report_df = silver_report(
        silver_df.withColumns(flags), [*cleaning.NEGATIVE_FLAG_COLUMNS, *flags]
    )
    for section, names in sections.items():
        report_df = report_df.withColumn(
            section,
            F.expr(f"struct({', '.join(f'{section}_{n} AS {n}' for n in names)})"),
        )
    return report_df.drop(*flags)


def duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count, per raw column, the dropped duplicates that conflict with the retained row and the IDs affected."""
    value_columns = [name for name in schema.RAW_NAMES if name != "customerid"]
    keyed_df = raw_df.filter(~is_missing(F.col("customerid")))
    id_counts_df = keyed_df.groupBy("customerid").agg(
        F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies")
    )
    duplicates_df = LookupTable(
        id_counts_df.filter(F.col("copies") > 1), ["customerid"]
    ).attach_to(keyed_df, spread_by=["row_id"])
    normalized_df = materialize(
        duplicates_df.withColumns(
            {name: missing_to_null(F.col(name)) for name in value_columns}
        )
    )
    retained_df = normalized_df.filter("row_id = kept_row_id").select(
        "customerid", F.struct(*value_columns).alias("kept")
    )
    dropped_df = LookupTable(retained_df, ["customerid"]).attach_to(
        normalized_df.filter("row_id != kept_row_id"), spread_by=["row_id"]
    )

    conflict_counts = (
        F.expr(f"count_if(NOT {name} <=> kept.{name}) AS {name}")
        for name in value_columns
    )
    conflicts_by_id_df = dropped_df.groupBy("customerid").agg(
        F.count("*").alias("dropped_rows"), *conflict_counts
    )
    metric_exprs = (
        {
            "column_name": f"'{name}'",
            "dropped_rows": "coalesce(sum(dropped_rows), 0)",
            "conflicting_rows": f"coalesce(sum({name}), 0)",
            "conflicting_ids": f"count_if({name} > 0)",
        }
        for name in value_columns
    )
    return aggregate_to_rows(conflicts_by_id_df, metric_exprs)


def revenue_lineage(raw_df: DataFrame) -> DataFrame:
    """Return the rows and revenue that reached gold, and the revenue dropped, per revenue group and source file."""
    keys = ["contract_type", "payment_method", "source_file"]

    def aggregate_revenue(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias(f"{stage}_rows"), F.sum("monthly_charges").alias(stage)
        )

    combined_df = union_all(
        [
            aggregate_revenue(cleaning.clean_rows(raw_df), "raw"),
            aggregate_revenue(cleaning.clean_customers(raw_df), "kept"),
        ]
    )
    retained_revenue = revenue_sum(F.col("kept"))
    return combined_df.groupBy(*keys).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.coalesce(F.sum("kept_rows"), F.lit(0)).alias("kept_rows"),
        retained_revenue.alias("kept_monthly_revenue"),
        (revenue_sum(F.col("raw")) - retained_revenue)
        .cast(schema.REVENUE)
        .alias("dropped_monthly_revenue"),
    )
