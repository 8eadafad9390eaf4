"""Constraint checks for the customer table. Parquet does not enforce constraints, so they run as queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnhouse import schema
from churnhouse.cleaning.customers import clean_rows, parse_cell
from churnhouse.errors import DataQualityError
from churnhouse.functions.cells import is_number, missing_to_null
from churnhouse.functions.text import join_matching_names
from churnhouse.operators.execution import task_count
from churnhouse.operators.gathering import find_hot_keys
from churnhouse.operators.ranking import with_unbounded_frame
from churnhouse.operators.reshape import aggregate_to_rows
from churnhouse.schema import NO, NO_INTERNET, NO_PHONE, YES

# Violation predicate for each row-level silver rule. As in SQL, nulls pass range checks.
ROW_RULES = {
    "id_not_null": "customer_id IS NULL",
    "tenure_not_negative": "tenure < 0",
    "monthly_charges_not_negative": "monthly_charges < 0",
    "total_charges_not_negative": "total_charges < 0",
}


def check_constraints(customers_df: DataFrame) -> DataFrame:
    """Return one row per rule, including ID uniqueness, with the number of rows that violate it."""
    failure_exprs = {
        name: f"count_if({predicate})" for name, predicate in ROW_RULES.items()
    }
    failure_exprs["id_unique"] = "count(customer_id) - count(DISTINCT customer_id)"
    counts_df = customers_df.selectExpr(
        "count(*) AS checked_rows",
        *(f"{sql} AS {name}" for name, sql in failure_exprs.items()),
    )
    results_df = counts_df.unpivot(
        "checked_rows", list(failure_exprs), "rule_name", "failed_rows"
    )
    return results_df.selectExpr(
        "rule_name", "checked_rows", "failed_rows", "failed_rows = 0 AS passed"
    )


def enforce_constraints(customers_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if any row violates a constraint."""
    failures = {
        row.rule_name: row.failed_rows
        for row in check_constraints(customers_df).collect()
        if not row.passed
    }
    if failures:
        raise DataQualityError(f"Rows that break constraints: {failures}")


def snapshot_key_violations(history_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the null or duplicate customer IDs in each snapshot. With ``strict``, raise if any are found."""
    keys = ["customer_id", "snapshot_date"]
    keyed_df = history_df.withColumn(
        "customer_id", missing_to_null(F.col("customerid"))
    )
    num_partitions, is_hot = find_hot_keys(keyed_df, "customer_id")
    hot_counts_df = _count_hot_keys(keyed_df.filter(is_hot), keys, num_partitions)
    counts_df = hot_counts_df.unionByName(
        _count_repeated_keys(keyed_df.filter(~is_hot), keys, num_partitions)
    )
    violation = F.when(F.col("customer_id").isNull(), "null_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    checked_df = counts_df.select(
        "snapshot_date",
        "customer_id",
        violation.alias("violation"),
        *counts_df.columns[len(keys) :],
    )
    violations_df = checked_df.filter(F.col("violation").isNotNull())
    if strict and (first := violations_df.first()):
        raise DataQualityError(
            f"{first.violation} in the snapshot of {first.snapshot_date}: {first.customer_id}"
        )
    return violations_df


def _count_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compute per-key counts, spreading each key across all partitions. Only partial aggregates are reshuffled."""
    # Replayed rows share a source file, so numbering them first leaves one distinct aggregate and avoids an Expand.
    window = Window.partitionBy("row_id", "source_file", *keys).orderBy("row_id")
    numbered_df = df.repartition(num_partitions, "row_id", *keys).withColumn(
        "copy_no", F.row_number().over(window)
    )
    return numbered_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("copy_no") == 1).alias("distinct_row_ids"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("row_id").alias("kept_row_id"),
    )


def _count_repeated_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compute the same counts as ``_count_hot_keys`` for duplicate keys only, using one shuffle and one sort.

    Most keys have a single row, so partial aggregation would not reduce the data.
    """
    window = Window.partitionBy(*keys).orderBy("source_file", "row_id")
    counted_df = df.repartition(num_partitions, *keys).withColumn(
        "row_count", F.count("*").over(with_unbounded_frame(window))
    )
    duplicates_df = counted_df.filter(F.col("row_count") > 1).select(
        *keys,
        "row_count",
        F.dense_rank().over(window).alias("distinct_row_ids"),
        F.size(F.collect_set("source_file").over(with_unbounded_frame(window))).alias(
            "file_count"
        ),
        F.min("row_id").over(with_unbounded_frame(window)).alias("kept_row_id"),
        F.row_number().over(window).alias("row_no"),
    )
    # Replayed rows share a dense rank, so the rank of a key's last row equals its distinct row count.
    return duplicates_df.filter(F.col("row_no") == F.col("row_count")).drop("row_no")


def _cell_checks(column: schema.CustomerColumn) -> Iterator[tuple[str, Column]]:
    """Yield (check name, failure condition) pairs for the non-missing values of a raw column."""
    value = F.col(column.raw)
    if column.max_length:
        yield "too_long", F.length(value) > column.max_length
    elif column.name in schema.MEASURES:
        yield "not_a_number", ~is_number(value)
        yield "overflow", parse_cell(column.name, value).isNull() & is_number(value)
    else:
        yield "not_a_flag", parse_cell(column.name, value).isNull() & value.isNotNull()


def type_conformance(raw_df: DataFrame) -> DataFrame:
    """Count values that do not fit the declared type, per raw column and check. Cleaning would mask these failures."""
    checks = [
        (column.raw, *check)
        for column in schema.CUSTOMER_COLUMNS
        for check in _cell_checks(column)
    ]
    normalized_df = raw_df.withColumns(
        {name: missing_to_null(F.col(name)) for name in schema.RAW_NAMES}
    )
    flagged_df = normalized_df.withColumns(
        {
            f"{name}_{check}": F.when(fails, F.col("row_id"))
            for name, check, fails in checks
        }
    )
    metric_exprs = (
        {
            "column_name": f"'{name}'",
            "check_name": f"'{check}'",
            "checked_cells": f"count({name})",
            "failed_cells": f"count({name}_{check})",
            "first_row_id": f"min({name}_{check})",
        }
        for name, check, _ in checks
    )
    return aggregate_to_rows(flagged_df, metric_exprs)


def service_contradictions(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw row and rule where add-on or line values contradict the internet or phone service."""
    add_ons = [schema.RAW_NAME_BY_COLUMN[name] for name in schema.ADD_ONS]
    internet = missing_to_null(F.col("internetservice"))
    phone = F.col("phoneservice")
    rules = {
        "addon_without_internet": (internet == NO, add_ons, YES),
        "internet_denied": (internet != NO, add_ons, NO_INTERNET),
        "lines_without_phone": (phone == NO, ["multiplelines"], YES),
        "phone_denied": (phone == YES, ["multiplelines"], NO_PHONE),
    }
    rule_exprs = {
        rule: F.when(
            applies,
            join_matching_names(
                {name: F.col(name) == invalid_value for name in columns}
            ),
        )
        for rule, (applies, columns, invalid_value) in rules.items()
    }
    results_df = raw_df.withColumns(rule_exprs).unpivot(
        ["row_id", "customerid"], list(rules), "rule_name", "offending_columns"
    )
    customer_id = missing_to_null(F.col("customerid")).alias("customer_id")
    violations_df = results_df.filter(F.col("offending_columns") != "")
    return violations_df.select("row_id", "rule_name", customer_id, "offending_columns")


def validate_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Clean every raw row and set ``reason`` to the first table constraint it violates, if any.

    Rejected rows also retain ``raw_cells``. The first row per ID is flagged by a join on ``row_id``, which has no skew.
    """
    num_partitions = task_count(raw_df.sparkSession, raw_df.count())
    first_row_ids_df = (
        raw_df.groupBy("customerid")
        .agg(F.min("row_id").alias("row_id"))
        .drop("customerid")
    )
    # Force a sort-merge join: this has a row per customer, but compressed file sizes make it look broadcastable.
    flags_df = (
        first_row_ids_df.repartition(num_partitions, "row_id")
        .withColumn("is_first", F.lit(True))
        .hint("merge")
    )
    partitioned_df = raw_df.repartition(num_partitions, "row_id")
    flagged_df = partitioned_df.join(flags_df, "row_id", "left").withColumn(
        "raw_cells", F.struct(*schema.RAW_NAMES)
    )
    too_long = " OR ".join(
        f"length({c.name}) > {c.max_length}"
        for c in schema.CUSTOMER_COLUMNS
        if c.max_length
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "missing_id")
        .when(F.col("is_first").isNull(), "duplicate_id")
        .when(F.expr(too_long), "too_long")
        .when(F.col("total_charges") < 0, "negative_total")
    )
    validated_df = clean_rows(flagged_df).withColumn("reason", reason).drop("is_first")
    return validated_df.withColumn(
        "raw_cells", F.when(F.col("reason").isNotNull(), F.col("raw_cells"))
    )
