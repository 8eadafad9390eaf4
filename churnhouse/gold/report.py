"""Validate the gold models and combine them into a nested report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField

from churnhouse.gold import insights, measures
from churnhouse.gold.models import (
    ALL_MODELS,
    CHURN_SUMMARY,
    EXECUTIVE_SUMMARY,
    REVENUE_ANALYSIS,
    SERVICE_CHURN_CORRELATION,
    TABLE_MODELS,
    Model,
    ModelRows,
)
from churnhouse.operators.reshape import (
    create_local_dataframe,
    combine_single_rows,
    union_all,
)


def check_models(models: ModelRows) -> DataFrame:
    """Return one row per model with counts of rows, customers, churned customers, null keys and duplicate keys."""
    keyed_rows = union_all(
        _keyed_rows(model, models[model.name]) for model in ALL_MODELS
    )
    key_counts = keyed_rows.groupBy("model_name", "key").agg(
        F.count("*").alias("key_rows"),
        F.sum("customers").alias("customers"),
        F.sum("churners").alias("churners"),
    )
    model_kinds = [
        (model.name, "table" if model in TABLE_MODELS else "view")
        for model in ALL_MODELS
    ]
    all_models = create_local_dataframe(
        keyed_rows.sparkSession, model_kinds, "model_name string, model_kind string"
    )
    metric_exprs = {
        "row_count": "key_rows",
        "customer_count": "customers",
        "churned_count": "churners",
        "null_key_rows": "if(exists(key, part -> part IS NULL), key_rows, 0)",
        "repeated_key_rows": "key_rows - 1",
    }
    agg_exprs = (
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in metric_exprs.items()
    )
    grouped_by_model = union_all([key_counts, all_models]).groupBy("model_name")
    return grouped_by_model.agg(F.max("model_kind").alias("model_kind"), *agg_exprs)


def _keyed_rows(model: Model, df: DataFrame) -> DataFrame:
    column_by_expr = {expr: name for name, expr in model.columns.items()}
    return df.selectExpr(
        f"'{model.name}' AS model_name",
        f"array({', '.join(model.keys)}) AS key",
        f"{column_by_expr[measures.CUSTOMERS]} AS customers",
        f"{column_by_expr[measures.CHURNERS]} AS churners",
    )


def table_counts(models: ModelRows) -> DataFrame:
    """Return a single row with each gold table's row count in a column named after the table."""
    labels = union_all(
        models[model.name].select(F.lit(model.name).alias("model"))
        for model in TABLE_MODELS
    )
    return labels.agg(
        *(
            F.count_if(F.col("model") == model.name).alias(model.name)
            for model in TABLE_MODELS
        )
    )


def gold_report(models: ModelRows) -> DataFrame:
    """Build a single nested row with the churn summary, both top-ten rankings, executive summary and table counts."""
    return combine_single_rows(
        array_section("churn_summary", models[CHURN_SUMMARY.name], "customer_segment"),
        array_section(
            "revenue_analysis_top10",
            insights.top_revenue_groups(models[REVENUE_ANALYSIS.name]),
        ),
        array_section(
            "service_churn_top10",
            insights.top_churn_bundles(models[SERVICE_CHURN_CORRELATION.name]),
        ),
        struct_section("executive_summary", models[EXECUTIVE_SUMMARY.name]),
        struct_section("table_counts", table_counts(models)),
    )


def array_section(name: str, df: DataFrame, order_by: str = "rank_no") -> DataFrame:
    """Aggregate a small DataFrame into a single sorted array of structs."""
    entry = F.struct(*(column for column in df.columns if column != "rank_no"))
    entries = F.sort_array(F.collect_list(F.struct(order_by, entry.alias("entry"))))
    return df.agg(entries["entry"].alias(name))


def struct_section(name: str, df: DataFrame) -> DataFrame:
    """Nest all columns of a single-row DataFrame in one struct column."""
    return df.select(F.struct("*").alias(name))


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a nested report to one row per section, entry and string or numeric field."""
    return report.select(F.inline(F.concat(*map(_section_fields, report.schema))))


def _section_fields(section: StructField) -> Column:
    is_array = isinstance(section.dataType, ArrayType)
    entry_type = section.dataType.elementType if is_array else section.dataType
    fields = ", ".join(
        f"""named_struct(
            'section_name', '{section.name}', 'entry_no', position + 1, 'field_name', '{field.name}',
            'text_value', CAST({_field_if_type(field, StringType)} AS STRING),
            'number_value', CAST({_field_if_type(field, NumericType)} AS DECIMAL(22, 2)))"""
        for field in entry_type
        if isinstance(field.dataType, (StringType, NumericType))
    )
    entries = section.name if is_array else f"array({section.name})"
    return F.expr(
        f"flatten(transform({entries}, (entry, position) -> array({fields})))"
    )


def _field_if_type(field: StructField, expected_type: type) -> str:
    return (
        f"entry.{field.name}" if isinstance(field.dataType, expected_type) else "NULL"
    )
