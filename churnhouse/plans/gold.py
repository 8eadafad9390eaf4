"""Build the gold layer from the stored silver table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from churnhouse import tables
from churnhouse.errors import ChurnhouseError, DataQualityError
from churnhouse.gold.insights import business_insights
from churnhouse.gold.marts import StarSchema
from churnhouse.gold.models import EXECUTIVE_SUMMARY, ModelRows, build_all_models
from churnhouse.gold.report import (
    check_models,
    gold_report,
    array_section,
    struct_section,
)
from churnhouse.operators.reshape import combine_single_rows
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.versions import Table, TableVersion

_KEY_VIOLATION_MESSAGE = "%(model_name)s has %(null_key_rows)s rows with a null key and %(repeated_key_rows)s with a repeated one"
_INSIGHT_MESSAGES = (
    "Gold covers %(total_customers)s customers with a churn rate of %(overall_churn_rate)s%%",
    "Churn takes %(at_risk_percent)s%% of %(total_monthly_revenue)s a month, or %(annual_revenue_impact)s a year",
    "The segment to focus on is %(priority_segment)s, where %(priority_churn_rate)s%% have churned",
    "The group to protect is %(top_contract_type)s by %(top_payment_method)s, with %(top_monthly_revenue)s a month",
)

log = logging.getLogger(__name__)


def replace_gold_models(lake: Lakehouse) -> ModelRows:
    """Rebuild gold from a single scan of silver and return the four model DataFrames."""
    models = build_all_models(lake.read(tables.CUSTOMERS))
    publish_models(lake, models)
    return models | {table.name: lake.read(table) for table in tables.GOLD_TABLES}


def publish_models(
    lake: Lakehouse, models: ModelRows, *extra_versions: TableVersion
) -> None:
    """Atomically publish the three gold tables and any extra staged versions, then publish the executive view."""
    lake.publish(
        *extra_versions,
        *lake.stage_all((table, models[table.name]) for table in tables.GOLD_TABLES),
    )
    publish_executive_view(lake)


def publish_executive_view(lake: Lakehouse) -> None:
    """Publish the executive summary as a view so that it reflects changes to silver without a rebuild."""
    lake.publish_view(
        tables.EXECUTIVE_SUMMARY, EXECUTIVE_SUMMARY.as_sql(tables.CUSTOMERS.placeholder)
    )


def build_gold(lake: Lakehouse) -> Row:
    """Rebuild and validate the gold models, then save and return a report of the check results and insights."""
    models = replace_gold_models(lake)
    report_df = combine_single_rows(
        gold_report(models),
        array_section("model_checks", check_models(models), "model_name"),
        struct_section("insights", business_insights(models)),
    )
    report = lake.replace(tables.GOLD_REPORT, report_df).first()
    for check in report.model_checks:
        if check.null_key_rows or check.repeated_key_rows:
            log.warning(_KEY_VIOLATION_MESSAGE, check.asDict())
    if report.insights:
        metrics = report.executive_summary.asDict() | report.insights.asDict()
        for message in _INSIGHT_MESSAGES:
            log.info(message, metrics)
    return report


def build_sql_model(
    lake: Lakehouse, name: str, query: str, description: str
) -> DataFrame:
    """Materialize a custom SQL query as an additional gold table and return the stored result.

    The query references tables as ``{silver}.customers_staging`` or ``{gold}.churn_summary``. It is wrapped in a
    subquery to reject DDL and DML statements.
    """
    if name in tables.reserved_names("gold"):
        raise ChurnhouseError(f"gold.{name} is a built-in table")
    return lake.replace(
        Table("gold", name, description),
        lake.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)"),
    )


def build_star(lake: Lakehouse, customers: DataFrame) -> StarSchema:
    """Stage the fact and dimension tables, publishing only if every foreign key matches exactly one dimension row."""
    star = StarSchema.from_customers(customers)
    dimension_writes = [
        (tables.DIMENSION_TABLES[key], df) for key, df in star.dimensions.items()
    ]
    versions = lake.stage_all([(tables.CUSTOMER_FACTS, star.facts), *dimension_writes])
    facts, *dimensions = map(lake.read_version, versions)
    stored_star = StarSchema(facts, dict(zip(star.dimensions, dimensions)))
    if violation := stored_star.broken_keys().first():
        raise DataQualityError(
            f"{violation.key_name} {violation.key} matches {violation.matches} dimension rows"
        )
    lake.publish(*versions)
    return stored_star
