"""Queries that run a batch job on the input tables in a scratch lakehouse and return its stored output.

Each query takes a Spark session and the directory containing the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import schema, tables
from churnhouse.cleaning.customers import silver_from_raw, silver_from_staged
from churnhouse.errors import ChurnhouseError, MissingInputError
from churnhouse.gold import models
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.plans import gold, refresh, silver
from churnhouse.plans.audit import read_run_audit
from churnhouse.plans.backfill import backfill
from churnhouse.sources import inputs
from churnhouse.sources.lakehouse import Lakehouse

# Custom SQL model comparing each contract type's churn rate within a segment to the segment's overall rate.
SEGMENT_CONTRACT_RISK = """
    WITH contracts AS (
        SELECT
            customer_segment,
            contract_type,
            count(*) AS customer_count,
            CAST(100.0 * count_if(churned) / count(*) AS DECIMAL(5, 2)) AS contract_churn_percent,
            CAST(sum(if(churned, monthly_charges, 0)) AS DECIMAL(22, 2)) AS at_risk_revenue
        FROM {silver}.customers_staging
        GROUP BY customer_segment, contract_type
    )
    SELECT contracts.*, churn_rate_percent AS segment_churn_percent
    FROM contracts JOIN {gold}.churn_summary USING (customer_segment)
"""


def _lake_with_staged_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    silver.adopt_staged(lake, inputs.staged_customers(spark, data_dir))
    return lake


def _lake_with_loaded_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    silver.load_silver(lake, silver.RawExport(inputs.raw_customers(spark, data_dir)))
    return lake


def _refreshed_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Return a scratch lakehouse after a full refresh.

    A run with no loadable input is logged and audited as failed, and leaves silver and gold unbuilt.
    """
    lake = Lakehouse.scratch(spark)
    run = refresh.refresh_from_downloads(
        lake, inputs.downloads(spark, data_dir), inputs.landing_lines(spark, data_dir)
    )
    if not isinstance(run.error, MissingInputError):
        run.raise_on_failure()
    return lake


def _with_moment_label(label: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(label).alias("moment"), "*")


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and return the silver table."""
    return _lake_with_loaded_silver(spark, data_dir).read(tables.CUSTOMERS)


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and return the saved validation report, with one row per segment."""
    report_df = _lake_with_loaded_silver(spark, data_dir).read(tables.SILVER_REPORT)
    segment_columns = F.inline("segment_distribution").alias(
        "customer_segment", "segment_count"
    )
    summary_columns = [
        "total_records",
        "unique_customers",
        "churned_count",
        "null_check",
        "churn_rate_percent",
    ]
    return report_df.select(segment_columns, *summary_columns)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined by a strict load, with their rejection reasons."""
    lake = Lakehouse.scratch(spark)
    silver.load_silver_strictly(lake, inputs.raw_customers(spark, data_dir))
    return lake.read(tables.QUARANTINE).select(
        "row_id", "source_file", "customer_id", "reason"
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw export into the staged customers and return each customer with its merge action."""
    merged_df = silver.upsert_silver(
        _lake_with_staged_silver(spark, data_dir), inputs.raw_customers(spark, data_dir)
    )
    detail_columns = [
        "tenure",
        "contract_type",
        "payment_method",
        "monthly_charges",
        "total_charges",
        "churned",
    ]
    return merged_df.select("customer_id", "merge_action", *detail_columns)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged customers in silver with the cleaned export and read the table from the catalog."""
    lake = _lake_with_staged_silver(spark, data_dir)
    lake.replace(
        tables.CUSTOMERS, silver_from_raw(inputs.raw_customers(spark, data_dir))
    )
    return spark.table(lake.name(tables.CUSTOMERS)).drop("ingestion_timestamp")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver table's records, distinct customers and churners in SQL as a sanity check."""
    return _lake_with_staged_silver(spark, data_dir).sql(
        """SELECT count(*) AS records, count(DISTINCT customer_id) AS customers, count_if(churned) AS churners
        FROM {silver}.customers_staging"""
    )


def layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged customers into a new silver table, using its default ingestion timestamp, and return it."""
    lake = Lakehouse.scratch(spark)
    silver.create_layers(lake)
    customers = silver_from_staged(inputs.staged_customers(spark, data_dir)).drop(
        "ingestion_timestamp"
    )
    target = lake.catalog.insert_target(tables.CUSTOMERS)
    spark.sql(f"INSERT INTO {target} BY NAME TABLE {{customers}}", customers=customers)
    return lake.read(tables.CUSTOMERS)


def partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers in the New segment from a silver table partitioned by segment."""
    staged_df = inputs.staged_customers(spark, data_dir)
    silver_df = silver.adopt_staged(
        Lakehouse.scratch(spark), staged_df, tables.CUSTOMERS_BY_SEGMENT
    )
    return silver.find_customers(silver_df, segment="New", churned=True).select(
        "customer_id",
        "customer_segment",
        "contract_type",
        "payment_method",
        *schema.MEASURES,
        "ingestion_timestamp",
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four gold models from the staged customers and return their validation results."""
    lake = _lake_with_staged_silver(spark, data_dir)
    gold.build_gold(lake)
    return (
        lake.read(tables.GOLD_REPORT)
        .select(F.inline("model_checks"))
        .drop("repeated_key_rows")
    )


def materialize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the service churn model for the staged customers as a gold table and read it from the catalog."""
    lake = Lakehouse.scratch(spark)
    model_df = models.SERVICE_CHURN_CORRELATION.over(
        inputs.staged_customers(spark, data_dir)
    )
    lake.replace(tables.SERVICE_CHURN_CORRELATION, model_df)
    return spark.table(lake.name(tables.SERVICE_CHURN_CORRELATION))


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive view before and after overwriting the underlying silver table with the cleaned export."""
    lake = _lake_with_staged_silver(spark, data_dir)
    gold.publish_executive_view(lake)
    view_name = lake.name(tables.EXECUTIVE_SUMMARY)
    before_df = materialize(spark.table(view_name))
    lake.replace(
        tables.CUSTOMERS, silver_from_raw(inputs.raw_customers(spark, data_dir))
    )
    return (
        _with_moment_label("before", before_df)
        .union(_with_moment_label("after", spark.table(view_name)))
        .drop("report_timestamp")
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold and return the data dictionary from the catalog."""
    lake = _lake_with_staged_silver(spark, data_dir)
    gold.replace_gold_models(lake)
    return lake.dictionary()


def custom_sql_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a custom SQL model over the silver and gold tables and return the resulting gold table."""
    lake = _lake_with_staged_silver(spark, data_dir)
    gold.replace_gold_models(lake)
    description = "Churn of each contract type within a segment, against that of the whole segment."
    return gold.build_sql_model(
        lake, "segment_contract_risk", SEGMENT_CONTRACT_RISK, description
    )


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the customer facts with one attribute from each of the three dimensions."""
    star = gold.build_star(
        Lakehouse.scratch(spark), inputs.staged_customers(spark, data_dir)
    )
    return star.facts_with("gender", "internet_service", "contract_type")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily refresh and return the stored churn summary with its source download ID."""
    lake = _refreshed_lake(spark, data_dir)
    if lake.exists(tables.CHURN_SUMMARY):
        download_id = lake.read(tables.SILVER_REPORT).first().download_id
        summary = lake.read(tables.CHURN_SUMMARY)
    else:
        download_id = None
        summary = models.CHURN_SUMMARY.over(
            create_local_dataframe(spark, [], schema.SILVER_CUSTOMERS)
        )
    return summary.select(
        F.lit(download_id).cast("long").alias("download_id"), "*"
    ).drop("calculated_at")


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily refresh and return the raw line count, silver counts and gold metrics for reconciliation."""
    return refresh.validate_layers(_refreshed_lake(spark, data_dir))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh from the raw export and return its audit rows."""
    lake = Lakehouse.scratch(spark)
    return read_run_audit(
        lake,
        refresh.refresh_from_export(lake, inputs.raw_customers(spark, data_dir)).run_id,
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the gold stage and return the revenue model before and after resuming the refresh."""
    lake = _lake_with_staged_silver(spark, data_dir)
    gold.replace_gold_models(lake)
    raw_df = inputs.raw_customers(spark, data_dir)
    injected_error = ChurnhouseError("Stopped on purpose for a recovery drill")

    def fail_before_gold(stage_name: str) -> None:
        if stage_name == "gold":
            raise injected_error

    first_attempt = refresh.refresh_from_export(lake, raw_df, gate=fail_before_gold)
    if first_attempt.error is not injected_error:
        first_attempt.raise_on_failure()
    interrupted_df = _with_moment_label("stopped", lake.read(tables.REVENUE_ANALYSIS))
    refresh.refresh_from_export(lake, raw_df, first_attempt.run_id).raise_on_failure()
    comparison_df = interrupted_df.union(
        _with_moment_label("finished", lake.read(tables.REVENUE_ANALYSIS))
    )
    metric_columns = ["customer_count", "churned_count", "total_monthly_revenue"]
    return comparison_df.select(
        "moment", *models.REVENUE_ANALYSIS.keys, *metric_columns
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all snapshots and return the stored churn summary for each."""
    lake = Lakehouse.scratch(spark)
    backfill(lake, inputs.bronze_history(spark, data_dir))
    return lake.read(tables.by_snapshot(tables.CHURN_SUMMARY)).drop("calculated_at")
