"""Definitions of all lakehouse tables and views, including their catalog descriptions."""

from __future__ import annotations

from dataclasses import replace

from churnhouse.sources.versions import Table

# Bronze: raw data as ingested.

LANDED_LINES = Table(
    "bronze",
    "landed_lines",
    "Every line of every downloaded CSV file, unchanged. Append-only.",
    partition_by=("dataset", "ingest_date", "download_id"),
)
MANIFEST = Table(
    "bronze",
    "manifest",
    "Origin, place, size, content hash and header of every landed file.",
    partition_by=("download_id",),
    format="json",
)
BRONZE_REPORT = Table(
    "bronze",
    "validation_report",
    "Good records, bad records and columns with gaps of every landed file.",
    partition_by=("download_id",),
    format="json",
)
BAD_RECORDS = Table(
    "bronze",
    "bad_records",
    "Lines that could not be read as records, and why.",
    partition_by=("download_id",),
)
HEADER_PROBLEMS = Table(
    "bronze",
    "header_problems",
    "Columns that a file lacks or has in excess.",
    partition_by=("download_id",),
)
RAW_EXPORTS = Table(
    "bronze",
    "raw_exports",
    "Exports that arrived already split into cells, unchanged, one batch per export.",
    partition_by=("ingest_date", "batch_id"),
)
RAW_SNAPSHOTS = Table(
    "bronze",
    "raw_snapshots",
    "Streamed snapshot rows, each stored once. Append-only.",
    partition_by=("snapshot_date",),
)

# Silver: cleaned customer data.

CUSTOMERS = Table(
    "silver",
    "customers_staging",
    "The current customers, typed and cleaned, one row per id.",
    column_notes={
        "customer_id": "Account id. All rows that came without one share a single null id.",
        "churned": "True once the customer has left; null if the export's label was unreadable.",
        "customer_segment": "Lifecycle stage by tenure: New, Growing or Loyal; nan for a tenure outside 0 to 100.",
        "avg_monthly_revenue": "Billed total per month of tenure; the monthly price before the first month.",
    },
    column_defaults={"ingestion_timestamp": "current_timestamp()"},
    key="customer_id",
)
# The same table laid out for data skipping in place of indexes: partitioned by segment, sorted for Parquet statistics.
CUSTOMERS_BY_SEGMENT = replace(
    CUSTOMERS, partition_by=("customer_segment",), sort_by=("churned", "contract_type")
)
SILVER_REPORT = Table(
    "silver",
    "validation_report",
    "What the last load did and what it found.",
    format="json",
)
QUARANTINE = Table(
    "silver", "quarantine", "Raw rows that the last strict load rejected, and why."
)
MERGE_REPORT = Table(
    "silver", "merge_report", "Row counts of the last merge, by outcome.", format="json"
)
CUSTOMER_SNAPSHOTS = Table(
    "silver",
    "customer_snapshots",
    "The cleaned customers of every snapshot.",
    partition_by=("snapshot_date",),
)
CUSTOMER_CHANGES = Table(
    "silver",
    "customer_changes",
    "Customers added, removed or changed since the previous snapshot.",
    partition_by=("snapshot_date",),
)
NEWEST_SNAPSHOT = Table(
    "silver",
    "newest_snapshot",
    "The customers of the newest streamed snapshot, each with the row that won their id.",
    key="customer_id",
)
LATEST_CUSTOMERS = Table(
    "silver",
    "latest_customers",
    "The latest known state of every customer ever streamed.",
    key="customer_id",
)
REVENUE_CONTRIBUTORS = Table(
    "silver",
    "revenue_contributors",
    "The row that each id adds to the streamed revenue model.",
    key="customer_id",
)
CHURN_TIMELINES = Table(
    "silver",
    "churn_timelines",
    "Each customer's labels and churn events.",
    key="customer_id",
)

# Gold: business-level models.

CHURN_SUMMARY = Table(
    "gold",
    "churn_summary",
    "Churn, charges and tenure per lifecycle segment.",
    column_notes={
        "customer_segment": "New up to 12 months of tenure, Growing up to 36, Loyal up to 100, else nan.",
        "churn_rate_percent": "Churned customers per 100 customers of the segment, unlabelled ones included.",
    },
)
REVENUE_ANALYSIS = Table(
    "gold",
    "revenue_analysis",
    "Revenue, and how much of it churn takes, per contract type and payment method.",
    column_notes={
        "at_risk_monthly_revenue": "Sum of the monthly prices of customers who have already left.",
        "lost_lifetime_revenue": "All that was ever billed to customers who have left.",
    },
)
SERVICE_CHURN_CORRELATION = Table(
    "gold",
    "service_churn_correlation",
    "Churn per bundle of internet service, online security and tech support, for bundles of ten customers or more.",
    column_notes={
        "churn_rate_percent": "Churned customers per 100 holders of the bundle, unlabelled ones included."
    },
)
EXECUTIVE_SUMMARY = Table(
    "gold",
    "executive_summary",
    "Headline figures of the current silver table. Customer and revenue totals include those who have left.",
)
GOLD_TABLES = (CHURN_SUMMARY, REVENUE_ANALYSIS, SERVICE_CHURN_CORRELATION)
GOLD_REPORT = Table(
    "gold",
    "validation_report",
    "The models' key figures as one document.",
    format="json",
)

CHURN_CUBE = Table(
    "gold", "churn_cube", "Churn and revenue over every combination of four dimensions."
)
CUSTOMER_FACTS = Table(
    "gold",
    "fact_customer",
    "Tenure, charges and churn per customer, with dimension keys.",
)
DIMENSION_TABLES = {
    "demographic_key": Table(
        "gold", "dim_demographic", "Combinations of gender, age group and household."
    ),
    "service_key": Table(
        "gold",
        "dim_service",
        "Combinations of phone service, internet service and add-ons.",
    ),
    "billing_key": Table(
        "gold", "dim_billing", "Combinations of contract, billing and payment method."
    ),
}
CUSTOMER_VERSIONS = Table(
    "gold",
    "dim_customer_history",
    "Dated versions of each customer's plan, price and state.",
)
REACH_SKETCHES = Table(
    "gold",
    "reach_sketches",
    "A mergeable sketch of each snapshot's distinct customer ids.",
)
CHURN_EVENTS = Table(
    "gold",
    "churn_events",
    "Each time a customer left or came back, corrected for late rows.",
)
LOST_REVENUE_ALERTS = Table(
    "gold",
    "lost_revenue_alerts",
    "One alert per retained customer reported as churned.",
)
REVENUE_TOTALS = Table(
    "gold", "revenue_totals", "The running totals behind the streamed revenue model."
)
SNAPSHOT_TOTALS = Table(
    "gold",
    "snapshot_totals",
    "The running totals behind the models of the newest snapshot.",
)
FEATURES = Table(
    "gold", "churn_features", "Numeric features and the churn label per customer."
)
CHURN_MODEL = Table(
    "gold", "churn_model", "Terms and coefficients of the explainable churn model."
)
NEXT_MONTH_MODEL = Table(
    "gold",
    "next_month_model",
    "Terms and coefficients of the next-snapshot churn forecast.",
)
MODEL_SELECTION = Table(
    "gold",
    "model_selection",
    "Cross-validated candidates. The best is saved in this folder.",
)
RISK_SCORES = Table(
    "gold",
    "churn_risk_scores",
    "Each customer's held-out churn probability and expected loss.",
)
RISK_REPORT = Table(
    "gold",
    "churn_risk_report",
    "How well the held-out scores fit the labels.",
    format="json",
)
CLUSTERS = Table(
    "gold", "customer_clusters", "Means and sizes of the learned customer segments."
)

# Audit: job runs and data quality metrics.

RUN_AUDIT = Table(
    "audit",
    "runs",
    "Times, row counts, status and error of every stage of every refresh.",
)
HOURLY_QUALITY = Table(
    "audit",
    "hourly_quality",
    "Defects and lateness of streamed rows per hour of arrival.",
)


def by_snapshot(table: Table) -> Table:
    """Return the variant of a gold table that stores every snapshot, partitioned by snapshot date."""
    description = f"{table.description} One set of rows per snapshot."
    return replace(
        table,
        name=f"{table.name}_by_snapshot",
        description=description,
        partition_by=("snapshot_date",),
    )


def reserved_names(layer: str) -> set[str]:
    """Return the names reserved for the library's built-in tables in a layer."""
    declared = [value for value in globals().values() if isinstance(value, Table)]
    derived = [*DIMENSION_TABLES.values(), *map(by_snapshot, GOLD_TABLES)]
    return {table.name for table in declared + derived if table.layer == layer}
