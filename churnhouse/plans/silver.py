"""Load the silver customer table by full overwrite, strict load with quarantine, or upsert."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnhouse import schema, tables
from churnhouse.cleaning import customers as cleaning
from churnhouse.errors import MissingInputError
from churnhouse.functions.cells import is_missing
from churnhouse.operators.execution import cached, run_concurrently, materialize
from churnhouse.operators.ranking import add_global_row_index
from churnhouse.operators.reshape import create_local_dataframe, union_all
from churnhouse.plans.bronze import landed_download
from churnhouse.quality.constraints import enforce_constraints, validate_raw_rows
from churnhouse.quality.load_effects import (
    SUSPECT_VALUE_COLUMNS,
    load_report,
    parse_keeping_suspect_values,
)
from churnhouse.sources.inputs import require_columns
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.upserts import UpsertLog
from churnhouse.sources.versions import Table

_LOAD_MESSAGE = (
    "Silver holds %(total_records)s customers. The load removed %(duplicates_removed)s duplicates, "
    "and corrected %(negative_tenures)s negative tenures and %(negative_monthly_charges)s negative prices"
)
_FINDING_MESSAGES = {
    "failed_rows": "Silver keeps rows that break constraints: %s",
    "unreadable_cells": "Cells that could not be read became 0 or null: %s",
    "overlong_cells": "Silver keeps text beyond its declared length: %s",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawExport:
    """Raw customer rows, the columns that define their file order, and optional source metadata."""

    rows: DataFrame
    order: Sequence[str] = ("row_id",)
    row_count: int | None = None
    download_id: int | None = None

    def __post_init__(self) -> None:
        require_columns(self.rows, [*self.order, *schema.RAW_NAMES])

    @classmethod
    def from_bronze(cls, lake: Lakehouse, download_id: int | None = None) -> RawExport:
        """Read the valid records from a download's loadable files, defaulting to the latest download that has any."""
        download = _find_loadable_download(lake, download_id)
        raw_df = landed_download(lake, download.download_id).customer_rows(
            loadable_only=True
        )
        renamed_df = raw_df.withColumnRenamed("file_name", "source_file")
        return cls(
            renamed_df,
            ("source_file", "line_no"),
            download.records,
            download.download_id,
        )

    def count(self) -> int:
        """Return the row count, avoiding a scan if it is already known."""
        return self.rows.count() if self.row_count is None else self.row_count

    def numbered(self) -> DataFrame:
        """Return the rows with a ``row_id`` that follows file order."""
        if "row_id" in self.rows.columns:
            return self.rows
        return add_global_row_index(self.rows, self.order).withColumnRenamed(
            "position", "row_id"
        )


def _find_loadable_download(lake: Lakehouse, download_id: int | None) -> Row:
    download_times = lake.read(tables.MANIFEST).select(
        "download_id", "download_timestamp"
    )
    by_download = union_all([download_times, lake.read(tables.BRONZE_REPORT)]).groupBy(
        "download_id"
    )
    summaries = by_download.agg(
        F.max(F.unix_micros("download_timestamp")).alias("time"),
        F.sum(F.when(F.col("loadable"), F.col("row_count"))).alias("records"),
    )
    is_eligible = (
        F.col("time").isNotNull()
        if download_id is None
        else F.col("download_id") == download_id
    )
    summary = F.struct("time", "download_id", "records")
    latest, latest_loadable = (
        summaries.filter(is_eligible)
        .agg(F.max(summary), F.max(F.when(F.col("records") > 0, summary)))
        .first()
    )
    if latest_loadable is None:
        error_prefix = (
            "No download has a"
            if download_id is None
            else f"Download {download_id} has no"
        )
        raise MissingInputError(
            f"{error_prefix} good record in a file with all required columns"
        )
    if latest != latest_loadable:
        message = "Passing over download %s, which has nothing loadable. Silver is loaded from the older download %s"
        log.warning(message, latest.download_id, latest_loadable.download_id)
    return latest_loadable


def current_layout(lake: Lakehouse) -> Table:
    """Return the silver table's current partition layout, which loads preserve unless another is specified."""
    version = lake.current(tables.CUSTOMERS)
    return (
        tables.CUSTOMERS_BY_SEGMENT
        if version and version.table.partition_by
        else tables.CUSTOMERS
    )


def create_layers(lake: Lakehouse) -> None:
    """Create the layer namespaces and, if none exists, an empty silver table with the declared schema."""
    lake.create_namespaces()
    if not lake.exists(tables.CUSTOMERS):
        lake.replace(
            tables.CUSTOMERS,
            create_local_dataframe(lake.spark, [], schema.SILVER_CUSTOMERS),
        )


def load_silver(
    lake: Lakehouse,
    export: RawExport,
    layout: Table | None = None,
    enforce: bool = False,
) -> Row:
    """Overwrite the silver table with the cleaned export, save the validation report as JSON, and return the report.

    Rows that violate a constraint are kept and reported. With ``enforce``, they fail the load before any write.
    The report also counts null, unparseable and over-length values per column.
    """
    parsed_df = parse_keeping_suspect_values(
        cleaning.deduplicate_raw_rows(export.rows, export.order)
    )
    customers = parsed_df.transform(cleaning.mark_negatives).transform(
        cleaning.finish_rows
    )
    if enforce:
        enforce_constraints(customers)
    lake.create_namespaces()
    layout, quality_columns = layout or current_layout(lake), [
        *cleaning.NEGATIVE_FLAG_COLUMNS,
        *SUSPECT_VALUE_COLUMNS.values(),
    ]
    flagged_df = cleaning.conform_to_silver_schema(
        cleaning.with_ingestion_timestamp(customers), extra=quality_columns
    )
    version, raw_row_count = run_concurrently(
        lake.spark, lambda: lake.stage(layout, flagged_df), export.count
    )
    load_metadata = {
        "download_id": F.lit(export.download_id).cast("long"),
        "raw_rows": F.lit(raw_row_count).cast("long"),
        "duplicates_removed": raw_row_count - F.col("total_records"),
    }
    report_df = load_report(lake.read_version(version)).withColumns(load_metadata)
    lake.publish(
        version.without(*quality_columns), lake.stage(tables.SILVER_REPORT, report_df)
    )

    report = lake.read(tables.SILVER_REPORT).first()
    log.info(_LOAD_MESSAGE, report.asDict())
    for section, message in _FINDING_MESSAGES.items():
        if issue_counts := {
            name: count for name, count in report[section].asDict().items() if count
        }:
            log.warning(message, issue_counts)
    return report


def adopt_staged(
    lake: Lakehouse, staged_df: DataFrame, layout: Table | None = None
) -> DataFrame:
    """Overwrite the silver table with already typed customers from an earlier load and return the stored rows."""
    return lake.replace(
        layout or current_layout(lake), cleaning.silver_from_staged(staged_df)
    )


def find_customers(silver_df: DataFrame, segment: str, churned: bool) -> DataFrame:
    """Return customers with a non-null ID that match the given segment and churn status.

    If the table is partitioned by segment, partition pruning limits the scan to that segment.
    """
    matches_filter = (F.col("customer_segment") == segment) & (
        F.col("churned") == churned
    )
    return silver_df.filter(matches_filter & F.col("customer_id").isNotNull())


def load_silver_strictly(
    lake: Lakehouse, raw_df: DataFrame, layout: Table | None = None
) -> None:
    """Overwrite silver with the rows that satisfy its schema and constraints, and the quarantine with the rest."""
    with cached(validate_raw_rows(raw_df)) as checked_df:
        valid_df = cleaning.conform_to_silver_schema(
            cleaning.with_ingestion_timestamp(
                checked_df.filter(F.col("reason").isNull())
            )
        )
        rejected_df = checked_df.filter(F.col("reason").isNotNull())
        quarantine_df = rejected_df.select(
            "row_id", "source_file", "customer_id", "reason", "raw_cells.*"
        )
        lake.publish(
            lake.stage(layout or current_layout(lake), valid_df),
            lake.stage(tables.QUARANTINE, quarantine_df),
        )


def upsert_silver(
    lake: Lakehouse,
    raw_df: DataFrame,
    layout: Table | None = None,
    order_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Upsert a raw export into the silver table by customer ID and return the stored rows with their ``merge_action``.

    Changes are detected by comparing row hashes for the export's IDs. Only inserted and updated customers are written,
    with a new ingestion timestamp, so repeating a merge writes no customer rows. Customers absent from the export are
    retained, but rows without an ID are dropped from both source and target. Counts of each merge action and of the
    dropped rows are saved as JSON.
    """
    create_layers(lake)
    if layout not in (None, current_layout(lake)):
        lake.replace(layout, lake.read(tables.CUSTOMERS))
    upsert_log = UpsertLog(lake, tables.CUSTOMERS)
    has_id = "customer_id IS NOT NULL"
    source_ids = (
        cleaning.rename_and_parse_id(raw_df).filter(has_id).select("customer_id")
    )
    target_hashes = upsert_log.rows_near(source_ids).select(
        "customer_id", _row_hash().alias("stored_hash")
    )
    source_df = cleaning.conform_to_silver_schema(
        cleaning.with_ingestion_timestamp(cleaning.clean_customers(raw_df, order_by))
    ).filter(has_id)
    change_type = F.when(F.col("stored_hash").isNull(), "inserted").when(
        F.col("stored_hash") != _row_hash(), "updated"
    )
    merge_action = change_type.otherwise("unchanged").alias("merge_action")
    new_row = F.when(change_type.isNotNull(), F.struct(*source_df.columns)).alias(
        "new_row"
    )
    diff_df = materialize(
        source_df.join(target_hashes, "customer_id", "left").select(
            "customer_id", merge_action, new_row
        )
    )

    action_counts, (target_count, target_missing_id_count), source_missing_id_count = (
        run_concurrently(
            lake.spark,
            lambda: dict(diff_df.groupBy("merge_action").count().collect()),
            lambda: _count_customers(lake),
            raw_df.filter(is_missing(F.col("customerid"))).count,
        )
    )
    counts = {
        name: action_counts.get(name, 0)
        for name in ("inserted", "updated", "unchanged")
    }
    counts["absent"] = target_count - counts["updated"] - counts["unchanged"]
    counts |= {
        "export_rows_without_id": source_missing_id_count,
        "stored_rows_without_id": target_missing_id_count,
    }
    versions = []
    if counts["inserted"] or counts["updated"] or target_missing_id_count:
        upsert_log.version = replace(upsert_log.version, row_filter=has_id)
        changes = diff_df.filter(F.col("new_row").isNotNull()).select("new_row.*")
        versions.append(
            upsert_log.stage(changes).noting(
                customers=target_count + counts["inserted"]
            )
        )
    report_df = create_local_dataframe(
        lake.spark, [counts.values()], ", ".join(f"{name} long" for name in counts)
    )
    lake.publish(*versions, lake.stage(tables.MERGE_REPORT, report_df))
    log.info("Silver merged: %s", counts)
    merged_df = lake.read(tables.CUSTOMERS).join(
        diff_df.drop("new_row"), "customer_id", "left"
    )
    return merged_df.fillna({"merge_action": "absent"})


def _row_hash() -> Column:
    """Hash the detail columns for change detection, including null indicators because ``xxhash64`` skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in schema.DETAIL_NAMES)})"
    )


def _count_customers(lake: Lakehouse) -> tuple[int, int]:
    """Count the stored rows with and without an ID. After a merge, use version metadata to avoid a table scan."""
    if (
        customer_count := lake.current(tables.CUSTOMERS).facts.get("customers")
    ) is not None:
        return customer_count, 0
    return (
        lake.read(tables.CUSTOMERS)
        .agg(F.count("customer_id"), F.count_if(F.isnull("customer_id")))
        .first()
    )
