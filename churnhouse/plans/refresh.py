"""Run and validate a full refresh of bronze, silver and gold from downloads or a raw export.

Stages exchange data only through stored tables, so an interrupted run can be restarted as is.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse import tables
from churnhouse.errors import MissingInputError
from churnhouse.gold.models import EXECUTIVE_SUMMARY
from churnhouse.operators.reshape import melt, union_all
from churnhouse.plans.audit import StageGate, RunResult, new_run_id, run_stages
from churnhouse.plans.bronze import ingest_downloads, land_export, landed_export
from churnhouse.plans.gold import build_gold
from churnhouse.plans.silver import RawExport, load_silver
from churnhouse.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def refresh_from_downloads(
    lake: Lakehouse,
    downloads: DataFrame,
    lines: DataFrame,
    run_id: str | None = None,
    gate: StageGate | None = None,
) -> RunResult:
    """Ingest every CSV file, load silver from the latest download with loadable records, and rebuild gold."""

    def run_bronze() -> tuple[int, int]:
        new_line_count = ingest_downloads(lake, downloads, lines)
        return new_line_count, new_line_count

    def run_silver() -> tuple[int, int]:
        return _run_silver_stage(lake, RawExport.from_bronze(lake))

    stages = {
        "bronze": run_bronze,
        "silver": run_silver,
        "gold": lambda: _run_gold_stage(lake),
    }
    return run_stages(lake, run_id or new_run_id(), stages, gate)


def refresh_from_export(
    lake: Lakehouse,
    raw_df: DataFrame,
    run_id: str | None = None,
    gate: StageGate | None = None,
) -> RunResult:
    """Write a raw export to bronze under the run ID, load silver from it, and rebuild gold."""
    batch_id = run_id or new_run_id()

    def run_bronze() -> tuple[int, int]:
        land_export(lake, raw_df, batch_id)
        return raw_df.count(), landed_export(lake, batch_id).count()

    def run_silver() -> tuple[int, int]:
        return _run_silver_stage(lake, RawExport(landed_export(lake, batch_id)))

    stages = {
        "bronze": run_bronze,
        "silver": run_silver,
        "gold": lambda: _run_gold_stage(lake),
    }
    return run_stages(lake, batch_id, stages, gate)


def _run_silver_stage(lake: Lakehouse, export: RawExport) -> tuple[int, int]:
    report = load_silver(lake, export)
    return report.raw_rows, report.total_records


def _run_gold_stage(lake: Lakehouse) -> tuple[int, int]:
    report = build_gold(lake)
    return report.executive_summary.total_customers, sum(report.table_counts)


def validate_layers(lake: Lakehouse) -> DataFrame:
    """Return the loaded download's raw line count, silver counts and gold summary metrics, one row per metric.

    This check is read-only. If a layer has not been built, a warning is logged and its metrics are null.
    """

    def read_bronze_metrics() -> DataFrame:
        download_id = lake.read(tables.SILVER_REPORT).first().download_id
        if download_id is None:
            raise MissingInputError("Silver was not loaded from a download")
        lines = lake.read(tables.LANDED_LINES).filter(
            F.col("download_id") == download_id
        )
        return lines.selectExpr("count(line_text) AS raw_lines")

    def read_silver_metrics() -> DataFrame:
        return lake.read(tables.CUSTOMERS).selectExpr(
            "count(*) AS total_records", "count_if(churned) AS churned_count"
        )

    layers = {
        "bronze": (["raw_lines"], read_bronze_metrics),
        "silver": (["total_records", "churned_count"], read_silver_metrics),
        "gold": (
            list(EXECUTIVE_SUMMARY.columns),
            lambda: lake.read(tables.EXECUTIVE_SUMMARY),
        ),
    }
    layer_metrics = []
    for layer, (metric_names, read_metrics) in layers.items():
        try:
            metrics_df = read_metrics()
        except MissingInputError as error:
            log.warning("The %s layer cannot be checked: %s", layer, error)
            metrics_df = lake.spark.range(1).selectExpr(
                *(f"NULL AS {name}" for name in metric_names)
            )
        unpivoted_df = melt(
            metrics_df, [], metric_names, "DECIMAL(22, 2)", "metric", "metric_value"
        )
        layer_metrics.append(unpivoted_df.select(F.lit(layer).alias("layer"), "*"))
    return union_all(layer_metrics)
