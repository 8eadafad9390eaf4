"""Command-line interface. Each command runs one job and exits with 0 on success or 1 on failure."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnhouse import tables
from churnhouse.errors import ChurnhouseError, MissingInputError
from churnhouse.plans import backfill, bronze, gold, products, refresh, silver
from churnhouse.query_index import all_queries
from churnhouse.session import build_session
from churnhouse.sources import inputs, landing
from churnhouse.sources.database import URL_SETTING, JdbcDatabase
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.streaming import layers, signals

# Maps each streaming job name to its source table and job function.
_STREAMS = {
    "bronze": ("bronze_history", layers.append_to_bronze),
    "refresh": ("bronze_history", layers.refresh_on_arrival),
    "latest-customers": ("bronze_history", layers.upsert_latest_customers),
    "revenue": ("raw_customers", layers.update_revenue_analysis),
    "quality": ("bronze_history", signals.monitor_quality),
    "churn-events": ("bronze_history", signals.detect_churn_events),
    "alerts": ("raw_customers", signals.alert_lost_revenue),
}
_MAX_DISPLAY_ROWS = 50

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("churnhouse").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master), args)
    except ChurnhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _attach_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, args.prefix).attach()


def _read_downloads_and_lines(
    lake: Lakehouse, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    if args.data:
        return inputs.downloads(lake.spark, args.data), inputs.landing_lines(
            lake.spark, args.data
        )
    return landing.read_download(
        lake.spark,
        args.landing,
        args.dataset,
        args.download_id,
        bronze.landed_files(lake),
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files into bronze, with a manifest and a validation report."""
    lake = _attach_lakehouse(spark, args)
    bronze.ingest_downloads(
        lake, *_read_downloads_and_lines(lake, args), strict=args.strict
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job, from CSV files through bronze and silver to gold."""
    lake = _attach_lakehouse(spark, args)
    refresh.refresh_from_downloads(
        lake, *_read_downloads_and_lines(lake, args), args.run_id
    ).raise_on_failure()


def _refresh_export(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job from the raw_customers table."""
    raw = inputs.raw_customers(spark, args.data)
    refresh.refresh_from_export(
        _attach_lakehouse(spark, args), raw, args.run_id
    ).raise_on_failure()


def _export(lake: Lakehouse, args: Namespace) -> silver.RawExport:
    if args.data:
        return silver.RawExport(inputs.raw_customers(lake.spark, args.data))
    if args.batch_id is None:
        return silver.RawExport.from_bronze(lake, args.download_id)
    if (raw := bronze.landed_export(lake, args.batch_id)).isEmpty():
        raise MissingInputError(f"Bronze has no export with the id {args.batch_id}")
    return silver.RawExport(raw)


def _load_silver(spark: SparkSession, args: Namespace) -> None:
    """Load the silver table, by default from the latest loadable download in bronze."""
    lake = _attach_lakehouse(spark, args)
    export = _export(lake, args)
    layout = {True: tables.CUSTOMERS_BY_SEGMENT, False: tables.CUSTOMERS}.get(
        args.by_segment
    )
    if args.mode == "merge":
        silver.upsert_silver(lake, export.rows, layout, export.order)
    elif args.mode == "quarantine":
        silver.load_silver_strictly(lake, export.numbered(), layout)
    else:
        silver.load_silver(lake, export, layout, enforce=args.mode == "enforce")


def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold models and their report from silver."""
    gold.build_gold(_attach_lakehouse(spark, args))


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build optional marts and models from the stored customers or snapshots."""
    lake = _attach_lakehouse(spark, args)
    for name in args.products:
        products.build_product(lake, name)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Show key metrics for the bronze, silver and gold layers side by side."""
    refresh.validate_layers(_attach_lakehouse(spark, args)).show(truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill dated silver and gold tables, by default from the snapshots streamed into bronze."""
    lake = _attach_lakehouse(spark, args)
    history = (
        inputs.bronze_history(spark, args.data)
        if args.data
        else lake.read(tables.RAW_SNAPSHOTS)
    )
    backfill.backfill(lake, history, args.first, args.last)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job to process the rows that have arrived since its last run."""
    source_table, job = _STREAMS[args.job]
    job(
        _attach_lakehouse(spark, args),
        inputs.stream_input(spark, args.data, source_table, args.files_per_batch),
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the lakehouse tables, and show the result or store it as a gold model."""
    lake = _attach_lakehouse(spark, args)
    if args.store_as:
        gold.build_sql_model(lake, args.store_as, args.query, args.description)
    else:
        lake.sql(args.query).show(_MAX_DISPLAY_ROWS, truncate=False)


def _export_database(spark: SparkSession, args: Namespace) -> None:
    """Export silver and the four gold models to the configured JDBC database, using one schema per layer."""
    lake = _attach_lakehouse(spark, args)
    database = JdbcDatabase.from_settings(spark)
    if database is None:
        raise ChurnhouseError(
            f"Name the database in {URL_SETTING}, or in DB_HOST and DB_NAME"
        )
    for table in (tables.CUSTOMERS, *tables.GOLD_TABLES, tables.EXECUTIVE_SUMMARY):
        database.replace_table(f"{table.layer}.{table.name}", lake.read(table))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the input tables, and show its result or write it as Parquet."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _shared_options() -> tuple[ArgumentParser, ...]:
    lake_opts, data_opts, file_opts, resume_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_opts.add_argument("--lake", required=True, help="root folder of the lakehouse")
    lake_opts.add_argument(
        "--prefix", default="", help="prefix of its catalog namespaces"
    )
    data_opts.add_argument("--data", required=True, help="folder of the input tables")
    source_group = file_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder with the CSV files of one download"
    )
    source_group.add_argument(
        "--data", help="folder with the downloads and landing_lines tables"
    )
    file_opts.add_argument(
        "--dataset", default="customers", help="name of the dataset in --landing"
    )
    file_opts.add_argument(
        "--download-id",
        type=int,
        help="id of that download; by default a hash of the listing",
    )
    resume_opts.add_argument(
        "--run-id", help="id of this run; that of an unfinished run resumes it"
    )
    return lake_opts, data_opts, file_opts, resume_opts


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="churnhouse", description="Customer churn and revenue analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *shared_options: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=shared_options
        )
        subparser.set_defaults(run=handler)
        return subparser

    lake_opts, data_opts, file_opts, resume_opts = _shared_options()
    ingest_parser = add_command("ingest", _ingest, lake_opts, file_opts)
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail if a file lacks a required column"
    )
    add_command("refresh", _refresh, lake_opts, file_opts, resume_opts)
    add_command("refresh-export", _refresh_export, lake_opts, data_opts, resume_opts)
    load_parser = add_command("load-silver", _load_silver, lake_opts)
    source_group = load_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--download-id", type=int, help="load this download from bronze"
    )
    source_group.add_argument(
        "--batch-id", help="load the export that the run with this id stored in bronze"
    )
    source_group.add_argument(
        "--data", help="load the raw_customers table in this folder"
    )
    load_parser.add_argument(
        "--mode", choices=["report", "enforce", "quarantine", "merge"], default="report"
    )
    load_parser.add_argument(
        "--by-segment",
        action=BooleanOptionalAction,
        help="lay silver out by segment from now on",
    )
    add_command("build-gold", _build_gold, lake_opts)
    add_command("build", _build, lake_opts).add_argument(
        "products", nargs="+", choices=products.PRODUCTS
    )
    add_command("validate", _validate, lake_opts)
    backfill_parser = add_command("backfill", _backfill, lake_opts)
    backfill_parser.add_argument(
        "--data", help="reprocess the bronze_history table in this folder"
    )
    backfill_parser.add_argument(
        "--first", type=date.fromisoformat, help="first snapshot date"
    )
    backfill_parser.add_argument(
        "--last", type=date.fromisoformat, help="last snapshot date"
    )
    stream_parser = add_command("stream", _stream, lake_opts, data_opts)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default all new files form one batch"
    )
    sql_parser = add_command("sql", _sql, lake_opts)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--store-as", metavar="NAME", help="name of the gold table for the result"
    )
    sql_parser.add_argument(
        "--description",
        default="An analyst's own model.",
        help="its description in the catalog",
    )
    add_command("export-database", _export_database, lake_opts)
    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in all_queries().items():
        summary = inspect.getdoc(query)
        query_parser = query_subparsers.add_parser(
            name, help=summary, description=summary, parents=[data_opts]
        )
        query_parser.add_argument("--output", help="new folder for the result")
        query_parser.set_defaults(query=query)
    return parser
