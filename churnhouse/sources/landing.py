"""File discovery and line-level ingestion for the landing zone."""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnhouse import schema
from churnhouse.errors import DataQualityError, MissingInputError
from churnhouse.operators.execution import materialize
from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.ranking import with_unbounded_frame
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.sources.csv_files import BYTE_ORDER_MARK, FILE_KEY, is_csv_file
from churnhouse.sources.filesystem import FileSystem

_ID_BYTES = 7


def discover_files(downloads_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return one row per download with its file count, CSV count, first CSV file name and discovery outcome."""
    files_df = lines_df.select(*FILE_KEY).distinct()
    stats_df = files_df.groupBy("download_id").agg(
        F.count("*").alias("file_count"),
        F.count_if(is_csv_file()).alias("csv_count"),
        F.min(F.when(is_csv_file(), F.col("file_name"))).alias("first_csv"),
    )
    outcome = (
        F.when(F.col("file_count") == 0, "no_files")
        .when(F.col("csv_count") == 0, "no_csv")
        .otherwise("found")
    )
    return (
        downloads_df.select("download_id")
        .join(stats_df, "download_id", "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def count_lines(lines_df: DataFrame) -> DataFrame:
    """Count the raw lines per CSV file, including headers and blank lines, without reading the line text."""
    return (
        lines_df.filter(is_csv_file())
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("line_count"))
    )


def read_download(
    spark: SparkSession,
    path: str,
    dataset: str,
    download_id: int | None = None,
    manifest_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of CSV files as one download and return its ``downloads`` row and ``landing_lines``.

    The download timestamp is the latest file modification time. The id defaults to a hash of the dataset and the file
    names, sizes and modification times, so only an unchanged directory gets the same id. If ``manifest_df`` already
    contains that id, no files are opened and no lines are returned. Files are always read if ``download_id`` is given.
    """
    if not FileSystem(spark, path).exists(path):
        raise MissingInputError(f"Landing folder not found: {path}")
    files = [
        file
        for file in FileSystem(spark, path).files_in(path)
        if file.name.endswith(".csv")
    ]
    if hidden := [file.name for file in files if file.name.startswith(("_", "."))]:
        raise DataQualityError(
            f"Spark does not read files whose names start with _ or a dot: {', '.join(hidden)}"
        )
    listing_hash = int.from_bytes(
        hashlib.sha256(json.dumps([dataset, files]).encode()).digest()[:_ID_BYTES]
    )
    is_ingested = (
        download_id is None
        and manifest_df is not None
        and not manifest_df.filter(f"download_id = {listing_hash}").isEmpty()
    )
    download_id = listing_hash if download_id is None else download_id
    modified_millis = max((file.modified_millis for file in files), default=0)
    download_row = (
        download_id,
        path,
        dataset,
        datetime.fromtimestamp(modified_millis / 1000, UTC),
    )

    empty_file_rows = [
        (download_id, file.name, 0, None)
        for file in files
        if not file.size and not is_ingested
    ]
    lines_df = create_local_dataframe(spark, empty_file_rows, schema.LANDING_LINES)
    if not is_ingested:
        lines_df = lines_df.union(
            _read_numbered_lines(spark, path).select(
                F.lit(download_id).cast("long"), "*"
            )
        )
    return create_local_dataframe(spark, [download_row], schema.DOWNLOADS), lines_df


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text with per-file line numbers.

    Large files are read in splits, so lines are numbered per split and offset by the line counts of earlier splits.
    """
    text_df = spark.read.text(path, lineSep="\n", pathGlobFilter="*.csv")
    lines_df = materialize(
        text_df.select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    split_key = ["file_name", "split_start"]
    splits_df = lines_df.groupBy(*split_key, "file_bytes").agg(
        F.count("*").alias("lines"),
        F.max("serial").alias("last"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    # Spark's reader strips a leading byte order mark (BOM). Detect it by comparing file size with total line bytes.
    offsets_df = splits_df.select(
        *split_key,
        (F.sum("lines").over(file_window) - F.col("last")).alias("offset"),
        (
            F.col("file_bytes") > F.sum("bytes").over(with_unbounded_frame(file_window))
        ).alias("had_mark"),
    )
    joined_df = LookupTable(offsets_df, split_key).attach_to(
        lines_df, spread_by=["serial"]
    )
    line_no = F.col("serial") + F.col("offset")
    bom_prefix = F.when(F.col("had_mark") & (line_no == 1), BYTE_ORDER_MARK).otherwise(
        ""
    )
    return joined_df.select(
        "file_name",
        line_no.alias("line_no"),
        F.concat(bom_prefix, "value").alias("line_text"),
    )
