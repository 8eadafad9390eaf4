"""Line-level deduplication across documents, to remove menus, signatures, copied passages and similar text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.bloom import BloomFilter
from churnhouse.llm.columns import (
    SPACES,
    ascii_lower,
    let,
    row_key,
    unpack_struct,
    unique_column_name,
    text_or_empty,
)
from churnhouse.llm.joins import salted_join
from churnhouse.llm.scratch import materialize

# Identify each normalized line by two 64-bit hashes, since a single hash would collide on a large corpus.
_HASH_COLUMNS = ["line_hash", "line_check"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on line feeds and normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. A
    normalized line is common if it has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. It is kept only in the one with the highest ``doc_id``. Other lines keep their order and original text.

    Null or empty text counts as one empty line and yields an empty string, as does dropping every line. Rows that share
    an id count as one document, but all are returned. Rows with a null id have common lines removed but do not count
    toward document frequency. Texts are never truncated and are shuffled once, to join with the line positions to drop.
    """
    lines_df = materialize(_hash_lines(docs, min_length), "line-hashes")
    doc_freq_df = lines_df.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
    )
    common_df = materialize(
        doc_freq_df.filter(F.col("holders") >= min_documents).drop("holders"),
        "common-lines",
    )
    candidates_df = BloomFilter.of(common_df, "line_hash").possible(
        lines_df, "line_hash"
    )
    duplicates_df = salted_join(
        candidates_df,
        common_df,
        _HASH_COLUMNS,
        spread_by=["doc_id", "text_hash", "position"],
    )

    key_col = unique_column_name(docs, "row_key")
    positions_col = unique_column_name(docs, "dropped_positions")
    drop_positions_df = (
        duplicates_df.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.struct("doc_id", "text_hash").alias(key_col))
        .agg(F.collect_set("position").alias(positions_col))
    )
    return _remove_lines_at(
        docs.join(drop_positions_df, row_key() == F.col(key_col), "left"), positions_col
    ).drop(key_col, positions_col)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and hashes of each normalized line of at least ``min_length`` code points."""
    split_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.split(text_or_empty(), "\n").alias("lines"),
    )
    lines_df = split_df.select(
        "doc_id", "text_hash", F.posexplode("lines").alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(SPACES))).filter(
        F.length("line") >= min_length
    )
    return trimmed_df.withColumn("line", ascii_lower(F.col("line"))).select(
        "doc_id",
        "text_hash",
        "position",
        *(F.xxhash64(F.lit(name), "line").alias(name) for name in _HASH_COLUMNS),
    )


def _remove_lines_at(docs: DataFrame, positions_col: str) -> DataFrame:
    """Rebuild each text without the lines listed in ``positions_col``, in time linear in the text length."""
    dropped_positions = F.coalesce(positions_col, F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.struct(
            F.concat_ws(
                "\n", F.transform(retained_positions, lambda position: lines[position])
            ).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_positions).cast("long").alias("n_dropped"),
        )

    result_col = unique_column_name(docs, "reassembled")
    return unpack_struct(
        docs.withColumn(result_col, let(F.split(text_or_empty(), "\n"), rebuild_text)),
        result_col,
    )
