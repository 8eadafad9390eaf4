"""Read and write a corpus as a single ordered stream of Simple-8b encoded token ids.

A token directory holds two datasets. Both use Parquet so that Spark commits each file exactly once on any storage.

``shards`` has one record per document, sorted by ascending ``doc_id`` across files: ``shard_start`` (the token offset
within its ``shard``), ``n_tokens``, the little-endian 64-bit ``words`` and 32-bit ``escapes``, and ``word_offsets``
and ``escape_offsets``, which locate each block of 256 ids.

``index`` has each shard's stream offset, ``first_token``. It is written last and serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnhouse.llm import simple8b
from churnhouse.llm.batches import RaggedArray, map_slices, with_computed_columns
from churnhouse.llm.columns import text_or_empty
from churnhouse.llm.tokens import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    library_encoder,
    read_tokenizer,
)
from churnhouse.operators.lookup import LookupTable

_RECORD_SCHEMA = (
    "doc_id long, shard_start long, n_tokens long, words binary, escapes binary, "
    "word_offsets array<int>, escape_offsets array<int>"
)
_INDEX_SCHEMA = "shard int, first_token long"
_END_OF_STREAM = 2**63 - 1


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the ids to a new directory in ``doc_id`` order.

    Null or empty text yields only ``eos_id``. Null ``doc_id`` values sort first. Rows with duplicate ids are all kept,
    ordered by text hash. Texts are shuffled once, using range partitioning that also splits heavily duplicated rows.
    """
    definition = read_tokenizer(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard_offset = 0
        for batch in batches:
            tokens = library_encoder(definition).encode(batch["text"], eos_id)
            words, escapes, word_offsets, escape_offsets = simple8b.encode(tokens)
            encoded = [
                words.to_binary(),
                escapes.to_binary(),
                word_offsets.to_lists(),
                escape_offsets.to_lists(),
            ]
            yield [
                batch["doc_id"],
                shard_offset + tokens.bounds[:-1],
                tokens.sizes,
                *encoded,
            ]
            shard_offset += len(tokens.values)

    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = docs.select(
        "doc_id", F.xxhash64("text"), F.spark_partition_id(), text_or_empty()
    ).toDF(*sort_keys, "text")
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    records = map_slices(
        sorted_df, _RECORD_SCHEMA, encode_batches, TEXT_SLICE_BYTES
    ).withColumn("shard", F.spark_partition_id())
    records.write.parquet(f"{output_dir}/shards", compression="none")

    shard_sizes = (
        _read_records(docs.sparkSession, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_sizes.select("shard", first_token.alias("first_token")).write.parquet(
        f"{output_dir}/index"
    )


def read_token_files(
    spark: SparkSession, token_dir: str, start: int = 0, stop: int = _END_OF_STREAM
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row per overlapping document. Defaults to the whole stream.

    Returns ``doc_id``, ``start`` (the stream offset of the document's slice), ``n_tokens`` and ``ids``, which
    holds little-endian unsigned 32-bit integers. Only the blocks that overlap the range are decoded.
    """
    index = LookupTable(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{token_dir}/index"), ["shard"]
    )
    records = index.attach_to(
        _read_records(spark, token_dir), spread_by=["shard_start"]
    )
    doc_start = F.col("first_token") + F.col("shard_start")
    bounds = {
        "first": F.greatest(start - doc_start, F.lit(0)),
        "end": F.least(stop - doc_start, F.col("n_tokens")),
    }
    overlapping_docs = records.withColumns(bounds).filter(F.col("first") < F.col("end"))

    first_block = F.expr(f"int(`first` DIV {simple8b.BLOCK_IDS})")
    end_block = F.expr(f"int((`end` - 1) DIV {simple8b.BLOCK_IDS} + 1)")
    word_offsets = F.col("word_offsets")
    escape_offsets = F.col("escape_offsets")
    blocks = F.struct(
        _slice_binary_column(
            "words",
            simple8b.WORD_TYPE,
            word_offsets[first_block],
            word_offsets[end_block],
        ),
        _slice_binary_column(
            "escapes",
            simple8b.ESCAPE_TYPE,
            escape_offsets[first_block],
            escape_offsets[end_block],
        ),
    )
    skipped_tokens = first_block * simple8b.BLOCK_IDS
    return with_computed_columns(
        overlapping_docs, blocks, "ids binary", _decode
    ).select(
        "doc_id",
        (doc_start + F.col("first")).alias("start"),
        (F.col("end") - F.col("first")).alias("n_tokens"),
        _slice_binary_column(
            "ids",
            ID_TYPE,
            F.col("first") - skipped_tokens,
            F.col("end") - skipped_tokens,
        ),
    )


def _read_records(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(f"{_RECORD_SCHEMA}, shard int").parquet(
        f"{token_dir}/shards"
    )


def _slice_binary_column(name: str, dtype: str, start: Column, end: Column) -> Column:
    """Return elements ``[start, end)`` of a binary column of packed ``dtype`` values."""
    itemsize = np.dtype(dtype).itemsize
    return F.substring(
        name, (start * itemsize + 1).cast("int"), ((end - start) * itemsize).cast("int")
    ).alias(name)


def _decode(blocks: pa.StructArray) -> list[pa.Array]:
    words, escapes = blocks.flatten()
    escaped_ids = RaggedArray.of_binary(escapes, simple8b.ESCAPE_TYPE).values
    return [
        simple8b.decode(
            RaggedArray.of_binary(words, simple8b.WORD_TYPE), escaped_ids
        ).to_binary()
    ]
