"""Split documents into training sequences with power-of-two lengths.

Implements the dataset decomposition of Pouransari et al. (2024). Each batch is sampled from one bucket of equal-length
sequences, so no padding is needed and attention never crosses document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnhouse.llm.batches import RaggedArray, map_slices, concat_ranges
from churnhouse.llm.columns import text_or_empty
from churnhouse.llm.tokens import TEXT_SLICE_BYTES, library_encoder, read_tokenizer
from churnhouse.operators.lookup import LookupTable

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, place long"
)


def pack_documents(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 2048,
) -> DataFrame:
    """Tokenize the documents, write their sequences to a new directory, and read them back with ``read_sequences``.

    Each document's token ids, followed by ``eos_id``, are split into as many ``max_length`` chunks as fit. The rest is
    split by binary decomposition: 4,101 tokens become 2048 + 2048 + 4 + 1. Each chunk is one sequence, and the output
    is partitioned by length. Texts are never truncated, and no shuffle is needed.

    A null or empty text yields one sequence with only the EOS token. Rows with null or duplicate ids are packed too.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_definition = read_tokenizer(tokenizer_path)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bucket_offsets = np.zeros(len(bucket_lengths), np.int64)
        for batch in batches:
            tokens = library_encoder(tokenizer_definition).encode(batch["text"], eos_id)
            counts = _count_chunks_by_length(tokens.sizes, bucket_lengths)
            row_idx, bucket_idx = np.divmod(
                np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
            )
            chunks = RaggedArray.of_sizes(tokens.values, bucket_lengths[bucket_idx])
            positions = (bucket_offsets + np.cumsum(counts, axis=0) - counts)[
                row_idx, bucket_idx
            ] + concat_ranges(counts.ravel())
            bucket_offsets += counts.sum(axis=0)
            starts = chunks.bounds[:-1] - tokens.bounds[row_idx]
            yield [
                batch["doc_id"].take(row_idx),
                starts,
                chunks.sizes,
                tokens.sizes[row_idx],
                chunks.to_binary(),
                positions,
            ]

    chunks = map_slices(
        docs.select("doc_id", text_or_empty().alias("text")),
        _CHUNK_SCHEMA,
        tokenize_and_chunk,
        TEXT_SLICE_BYTES,
    )
    chunks.withColumn("shard", F.spark_partition_id()).write.parquet(
        output_dir, partitionBy="length", compression="zstd"
    )
    return read_sequences(docs.sparkSession, output_dir)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read packed sequences as ``sequence_id``, ``length``, ``doc_id``, ``start``, ``doc_tokens`` and ``ids``.

    ``start`` is the offset of the first token within the document's ``doc_tokens``, and ``ids`` holds little-endian
    unsigned 32-bit integers. Sequence ids are consecutive from 0, ordered by descending length and then by input order.
    Only the sequence counts per bucket and shard are moved to a single partition.
    """
    chunks = spark.read.schema(f"{_CHUNK_SCHEMA}, shard int").parquet(path)
    shard_counts = chunks.groupBy("length", "shard").agg(
        F.count("*").alias("sequences")
    )
    offset = F.sum("sequences").over(Window.orderBy(F.desc("length"), "shard")) - F.col(
        "sequences"
    )
    offset_lookup = LookupTable(
        shard_counts.select("length", "shard", offset.alias("first_id")),
        ["length", "shard"],
    )
    sequence_id = (F.col("first_id") + F.col("place")).alias("sequence_id")
    return offset_lookup.attach_to(chunks, ["place"]).select(
        sequence_id, "length", "doc_id", "start", "doc_tokens", "ids"
    )


def _count_chunks_by_length(
    doc_lengths: np.ndarray, bucket_lengths: np.ndarray
) -> np.ndarray:
    """Return the chunk counts by length, one row per document. Counts are 0 or 1 for all but the longest length."""
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    return counts
