"""Queries that run the corpus operators on full input tables and reduce large outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.llm import bpe
from churnhouse.llm.exact_dedup import find_exact_duplicates
from churnhouse.llm.html_extraction import extract_main_text
from churnhouse.llm.language_id import identify_language, train_language_models
from churnhouse.llm.license_scan import scan_licenses
from churnhouse.llm.line_dedup import drop_common_lines
from churnhouse.llm.near_dedup import find_near_duplicates
from churnhouse.llm.packing import pack_documents
from churnhouse.llm.quality_rules import evaluate_quality, learn_quality_rules
from churnhouse.llm.scratch import new_scratch_path
from churnhouse.llm.similarity import Similarity
from churnhouse.llm.token_files import read_token_files, write_token_files
from churnhouse.llm.tokens import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences. Each sequence is a single chunk, so ``offset`` is always 0."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "sequences")
    return pack_documents(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=4)
    ).drop("row_key")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset in the token stream and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their match locations."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", (F.size("licenses") > 0).alias("has_license"), "licenses", "matches"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which document is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_models(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
