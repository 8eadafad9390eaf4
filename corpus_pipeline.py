"""Build training sequences from raw documents: filter by language and quality, deduplicate, and pack.

Each stage takes the Spark session, the previous stage's output, and the input data directory. All stages except the
last preserve the input columns, regardless of their names, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.llm.language_id import filter_by_language, train_language_models
from churnhouse.llm.line_dedup import drop_common_lines
from churnhouse.llm.near_dedup import drop_near_duplicates
from churnhouse.llm.packing import pack_documents
from churnhouse.llm.quality_rules import filter_by_quality, learn_quality_rules
from churnhouse.llm.queries import WORD_END_ID, WORD_TOKENIZER, is_held_out, read_table
from churnhouse.llm.scratch import new_scratch_path, materialize
from churnhouse.llm.tokens import resolve_tokenizer_path
from churnhouse.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a corpus language. Drop texts that are null, empty or have no letters.

    The models are trained on documents with a ``lang`` label, but unlabelled documents can still pass the filter.
    """
    return filter_by_language(docs, train_language_models(docs.filter(~is_held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from the labels. Drop null and empty texts."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``.

    All rows are kept. The text becomes an empty string if it was null or all of its lines were removed.
    """
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned_df.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold.

    Identical rows are deduplicated. Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of up to 2,048 token ids. Null or empty text yields only the end token."""
    return pack_documents(
        docs,
        new_scratch_path(spark, "sequences"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        WORD_END_ID,
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table, materializing the output between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the training sequences of a corpus as Parquet, in a subfolder for each length."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with the documents and labels tables")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(
        args.output, partitionBy="length", compression="zstd"
    )


if __name__ == "__main__":
    main()
