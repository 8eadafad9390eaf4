"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm import ppm
from churnhouse.llm.batches import RaggedArray, map_slices, with_computed_columns
from churnhouse.llm.columns import text_or_empty
from churnhouse.llm.sampling import is_sampled
from churnhouse.operators.ranking import keep_first, top_n_per_group

UNDETERMINED = "und"

_SLICE_BYTES = 1_900_000
_PREDICTION = "lang_pred string, score double, bits_per_byte double"

LanguageModels = Mapping[str, ppm.ContextTree]


def train_language_models(
    docs: DataFrame,
    order: int = 3,
    max_documents: int = 1_000,
    max_grams: int = 100_000,
) -> dict[str, ppm.ContextTree]:
    """Train one context tree per ``lang``, with contexts of up to ``order`` bytes.

    Each model is trained on the full text of at most ``max_documents`` documents, sampled by id hash, and keeps its
    ``max_grams`` most frequent n-grams. With at most 250 languages, this bounds the total model size.
    Rows with no language or no text are ignored, and rows are deduplicated by language and id.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")
    sampled_df = docs.select("lang", "doc_id", "text").filter(
        is_sampled(docs, max_documents, per="lang")
    )
    train_df = keep_first(
        sampled_df.filter(F.col("text") != ""), ["lang", "doc_id"], ["text"]
    ).select("lang", "text")

    def count_longest_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for window in ppm.iter_ngrams(
                    RaggedArray.of_binary(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    ),
                    order,
                ):
                    keys, counts = pc.value_counts(window.values).flatten()
                    yield [pa.repeat(lang, len(keys)), keys, counts]

    longest_ngrams_df = map_slices(
        train_df,
        "lang string, gram long, seen long",
        count_longest_ngrams,
        _SLICE_BYTES,
    )
    suffixes = F.array_distinct(
        F.array(
            *(F.col("gram").bitwiseAND(ppm.gram_mask(n + 1)) for n in range(order + 1))
        )
    )
    counts_df = (
        longest_ngrams_df.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
    )
    # An n-gram's suffixes are at least as frequent and have smaller keys, so they are kept whenever the n-gram is.
    top_ngrams = top_n_per_group(
        counts_df, ["lang"], [F.desc("seen"), "gram"], max_grams
    ).toArrow()
    by_language = top_ngrams.group_by("lang").aggregate(
        [("gram", "list"), ("seen", "list")]
    )
    return {
        lang.as_py(): ppm.ContextTree(
            keys.values.to_numpy(), counts.values.to_numpy(), order
        )
        for lang, keys, counts in zip(
            by_language["lang"], by_language["gram_list"], by_language["seen_list"]
        )
    }


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and its ``bits_per_byte``.

    Predictions use the full text and no other column. Ties are broken by language name. Texts that are null or have no
    letters get ``und`` with score 0 and null bits, as do all texts if ``models`` is empty. No shuffle is required.
    """
    labels = np.array(sorted(models), object)
    trees = [models[label] for label in labels]

    def predict(texts: pa.Array) -> list:
        text_bytes = RaggedArray.of_binary(texts)
        if not trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            ]
        code_lengths = ppm.code_lengths(text_bytes, trees)
        has_text = text_bytes.sizes > 0
        min_lengths = code_lengths.min(axis=1)
        return [
            np.where(has_text, labels[code_lengths.argmin(axis=1)], UNDETERMINED),
            has_text / np.exp2(min_lengths[:, None] - code_lengths).sum(axis=1),
            pa.array(min_lengths / np.maximum(text_bytes.sizes, 1), mask=~has_text),
        ]

    scorable_text = F.when(text_or_empty().rlike(r"\p{L}"), F.col("text")).otherwise("")
    return with_computed_columns(
        docs, scorable_text, _PREDICTION, predict, _SLICE_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, confidently identified as one of ``languages`` (default: any trained language).

    A row is dropped if its language is undetermined, its score is below ``min_score``, or its best model needs more
    than ``max_bits_per_byte``. At 8 bits per byte, the model achieves no compression.
    """
    predictions_df = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), models
    )
    is_target_language = F.col("lang_pred").isin(
        *(models if languages is None else languages)
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return predictions_df.filter(is_target_language & is_confident).select("row.*")
