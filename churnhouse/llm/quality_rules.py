"""Document quality filtering with two fixed rules and a learned decision list, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.columns import (
    WORD,
    let,
    unpack_struct,
    unique_column_name,
    text_or_empty,
)
from churnhouse.llm.decision_list import Rule, first_match, learn_rules
from churnhouse.llm.sampling import is_sampled
from churnhouse.llm.scratch import materialize
from churnhouse.operators.ranking import keep_first

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_NGRAM_SIZE = 3
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the text statistics used by the quality rules and the ``base_failed`` flag, without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``n_distinct_words``, ``word_chars`` (code points
    in words), ``n_repeat_words`` (words in a trigram that occurs more than once), ``n_worded_lines``, ``n_dup_lines``
    (duplicates of an earlier line), ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_digits``.
    A text fails the base rules if it has fewer than 50 words or more than half of them are in repeated trigrams.
    All counts are 0 for a null or empty text. A long text costs one sort of its trigrams.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_repeat_words": F.when(
                F.size(words) > _NGRAM_SIZE, _repeated_words(words)
            ).otherwise(0),
            "n_worded_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        } | {
            name: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
            for name, chars in _CHARACTER_COUNTS.items()
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    statistics = let(
        all_words,
        lambda words: let(
            non_blank_lines, lambda lines: build_statistics(words, lines)
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot recompute the statistics for each condition.
    stats_col = unique_column_name(docs, "statistics")
    with_stats = unpack_struct(
        docs.withColumn(stats_col, F.explode(F.array(statistics))), stats_col
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return with_stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels``, where ``quality`` is 0 for a bad ``doc_id`` and 1 for a good one.

    Trains on the statistics of at most ``max_examples`` labelled documents, sampled by id hash. Documents that fail the
    base rules are excluded. Labels with nulls or no matching document are ignored, as are ids with conflicting labels.
    Examples are deduplicated by id. Returns no rules unless there are both good and bad examples.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    consistent_labels = label_ranges.filter(F.col("worst") == F.col("best")).select(
        "doc_id", (F.col("best") == 0).alias("is_bad")
    )
    valid_labels = materialize(
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "quality-labels",
    )
    sampled_labels = valid_labels.filter(is_sampled(valid_labels, max_examples))
    labelled = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )

    features = _features()
    training_data = (
        labelled.filter(~F.col("base_failed"))
        .withColumns(features)
        .select("doc_id", "is_bad", *features)
    )
    examples = sorted(keep_first(training_data, ["doc_id"], list(features)).collect())
    feature_values = {
        name: np.array([row[name] for row in examples], float) for name in features
    }
    return learn_rules(feature_values, np.array([row.is_bad for row in examples], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, ``rejected_by`` (a description of the first matching learned rule) and ``kept``.

    A row is kept if it passes the base rules and matches no learned rule. The result depends only on the text, so
    duplicate rows get the same result and a null id has no effect. A null or empty text fails the base rules.
    """
    evaluated = with_statistics(docs).withColumn(
        "rejected_by", first_match(rules, _features())
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, unchanged."""
    return (
        evaluate_quality(docs.select(F.struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )


def _features() -> dict[str, Column]:
    """Return the features available to learned rules. All are ratios, so rules apply to texts of any length."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "duplicate_line_share": safe_divide("n_dup_lines", "n_worded_lines"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "distinct_word_share": safe_divide("n_distinct_words", "n_words"),
        "words_per_line": safe_divide("n_words", "n_worded_lines"),
    }


def _repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is encoded with its start index as a suffix, so a plain sort makes duplicates adjacent. A first pass
    uses 32-bit hashes, and a second compares the actual words of the few n-grams with a duplicate hash.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def encode_as_hash(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def encode_as_text(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.concat_ws(" ", *get_ngram(start), start.cast("string"))

    def get_word_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.sequence(start, start + _NGRAM_SIZE - 1)

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    candidates = _entries_with_duplicate_keys(
        F.transform(starts, encode_as_hash), lambda entry: F.shiftright(entry, 32)
    )
    repeated = _entries_with_duplicate_keys(
        F.transform(candidates, encode_as_text),
        lambda entry: F.substring_index(entry, " ", _NGRAM_SIZE),
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(repeated, get_word_positions)))
    )


def _entries_with_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_adjacent_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (keys[i] == F.get(keys, i - 1))
            | (keys[i] == F.get(keys, i + 1)),
        )

    return let(
        F.sort_array(entries),
        lambda sorted_entries: let(
            F.transform(sorted_entries, key_fn),
            lambda keys: keep_adjacent_duplicates(sorted_entries, keys),
        ),
    )
