"""Bloom filters implemented with built-in Spark functions, for pre-filtering rows before a shuffle.

Each key sets four bits in one 64-bit word, so a membership test takes a single broadcast join. A filter uses 16 bits
per key up to ``spark.churnhouse.maxBroadcastBytes``. Beyond that the false positive rate rises, but there are never
false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.llm.columns import unique_column_name
from churnhouse.llm.scratch import materialize
from churnhouse.operators.lookup import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES

_PROBES = 4
_KEYS_PER_WORD = 4
_BROADCAST_BYTES_PER_WORD = 32

# In the counting filter, each probe packs 15 four-bit counters into its own long, so filters can be merged by summing.
_COUNTERS = 15
_COUNTER_MAX = 15
_COUNTER_LOW_BITS_MASK = 0x111111111111111


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``size`` words. Only non-zero words are stored, as rows of ``number`` and ``bits``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column | str) -> BloomFilter:
        """Build a filter of all keys in a materialized DataFrame."""
        num_words = min(
            _required_word_count(df.count()), _max_broadcast_words(df.sparkSession)
        )
        words = df.select(
            _word_index(key, num_words).alias("number"),
            _interleave(_probe_masks(key)).alias("bits"),
        )
        return cls._folded(words, num_words)

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Column | str) -> BloomFilter:
        """Build a filter of the candidate duplicate keys in a materialized DataFrame.

        Each task sums its keys into a counting Bloom filter, and the counters are merged per block across the cluster.
        Counters of two or more become set bits. A block with enough keys to overflow a counter has all its bits set.
        """
        num_blocks = _required_word_count(df.count())
        bits = _interleave(
            [_at_least_two(F.try_sum(mask)) for mask in _probe_masks(key)]
        )
        words = df.groupBy(_word_index(key, num_blocks).alias("number")).agg(
            F.when(F.count("*") <= _COUNTER_MAX, bits).otherwise(-1).alias("bits")
        )
        return cls._folded(
            words.filter(F.bit_count("bits") >= _PROBES),
            min(num_blocks, _max_broadcast_words(df.sparkSession)),
        )

    @classmethod
    def _folded(cls, words: DataFrame, num_words: int) -> BloomFilter:
        merged = words.groupBy((F.col("number") % num_words).alias("number")).agg(
            F.bit_or("bits").alias("bits")
        )
        return cls(materialize(merged, "bloom-filter"), num_words)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without shuffling either."""
        index_col = unique_column_name(df, "word_number")
        bits_col = unique_column_name(df, "word_bits")
        words = F.broadcast(self.words.toDF(index_col, bits_col))
        joined = df.join(words, _word_index(key, self.size) == F.col(index_col), "left")
        mask = _interleave(_probe_masks(key))
        might_contain = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(might_contain).drop(index_col, bits_col), joined.filter(
            ~might_contain
        ).drop(index_col, bits_col)

    def possible(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df, key)[0]


def _required_word_count(num_keys: int) -> int:
    """Return the filter size in words, as a power of two so that a large filter can be folded into a smaller one."""
    return 1 << (num_keys // _KEYS_PER_WORD).bit_length()


def _max_broadcast_words(spark: SparkSession) -> int:
    max_words = (
        int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        // _BROADCAST_BYTES_PER_WORD
    )
    return 1 << (max(max_words, 1).bit_length() - 1)


def _word_index(key: Column | str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _probe_masks(key: Column | str) -> list[Column]:
    """Return one long per probe, with the counter that the key hashes to set to 1."""
    counter_indices = [
        F.pmod(F.xxhash64(F.xxhash64(key), F.lit(probe)), F.lit(_COUNTERS))
        for probe in range(_PROBES)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), (index * 4).cast("int"))
        for index in counter_indices
    ]


def _at_least_two(counters: Column) -> Column:
    """Map each packed counter to 1 if any of its upper three bits is set, and to 0 otherwise."""
    return reduce(
        _bitwise_or, [F.shiftright(counters, shift) for shift in (1, 2, 3)]
    ).bitwiseAND(_COUNTER_LOW_BITS_MASK)


def _interleave(masks: Sequence[Column]) -> Column:
    return reduce(
        _bitwise_or, [F.shiftleft(mask, probe) for probe, mask in enumerate(masks)]
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
