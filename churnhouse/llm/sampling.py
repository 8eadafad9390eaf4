"""Bounded, hash-based sampling of training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.errors import DataQualityError
from churnhouse.operators.ranking import top_n_per_group

MAX_LABELS = 250

_HASH_RANGE = 2**53


def is_sampled(df: DataFrame, sample_size: int, per: str | None = None) -> Column:
    """Return a predicate that selects the ``sample_size`` ids with the lowest hashes.

    If ``per`` is given, that many ids are selected for each non-null label in that column. An approximate distinct
    count is used to prefilter each label to about twice the sample size, so no task has to rank all of its ids.
    """
    label = F.col(per) if per else F.lit("")
    id_hash = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_HASH_RANGE))
    hashes = df.select(label.alias("label"), id_hash.alias("draw")).filter(
        F.col("label").isNotNull()
    )
    approx_counts = (
        hashes.groupBy("label")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LABELS + 1)
    )
    if len(approx_counts) > MAX_LABELS:
        raise DataQualityError(f"Column {per} has more than {MAX_LABELS} values")
    prefilter_thresholds = {
        name: min(_HASH_RANGE * (2 * sample_size + 50) // max(count, 1), _HASH_RANGE)
        for name, count in approx_counts
    }
    candidates = hashes.filter(
        F.col("draw") <= _map_lookup(prefilter_thresholds, F.col("label"))
    ).distinct()
    thresholds = (
        top_n_per_group(candidates, ["label"], ["draw"], sample_size)
        .groupBy("label")
        .agg(F.max("draw"))
    )
    return id_hash <= _map_lookup(dict(thresholds.collect()), label)


def _map_lookup(mapping: dict[str, int], key: Column) -> Column:
    keys = F.lit(list(mapping)).cast("array<string>")
    values = F.lit(list(mapping.values())).cast("array<long>")
    return F.map_from_arrays(keys, values)[key]
