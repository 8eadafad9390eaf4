"""Compute ROC AUC for multiple models in a single pass over their scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.operators.execution import cached
from churnhouse.operators.ranking import with_unbounded_frame

_CURVE_POINTS = 1_000
_SCORE_BUCKETS = 10_000


def compute_roc_auc(scores: DataFrame, keys: Sequence[str]) -> dict[tuple, float]:
    """Return the ROC AUC of each model identified by ``keys``, given a ``score`` in [0, 1] and a ``label`` of 0 or 1.

    As in MLlib's evaluator, each curve is downsampled to about 1,000 points with equal numbers of distinct scores.
    Scores are ranked in two stages, within narrow buckets and then across them, to distribute each curve over all tasks.
    """
    label = F.col("label").cast("double")
    counts = scores.groupBy(*keys, "score").agg(
        F.sum(label).alias("positives"), F.sum(1 - label).alias("negatives")
    )
    with cached(
        counts.withColumn("band", F.floor(F.col("score") * _SCORE_BUCKETS))
    ) as bucketed:
        bucket_window = Window.partitionBy(*keys).orderBy(F.desc("band"))
        bucket_sizes = bucketed.groupBy(*keys, "band").count()
        offsets = bucket_sizes.select(
            *keys,
            "band",
            (F.sum("count").over(bucket_window) - F.col("count")).alias("offset"),
            F.greatest(
                F.floor(
                    F.sum("count").over(with_unbounded_frame(bucket_window))
                    / _CURVE_POINTS
                ),
                F.lit(1),
            ).alias("scores_per_point"),
        )
        rank_in_bucket = (
            F.row_number().over(
                Window.partitionBy("band", *keys).orderBy(F.desc("score"))
            )
            - 1
        )
        ranked = bucketed.withColumn("above", rank_in_bucket).join(
            F.broadcast(offsets), [*keys, "band"]
        )
        point = F.floor(
            (F.col("offset") + F.col("above")) / F.col("scores_per_point")
        ).alias("point")
        points = ranked.groupBy(*keys, point).agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives"))
        )

        positives_above = (
            F.sum("positives").over(Window.partitionBy(*keys).orderBy("point"))
            - F.col("positives") / 2
        )
        concordance = points.withColumn("wins", F.col("negatives") * positives_above)
        aucs = concordance.groupBy(*keys).agg(
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
        )
        return {tuple(key): auc for *key, auc in aucs.collect()}
