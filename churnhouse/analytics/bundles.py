"""Frequent itemset mining and churn score backtesting for service bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions.numeric import percent
from churnhouse.functions.services import YES_NO_SERVICES, holds, internet_item
from churnhouse.gold.models import SERVICE_CHURN_CORRELATION
from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.ranking import with_unbounded_frame


def frequent_bundles(
    customers: DataFrame, min_percent: int = 1, min_rows: int = 10
) -> DataFrame:
    """Return the service itemsets that meet the minimum support, with their churn rates.

    Each customer's services are encoded as a bitmask plus at most one internet service type. Customers are
    aggregated by that combination first, so only distinct combinations are exploded into subsets.
    """
    service_bits = {
        name: 1 << position for position, name in enumerate(YES_NO_SERVICES)
    }
    service_mask = sum(holds(name) * bit for name, bit in service_bits.items())
    combinations = customers.groupBy(
        service_mask.alias("held"), internet_item().alias("line")
    ).agg(F.count("*").alias("customers"), F.count_if("churned").alias("churners"))
    submasks = combinations.withColumn(
        "mask", F.explode(F.sequence(F.lit(0), "held"))
    ).filter("mask & held = mask")
    subsets = submasks.withColumn(
        "line", F.explode(F.array_distinct(F.array("line", F.lit(None))))
    )
    subset_counts = subsets.groupBy("mask", "line").agg(
        F.sum("customers").alias("customer_count"),
        F.sum("churners").alias("churned_count"),
    )

    support = F.col("customer_count")
    frequent_subsets = subset_counts.filter(
        (support >= min_rows) & (support * 100 >= min_percent * customers.count())
    )
    services = (
        F.when(F.col("mask").bitwiseAND(bit) > 0, name)
        for name, bit in service_bits.items()
    )
    itemsets = frequent_subsets.withColumn(
        "items", F.sort_array(F.array_compact(F.array("line", *services)))
    )
    return itemsets.filter(F.size("items") > 0).select(
        F.array_join("items", "+").alias("bundle"),
        F.size("items").alias("item_count"),
        "customer_count",
        "churned_count",
        percent(F.col("churned_count"), support).alias("churn_rate_percent"),
    )


def bundle_score_backtest(before: DataFrame, after: DataFrame) -> DataFrame:
    """Score retained customers in ``before`` by bundle churn rate and evaluate each threshold against ``after``.

    Scores are percentages with two decimal places, so the unpartitioned window covers at most 10,001 rows.
    """
    bundle_keys = SERVICE_CHURN_CORRELATION.keys
    scores = SERVICE_CHURN_CORRELATION.over(before).select(
        *bundle_keys, F.col("churn_rate_percent").alias("score")
    )
    scored = LookupTable(scores, bundle_keys).attach_to(
        before.filter(~F.col("churned")), spread_by=["customer_id"]
    )
    outcomes = after.filter(F.col("churned").isNotNull()).select(
        "customer_id", F.col("churned").alias("outcome")
    )
    by_score = scored.join(outcomes, "customer_id").groupBy("score")
    counts = by_score.agg(
        F.count_if("outcome").alias("leavers"),
        F.count_if(~F.col("outcome")).alias("stayers"),
    )

    window = Window.orderBy(F.desc("score"))
    true_positives = F.sum("leavers").over(window)
    false_positives = F.sum("stayers").over(window)
    return counts.select(
        "score",
        (true_positives + false_positives).alias("targeted"),
        true_positives.alias("caught"),
        (true_positives / (true_positives + false_positives)).alias("hit_rate"),
        F.try_divide(
            true_positives, F.sum("leavers").over(with_unbounded_frame(window))
        ).alias("recall"),
        F.try_divide(
            false_positives, F.sum("stayers").over(with_unbounded_frame(window))
        ).alias("false_positive_rate"),
    )
