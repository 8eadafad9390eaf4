"""Numeric customer features. No feature is derived from the churn label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions.numeric import z_score
from churnhouse.functions.services import addon_count
from churnhouse.operators.execution import run_concurrently
from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.ranking import add_global_row_index, value_ranks
from churnhouse.operators.statistics import means_and_deviations

PEER_GROUP = ("internet_service", "contract_type", "payment_method")


def index_by_frequency(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Assign each non-null value a zero-based index by descending frequency, breaking ties by value."""
    counts = df.filter(F.col(input_col).isNotNull()).groupBy(input_col).count()
    return add_global_row_index(counts, [F.desc("count"), input_col]).select(
        input_col, F.col("position").cast("int").alias(output_col)
    )


def build_feature_table(customers: DataFrame) -> DataFrame:
    """Return the features and label for each customer with a non-null id.

    Peers are the other customers with the same internet service, contract type and payment method.
    """
    valid_df = customers.filter(F.col("customer_id").isNotNull())
    group_revenues = valid_df.groupBy(*PEER_GROUP).agg(
        F.sum("monthly_charges").alias("group_revenue")
    )
    feature_stats, *lookups = run_concurrently(
        customers.sparkSession,
        lambda: means_and_deviations(valid_df, ["tenure", "monthly_charges"]),
        lambda: LookupTable(
            index_by_frequency(valid_df, "contract_type", "contract_code"),
            ["contract_type"],
        ),
        lambda: LookupTable(group_revenues, PEER_GROUP),
        lambda: LookupTable(
            value_ranks(valid_df, PEER_GROUP, "monthly_charges"),
            [*PEER_GROUP, "monthly_charges"],
        ),
    )
    enriched_df = valid_df.withColumn("addon_count", addon_count())
    for lookup in lookups:
        enriched_df = lookup.attach_to(
            enriched_df, spread_by=["customer_id"], how="left"
        )

    price = F.col("monthly_charges")
    peer_count = F.col("group_rows") - 1
    avg_peer_price = F.try_divide(
        (F.col("group_revenue") - price).cast("double"), peer_count
    )
    return enriched_df.select(
        "customer_id",
        F.col("churned").cast("int").alias("label"),
        "addon_count",
        z_score(F.col("tenure"), *feature_stats["tenure"]).alias("tenure_z"),
        z_score(price, *feature_stats["monthly_charges"]).alias("monthly_z"),
        "contract_code",
        F.try_divide(price.cast("double"), avg_peer_price).alias("peer_price_ratio"),
        F.try_divide("rows_below", peer_count).alias("cheaper_peer_share"),
    )
