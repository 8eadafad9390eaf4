"""Statistical association between churn and customer attributes, add-ons and measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.functions.services import addon_count
from churnhouse.gold import measures
from churnhouse.operators.reshape import melt, array_of_structs
from churnhouse.operators.statistics import correlations
from churnhouse.schema import ADD_ONS, ATTRIBUTES, MEASURES, NO, YES

_ATTRIBUTE_KEY = ["attribute_name", "attribute_value"]


def _totals_by_attribute_value(
    customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    unpivoted = melt(
        customers, ["churned", *MEASURES], attributes, "STRING", *_ATTRIBUTE_KEY
    )
    return measures.aggregate_totals(unpivoted, _ATTRIBUTE_KEY)


def churn_by_attribute(
    customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES, min_rows: int = 10
) -> DataFrame:
    """Compute churn rate and ``lift`` over the overall rate for attribute values with at least ``min_rows`` rows."""
    total_count, churned_count = customers.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    overall_rate = churned_count / total_count if churned_count else 0.0
    frequent_values = _totals_by_attribute_value(customers, attributes).filter(
        F.col("customers") >= min_rows
    )
    return frequent_values.select(
        *_ATTRIBUTE_KEY,
        F.col("customers").alias("customer_count"),
        F.col("churners").alias("churned_count"),
        F.expr(measures.CHURN_RATE).alias("churn_rate_percent"),
        F.try_divide(F.col("churners") / F.col("customers"), F.lit(overall_rate)).alias(
            "lift"
        ),
        F.expr(measures.CHURNED_MONTHLY_REVENUE).alias("at_risk_revenue"),
    )


def churn_association(
    customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute Pearson's chi-square, Cramer's V and mutual information (in nats) between each attribute and churn."""
    labelled = customers.filter(F.col("churned").isNotNull())
    label_totals = (
        measures.aggregate_totals(labelled, [])
        .select("churners", "retained")
        .first()
        .asDict()
    )
    label_totals = {label: total for label, total in label_totals.items() if total}
    total_count = F.lit(float(sum(label_totals.values())))

    chi_square, mutual_info = F.lit(0.0), F.lit(0.0)
    for label, total in label_totals.items():
        observed = F.col(label)
        expected = F.col("customers") * (total / total_count)
        chi_square += (observed - expected) ** 2 / expected
        mutual_info += F.when(
            observed > 0, observed / total_count * F.log(observed / expected)
        ).otherwise(0.0)

    def sum_unless_constant(statistic: Column) -> Column:
        return F.when(
            F.count("*") > 1, F.greatest(F.sum(statistic), F.lit(0.0))
        ).otherwise(0.0)

    by_attribute = _totals_by_attribute_value(labelled, attributes).groupBy(
        "attribute_name"
    )
    return by_attribute.agg(
        F.count("*").alias("value_count"),
        sum_unless_constant(chi_square).alias("chi_square"),
        F.sqrt(sum_unless_constant(chi_square) / total_count).alias("cramers_v"),
        sum_unless_constant(mutual_info).alias("mutual_information"),
    )


def addon_churn_effect(silver: DataFrame) -> DataFrame:
    """Compute each add-on's crude and Mantel-Haenszel adjusted churn odds ratios among internet customers.

    The adjusted ratio is stratified by segment, contract type and internet service.
    """
    internet_customers = silver.filter(
        F.col("churned").isNotNull() & (F.col("internet_service") != NO)
    )
    contingency_tables = array_of_structs(
        {
            "addon": f"'{addon}'",
            "a": f"count_if({addon} = '{YES}' AND churned)",
            "b": f"count_if({addon} = '{YES}' AND NOT churned)",
            "c": f"count_if({addon} = '{NO}' AND churned)",
            "d": f"count_if({addon} = '{NO}' AND NOT churned)",
        }
        for addon in ADD_ONS
    ).alias("tables")
    strata = internet_customers.groupBy(
        "customer_segment", "contract_type", "internet_service"
    ).agg(contingency_tables)
    # Add an all-zero stratum so that every add-on has an output row even when the input is empty.
    empty_stratum = internet_customers.limit(0).agg(contingency_tables)
    cell_counts = (
        strata.select("tables").union(empty_stratum).select(F.inline("tables"))
    )

    a, b, c, d = (F.col(cell).cast("double") for cell in "abcd")
    n = a + b + c + d
    return cell_counts.groupBy("addon").agg(
        F.sum(F.col("a") + F.col("b")).alias("with_count"),
        F.sum(F.col("c") + F.col("d")).alias("without_count"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
            "crude_odds_ratio"
        ),
        F.try_divide(
            F.sum(F.try_divide(a * d, n)), F.sum(F.try_divide(b * c, n))
        ).alias("adjusted_odds_ratio"),
    )


def measure_correlation(customers: DataFrame) -> DataFrame:
    """Compute pairwise correlations of add-on count, churn, charges and tenure for labelled customers."""
    labelled = customers.filter(F.col("churned").isNotNull())
    features = labelled.withColumns(
        {"addon_count": addon_count(), "churned": F.col("churned").cast("int")}
    )
    numeric_columns = [
        "addon_count",
        "churned",
        "monthly_charges",
        "tenure",
        "total_charges",
    ]
    return correlations(features, numeric_columns, spread_by=["customer_id"])
