"""Gold data marts for BI tools: an OLAP cube with all subtotals, and a star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.gold import measures
from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.reshape import melt, union_all
from churnhouse.schema import ADD_ONS, MEASURES

CUBE_DIMENSIONS = (
    "customer_segment",
    "contract_type",
    "payment_method",
    "internet_service",
)

# Maps each star schema dimension's surrogate key column to its attribute columns.
DIMENSIONS = {
    "demographic_key": ("gender", "senior_citizen", "partner", "dependents"),
    "service_key": ("phone_service", "multiple_lines", "internet_service", *ADD_ONS),
    "billing_key": ("contract_type", "paperless_billing", "payment_method"),
}

_CUBE_MEASURES = {
    "customer_count": measures.CUSTOMERS,
    "churned_count": measures.CHURNERS,
    "churn_rate_percent": measures.CHURN_RATE,
    "total_monthly_revenue": measures.MONTHLY_REVENUE,
    "at_risk_revenue": measures.CHURNED_MONTHLY_REVENUE,
}


def churn_cube(silver: DataFrame) -> DataFrame:
    """Aggregate churn and revenue for every grouping set of the cube dimensions.

    ``rollup_mask`` has a bit set for each rolled-up dimension, with the first dimension as the most significant bit.
    This distinguishes subtotals from nulls in the data. The input is pre-aggregated at the finest grain, so only
    those totals are expanded into the 16 grouping sets.
    """
    base_totals = measures.aggregate_totals(silver, CUBE_DIMENSIONS)
    rollup_mask = F.grouping_id().cast("int").alias("rollup_mask")
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        rollup_mask, *measures.rollup_aggregates()
    )
    return cube.selectExpr(
        "rollup_mask", *CUBE_DIMENSIONS, *measures.alias_expressions(_CUBE_MEASURES)
    )


@dataclass(frozen=True)
class StarSchema:
    """A customer fact table and its dimension tables, indexed by surrogate key column name."""

    facts: DataFrame
    dimensions: Mapping[str, DataFrame]

    @classmethod
    def from_customers(cls, customers: DataFrame) -> StarSchema:
        """Build fact and dimension tables from customers with a non-null ID.

        Surrogate keys are hashes of the dimension attributes, so they require no join and are stable across loads.
        """
        valid_customers = customers.filter(F.col("customer_id").isNotNull())
        facts = valid_customers.select(
            "customer_id", *map(_surrogate_key, DIMENSIONS), *MEASURES, "churned"
        )
        dimensions = {
            key: valid_customers.select(*attributes)
            .distinct()
            .select(_surrogate_key(key), *attributes)
            for key, attributes in DIMENSIONS.items()
        }
        return cls(facts, dimensions)

    def broken_keys(self) -> DataFrame:
        """Return foreign keys that do not match exactly one dimension row, including hash collisions."""
        fact_keys = melt(
            self.facts, [], list(DIMENSIONS), "BIGINT", "key_name", "key"
        ).withColumn("matches", F.lit(0))
        dim_keys = (
            dimension.select(
                F.lit(key).alias("key_name"),
                F.col(key).alias("key"),
                F.lit(1).alias("matches"),
            )
            for key, dimension in self.dimensions.items()
        )
        counts = (
            union_all([fact_keys, *dim_keys])
            .groupBy("key_name", "key")
            .agg(F.sum("matches").alias("matches"))
        )
        return counts.filter(F.col("matches") != 1)

    def facts_with(self, *attributes: str) -> DataFrame:
        """Join the requested dimension attributes onto the fact table."""
        df = self.facts
        for key, dimension in self.dimensions.items():
            if requested_cols := [
                name for name in attributes if name in DIMENSIONS[key]
            ]:
                df = LookupTable(
                    dimension.select(key, *requested_cols), [key]
                ).attach_to(df, spread_by=["customer_id"])
        return df.select(*self.facts.columns, *attributes)


def _surrogate_key(key: str) -> Column:
    """Hash the attributes with null flags, since ``xxhash64`` skips nulls and (null, x) would match (x, null)."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in DIMENSIONS[key])
    return F.expr(f"xxhash64({hash_inputs}) AS {key}")
