"""Business measure definitions shared by batch tables, views, cubes and streams.

Customers are first aggregated into additive *totals*, which can be rolled up across groups or retracted. A *measure*
is a SQL expression over one group's totals. It uses decimal division and rounds once, half away from zero.
Customers with a null churn label are included in ``customers`` but count as neither churned nor retained.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTALS = {
    "customers": "count(*)",
    "churners": "sum(if(churned, 1, 0))",
    "retained": "sum(if(NOT churned, 1, 0))",
    "tenure_months": "sum(tenure)",
    "monthly_revenue": "sum(monthly_charges)",
    "lifetime_revenue": "sum(total_charges)",
    "churned_monthly_revenue": "sum(if(churned, monthly_charges, 0.00))",
    "churned_lifetime_revenue": "sum(if(churned, total_charges, 0.00))",
}


def _cast_money(total_expr: str) -> str:
    return f"CAST({total_expr} AS DECIMAL(22, 2))"


def _per_customer(total_expr: str, dtype: str) -> str:
    return f"CAST(try_divide({_cast_money(total_expr)}, customers) AS {dtype})"


CUSTOMERS = "coalesce(customers, 0)"
CHURNERS = "churners"
RETAINED = "retained"
CHURN_RATE = _per_customer("100 * churners", "DECIMAL(5, 2)")
MEAN_TENURE = _per_customer("tenure_months", "DECIMAL(11, 1)")
MEAN_MONTHLY_CHARGES = _per_customer("monthly_revenue", "DECIMAL(10, 2)")
MEAN_TOTAL_CHARGES = _per_customer("lifetime_revenue", "DECIMAL(12, 2)")
MONTHLY_REVENUE = _cast_money("monthly_revenue")
LIFETIME_REVENUE = _cast_money("lifetime_revenue")
CHURNED_MONTHLY_REVENUE = _cast_money("churned_monthly_revenue")
CHURNED_LIFETIME_REVENUE = _cast_money("churned_lifetime_revenue")


def alias_expressions(exprs: Mapping[str, str]) -> list[str]:
    """Format each SQL expression as ``<expr> AS <name>``."""
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def aggregate_totals(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate customer totals by ``keys``. Totals unused by downstream measures are pruned from the query plan."""
    return customers.groupBy(*keys).agg(*map(F.expr, alias_expressions(TOTALS)))


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated totals."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTALS]


def roll_up(group_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up finer-grained totals to the grain defined by ``keys``."""
    return group_totals.groupBy(*keys).agg(*rollup_aggregates())


def negate_totals(group_totals: DataFrame) -> DataFrame:
    """Negate the totals so they act as retractions in a rollup."""
    return group_totals.withColumns({name: -F.col(name) for name in TOTALS})


def compute_measures(
    customers: DataFrame, keys: Sequence[str], **measure_exprs: str
) -> DataFrame:
    """Compute the named measures for customers grouped by ``keys``."""
    return aggregate_totals(customers, keys).selectExpr(
        *keys, *alias_expressions(measure_exprs)
    )
