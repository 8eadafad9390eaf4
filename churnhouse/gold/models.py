"""The four standard gold models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from churnhouse.gold import measures
from churnhouse.gold.measures import alias_expressions, roll_up, aggregate_totals
from churnhouse.operators.execution import materialize

MIN_BUNDLE_CUSTOMERS = 10


@dataclass(frozen=True)
class Model:
    """An aggregate model with named measures per customer group. ``keep`` is a SQL predicate on keys and totals."""

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    keep: str = "true"
    time_column: str | None = None

    def over(self, silver: DataFrame) -> DataFrame:
        """Compute the model from a customer DataFrame."""
        return self.from_totals(aggregate_totals(silver, self.keys))

    def from_totals(
        self, group_totals: DataFrame, per: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the model from totals with one row per combination of ``per`` and the model's keys."""
        return group_totals.filter(self.keep).selectExpr(*per, *self._select_list())

    def as_sql(self, silver_table: str) -> str:
        """Render the model as a SQL query against the given customer table."""
        group_by = f" GROUP BY {', '.join(self.keys)}" if self.keys else ""
        totals_sql = f"SELECT {', '.join([*self.keys, *alias_expressions(measures.TOTALS)])} FROM {silver_table}{group_by}"
        return f"SELECT {', '.join(self._select_list())} FROM ({totals_sql}) WHERE {self.keep}"

    def _select_list(self) -> list[str]:
        timestamp_exprs = (
            {self.time_column: "current_timestamp()"} if self.time_column else {}
        )
        return [*self.keys, *alias_expressions({**self.columns, **timestamp_exprs})]


CHURN_SUMMARY = Model(
    "churn_summary",
    keys=("customer_segment",),
    columns={
        "total_customers": measures.CUSTOMERS,
        "churned_customers": measures.CHURNERS,
        "retained_customers": measures.RETAINED,
        "churn_rate_percent": measures.CHURN_RATE,
        "avg_monthly_charges": measures.MEAN_MONTHLY_CHARGES,
        "avg_total_charges": measures.MEAN_TOTAL_CHARGES,
        "avg_tenure_months": measures.MEAN_TENURE,
        "total_monthly_revenue": measures.MONTHLY_REVENUE,
    },
    time_column="calculated_at",
)

REVENUE_ANALYSIS = Model(
    "revenue_analysis",
    keys=("contract_type", "payment_method"),
    columns={
        "customer_count": measures.CUSTOMERS,
        "churned_count": measures.CHURNERS,
        "churn_rate_percent": measures.CHURN_RATE,
        "total_monthly_revenue": measures.MONTHLY_REVENUE,
        "avg_revenue_per_customer": measures.MEAN_MONTHLY_CHARGES,
        "total_lifetime_revenue": measures.LIFETIME_REVENUE,
        "at_risk_monthly_revenue": measures.CHURNED_MONTHLY_REVENUE,
        "lost_lifetime_revenue": measures.CHURNED_LIFETIME_REVENUE,
    },
    time_column="calculated_at",
)

SERVICE_CHURN_CORRELATION = Model(
    "service_churn_correlation",
    keys=("internet_service", "online_security", "tech_support"),
    columns={
        "customer_count": measures.CUSTOMERS,
        "churned_count": measures.CHURNERS,
        "churn_rate_percent": measures.CHURN_RATE,
        "avg_monthly_charges": measures.MEAN_MONTHLY_CHARGES,
        "avg_tenure_months": measures.MEAN_TENURE,
    },
    keep=f"internet_service IS NOT NULL AND customers >= {MIN_BUNDLE_CUSTOMERS}",
)

EXECUTIVE_SUMMARY = Model(
    "executive_summary",
    keys=(),
    columns={
        "total_customers": measures.CUSTOMERS,
        "total_churned": measures.CHURNERS,
        "overall_churn_rate": measures.CHURN_RATE,
        "total_monthly_revenue": measures.MONTHLY_REVENUE,
        "at_risk_revenue": measures.CHURNED_MONTHLY_REVENUE,
        "avg_revenue_per_customer": measures.MEAN_MONTHLY_CHARGES,
        "avg_customer_tenure": measures.MEAN_TENURE,
    },
    time_column="report_timestamp",
)

TABLE_MODELS = (CHURN_SUMMARY, REVENUE_ANALYSIS, SERVICE_CHURN_CORRELATION)
ALL_MODELS = (*TABLE_MODELS, EXECUTIVE_SUMMARY)
FINEST_GRAIN_KEYS = tuple(key for model in ALL_MODELS for key in model.keys)

ModelRows = Mapping[str, DataFrame]


def build_all_models(silver: DataFrame, per: Sequence[str] = ()) -> ModelRows:
    """Build all four models from a single scan of silver, keyed by model name.

    ``per`` lists additional grouping columns, such as a snapshot date, to apply to every model.
    """
    return models_from_totals(
        materialize(aggregate_totals(silver, [*per, *FINEST_GRAIN_KEYS])), per
    )


def models_from_totals(base_totals: DataFrame, per: Sequence[str] = ()) -> ModelRows:
    """Roll up totals at the finest grain (all model keys combined) into the four models, keyed by model name."""
    return {
        model.name: model.from_totals(roll_up(base_totals, [*per, *model.keys]), per)
        for model in ALL_MODELS
    }
