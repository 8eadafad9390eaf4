"""Forecast the customer base with a Markov chain over contract changes, churn and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.history.snapshots import Snapshots, next_value
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import union_all


def transition_rates(snapshots: Snapshots) -> DataFrame:
    """Return each observed transition with its ``rate`` and the source state's current customer count (``starters``).

    A state is ``churned``, or ``active`` plus the contract type. States with no outgoing transitions are absorbing.
    """
    state = F.when(F.col("churned"), "churned").otherwise(
        F.concat_ws(":", F.lit("active"), "contract_type")
    )
    transitions = snapshots.linked().withColumns(
        {"state_name": state, "next_state": F.when(F.col("in_next"), next_value(state))}
    )
    counts = materialize(
        transitions.groupBy("state_name", "next_state").agg(
            F.count("next_state").alias("moves"),
            F.count_if(F.col("next_date").isNull()).alias("newest"),
        )
    )
    states = counts.groupBy("state_name").agg(
        F.sum("moves").alias("all_moves"), F.sum("newest").alias("starters")
    )
    return states.join(counts.filter(F.col("moves") > 0), "state_name", "left").select(
        "state_name",
        F.coalesce("next_state", "state_name").alias("next_state"),
        F.coalesce(F.try_divide("moves", "all_moves"), F.lit(1.0)).alias("rate"),
        "starters",
    )


def subscriber_forecast(snapshots: Snapshots, steps: int = 12) -> DataFrame:
    """Forecast expected customers per state and step, assuming no new customers. Step 0 is the latest snapshot."""
    rates = materialize(transition_rates(snapshots))
    initial_counts = rates.select(
        "state_name", F.col("starters").cast("double").alias("expected_customers")
    ).distinct()
    zero_counts = initial_counts.withColumn("expected_customers", F.lit(0.0))
    populations = [initial_counts]
    for _ in range(steps):
        flows = (
            populations[-1]
            .join(rates, "state_name")
            .selectExpr("next_state", "expected_customers * rate")
        )
        next_counts = (
            zero_counts.union(flows)
            .groupBy("state_name")
            .agg(F.sum("expected_customers").alias("expected_customers"))
        )
        populations.append(materialize(next_counts))
    return union_all(
        df.select(F.lit(step_no).alias("step_no"), "*")
        for step_no, df in enumerate(populations)
    )
