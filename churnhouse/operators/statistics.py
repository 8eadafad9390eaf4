"""Exact summary statistics for non-null integer or two-decimal monetary columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.operators.execution import run_concurrently, materialize
from churnhouse.operators.lookup import LookupTable
from churnhouse.operators.ranking import rank_value_counts
from churnhouse.operators.reshape import aggregate_to_rows


def means_and_deviations(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and population standard deviation of each column.

    The sums are exact, so results do not depend on row order and a constant column has a standard deviation of exactly 0.
    """
    sum_exprs = (
        f"array(sum({name}), sum(CAST({name} AS DECIMAL(12, 2)) * {name}))"
        for name in columns
    )
    count, *sums = df.selectExpr("greatest(count(*), 1)", *sum_exprs).first()
    stats = {}
    for name, (total, sum_of_squares) in zip(columns, sums):
        mean = Fraction(total or 0) / count
        stats[name] = float(mean), math.sqrt(
            Fraction(sum_of_squares or 0) / count - mean**2
        )
    return stats


def correlations(
    df: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of each column pair, or null if either column is constant.

    The first scan computes value counts for all columns, from which means and ranks are derived (ties get their
    average rank). A second scan looks up the ranks. Values and ranks are centred to avoid precision loss in the
    sums of products.
    """
    counts = materialize(
        df.groupingSets([[name] for name in columns], *columns).agg(
            F.count("*").alias("value_rows")
        )
    )
    means_df = counts.selectExpr(
        *(
            f"double(sum({name} * value_rows)) / sum(value_rows) FILTER (WHERE {name} IS NOT NULL)"
            for name in columns
        )
    )

    def build_rank_lookup(name: str) -> LookupTable:
        centred_rank = (
            F.col("rows_below") + (F.col("value_rows") - F.col("group_rows")) / 2
        )
        ranks = rank_value_counts(counts.filter(F.col(name).isNotNull()), [], name)
        return LookupTable(
            ranks.select(name, centred_rank.alias(f"{name}_rank")), [name]
        )

    means, *lookups = run_concurrently(
        df.sparkSession,
        means_df.first,
        *(partial(build_rank_lookup, name) for name in columns),
    )
    ranked_df = df
    for lookup in lookups:
        ranked_df = lookup.attach_to(ranked_df, spread_by)
    centred_df = ranked_df.withColumns(
        {name: F.col(name).cast("double") - mean for name, mean in zip(columns, means)}
    )

    def build_correlation_sql(x: str, y: str) -> str:
        return f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y})))"

    pair_exprs = (
        {
            "measure_a": f"'{a}'",
            "measure_b": f"'{b}'",
            "row_count": "count(*)",
            "pearson": build_correlation_sql(a, b),
            "spearman": build_correlation_sql(f"{a}_rank", f"{b}_rank"),
        }
        for a, b in combinations(columns, 2)
    )
    return aggregate_to_rows(centred_df, pair_exprs)
