"""Estimate service prices from customers' monthly charges."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions.services import YES_NO_SERVICES, holds, internet_item
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import create_local_dataframe

FIXED_TERMS = ("base", *YES_NO_SERVICES)


def estimate_service_prices(customers: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a ridge regression of monthly charges on subscribed services and return one ``price`` per ``term``.

    Each internet service type with at least ``min_rows`` paying customers gets a term, so the term count is unbounded.
    The types are mutually exclusive, so each one's price can be eliminated from the normal equations within Spark.
    That leaves nine equations for the remaining prices after a single pass over the customers.
    """
    paying = customers.filter(F.col("monthly_charges") > 0)
    by_bundle = paying.groupBy(
        internet_item().alias("term"),
        *(holds(name).alias(name) for name in YES_NO_SERVICES),
    )
    totals = by_bundle.agg(
        F.count("*").alias("customers"),
        F.sum("monthly_charges").cast("double").alias("paid"),
    )

    # For each internet type, aggregate the normal equation entries (X'X and X'y) of the fixed terms.
    factors = {
        **{name: f"{name} * customers" for name in FIXED_TERMS},
        "charge": "paid",
    }
    entries = list(product(FIXED_TERMS, factors))
    sum_exprs = (
        F.expr(f"double(sum({row} * {factors[column]})) AS {row}__{column}")
        for row, column in entries
    )
    internet_sums = materialize(
        totals.withColumn("base", F.lit(1)).groupBy("term").agg(*sum_exprs)
    )

    is_term = f"term IS NOT NULL AND base__base >= {min_rows}"
    reduced_exprs = (
        f"sum({row}__{column} - if({is_term}, base__{row} * base__{column} / (base__base + 1), 0))"
        for row, column in entries
    )
    count_exprs = (f"bigint(sum(base__{name}))" for name in FIXED_TERMS)
    equations, counts = internet_sums.selectExpr(
        f"array({', '.join(reduced_exprs)})", f"array({', '.join(count_exprs)})"
    ).first()
    result_schema = "term string, price double, customer_count long"
    if not counts[0]:
        return create_local_dataframe(customers.sparkSession, [], result_schema)

    augmented_matrix = np.reshape(equations, (len(FIXED_TERMS), -1))
    ridge = np.diag([0] + [1] * len(YES_NO_SERVICES))
    prices = np.linalg.solve(
        augmented_matrix[:, :-1] + ridge, augmented_matrix[:, -1]
    ).tolist()
    fixed_charges = sum(
        F.col(f"base__{name}") * price for name, price in zip(FIXED_TERMS, prices)
    )
    count = F.col("base__base")
    charges = F.col("base__charge")
    internet_prices = internet_sums.filter(is_term).select(
        "term", (charges - fixed_charges) / (count + 1), count.cast("long")
    )
    return create_local_dataframe(
        customers.sparkSession, zip(FIXED_TERMS, prices, counts), result_schema
    ).union(internet_prices)
