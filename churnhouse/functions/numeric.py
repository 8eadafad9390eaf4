"""Rate, sum and binning helpers. Amounts and percentages use decimals for consistent rounding across platforms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from churnhouse.schema import REVENUE

PERCENT = DecimalType(5, 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from two counts, rounded half away from zero to two places; null if the denominator is 0."""
    return F.try_divide((numerator * 100).cast(DecimalType(20, 0)), denominator).cast(
        PERCENT
    )


def revenue_sum(amount: Column, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching the optional condition, defaulting to 0."""
    filtered_amount = amount if condition is None else F.when(condition, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(REVENUE)


def bucketize(
    value: Column, lower_bound: int, upper_bounds: Mapping[str, int], default_label: str
) -> Column:
    """Return the value's bin label. Bins are contiguous from ``lower_bound``, with inclusive upper bounds."""
    label = F.when(value < lower_bound, default_label)
    for name, upper_bound in upper_bounds.items():
        label = label.when(value <= upper_bound, name)
    return label.otherwise(default_label)


def clamp_negative(value: Column) -> Column:
    """Clamp negative values to zero, preserving nulls and the data type."""
    return F.when(value < 0, F.lit(0).cast("byte")).otherwise(value)


def z_score(value: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score, or 0 if the standard deviation is zero or None."""
    return (value.cast("double") - mean) / stddev if stddev else F.lit(0.0)
