"""Design matrix for the churn models: an intercept, numeric terms and an indicator per frequent attribute value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import melt
from churnhouse.schema import ATTRIBUTES, SILVER_CUSTOMERS

INTERCEPT = "intercept"

# Maps each numeric term to its silver source column and SQL expression.
NUMERIC_TERMS = {
    "tenure": ("tenure", "tenure / 12"),
    "monthly_charges": ("monthly_charges", "double(monthly_charges) / 100"),
    "log_tenure": ("tenure", "log1p(greatest(tenure, 0))"),
    "log_monthly_charges": ("monthly_charges", "log1p(greatest(monthly_charges, 0))"),
}
LINEAR_TERMS = ("tenure", "monthly_charges")
CURVED_TERMS = tuple(NUMERIC_TERMS)


@dataclass(frozen=True)
class Design:
    """Numeric term names and (attribute, value) indicator levels. Unlisted values and nulls have no term."""

    numeric: tuple[str, ...]
    levels: tuple[tuple[str, str], ...]

    @classmethod
    def learn(
        cls, customers: DataFrame, numeric_terms: Sequence[str], min_percent: int = 1
    ) -> Design:
        """Create an indicator for each value in at least ``min_percent`` percent of rows (up to 100 per attribute)."""
        melted_df = melt(customers, [], ATTRIBUTES, "STRING", "attribute", "value")
        counts = materialize(melted_df.groupBy("attribute", "value").count())
        total_rows = counts.agg(F.zeroifnull(F.sum("count"))).first()[0] // len(
            ATTRIBUTES
        )
        frequent_levels = (
            counts.dropna()
            .filter(F.col("count") * 100 >= min_percent * total_rows)
            .collect()
        )
        return cls(
            tuple(numeric_terms),
            tuple(sorted((level.attribute, level.value) for level in frequent_levels)),
        )

    @property
    def names(self) -> list[str]:
        """Term names in coefficient order."""
        return [
            INTERCEPT,
            *self.numeric,
            *(f"{attribute}={value}" for attribute, value in self.levels),
        ]

    @property
    def attributes(self) -> list[str]:
        """Attributes with at least one indicator."""
        return list(dict.fromkeys(attribute for attribute, _ in self.levels))

    @cached_property
    def inputs(self) -> dict[str, Column]:
        """Compact feature columns by name: the numeric terms, followed by one index per attribute.

        The index is the position of the row's indicator in ``names``, or ``len(names)`` if the row has none.
        """
        numeric_cols = {name: F.expr(NUMERIC_TERMS[name][1]) for name in self.numeric}
        index_cols = {
            attribute: self._position(attribute) for attribute in self.attributes
        }
        return {
            f"x_{name}": column for name, column in (numeric_cols | index_cols).items()
        }

    def _position(self, attribute: str) -> Column:
        indexed_levels = enumerate(self.levels, start=1 + len(self.numeric))
        cases = " ".join(
            f"WHEN {_level_predicate(*level)} THEN {idx}S"
            for idx, level in indexed_levels
            if level[0] == attribute
        )
        return F.expr(f"CASE {cases} ELSE {len(self.names)}S END")

    def encode(self, customers: DataFrame) -> DataFrame:
        """Add the ``inputs`` columns to silver rows."""
        return customers.withColumns(self.inputs)

    def formulas(self) -> list[str]:
        """Return the SQL expression for every term except the intercept."""
        indicators = (f"int({_level_predicate(*level)})" for level in self.levels)
        return [*(NUMERIC_TERMS[name][1] for name in self.numeric), *indicators]

    def contributions(self, coefficients: Column) -> dict[str, Column]:
        """Return each silver column's contribution to the log odds, given an array of coefficients."""
        by_column = {
            name: F.zeroifnull(F.get(coefficients, self.inputs[f"x_{name}"]))
            for name in self.attributes
        }
        for idx, name in enumerate(self.numeric, start=1):
            source_col = NUMERIC_TERMS[name][0]
            by_column[source_col] = (
                by_column.get(source_col, 0.0)
                + coefficients[idx] * self.inputs[f"x_{name}"]
            )
        return by_column

    def probability(self, coefficients: Column) -> Column:
        """Return the churn probability, given an array of coefficients."""
        log_odds = sum(self.contributions(coefficients).values(), coefficients[0])
        return 1 / (1 + F.exp(-log_odds))


def _level_predicate(attribute: str, value: str) -> str:
    """Build the SQL predicate for a level. The value comes from the data, so it is hex-encoded to prevent injection."""
    literal = f"string(X'{value.encode().hex()}')"
    return f"{attribute} <=> CAST({literal} AS {SILVER_CUSTOMERS[attribute].dataType.simpleString()})"
