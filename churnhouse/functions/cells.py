"""Parse raw string cells into nulls, numbers and booleans. Malformed input never raises an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Tokens that pandas and spreadsheets use to represent missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Validate numbers with a regex because Spark's casts also accept "inf", "1d", tabs and non-ASCII digits.
# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER = r"^ *+([+-]?)(?=[.]?[0-9])([0-9]*+)[.]?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_PLAIN_DECIMAL = r"^-?[0-9]++[.]?+[0-9]*+\z"


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or a missing-value token. Whitespace-only cells are not considered missing."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def missing_to_null(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def is_number(cell: Column) -> Column:
    """Check for a decimal number with optional sign, exponent and surrounding spaces. Null input returns null."""
    return cell.rlike(_NUMBER)


def is_long(cell: Column) -> Column:
    """Check for a 64-bit integer with no decimal point or exponent. Null input returns false."""
    return cell.rlike(_INTEGER) & cell.try_cast("long").isNotNull()


def to_truncated_int(cell: Column) -> Column:
    """Parse the cell as an int, truncating toward zero. Return null for non-numeric input or overflow.

    Truncation is done on the string, because casting through double or decimal would round ``12.999...`` up.
    """
    sign, int_digits, frac_digits, exponent = (
        F.regexp_extract(cell, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    decimal_position = F.length(int_digits) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    overflow_length = F.length(cell) + 11
    digit_count = F.greatest(F.least(decimal_position, overflow_length), F.lit(0)).cast(
        "int"
    )
    truncated = F.concat(
        sign, F.lit("0"), F.rpad(F.concat(int_digits, frac_digits), digit_count, "0")
    )
    return (
        F.when(cell.rlike(_INTEGER), cell)
        .when(is_number(cell), truncated)
        .try_cast("int")
    )


def to_decimal(cell: Column, dtype: DecimalType) -> Column:
    """Parse the cell as ``dtype``, rounding half away from zero. Return null for non-numeric input or overflow.

    Extreme exponents are range-checked as doubles first, because the decimal cast would expand all their zeros.
    """
    magnitude = F.abs(cell.try_cast("double"))
    bounded = F.when(magnitude < 10.0 ** -(dtype.scale + 1), "0").when(
        magnitude < 10.0**dtype.precision, cell
    )
    return (
        F.when(cell.rlike(_PLAIN_DECIMAL), cell)
        .when(is_number(cell), bounded)
        .try_cast(dtype)
    )


def number_to_flag(cell: Column) -> Column:
    """Map any numeric representation of exactly 1 to true, exactly 0 to false, and anything else to null."""
    nonzero_digits = F.regexp_replace(cell, "[eE].*|[^1-9]", "")
    flag = F.when(nonzero_digits == "", False).when(
        (nonzero_digits == "1") & (cell.try_cast("double") == 1), True
    )
    return (
        F.when(cell == "0", False).when(cell == "1", True).when(is_number(cell), flag)
    )


def word_to_flag(
    cell: Column, true_values: Sequence[str], false_values: Sequence[str]
) -> Column:
    """Map exact matches of ``true_values`` and ``false_values`` to booleans, and anything else to null."""
    return F.when(cell.isin(*true_values), True).when(cell.isin(*false_values), False)
