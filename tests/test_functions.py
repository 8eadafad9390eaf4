"""Column functions match exact Python arithmetic on edge cases and generated inputs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnhouse.functions import cells, numeric, text
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.schema import PRICE

NUMBER_PATTERN = r"[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*"
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        ".",
        "+",
        "-.",
        "e5",
        "1e",
        "1 2",
        "1d",
        "2f",
        "0x10",
        "1_000",
        "inf",
        "NaN",
        "7\n",
        "\t7",
        "４５",
    ),
    *(
        "12." + "9" * 60,
        "12" + "9" * 60 + "e-60",
        "0" * 70 + "5",
        "0." + "0" * 70 + "5e72",
        "9" * 4_000 + "x",
    ),
    *(
        "1e999999999999",
        "1e-999999999999",
        "0e999999999999",
        "1e2147483647",
        "-1e-400",
        "1." + "0" * 30 + "1",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
        "99999999.994",
        "99999999.995",
        "-0.005",
        "5e-3",
    ),
    *(
        "0.004" + "9" * 60,
        "9223372036854775807",
        "9223372036854775808",
        " +1 ",
        "10e-1",
        "-0",
        "-1",
        "100e-2",
        "1.",
    ),
]


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {dtype}"
    ).repartition(1)
    return [
        row[0]
        for row in df.orderBy("position").select(column_fn(F.col("value"))).collect()
    ]


def exact_readings(cell: str | None) -> tuple:
    """Return the cell parsed as a truncated int, a price and a boolean, and whether it is a 64-bit integer."""
    if cell is None or not re.fullmatch(NUMBER_PATTERN, cell):
        return None, None, None, False
    value = Decimal(cell.strip())
    truncated = int(value) if -(2**31) - 1 < value < 2**31 else None
    price = (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value.copy_abs() < Decimal("99999999.995")
        else None
    )
    is_long = not re.search("[.eE]", cell) and -(2**63) <= value < 2**63
    return truncated, price, {1: True, 0: False}.get(value), is_long


def all_readings(cell):
    parsed_columns = (
        cells.to_truncated_int(cell),
        cells.to_decimal(cell, PRICE),
        cells.number_to_flag(cell),
    )
    return F.struct(*parsed_columns, cells.is_long(cell))


def test_parses_edge_case_values_exactly(spark):
    parsed = evaluate(spark, all_readings, EDGE_CASE_VALUES)
    assert dict(zip(EDGE_CASE_VALUES, map(tuple, parsed))) == {
        cell: exact_readings(cell) for cell in EDGE_CASE_VALUES
    }


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("0159.+-e ", max_size=8)
        | st.from_regex(r"-?[0159]{0,11}\.[0459]{0,5}(e-?[0-9])?", fullmatch=True),
        min_size=60,
        max_size=60,
    )
)
def test_parses_generated_values_exactly(spark, generated):
    assert list(map(tuple, evaluate(spark, all_readings, generated))) == list(
        map(exact_readings, generated)
    )


def test_missing_tokens_require_exact_match(spark):
    non_missing = [" ", "na", "NA ", "Null", "0"]
    assert evaluate(spark, cells.missing_to_null, non_missing) == non_missing
    assert all(evaluate(spark, cells.is_missing, [None, *cells.MISSING_TOKENS]))


@pytest.mark.parametrize(
    "word",
    [
        "fEMALE",
        "non-binary",
        "won't  say",
        " male",
        "ÉTÉ",
        "женский",
        "a1b",
        "Male\n",
        "𐐨𐐨",
    ],
)
def test_title_case_treats_non_letters_as_word_boundaries(spark, word):
    assert evaluate(spark, text.title_case, [word, None]) == [word.title(), None]


def test_title_case_preserves_cased_symbols(spark):
    assert evaluate(spark, text.title_case, ["ⅳ ⒶⒷ"]) == ["ⅳ ⒶⒷ"]


def test_text_normalization_preserves_accents_and_tabs(spark):
    assert evaluate(spark, text.fold_spelling, ["  PRÉ   Paid ", "\tCard"]) == [
        "pré paid",
        "\tcard",
    ]


def test_bucket_upper_bounds_are_inclusive(spark):
    values = [-1, 0, 2, 3, 4, 5, None]
    labels = evaluate(
        spark,
        lambda value: numeric.bucketize(value, 0, {"a": 2, "b": 4}, "out"),
        values,
        "int",
    )
    assert labels == ["out", "a", "a", "b", "b", "out", "out"]


def test_clamp_negative_preserves_nulls(spark):
    assert evaluate(spark, numeric.clamp_negative, [-3, 4, None], "int") == [0, 4, None]


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    rates = evaluate(
        spark,
        lambda denominator: numeric.percent(F.lit(1), denominator),
        [800, 3, 0],
        "long",
    )
    assert rates == [Decimal("0.13"), Decimal("33.33"), None]
