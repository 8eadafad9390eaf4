"""String normalisation for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters: ``non-binary`` becomes ``Non-Binary``.

    ``initcap`` only treats spaces as word boundaries, so it is applied to each token separately.
    ``transform`` also excludes the enclosing projection from whole-stage code generation. Without that, cleaning all
    21 columns would generate a single method too large for the JVM to compile, doubling the runtime.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = F.transform(
        tokens,
        lambda token: F.when(token.rlike(r"^\p{L}"), F.initcap(token)).otherwise(token),
    )
    return F.when(text.rlike(r"^[A-Z][a-z]*+\z"), text).otherwise(
        F.array_join(capitalised, "")
    )


def fold_spelling(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents and other whitespace are preserved."""
    return F.regexp_replace(F.trim(F.lower(text)), " +", " ")


def replace_value(text: Column, old: str, new: str) -> Column:
    """Replace values equal to ``old`` with ``new``. Substrings are not replaced."""
    return F.when(text == old, new).otherwise(text)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order, or ``''`` if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
