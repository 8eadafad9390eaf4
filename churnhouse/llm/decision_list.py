"""Decision lists of threshold rules, learned by sequential covering and applied as Spark expressions.

The learner uses incremental reduced error pruning (IREP; Fuernkranz and Widmer, 1994), with the pruning metric from
Cohen's "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]

_MAX_CONDITIONS = 4
_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the description of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _covers(rule, features), " and ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    features: Examples,
    is_positive: np.ndarray,
    min_support: int = 3,
    max_rules: int = 32,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the held-out third.
    Learning stops at the first rule that covers fewer than ``min_support`` positives or whose holdout precision is
    50% or less.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules and is_positive.any():
        is_holdout = (
            np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
            % _PRUNE_EVERY
            == 0
        )
        unpruned_rule = _grow_rule(
            _subset(features, ~is_holdout), is_positive[~is_holdout]
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule, _subset(features, is_holdout), is_positive[is_holdout]
        )
        covered = _covers(rule, features)
        if (
            is_positive[covered].sum() < min_support
            or _pruning_score(is_positive[covered & is_holdout]) <= 0
        ):
            break
        rules.append(rule)
        features = _subset(features, ~covered)
        is_positive = is_positive[~covered]
    return rules


def _grow_rule(features: Examples, is_positive: np.ndarray) -> Rule:
    """Greedily add up to ``_MAX_CONDITIONS`` conditions, until only positives are covered or no split has any gain."""
    rule: Rule = ()
    while len(rule) < _MAX_CONDITIONS and not is_positive.all():
        splits = [
            _best_split(name, above, features[name], is_positive)
            for name in features
            for above in (True, False)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(features)
        features, is_positive = _subset(features, covered), is_positive[covered]
    return rule


def _best_split(
    feature: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition]:
    """Return the highest margin-weighted FOIL information gain over all thresholds, and the corresponding condition.

    A threshold with a wide margin generalizes better than one placed right next to the negatives to cover a few more
    positives. The gain is therefore scaled by up to 2x, reached when the gap between values is one standard deviation.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, Condition(feature, above, float(unique_values[0]))
    covered_counts = np.cumsum(np.bincount(value_indices))[:-1]
    positive_counts = np.cumsum(np.bincount(value_indices, weights=is_positive))[:-1]
    if above:
        covered_counts = len(values) - covered_counts
        positive_counts = is_positive.sum() - positive_counts
    gains = positive_counts * (
        np.log2(np.maximum(positive_counts, 1) / covered_counts)
        - np.log2(is_positive.mean())
    )
    gains *= 1 + np.minimum(np.diff(unique_values) / values.std(), 1)
    best_index = gains.argmax()
    return float(gains[best_index]), Condition(
        feature, above, float(unique_values[best_index : best_index + 2].mean())
    )


def _prune_rule(rule: Rule, features: Examples, is_positive: np.ndarray) -> Rule:
    """Return the rule prefix that scores best on the holdout examples, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _pruning_score(is_positive[_covers(prefix, features)]),
    )


def _pruning_score(is_positive: np.ndarray) -> float:
    """Return (positives - negatives) / total for the covered examples, or 0 if there are none."""
    return float(2 * is_positive.mean() - 1) if len(is_positive) else 0.0


def _covers(rule: Rule, features: Mapping[str, Values]) -> Values:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _subset(features: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in features.items()}
