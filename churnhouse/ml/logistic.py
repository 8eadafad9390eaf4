"""Logistic regression churn model, stored as a coefficient table and scored with a Spark expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.ml import newton
from churnhouse.ml.design import CURVED_TERMS, LINEAR_TERMS, Design
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import create_local_dataframe

TERM_SCHEMA = (
    "term_no int, term string, attribute string, value string, coefficient double"
)

# Scoring models use a fixed L2 penalty, so its effect diminishes as the data grows. The intercept is also lightly
# regularized, which keeps the coefficients finite even when all labels belong to one class.
_SCORING_RIDGE = 1.0
_SCORING_INTERCEPT_RIDGE = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: a design spec and one coefficient per term."""

    design: Design
    coefficients: tuple[float, ...]

    def probability(self) -> Column:
        """Return the churn probability of a silver row. Nulls and unseen categories add zero to the log odds."""
        return self.design.probability(double_array_literal(self.coefficients))

    def contributions(self) -> dict[str, Column]:
        """Return each silver column's contribution to a row's log odds."""
        return self.design.contributions(double_array_literal(self.coefficients))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term."""
        levels = [(None, None)] * (1 + len(self.design.numeric)) + list(
            self.design.levels
        )
        terms = enumerate(zip(self.design.names, levels, self.coefficients))
        return create_local_dataframe(
            spark,
            [(i, name, *level, coef) for i, (name, level, coef) in terms],
            TERM_SCHEMA,
        )

    @classmethod
    def from_frame(cls, terms_df: DataFrame) -> LogisticModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        terms = terms_df.orderBy("term_no").collect()
        numeric = tuple(term.term for term in terms[1:] if term.attribute is None)
        levels = tuple(
            (term.attribute, term.value) for term in terms if term.attribute is not None
        )
        return cls(Design(numeric, levels), tuple(term.coefficient for term in terms))


def double_array_literal(values: Sequence[float]) -> Column:
    """Return the values as an ``array<double>`` literal."""
    return F.lit(np.asarray(values, dtype=float))


def fit_explainable_model(
    customers: DataFrame, penalty: float = 0.005
) -> LogisticModel | None:
    """Fit a model by minimizing mean log loss plus ``penalty`` times the sum of squared non-intercept coefficients.

    Tenure is scaled to years and price to hundreds. Nothing else is scaled, so coefficients are directly interpretable.
    Return None unless both classes are present, since the loss has no minimum otherwise.
    """
    labelled = customers.filter(F.col("churned").isNotNull())
    total_count, churned_count = labelled.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, total_count):
        return None
    design = Design.learn(labelled, LINEAR_TERMS)
    ridge = np.r_[0.0, np.full(len(design.names) - 1, 2 * penalty * total_count)]
    (coefficients,) = _fit(
        design.encode(labelled), "churned", design, ridge, F.lit(0), folds=1
    )
    return LogisticModel(design, tuple(coefficients.tolist()))


def scoring_design(customers: DataFrame) -> Design:
    """Build the design spec for scoring models, which allows nonlinear effects of tenure and price."""
    return Design.learn(customers, CURVED_TERMS)


def fit_scoring_model(customers: DataFrame) -> LogisticModel:
    """Fit a lightly regularized model of ``churned``, tuned for prediction."""
    design = scoring_design(customers)
    return fit_scoring_models(design.encode(customers), "churned", design)[0]


def fit_scoring_models(
    encoded: DataFrame, label_col: str, design: Design, folds: int = 1
) -> list[LogisticModel]:
    """Fit one scoring model on all encoded rows, or one per ``fold_no`` (1-based) with that fold held out.

    Coefficients are rounded to single precision to mask floating-point differences caused by summation order.
    """
    ridge = np.r_[
        _SCORING_INTERCEPT_RIDGE, np.full(len(design.names) - 1, _SCORING_RIDGE)
    ]
    fold_no = F.col("fold_no") if folds > 1 else F.lit(0)
    fitted = _fit(
        encoded.filter(F.col(label_col).isNotNull()),
        label_col,
        design,
        ridge,
        fold_no,
        folds,
    )
    return [
        LogisticModel(design, tuple(coefficients))
        for coefficients in fitted.astype(np.float32).tolist()
    ]


def _fit(
    encoded: DataFrame,
    label_col: str,
    design: Design,
    ridge: np.ndarray,
    fold_no: Column,
    folds: int,
) -> np.ndarray:
    """Return one row of fitted coefficients per held-out fold. All folds share the same passes over the data."""
    num_terms = len(ridge)
    num_numeric = len(design.numeric)
    examples = encoded.select(
        F.col(label_col).cast("int"), fold_no.alias("fold_no"), *design.inputs
    )
    blocks = materialize(newton.as_blocks(examples))

    def evaluate_objective(coefficients: np.ndarray) -> np.ndarray:
        def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
            labels, row_folds, *inputs = (column.to_numpy() for column in batch.columns)
            # Categories without a term map to an extra last column, which is dropped below.
            x = np.zeros((batch.num_rows, num_terms + 1))
            x[:, : 1 + num_numeric] = np.column_stack(
                [np.ones(batch.num_rows), *inputs[:num_numeric]]
            )
            for term_indices in inputs[num_numeric:]:
                x[np.arange(batch.num_rows), term_indices] = 1
            x = x[:, :num_terms]
            objective_parts = []
            for held_out_fold, log_odds in enumerate(coefficients @ x.T, start=1):
                train_mask = row_folds != held_out_fold
                log_normalizer = np.logaddexp(0, log_odds)
                loss = train_mask @ (log_normalizer - labels * log_odds)
                probability = np.exp(log_odds - log_normalizer)
                stddev = np.exp(log_odds / 2 - log_normalizer)
                gradient = (train_mask * (probability - labels)) @ x
                weighted_x = x * (train_mask * stddev)[:, None]
                objective_parts += [
                    [loss],
                    gradient,
                    (weighted_x.T @ weighted_x).ravel(),
                ]
            return np.concatenate(objective_parts)

        return newton.sum_over_blocks(
            blocks, evaluate_batch, folds * newton.packed_objective_size(num_terms)
        )

    return newton.minimize(evaluate_objective, ridge, folds)
