"""Cross-validated model selection over linear and tree-based churn classifiers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.ml.design import CURVED_TERMS, Design
from churnhouse.ml.forests import truncated_forest_probability
from churnhouse.ml.roc import compute_roc_auc
from churnhouse.operators.execution import cached, run_concurrently, task_count
from churnhouse.operators.reshape import create_local_dataframe, union_all

_RANKING_SCHEMA = "rank_no int, model_kind string, settings string, mean_roc_area double, roc_area_deviation double"
# Each fit caches its own copy of the data. A second fit uses the idle time between stages; more cause disk spill.
_MAX_CONCURRENT_FITS = 2


@dataclass(frozen=True)
class Candidate:
    """An MLlib classifier class and the hyperparameters to evaluate it with."""

    classifier: type
    settings: Mapping[str, float]

    def fit(self, examples: DataFrame) -> Model:
        """Fit the classifier on the ``features`` and ``label`` columns."""
        return self.classifier(**self.settings).fit(examples)

    def is_deeper_than(self, other: Candidate) -> bool:
        """Return whether both are random forests that differ only in ``maxDepth``, and this one is deeper."""
        return (
            all(
                c.classifier is RandomForestClassifier and "maxDepth" in c.settings
                for c in (self, other)
            )
            and {**self.settings, "maxDepth": None}
            == {**other.settings, "maxDepth": None}
            and self.settings["maxDepth"] > other.settings["maxDepth"]
        )


CANDIDATES = (
    Candidate(LogisticRegression, {"regParam": 0.002, "maxIter": 30}),
    Candidate(LogisticRegression, {"regParam": 0.1, "maxIter": 30}),
    Candidate(
        DecisionTreeClassifier, {"maxDepth": 6, "minInstancesPerNode": 20, "seed": 1}
    ),
    Candidate(RandomForestClassifier, {"numTrees": 20, "maxDepth": 4, "seed": 1}),
    Candidate(RandomForestClassifier, {"numTrees": 20, "maxDepth": 7, "seed": 1}),
)


@dataclass(frozen=True)
class Selection:
    """The candidates ranked by held-out ROC AUC, and the best one refitted as a pipeline that scores silver rows."""

    ranking: DataFrame
    best: PipelineModel | None


def select_churn_model(
    customers: DataFrame, candidates: Sequence[Candidate] = CANDIDATES, folds: int = 3
) -> Selection:
    """Cross-validate the candidates on labelled customers. The result is empty unless every fold has both classes."""
    spark = customers.sparkSession
    labelled = customers.filter(F.col("churned").isNotNull()).withColumns(
        {
            "label": F.col("churned").cast("double"),
            "fold": F.pmod(F.xxhash64("customer_id"), F.lit(folds)).cast("int"),
        }
    )
    if labelled.select("fold", "label").distinct().count() < 2 * folds:
        return Selection(create_local_dataframe(spark, [], _RANKING_SCHEMA), None)

    encoder = _build_feature_encoder(Design.learn(labelled, CURVED_TERMS))
    with cached(
        _copy_to_new_session(
            encoder.transform(labelled).select("features", "label", "fold")
        )
    ) as examples:
        examples.sparkSession.conf.set(
            "spark.sql.shuffle.partitions", task_count(spark, examples.count())
        )
        aucs = _cross_validate_auc(examples, candidates, folds)
        results = sorted(
            zip(candidates, aucs.mean(axis=0), aucs.std(axis=0)),
            key=lambda result: -result[1],
        )
        best_model = PipelineModel([*encoder.stages, results[0][0].fit(examples)])

    ranking = [
        (
            rank_no,
            candidate.classifier.__name__,
            json.dumps(candidate.settings),
            float(mean_auc),
            float(std_auc),
        )
        for rank_no, (candidate, mean_auc, std_auc) in enumerate(results, start=1)
    ]
    return Selection(
        create_local_dataframe(spark, ranking, _RANKING_SCHEMA), best_model
    )


def _cross_validate_auc(
    examples: DataFrame, candidates: Sequence[Candidate], folds: int
) -> np.ndarray:
    """Return a matrix of ROC AUC values with one row per fold and one column per candidate.

    All folds read the same cached examples, forests that differ only in depth are trained once, and each fold is
    scored by all candidates in a single pass.
    """
    spark = examples.sparkSession
    source_indices = [
        _find_deepest_candidate(candidates, index) for index in range(len(candidates))
    ]

    def fit_folds(index: int) -> list[Model]:
        return [
            candidates[index].fit(examples.filter(F.col("fold") != fold))
            for fold in range(folds)
        ]

    models = {}
    for indices in batched(sorted(set(source_indices)), _MAX_CONCURRENT_FITS):
        models.update(
            zip(
                indices,
                run_concurrently(
                    spark, *(partial(fit_folds, index) for index in indices)
                ),
            )
        )

    def score_fold(fold: int) -> DataFrame:
        df = examples.filter(F.col("fold") == fold)
        score_cols = [f"score_{index}" for index in range(len(candidates))]
        for index, source_index in enumerate(source_indices):
            model = models[source_index][fold]
            if source_index == index:
                scored = model.transform(df, {model.rawPredictionCol: ""})
                score = vector_to_array(F.col("probability"))[1]
            else:
                scored = df
                score = truncated_forest_probability(
                    spark, model, candidates[index].settings["maxDepth"]
                )
            df = scored.select(*df.columns, score.alias(score_cols[index]))
        return df.select(
            "fold",
            "label",
            F.posexplode(F.array(*score_cols)).alias("candidate", "score"),
        )

    scores = union_all(
        run_concurrently(spark, *(partial(score_fold, fold) for fold in range(folds)))
    )
    aucs = compute_roc_auc(scores, ["fold", "candidate"])
    return np.array(
        [
            [aucs[fold, index] for index in range(len(candidates))]
            for fold in range(folds)
        ]
    )


def _find_deepest_candidate(candidates: Sequence[Candidate], index: int) -> int:
    """Return the index of the deepest forest that can be truncated to ``candidates[index]``, or ``index`` if none."""
    for other_index, candidate in enumerate(candidates):
        if candidate.is_deeper_than(candidates[index]):
            index = other_index
    return index


def _copy_to_new_session(df: DataFrame) -> DataFrame:
    """Return the same DataFrame bound to a new SparkSession.

    MLlib serializes a linear model to its tasks together with the session that trained it. Spark 4.1 cannot serialize
    a session once an ``Observation`` has been used in it, so training runs in a separate session.
    """
    view_name = f"examples_{uuid.uuid4().hex}"
    new_session = df.sparkSession.newSession()
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        new_session.catalog.dropGlobalTempView(view_name)


def _build_feature_encoder(design: Design) -> PipelineModel:
    formulas = {
        f"term_{index}": formula
        for index, formula in enumerate(design.formulas(), start=1)
    }
    select_list = ", ".join(
        f"{formula} AS {name}" for name, formula in formulas.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(formulas), outputCol="features"),
        ]
    )
