"""Tests that model selection reuses work across folds and candidates while matching MLlib's CrossValidator."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.ml.design import CURVED_TERMS, Design
from churnhouse.ml.forests import truncated_forest_probability
from churnhouse.ml.roc import compute_roc_auc
from churnhouse.ml.selection import (
    Candidate,
    _build_feature_encoder,
    _copy_to_new_session,
    select_churn_model,
)
from tests.rows import create_input_df, staged_row


def make_random_forest_candidate(max_depth: int, seed: int = 1) -> Candidate:
    return Candidate(
        RandomForestClassifier, {"numTrees": 5, "maxDepth": max_depth, "seed": seed}
    )


def build_training_examples(customers: DataFrame) -> DataFrame:
    encoded_df = _build_feature_encoder(
        Design.learn(customers, CURVED_TERMS)
    ).transform(customers)
    fold_expr = "int(pmod(xxhash64(customer_id), 2)) AS fold"
    return _copy_to_new_session(
        encoded_df.selectExpr("features", "double(churned) AS label", fold_expr)
    )


@pytest.fixture(scope="module")
def customers(spark) -> DataFrame:
    # Synthetic customers, including some duplicates and one customer with a null ID.
    rng, rows = random.Random(1), []
    for n in range(600):
        tenure = rng.randrange(72)
        price = rng.randrange(20, 120)
        contract = rng.choice(["Monthly", "Annual", None])
        churned = rng.random() < 0.3 - tenure / 150 + price / 300 + 0.2 * (
            contract == "Monthly"
        )
        values = {
            "tenure": tenure,
            "monthly_charges": Decimal(price),
            "contract_type": contract,
            "churned": churned,
        }
        rows.append(staged_row(f"C{n}" if n else None, **values))
    return create_input_df(spark, "staged_customers", rows + rows[:50]).coalesce(1)


def test_forests_differing_only_in_depth_are_fit_once_per_fold(customers, monkeypatch):
    original_fit = RandomForestClassifier._fit
    fit_calls = []

    def spy_fit(classifier, dataset):
        fit_calls.append((classifier.getMaxDepth(), classifier.getSeed()))
        return original_fit(classifier, dataset)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    ranking_df = select_churn_model(
        customers,
        [
            make_random_forest_candidate(1),
            make_random_forest_candidate(3),
            make_random_forest_candidate(2),
            make_random_forest_candidate(2, seed=2),
        ],
        folds=2,
    ).ranking
    best_params = json.loads(ranking_df.filter("rank_no = 1").first().settings)
    assert sorted(fit_calls[:-1]) == [(2, 2), (2, 2), (3, 1), (3, 1)]
    assert fit_calls[-1] == (best_params["maxDepth"], best_params["seed"])
    assert ranking_df.count() == 4


def test_ranking_and_best_model_match_mllib_cross_validator(customers):
    logistic_candidate = Candidate(LogisticRegression, {"regParam": 0.1, "maxIter": 3})
    candidates = [
        logistic_candidate,
        Candidate(DecisionTreeClassifier, {"maxDepth": 2, "seed": 1}),
        make_random_forest_candidate(2),
        make_random_forest_candidate(4),
    ]
    pipeline = Pipeline(stages=[])
    training_df = build_training_examples(customers)
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[
            {pipeline.stages: [candidate.classifier(**candidate.settings)]}
            for candidate in candidates
        ],
        evaluator=BinaryClassificationEvaluator(rawPredictionCol="probability"),
        numFolds=2,
        foldCol="fold",
    ).fit(training_df)

    selection = select_churn_model(customers, candidates, folds=2)
    actual_metrics = {
        row.settings: (row.mean_roc_area, row.roc_area_deviation)
        for row in selection.ranking.collect()
    }
    for candidate, *expected_metrics in zip(
        candidates, cv_model.avgMetrics, cv_model.stdMetrics
    ):
        assert actual_metrics[json.dumps(candidate.settings)] == pytest.approx(
            tuple(expected_metrics), abs=1e-12
        )
    scores, expected_scores = (
        [row.probability[1] for row in predictions_df.select("probability").collect()]
        for predictions_df in (
            selection.best.transform(customers),
            cv_model.transform(training_df),
        )
    )
    assert scores == pytest.approx(expected_scores, abs=1e-12)


def test_truncated_forest_scores_match_shallower_forest(spark, customers):
    training_df = build_training_examples(customers.repartition(3).localCheckpoint())
    deep_model = make_random_forest_candidate(7).fit(training_df)
    for depth in (0, 2, 4):
        predictions_df = (
            make_random_forest_candidate(depth).fit(training_df).transform(training_df)
        )
        probabilities_df = predictions_df.select(
            truncated_forest_probability(spark, deep_model, depth),
            vector_to_array(F.col("probability"))[1],
        )
        actual, expected = zip(*probabilities_df.collect())
        assert actual == expected


def test_roc_auc_matches_mllib_evaluator_regardless_of_partitioning(spark):
    random_df = spark.range(0, 7_000, numPartitions=1).selectExpr(
        "rand(1) AS risk", "rand(2) AS luck"
    )
    labeled_df = random_df.selectExpr(
        "double(luck < risk) AS label", "risk", "explode(array(1, 50, 100000)) AS steps"
    )
    scores_df = labeled_df.withColumn("score", F.expr("round(risk * steps) / steps"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    expected = {
        (steps,): evaluator.evaluate(scores_df.filter(F.col("steps") == steps))
        for steps in (1, 50, 100_000)
    }
    assert compute_roc_auc(scores_df.repartition(5), ["steps"]) == pytest.approx(
        expected, abs=1e-12
    )
