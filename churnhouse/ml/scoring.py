"""Customer churn scoring: out-of-fold scores, next-snapshot forecasts, evaluation metrics and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.history.snapshots import Snapshots, is_active, next_value
from churnhouse.ml.logistic import (
    LogisticModel,
    double_array_literal,
    fit_scoring_models,
    scoring_design,
)

_PROBABILITY_BINS = 1_000
_MIN_PROBABILITY = 1e-15


def score_out_of_fold(customers: DataFrame, folds: int = 5) -> DataFrame:
    """Score each customer with a non-null ID using a model fitted on the other folds. Folds are assigned by ID hash."""
    with_id = customers.filter(F.col("customer_id").isNotNull())
    with_fold = with_id.withColumn(
        "fold_no", (F.pmod(F.xxhash64("customer_id"), F.lit(folds)) + 1).cast("int")
    )
    design = scoring_design(with_id)
    models = fit_scoring_models(design.encode(with_fold), "churned", design, folds)
    fold_coefs = F.element_at(
        F.array(*(double_array_literal(model.coefficients) for model in models)),
        F.col("fold_no"),
    )
    probability = design.probability(F.col("coefficients")).alias("churn_probability")
    scores = with_fold.withColumn("coefficients", fold_coefs).select(
        "customer_id", "churned", "monthly_charges", "fold_no", probability
    )
    return scores.withColumn(
        "expected_loss", F.col("churn_probability") * F.col("monthly_charges")
    )


def evaluate_scores(scores: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics for ``churn_probability`` on the labelled rows. ROC AUC is computed over 1,000 bins."""
    probability = F.col("churn_probability")
    label = F.col(label_col)
    likelihood = F.when(label, probability).otherwise(1 - probability)
    bins = scores.filter(label.isNotNull()).groupBy(
        F.floor(probability * _PROBABILITY_BINS).alias("bin")
    )
    counts = bins.agg(
        F.count_if(label).cast("double").alias("leavers"),
        F.count_if(~label).cast("double").alias("stayers"),
        F.sum(probability).alias("probabilities"),
        F.sum(-F.log(F.greatest(likelihood, F.lit(_MIN_PROBABILITY)))).alias("losses"),
    )
    negatives_below = (
        F.sum("stayers").over(Window.orderBy("bin")) - F.col("stayers") / 2
    )
    positives = F.sum("leavers")
    negatives = F.sum("stayers")
    return counts.withColumn("wins", F.col("leavers") * negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0)).cast("long").alias("labelled_rows"),
        (positives / (positives + negatives)).alias("churned_share"),
        (F.sum("probabilities") / (positives + negatives)).alias("mean_probability"),
        (F.sum("losses") / (positives + negatives)).alias("log_loss"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("roc_area"),
    )


def fit_next_snapshot_model(snapshots: Snapshots) -> LogisticModel | None:
    """Fit a model on consecutive snapshots to predict which retained customers churn by the next one.

    The latest snapshot is held out to evaluate the forecast. Return None if there are fewer than three snapshots.
    """
    if len(snapshots.dates) < 3:
        return None
    history = snapshots.before(snapshots.dates[-1])
    design = scoring_design(history.on(history.dates[-1]))
    transitions = (
        history.transform(design.encode)
        .linked()
        .withColumn("churned_next", next_value("churned"))
    )
    examples = transitions.filter(
        F.col("in_next") & ~F.col("churned") & F.col("churned_next").isNotNull()
    )
    return fit_scoring_models(examples, "churned_next", design)[0]


def latest_forecast(snapshots: Snapshots, model: LogisticModel) -> DataFrame:
    """Score the retained customers in the second-latest snapshot and join their actual outcomes from the latest."""
    *_, scoring_date, latest_date = snapshots.dates
    retained = snapshots.on(scoring_date).filter(~F.col("churned"))
    scores = retained.select(
        "customer_id", "snapshot_date", model.probability().alias("churn_probability")
    )
    outcomes = snapshots.on(latest_date).select(
        "customer_id", F.col("churned").alias("churned_next")
    )
    joined = scores.join(outcomes, "customer_id", "left")
    return joined.select(
        "customer_id", "snapshot_date", "churned_next", "churn_probability"
    )


def explain_scores(
    customers: DataFrame, model: LogisticModel, threshold: float = 0.5, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features that most increase the score of each active customer at or above ``threshold``.

    ``odds_factor`` is the factor by which a feature multiplies the odds of churn relative to the average customer.
    Its logarithm is the feature's Shapley value in a linear model (Lundberg and Lee, 2017).
    """
    contributions = model.contributions()
    baseline = customers.agg(
        *(F.zeroifnull(F.avg(contribution)) for contribution in contributions.values())
    ).first()
    attributions = F.arrays_zip(
        F.zip_with(
            F.array(*contributions.values()),
            double_array_literal(baseline),
            lambda x, mean: x - mean,
        ).alias("excess"),
        F.lit(list(contributions)).alias("trait"),
        F.array(*(F.col(feature).cast("string") for feature in contributions)).alias(
            "trait_value"
        ),
    )
    active_customers = customers.filter(F.col("customer_id").isNotNull() & is_active())
    scored = active_customers.select(
        "customer_id",
        model.probability().alias("churn_probability"),
        F.slice(F.sort_array(attributions, asc=False), 1, top_n).alias("strongest"),
    )
    at_risk = scored.filter(F.col("churn_probability") >= threshold)
    ranked = at_risk.select(
        "*", F.posexplode_outer("strongest").alias("position", "reason")
    )
    return ranked.filter(F.col("reason.excess") > 0).select(
        "customer_id",
        "churn_probability",
        (F.col("position") + 1).alias("rank_no"),
        "reason.trait",
        "reason.trait_value",
        F.exp("reason.excess").alias("odds_factor"),
    )
