"""Training jobs that persist models, scores and metrics to the gold layer, and loaders for the saved models."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from churnhouse import tables
from churnhouse.history.snapshots import Snapshots
from churnhouse.ml import scoring
from churnhouse.ml.clusters import fit_segmentation
from churnhouse.ml.logistic import TERM_SCHEMA, LogisticModel, fit_explainable_model
from churnhouse.ml.selection import select_churn_model
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.sources.lakehouse import Lakehouse
from churnhouse.sources.versions import Table

# Table readers skip underscore-prefixed directories, so the pipeline can be published inside the ranking table.
_PIPELINE_FOLDER = "_best_pipeline"
_FORECAST_SCHEMA = "customer_id string, snapshot_date date, churned_next boolean, churn_probability double"

log = logging.getLogger(__name__)


def train_churn_model(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Fit and save the explainable model and return its terms. Keep the existing model if either class is missing."""
    model = fit_explainable_model(customers)
    if model is None:
        log.warning(
            "No churn model was fitted, because one of the two labels does not occur"
        )
        return create_local_dataframe(lake.spark, [], TERM_SCHEMA)
    return lake.replace(tables.CHURN_MODEL, model.to_frame(lake.spark))


def load_model(lake: Lakehouse, table: Table = tables.CHURN_MODEL) -> LogisticModel:
    """Load a saved logistic model for scoring new data."""
    return LogisticModel.from_frame(lake.read(table))


def store_risk_scores(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Store out-of-fold scores for all customers and a JSON evaluation report, and return the scores."""
    scores = lake.replace(tables.RISK_SCORES, scoring.score_out_of_fold(customers))
    metrics = lake.replace(
        tables.RISK_REPORT, scoring.evaluate_scores(scores, "churned")
    )
    log.info("Held-out quality of the churn scores: %s", metrics.first().asDict())
    return scores


def forecast_next_snapshot(lake: Lakehouse, snapshots: Snapshots) -> DataFrame:
    """Fit and save the next-snapshot model and return its latest-period backtest (empty if history is too short)."""
    model = scoring.fit_next_snapshot_model(snapshots)
    if model is None:
        log.warning(
            "No forecast was made, because it takes three snapshots to learn and test one"
        )
        return create_local_dataframe(lake.spark, [], _FORECAST_SCHEMA)
    lake.replace(tables.NEXT_MONTH_MODEL, model.to_frame(lake.spark))
    return scoring.latest_forecast(snapshots, model)


def store_best_model(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Cross-validate the candidate models, publish the ranking together with the best model, and return the ranking."""
    selection = select_churn_model(customers)
    if selection.best is None:
        log.warning("No model was selected, because a fold lacks one of the two labels")
        return selection.ranking
    version = lake.stage(tables.MODEL_SELECTION, selection.ranking)
    selection.best.save(f"{version.path}/{_PIPELINE_FOLDER}")
    lake.publish(version)
    return lake.read_version(version)


def load_best_model(lake: Lakehouse) -> PipelineModel:
    """Load the best pipeline from the latest model selection. Its ``transform`` expects silver rows."""
    return PipelineModel.load(
        f"{lake.location(tables.MODEL_SELECTION)}/{_PIPELINE_FOLDER}"
    )


def cluster_customers(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Fit customer segments, store their means and sizes, and return each customer's assignment."""
    segmentation = fit_segmentation(customers)
    lake.replace(tables.CLUSTERS, segmentation.to_frame(lake.spark))
    return segmentation.assign(customers)
