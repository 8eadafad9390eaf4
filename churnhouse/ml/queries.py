"""Machine learning queries on customer data. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import tables
from churnhouse.history.snapshots import Snapshots
from churnhouse.ml import features, forecast, hazard, jobs, prices, scoring
from churnhouse.ml.logistic import fit_scoring_model
from churnhouse.sources.inputs import bronze_history, staged_customers
from churnhouse.sources.lakehouse import Lakehouse


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of numeric features and the label for each customer."""
    return Lakehouse.scratch(spark).replace(
        tables.FEATURES, features.build_feature_table(staged_customers(spark, data_dir))
    )


def churn_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the explainable churn model, and return the odds ratio of each term."""
    terms = jobs.train_churn_model(
        Lakehouse.scratch(spark), staged_customers(spark, data_dir)
    )
    return terms.select("term", F.exp("coefficient").alias("odds_ratio"))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's out-of-fold churn probability and expected loss."""
    return jobs.store_risk_scores(
        Lakehouse.scratch(spark), staged_customers(spark, data_dir)
    )


def churn_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each high-risk customer's score the most."""
    customers = staged_customers(spark, data_dir)
    return scoring.explain_scores(customers, fit_scoring_model(customers))


def churn_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank linear and tree-based models by cross-validation and save the best one."""
    return jobs.store_best_model(
        Lakehouse.scratch(spark), staged_customers(spark, data_dir)
    )


def next_month_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn predictions for the latest snapshot alongside the actual outcomes."""
    return jobs.forecast_next_snapshot(
        Lakehouse.scratch(spark), Snapshots.from_bronze(bronze_history(spark, data_dir))
    )


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hazard ratios of services and customer attributes for churn over tenure."""
    return hazard.hazard_ratios(staged_customers(spark, data_dir))


def service_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's contribution to a customer's monthly charges."""
    return prices.estimate_service_prices(staged_customers(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five clusters, and save the cluster centroids and sizes."""
    return jobs.cluster_customers(
        Lakehouse.scratch(spark), staged_customers(spark, data_dir)
    )


def subscriber_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the current customer base twelve snapshots ahead."""
    return forecast.subscriber_forecast(
        Snapshots.from_bronze(bronze_history(spark, data_dir))
    )
