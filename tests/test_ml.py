"""Validate trained models against brute-force NumPy implementations of their objectives and on held-out customers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from churnhouse import tables
from churnhouse.errors import ChurnhouseError
from churnhouse.history.snapshots import Snapshots
from churnhouse.ml import clusters, forecast, hazard, jobs, newton, queries, scoring
from churnhouse.ml.clusters import fit_segmentation
from churnhouse.ml.hazard import FLAG_TERMS, hazard_ratios
from churnhouse.ml.logistic import fit_explainable_model, fit_scoring_model
from churnhouse.schema import ADD_ONS, ATTRIBUTES
from churnhouse.sources.inputs import bronze_history, staged_customers
from tests.comparing import (
    assert_same_rows,
    settings,
    sorts_input_splits,
    collect_sorted_tuples,
)
from tests.rows import create_input_df, history_row, staged_row


@pytest.fixture(params=["sample_dir", "messy_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_staged_customers(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/staged_customers.parquet").astype(
        {"monthly_charges": float}
    )


def yes(customers: pd.DataFrame, columns) -> pd.DataFrame:
    return customers[list(columns)].isin([True, "Yes"]).astype(float)


def one_hot_encode(customers: pd.DataFrame) -> pd.DataFrame:
    categories = customers[list(ATTRIBUTES)].map(
        lambda value: str(value).lower() if isinstance(value, bool) else value
    )
    return pd.get_dummies(categories, prefix_sep="=", dtype=float)


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def collect_by_term(df, column: str) -> pd.Series:
    return df.toPandas().set_index("term")[column]


def test_explainable_model_minimizes_regularized_log_loss(spark, lake, filled_dir):
    customers = read_staged_customers(filled_dir).dropna(subset="churned")
    encoded = one_hot_encode(customers)
    x = encoded.loc[:, encoded.sum() * 100 >= len(encoded)].assign(
        intercept=1.0,
        tenure=customers.tenure / 12,
        monthly_charges=customers.monthly_charges / 100,
    )
    weights = collect_by_term(
        jobs.train_churn_model(lake, staged_customers(spark, filled_dir)), "coefficient"
    )
    odds_ratios = collect_by_term(
        queries.churn_logistic_model(spark, filled_dir), "odds_ratio"
    )
    assert sorted(weights.index) == sorted(x.columns)
    assert odds_ratios.to_dict() == pytest.approx(np.exp(weights).to_dict(), rel=1e-12)

    ridge = 0.01 * (x.columns != "intercept")
    weights = weights[x.columns].to_numpy()
    x = x.to_numpy()
    p = np.exp(-np.logaddexp(0, -x @ weights))
    gradient = x.T @ (p - customers.churned.to_numpy(float)) / len(x) + ridge * weights
    hessian = (x.T * (p * (1 - p))) @ x / len(x) + np.diag(ridge)
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-7
    assert np.abs(gradient).max() < 1e-4


def test_saved_model_scores_new_data_with_unseen_categories(
    spark, lake, sample_dir, messy_dir
):
    weights = collect_by_term(
        jobs.train_churn_model(lake, staged_customers(spark, sample_dir)), "coefficient"
    )
    new_batch = read_staged_customers(messy_dir)
    x = one_hot_encode(new_batch).assign(
        intercept=1.0,
        tenure=new_batch.tenure / 12,
        monthly_charges=new_batch.monthly_charges / 100,
    )
    expected = np.exp(
        -np.logaddexp(0, -x.reindex(columns=weights.index, fill_value=0) @ weights)
    )
    predictions = (
        staged_customers(spark, messy_dir)
        .select(jobs.load_model(lake).probability())
        .collect()
    )
    assert [row[0] for row in predictions] == pytest.approx(expected.tolist())


def test_single_class_input_saves_no_model_but_returns_scores_and_hazard_ratios(
    spark, lake
):
    rows = [staged_row("A"), staged_row("B", tenure=3), staged_row("C", churned=None)]
    single_class_df = create_input_df(spark, "staged_customers", rows)
    assert jobs.train_churn_model(lake, single_class_df).isEmpty()
    assert not lake.exists(tables.CHURN_MODEL)
    assert [
        0 < row.churn_probability <= 0.5
        for row in scoring.score_out_of_fold(single_class_df).collect()
    ] == [True] * 3
    assert (
        collect_by_term(hazard_ratios(single_class_df), "hazard_ratio").tolist()
        == [1] * 11
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.churn_logistic_model, 0),
        (queries.churn_risk_scores, 0),
        (queries.churn_score_explanations, 0),
        (queries.churn_model_selection, 0),
        (queries.next_month_churn, 0),
        (queries.churn_hazard_model, 11),
        (queries.service_price_model, 0),
        (queries.customer_clusters, 0),
    ],
)
def test_empty_tables(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


def test_held_out_scores_are_calibrated_and_meet_baseline_auc(spark, lake, sample_dir):
    customers = staged_customers(spark, sample_dir)
    scores = jobs.store_risk_scores(lake, customers).toPandas()
    assert (
        scores.customer_id.is_unique
        and len(scores) == customers.dropna(subset="customer_id").count()
    )
    fold_fractions = scores.fold_no.value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx(dict.fromkeys(range(1, 6), 0.2), abs=0.02)
    assert np.allclose(
        scores.expected_loss,
        scores.churn_probability * scores.monthly_charges.astype(float),
    )

    labelled = scores.dropna(subset="churned")
    fitted = (
        customers.select(
            fit_explainable_model(customers).probability().alias("p"), "churned"
        )
        .dropna()
        .toPandas()
    )
    held_out_auc = roc_area(labelled.churn_probability, labelled.churned)
    assert labelled.churn_probability.mean() == pytest.approx(
        labelled.churned.mean(), abs=0.005
    )
    assert held_out_auc > roc_area(fitted.p, fitted.churned) - 0.01
    assert lake.read(tables.RISK_REPORT).first().roc_area == pytest.approx(
        held_out_auc, abs=1e-3
    )


def test_out_of_fold_scores_have_no_label_leakage(spark, messy_dir):
    customers = staged_customers(spark, messy_dir)
    scores = scoring.score_out_of_fold(customers).drop("churned")
    in_fold = F.col("customer_id").isin(
        [row.customer_id for row in scores.where("fold_no = 2").collect()]
    )
    flipped_scores = scoring.score_out_of_fold(
        customers.withColumn("churned", F.col("churned") != in_fold)
    ).drop("churned")
    assert_same_rows(flipped_scores.where(in_fold), scores.where(in_fold))
    assert collect_sorted_tuples(
        flipped_scores.where(~in_fold)
    ) != collect_sorted_tuples(scores.where(~in_fold))


def test_forecast_beats_tenure_baseline_without_leaking_latest_snapshot(
    spark, lake, sample_dir
):
    history_df = bronze_history(spark, sample_dir)
    snapshots = Snapshots.from_bronze(history_df)
    *_, scoring_date, latest_date = snapshots.dates
    forecast_df = jobs.forecast_next_snapshot(lake, snapshots)
    retained_df = snapshots.on(scoring_date).where("NOT churned")
    outcomes_df = retained_df.select("customer_id").join(
        snapshots.on(latest_date), "customer_id", "left"
    )
    assert collect_sorted_tuples(
        forecast_df, "customer_id", "churned_next"
    ) == collect_sorted_tuples(outcomes_df, "customer_id", "churned")

    labelled = (
        forecast_df.join(retained_df.select("customer_id", "tenure"), "customer_id")
        .dropna()
        .toPandas()
    )
    assert roc_area(labelled.churn_probability, labelled.churned_next) > roc_area(
        -labelled.tenure, labelled.churned_next
    )
    assert (
        1 / 1.5 < labelled.churn_probability.mean() / labelled.churned_next.mean() < 1.5
    )
    assert_same_rows(
        scoring.latest_forecast(
            snapshots, jobs.load_model(lake, tables.NEXT_MONTH_MODEL)
        ),
        forecast_df,
    )

    all_churned_df = history_df.withColumn(
        "churn",
        F.when(F.col("snapshot_date") == latest_date, "Yes").otherwise(F.col("churn")),
    )
    rerun_df = jobs.forecast_next_snapshot(lake, Snapshots.from_bronze(all_churned_df))
    assert_same_rows(rerun_df.drop("churned_next"), forecast_df.drop("churned_next"))


@pytest.mark.parametrize(("months", "rows"), [([1, 2], 0), ([1, 2, 3], 1)])
def test_forecast_requires_three_snapshots(spark, lake, months, rows):
    history_df = create_input_df(
        spark, "bronze_history", [history_row(n, n, f"C{n}") for n in months]
    )
    assert (
        len(
            jobs.forecast_next_snapshot(
                lake, Snapshots.from_bronze(history_df)
            ).collect()
        )
        == rows
    )


def test_explanations_list_top_feature_contributions_relative_to_mean(
    spark, sample_dir
):
    model = fit_scoring_model(staged_customers(spark, sample_dir))
    customers = read_staged_customers(sample_dir).set_index("customer_id")
    x = one_hot_encode(customers).assign(
        intercept=1.0,
        tenure=customers.tenure / 12,
        monthly_charges=customers.monthly_charges / 100,
        log_tenure=np.log1p(customers.tenure),
        log_monthly_charges=np.log1p(customers.monthly_charges),
    )
    contributions = x[model.design.names] * model.coefficients
    per_feature = (
        contributions.T.groupby(
            lambda term: term.partition("=")[0].removeprefix("log_")
        )
        .sum()
        .T
    )
    centered = (per_feature - per_feature.mean())[
        (contributions.sum(axis=1) >= 0) & ~customers.churned.isin([True])
    ]
    expected = (
        centered.stack()
        .sort_values(ascending=False)
        .groupby(level=0)
        .head(3)
        .sort_index()
    )

    explanations = queries.churn_score_explanations(spark, sample_dir).toPandas()
    odds_factors = explanations.set_index(
        ["customer_id", "trait"]
    ).odds_factor.sort_index()
    assert len(expected) > 100 and list(odds_factors.index) == list(expected.index)
    assert np.allclose(np.log(odds_factors), expected)
    assert (
        explanations.groupby("customer_id").odds_factor.rank(ascending=False)
        == explanations.rank_no
    ).all()


def test_forecast_trains_and_scores_without_sorting_input_splits(
    spark, lake, monkeypatch
):
    rows = [
        history_row(n, 1 + n % 3, f"C{n // 3}", churn="No" if n % 4 else "Yes")
        for n in range(36)
    ]
    original_as_blocks = newton.as_blocks
    training_dfs = []
    monkeypatch.setattr(
        newton,
        "as_blocks",
        lambda df: training_dfs.append(df) or original_as_blocks(df),
    )
    scores = jobs.forecast_next_snapshot(
        lake, Snapshots.from_bronze(create_input_df(spark, "bronze_history", rows * 2))
    )
    assert [sorts_input_splits(df) for df in (*training_dfs, scores)] == [False, False]
    assert (
        training_dfs[0].count(),
        scores.count(),
        scores.where("churned_next").count(),
    ) == (9, 9, 3)


def test_best_model_is_saved_and_generalizes_to_held_out_customers(
    spark, lake, sample_dir
):
    customers = staged_customers(spark, sample_dir)
    # Model selection must still work after an Observation has made the session non-serializable.
    customers.observe(Observation(), F.count("*")).count()
    is_held_out = F.pmod(F.hash("customer_id"), F.lit(4)) == 0
    ranking = (
        jobs.store_best_model(lake, customers.where(~is_held_out))
        .orderBy("rank_no")
        .toPandas()
    )
    assert {"LogisticRegression", "RandomForestClassifier"} <= set(ranking.model_kind)
    assert ranking.mean_roc_area.is_monotonic_decreasing

    scored_df = jobs.load_best_model(lake).transform(customers.where(is_held_out))
    predictions = (
        scored_df.select(vector_to_array("probability")[1].alias("p"), "churned")
        .dropna()
        .toPandas()
    )
    assert roc_area(predictions.p, predictions.churned) == pytest.approx(
        ranking.mean_roc_area[0], abs=0.03
    )
    assert ranking.mean_roc_area[0] > 0.75


def test_hazard_ratios_maximize_penalized_partial_likelihood(spark, filled_dir):
    customers = read_staged_customers(filled_dir).dropna(subset="churned")
    features = yes(customers, FLAG_TERMS).assign(
        monthly_charges=customers.monthly_charges / 100
    )
    weights = np.log(
        collect_by_term(queries.churn_hazard_model(spark, filled_dir), "hazard_ratio")
    )[features.columns].to_numpy()
    x = features.to_numpy()
    tenures = customers.tenure.to_numpy()
    strata = pd.factorize(customers.contract_type)[0]

    gradient = 0.001 * weights
    for event in np.flatnonzero(customers.churned.to_numpy(bool)):
        risk_set = x[(strata == strata[event]) & (tenures >= tenures[event])]
        hazards = np.exp(risk_set @ weights - (risk_set @ weights).max())
        gradient += (hazards @ risk_set / hazards.sum() - x[event]) / len(x)
    assert np.abs(gradient).max() < 1e-6


def test_service_prices_match_ridge_regression_solution(spark, filled_dir):
    customers = read_staged_customers(filled_dir).query("monthly_charges > 0")
    internet_flags = (
        one_hot_encode(customers)
        .filter(like="internet_service=")
        .drop(columns="internet_service=No")
    )
    service_flags = yes(customers, ["phone_service", "multiple_lines", *ADD_ONS])
    x = service_flags.join(internet_flags.loc[:, internet_flags.sum() >= 10]).assign(
        base=1.0
    )
    expected_prices = np.linalg.solve(
        x.T @ x + np.diag(x.columns != "base"), x.T @ customers.monthly_charges
    )
    prices_df = queries.service_price_model(spark, filled_dir)
    assert collect_by_term(prices_df, "price").to_dict() == pytest.approx(
        dict(zip(x.columns, expected_prices)), rel=1e-8
    )
    assert collect_by_term(prices_df, "customer_count").to_dict() == x.sum().to_dict()


def test_clusters_are_compact_deterministic_and_numbered_by_size(
    spark, lake, filled_dir
):
    customers = (
        read_staged_customers(filled_dir)
        .dropna(subset="customer_id")
        .sort_values(["monthly_charges", "customer_id"])
    )
    points = customers[["tenure", "monthly_charges"]].assign(
        addons=yes(customers, ADD_ONS).sum(axis=1)
    )
    points = ((points - points.mean()) / points.std(ddof=0)).set_index(
        customers.customer_id
    )
    clustered_df = jobs.cluster_customers(lake, staged_customers(spark, filled_dir))
    assignments = clustered_df.toPandas().set_index("customer_id").loc[points.index]

    sizes = assignments.groupby("cluster_no").size()
    centroids = points.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    price_quintiles = points.groupby(5 * np.arange(len(points)) // len(points))
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(points)), assignments.cluster_no - 1],
    )
    assert (distances.argmin(axis=1) + 1 == assignments.cluster_no).mean() >= 0.95
    assert (assignments.distance**2).sum() <= (
        (points - price_quintiles.transform("mean")) ** 2
    ).to_numpy().sum()
    assert collect_sorted_tuples(
        lake.read(tables.CLUSTERS), "cluster_no", "customer_count"
    ) == list(sizes.items())
    assert_same_rows(
        jobs.cluster_customers(
            lake, staged_customers(spark, filled_dir).repartition(5)
        ),
        clustered_df,
    )


@pytest.mark.parametrize(
    ("rare_tenures", "clusters"), [([], 1), ([20, 30], 3), ([20, 30, 40, 50], 5)]
)
def test_no_empty_clusters_given_enough_distinct_points(spark, rare_tenures, clusters):
    rows = [
        staged_row(f"{n:02}", tenure=tenure)
        for n, tenure in enumerate([10] * 40 + rare_tenures)
    ]
    customers = create_input_df(spark, "staged_customers", rows)
    clustered_df = fit_segmentation(customers).assign(customers)
    assert set(collect_sorted_tuples(clustered_df, "cluster_no", "distance")) == {
        (index + 1, 0.0) for index in range(clusters)
    }


def test_subscriber_forecast_matches_hand_computed_markov_chain(spark):
    transitions = {"stays": ("Monthly", "Monthly"), "commits": ("Monthly", "Annual")}
    rows = [
        history_row(n, n, customer_id, contract=contracts[n - 1])
        for customer_id, contracts in transitions.items()
        for n in (1, 2)
    ]
    forecast_df = forecast.subscriber_forecast(
        Snapshots.from_bronze(create_input_df(spark, "bronze_history", rows)), steps=3
    )
    assert collect_sorted_tuples(forecast_df) == [
        row
        for n in range(4)
        for row in [(n, "active:Annual", 2 - 0.5**n), (n, "active:Monthly", 0.5**n)]
    ]


def test_hazard_ratios_are_independent_of_band_width_scale_step_and_batch_size(
    spark, sample_dir, monkeypatch
):
    baseline_df = queries.churn_hazard_model(spark, sample_dir)
    monkeypatch.setattr(hazard, "_TENURES_PER_BAND", 7)
    monkeypatch.setattr(hazard, "_SCALE_STEP", 0.25)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_same_rows(queries.churn_hazard_model(spark, sample_dir), baseline_df)


def test_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    with pytest.raises(ChurnhouseError, match="did not settle"):
        fit_segmentation(staged_customers(spark, sample_dir))
