"""Customer segmentation using k-means on standardised tenure, price and add-on count.

Initialisation is deterministic and all sums are exact, so the segments do not depend on row order or partitioning.
Iterations run over distinct points weighted by count, which are far fewer than the customers in a large dataset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnhouse.errors import ChurnhouseError
from churnhouse.functions.services import addon_count
from churnhouse.operators.execution import run_concurrently, materialize
from churnhouse.operators.ranking import assign_ntiles
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.operators.statistics import means_and_deviations

CLUSTER_FEATURES = ("tenure", "monthly_charges", "addon_count")

_MAX_PASSES = 200

Point = Sequence[float]


@dataclass(frozen=True)
class StandardizedSpace:
    """Feature space with distances measured in standard deviations. Zero-variance features are ignored."""

    deviations: Mapping[str, float]

    def squared_distances(self, centroids: Sequence[Point]) -> Column:
        """Return an array column of the row's squared distance to each centroid."""
        weights = [
            stddev**-2 if stddev else 0.0
            for stddev in map(self.deviations.get, CLUSTER_FEATURES)
        ]
        distances = (
            " + ".join(
                f"{w!r}D * pow({name} - {c!r}D, 2)"
                for name, w, c in zip(CLUSTER_FEATURES, weights, centroid)
            )
            for centroid in centroids
        )
        return F.expr(f"CAST(array({', '.join(distances)}) AS ARRAY<DOUBLE>)")

    def nearest(self, centroids: Sequence[Point]) -> Column:
        """Return the zero-based index of the nearest centroid. Ties go to the lowest index."""
        distances = self.squared_distances(centroids)
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class Segmentation:
    """Assigns customers to the nearest of ``centres``. ``means`` and ``sizes`` describe the resulting clusters."""

    space: StandardizedSpace
    centres: Sequence[Point]
    means: Sequence[Point]
    sizes: Sequence[int]

    @property
    def numbers(self) -> list[int]:
        """Each cluster's rank by size, starting at 1 for the largest."""
        by_size = sorted(range(len(self.sizes)), key=lambda idx: -self.sizes[idx])
        return [by_size.index(idx) + 1 for idx in range(len(self.sizes))]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Return each customer's ``cluster_no`` and ``distance`` to that cluster's mean."""
        assignments = _select_features(customers).withColumn(
            "position", self.space.nearest(self.centres)
        )
        return assignments.select(
            "customer_id",
            F.get(F.lit(self.numbers), "position").cast("int").alias("cluster_no"),
            F.sqrt(F.get(self.space.squared_distances(self.means), "position")).alias(
                "distance"
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its size and feature means in the original units."""
        schema = "cluster_no int, customer_count long, " + ", ".join(
            f"mean_{name} double" for name in CLUSTER_FEATURES
        )
        clusters = zip(self.numbers, self.sizes, self.means)
        return create_local_dataframe(
            spark,
            sorted((number, size, *mean) for number, size, mean in clusters),
            schema,
        )


def fit_segmentation(
    customers: DataFrame, clusters: int = 5, tolerance: float = 0.02
) -> Segmentation:
    """Run k-means until the fraction of customers that would change cluster is at most ``tolerance``.

    Starts from equal-sized price buckets. Inertia never increases, so the result is no worse than those buckets.
    """
    points = _select_features(customers)
    feature_stats, centroids, weighted_points = run_concurrently(
        customers.sparkSession,
        lambda: means_and_deviations(points, CLUSTER_FEATURES),
        lambda: _initial_centroids(points, clusters),
        lambda: materialize(
            points.groupBy(*CLUSTER_FEATURES).agg(F.count("*").alias("weight"))
        ),
    )
    space = StandardizedSpace(
        {name: stddev for name, (_, stddev) in feature_stats.items()}
    )
    return _run_kmeans(
        weighted_points, space, centroids[: weighted_points.count()], tolerance
    )


def _run_kmeans(
    weighted_points: DataFrame,
    space: StandardizedSpace,
    centroids: Sequence[Point],
    tolerance: float,
) -> Segmentation:
    """Run Lloyd's algorithm. Each pass computes new means and counts the customers reassigned by the previous ones."""
    if not centroids:
        return Segmentation(space, [], [], [])
    model = None
    for _ in range(_MAX_PASSES):
        nearest = space.nearest(centroids)
        moved = nearest != space.nearest(model.centres) if model else F.lit(True)
        stats = _collect_cluster_sums(weighted_points, nearest, moved)
        if model and sum(cluster.moved for cluster in stats) <= tolerance * sum(
            model.sizes
        ):
            return model
        if len(stats) == len(centroids):
            model = Segmentation(
                space,
                centroids,
                list(map(_compute_centroid, stats)),
                [cluster.size for cluster in stats],
            )
            centroids = model.means
        else:
            model = None
            centroids = _reseed_empty_cluster(
                weighted_points,
                space,
                centroids,
                {cluster.position for cluster in stats},
            )
    raise ChurnhouseError(f"The clusters did not settle in {_MAX_PASSES} passes")


def _select_features(customers: DataFrame) -> DataFrame:
    valid_df = customers.filter(F.col("customer_id").isNotNull())
    return valid_df.withColumn("addon_count", addon_count()).select(
        "customer_id", *CLUSTER_FEATURES
    )


def _initial_centroids(points: DataFrame, k: int) -> list[Point]:
    bucketed_df = assign_ntiles(
        points, ["monthly_charges", "customer_id"], k, "group"
    ).withColumn("weight", F.lit(1))
    return [
        _compute_centroid(group)
        for group in _collect_cluster_sums(
            bucketed_df, F.col("group"), moved=F.lit(True)
        )
    ]


def _collect_cluster_sums(
    weighted_points: DataFrame, cluster_idx: Column, moved: Column
) -> list[Row]:
    clusters = weighted_points.groupBy(cluster_idx.alias("position")).agg(
        F.sum("weight").alias("size"),
        F.sum(F.when(moved, F.col("weight")).otherwise(0)).alias("moved"),
        *(F.expr(f"sum(weight * {name}) AS {name}") for name in CLUSTER_FEATURES),
    )
    return sorted(clusters.collect())


def _compute_centroid(cluster: Row) -> Point:
    return [float(cluster[name]) / cluster.size for name in CLUSTER_FEATURES]


def _reseed_empty_cluster(
    weighted_points: DataFrame,
    space: StandardizedSpace,
    centroids: Sequence[Point],
    non_empty: set[int],
) -> list[Point]:
    """Return the centroids with the first empty cluster reseeded at the point farthest from its nearest centroid."""
    empty_idx = min(set(range(len(centroids))) - non_empty)
    farthest = weighted_points.orderBy(
        F.array_min(space.squared_distances(centroids)).desc(), *CLUSTER_FEATURES
    ).first()
    return [
        *centroids[:empty_idx],
        [float(farthest[name]) for name in CLUSTER_FEATURES],
        *centroids[empty_idx + 1 :],
    ]
