"""Optional tables and models built from existing lakehouse data.

Customer products require a loaded silver table. Snapshot products require a backfill.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from churnhouse import tables
from churnhouse.gold.marts import churn_cube
from churnhouse.history.changes import change_feed, customer_versions
from churnhouse.history.snapshots import Snapshots
from churnhouse.ml import jobs
from churnhouse.ml.features import build_feature_table
from churnhouse.plans.gold import build_star
from churnhouse.sources.lakehouse import Lakehouse

_CUSTOMER_PRODUCT_BUILDERS: dict[str, Callable[[Lakehouse, DataFrame], object]] = {
    "cube": lambda lake, customers: lake.replace(
        tables.CHURN_CUBE, churn_cube(customers)
    ),
    "star": build_star,
    "features": lambda lake, customers: lake.replace(
        tables.FEATURES, build_feature_table(customers)
    ),
    "churn-model": jobs.train_churn_model,
    "risk-scores": jobs.store_risk_scores,
    "best-model": jobs.store_best_model,
    "clusters": jobs.cluster_customers,
}
_SNAPSHOT_PRODUCT_BUILDERS: dict[str, Callable[[Lakehouse, Snapshots], object]] = {
    "changes": lambda lake, snapshots: lake.replace(
        tables.CUSTOMER_CHANGES, change_feed(snapshots)
    ),
    "versions": lambda lake, snapshots: lake.replace(
        tables.CUSTOMER_VERSIONS, customer_versions(snapshots)
    ),
    "next-month-model": jobs.forecast_next_snapshot,
}

PRODUCTS = (*_CUSTOMER_PRODUCT_BUILDERS, *_SNAPSHOT_PRODUCT_BUILDERS)


def build_product(lake: Lakehouse, name: str) -> None:
    """Build one of the ``PRODUCTS``, replacing its previous version."""
    if name in _CUSTOMER_PRODUCT_BUILDERS:
        _CUSTOMER_PRODUCT_BUILDERS[name](lake, lake.read(tables.CUSTOMERS))
    else:
        _SNAPSHOT_PRODUCT_BUILDERS[name](
            lake, Snapshots(lake.read(tables.CUSTOMER_SNAPSHOTS))
        )
