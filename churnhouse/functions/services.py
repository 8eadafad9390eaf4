"""Service subscription expressions for silver customers. Only an exact yes counts as subscribed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnhouse.schema import ADD_ONS, FLAG, NO, SILVER_CUSTOMERS, YES

YES_NO_SERVICES = ("phone_service", "multiple_lines", *ADD_ONS)


def holds(name: str) -> Column:
    """Return 1 if the silver column is true (boolean) or exactly ``Yes`` (string), otherwise 0."""
    subscribed_value = True if SILVER_CUSTOMERS[name].dataType == FLAG else YES
    return F.col(name).eqNullSafe(subscribed_value).cast("int")


def addon_count() -> Column:
    """Count how many of the six add-ons the customer subscribes to."""
    return sum(map(holds, ADD_ONS))


def internet_item() -> Column:
    """``internet_service=`` and the kind of line; null for a customer without internet."""
    service_type = F.col("internet_service")
    return F.when(
        service_type != NO, F.concat(F.lit("internet_service="), service_type)
    )
