"""Customer churn and revenue analytics on a bronze, silver and gold lakehouse, in PySpark."""

__version__ = "0.1.0"
