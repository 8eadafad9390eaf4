"""Business models built on the silver layer: churn and revenue aggregates, insights, reports and data marts."""
