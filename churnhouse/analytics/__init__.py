"""Customer analytics: churn drivers, survival analysis and revenue distribution."""
