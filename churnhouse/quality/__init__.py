"""Data profiling and quality checks for raw and silver data. Each returns its results as a DataFrame."""
