"""Data sources and sinks: input tables, landed CSV files, the lakehouse and relational databases."""
