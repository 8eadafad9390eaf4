"""Transformations from raw string columns to typed silver customer records."""
