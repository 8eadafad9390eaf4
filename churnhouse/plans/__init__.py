"""Batch jobs that build and validate the lakehouse layers."""
