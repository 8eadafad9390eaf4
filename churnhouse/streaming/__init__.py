"""Structured Streaming jobs that process raw rows incrementally.

Each run processes the available data and exits; the next run resumes from the checkpoint. No job uses a watermark,
because files can arrive weeks late and must not be dropped. Results are independent of arrival order.
"""
