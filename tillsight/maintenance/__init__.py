"""Stored tables that are updated incrementally, without reprocessing historical data.

Loads are idempotent: an interrupted load can be retried safely, and rerunning a completed load is a no-op.
"""
