"""Intermediate report steps exposed as standalone queries, for drilling into a metric or starting a new analysis."""
