"""Data quality checks for input tables and downstream reports."""
