"""Analyses, grouped by subject area.

Each analysis is a function from DataFrames to a DataFrame. It comes with a ``query_*`` function, which runs it with
default parameters on the tables in a data directory, and where possible an equivalent ``.sql`` file.
Purchases are never deduplicated: every occurrence of a duplicate row is counted.
"""
