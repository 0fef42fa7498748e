"""General-purpose DataFrame operators used to build the analyses.

Each operator assumes that a single key may hold a third of all rows, and documents how it handles that skew.
"""
