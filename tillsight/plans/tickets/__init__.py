"""Ticket size (purchase amount) analysis: distribution, outliers and differences between merchants."""
