"""Recommendations for new merchants, derived from the standard reports: where, what and when to sell."""
