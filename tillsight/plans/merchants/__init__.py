"""Merchant-level analysis: identity, size and retention."""
