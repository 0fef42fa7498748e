"""Installment analysis: profitability, cash flow and impact on cash sales."""
