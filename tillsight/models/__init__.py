"""Models for forecasting, classification, segmentation and causal inference.

Every model is fitted on its full input, without sampling. Predictive models take a ``cutoff``, train only on data
before it, and return predictions alongside actual outcomes, so each run is also a backtest.
"""
