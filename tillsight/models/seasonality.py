"""Estimate monthly demand factors, controlling for merchant openings and closures.

An open merchant's expected purchase count in a month is its base rate times the month's factor. In this Poisson
model the base rates cancel out: the factors depend only on the purchase counts per month and per *span*, the range
from a merchant's first to its last active month. Spark aggregates the purchases to these sufficient statistics,
whose size is bounded by the date range.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillsight.operators.summaries import from_pandas
from tillsight.operators.totals import count_transactions
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

log = logging.getLogger(__name__)

TOLERANCE = 1e-7
# If no solution exists, some factors tend to zero. Fitting stops once one falls to this fraction of the mean.
_DIVERGENCE_RATIO = 1e-10
_SCHEMA = "month_start date, transactions bigint, open_merchants bigint, factor double"


@dataclass(frozen=True)
class MonthSpans:
    """Inclusive ranges of month indices, from ``first`` to ``last``, in a calendar of length ``months``."""

    first: np.ndarray
    last: np.ndarray
    months: int

    def within(self, month_values: np.ndarray) -> np.ndarray:
        """For each span, sum the values of its months."""
        prefix_sums = np.append(0, month_values.cumsum())
        return prefix_sums[self.last + 1] - prefix_sums[self.first]

    def covering(self, span_values: np.ndarray) -> np.ndarray:
        """For each month, sum the values of the spans that include it."""
        opening, closing = (
            np.bincount(edge, span_values, self.months + 1)
            for edge in (self.first, self.last + 1)
        )
        return (opening - closing).cumsum()[:-1]


def estimate_like_for_like_seasonality(purchases: DataFrame) -> DataFrame:
    """Return the transaction count, open merchant count and ``factor`` (mean 1) for each month with purchases.

    A merchant is open from the month of its first purchase through that of its last. If the fit does not converge,
    a warning is logged and the best factors found are returned.
    """
    prepared = prepare_purchases(purchases, "merchant_id", "purchase_date")
    monthly_totals = (
        count_transactions(prepared, "month_start")
        .toArrow()
        .to_pandas()
        .sort_values("month_start")
    )
    span_totals = (
        prepared.groupBy("merchant_id")
        .agg(
            F.min("month_start").alias("opened"),
            F.max("month_start").alias("closed"),
            count("*").alias("rows"),
        )
        .groupBy("opened", "closed")
        .agg(count("*").alias("merchants"), F.sum("rows").alias("transactions"))
        .toArrow()
        .to_pandas()
    )
    calendar = pd.Index(monthly_totals["month_start"])
    spans = MonthSpans(
        calendar.get_indexer(span_totals["opened"]),
        calendar.get_indexer(span_totals["closed"]),
        len(calendar),
    )
    counts = (
        monthly_totals["transactions"].to_numpy(),
        span_totals["transactions"].to_numpy(),
    )
    factors, converged = (
        fit_seasonal_factors(spans, *counts) if len(monthly_totals) else ([], True)
    )
    if not converged:
        log.warning(
            "no seasonal factors fit the purchases exactly; some months are linked by too few merchants"
        )
    result = monthly_totals.assign(
        open_merchants=spans.covering(span_totals["merchants"]).astype("int64"),
        factor=factors,
    )
    return from_pandas(purchases.sparkSession, result, _SCHEMA)


def fit_seasonal_factors(
    spans: MonthSpans, month_counts: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Fit factors so that the expected purchase counts match ``month_counts``, and return ``(factors, converged)``.

    Newton's method on the log factors needs only a few iterations, even when few merchants link consecutive months
    and iterative proportional fitting would converge slowly. The solver is matrix-free, so it scales to many months.
    """
    # Single-month spans carry no information about the factors, and their rounding errors could swamp the other spans.
    is_single_month = spans.first == spans.last
    month_counts, span_counts = (
        month_counts - spans.covering(span_counts * is_single_month),
        span_counts * ~is_single_month,
    )

    def log_likelihood(factors: np.ndarray) -> float:
        return month_counts @ np.log(factors) - span_counts @ np.log(
            spans.within(factors)
        )

    factors = np.ones(spans.months)
    while factors.min() > _DIVERGENCE_RATIO:
        step = _compute_newton_step(spans, month_counts, span_counts, factors)
        step_norm = np.abs(step).max()
        # Backtracking line search. If no step size improves the likelihood, only rounding error remains.
        candidates = (
            factors * np.exp(step / max(1.0, step_norm) / 2**halvings)
            for halvings in range(20)
        )
        improved = next(
            (
                candidate
                for candidate in candidates
                if log_likelihood(candidate) > log_likelihood(factors)
            ),
            None,
        )
        if step_norm < TOLERANCE or improved is None:
            # Convergence is quadratic near a solution: the remaining error is about the square of the step.
            converged = step_norm < 0.01
            factors = factors * np.exp(step) if converged else factors
            return factors / factors.mean(), converged
        factors = improved / improved.mean()
    return factors, False


def _compute_newton_step(
    spans: MonthSpans,
    month_counts: np.ndarray,
    span_counts: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    exposure = spans.within(factors)
    expected = factors * spans.covering(span_counts / exposure)
    # Slight damping stabilizes directions that the data leave undetermined, such as the factors' common scale.
    diagonal = np.abs(expected) + 1e-12 * (month_counts + 1)

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        span_terms = span_counts / exposure**2 * spans.within(factors * direction)
        return diagonal * direction - factors * spans.covering(span_terms)

    is_linked = spans.covering(span_counts) > 0
    step = _solve_conjugate_gradient(
        hessian_vector_product,
        (month_counts - expected) * is_linked,
        is_linked / diagonal,
    )
    return step - step.mean()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a symmetric positive definite map with diagonal roughly ``1 / preconditioner``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs * preconditioner
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(10 * len(rhs)):
        if norm_sq <= max(1e-16 * initial_norm_sq, 1e-24):
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, previous_norm_sq = residual @ (residual * preconditioner), norm_sq
        direction = residual * preconditioner + norm_sq / previous_norm_sq * direction
    return solution


def query_like_for_like_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly demand, controlling for merchant openings and closures."""
    return estimate_like_for_like_seasonality(read_purchases(spark, data_dir))
