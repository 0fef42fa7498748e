"""Personalised PageRank: the stationary distribution of a random walk with restart from a source node."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when, zeroifnull

from tillsight.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 7


def personalised_pagerank(
    edges: DataFrame, source_node: int, restart: float, tolerance: float
) -> DataFrame:
    """Compute the personalised PageRank ``score`` of each ``node`` reachable from ``source_node``.

    At each step the walk returns to the source with probability ``restart``, or else follows one of the node's
    ``edges`` (``a``, ``b``, ``weight``) in proportion to their weights. Every node must have an edge, which may be a
    self-loop, and edge weights must be symmetric.

    On such a graph the iteration can safely use a fixed over-relaxation factor (Golub and Varga, "Chebyshev
    semi-iterative methods", 1961), which saves about 75% of the iterations. With values normalised by weighted degree,
    the error is bounded by the maximum residual of a plain power iteration divided by ``restart``. Iteration stops when
    that bound is at most ``tolerance`` times the smallest score.
    """
    if not 0 < restart < 1:
        raise ValueError(f"restart must lie strictly between 0 and 1, not {restart}")
    degree = F.sum("weight").over(Window.partitionBy("a"))
    transitions = materialize(
        edges.withColumns(
            {"chance": (1 - restart) * col("weight") / degree, "degree": degree}
        )
    )
    degrees = transitions.groupBy("a").agg(F.max("degree").alias("degree"))
    # Self-loops with a null probability carry each node's values forward, so an iteration reads the state only once.
    transitions = materialize(
        transitions.drop("degree").unionByName(
            degrees.withColumn("b", col("a")), allowMissingColumns=True
        )
    )

    relaxation_factor = 2 / (1 + math.sqrt(1 - (1 - restart) ** 2))
    is_carryover = isnull("chance")
    is_source = col("node") == source_node
    state = (
        transitions.filter(is_carryover)
        .select(col("a").alias("node"))
        .filter(is_source)
    )
    state = state.withColumns({"guess": lit(1.0), "last_guess": lit(1.0)})
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = state.select("node", "guess", "last_guess").join(
                transitions, col("node") == col("a")
            )
            scores = contributions.groupBy(col("b").alias("node")).agg(
                zeroifnull(F.sum(col("guess") * col("chance"))).alias("score"),
                *(
                    zeroifnull(F.sum(when(is_carryover, col(c)))).alias(c)
                    for c in ("guess", "last_guess")
                ),
                F.max("degree").alias("degree"),
            )
            scores = scores.withColumn(
                "score", col("score") + when(is_source, restart).otherwise(0.0)
            )
            next_estimate = relaxation_factor * col("score") + (
                1 - relaxation_factor
            ) * col("last_guess")
            state = scores.withColumns(
                {"guess": next_estimate, "last_guess": col("guess")}
            )
        state = materialize(state)
        if _has_converged(state, restart * tolerance):
            return state.select("node", "score")


def _has_converged(state: DataFrame, tolerance: float) -> bool:
    """Return whether no new node was reached and every residual is at most ``tolerance`` times the smallest score.

    Residuals and scores are normalised by degree. Residuals within floating-point rounding error are ignored.
    """
    score = col("score")
    residual = F.abs(col("score") - col("last_guess"))
    max_residual = zeroifnull(
        F.max(when(residual > 1e-13 * score, residual / col("degree")))
    )
    is_unconverged = bool_or(isnull("degree")) | (
        max_residual > tolerance * F.min(score / col("degree"))
    )
    return not state.agg(is_unconverged).first()[0]
