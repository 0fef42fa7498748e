"""Community detection in weighted graphs by modularity optimisation.

As in the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008), there are two
kinds of move: a node moves to another community or a new singleton, or a whole community merges into another. The first
phase applies every node's best move simultaneously while modularity improves. In the second phase, each iteration
applies only moves that affect disjoint communities. Their gains are additive, which guarantees convergence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.operators.ranking import build_ranking_order, best_per_group
from tillsight.operators.summaries import collect_scalar
from tillsight.sources.scratch import materialize

# Round gains so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 12
_MOVE_FIELDS = ("node", "size", "target", "volume", "tie")


@dataclass(frozen=True)
class _CommunityState:
    """Community assignments (``members``) and the modularity ``gain`` of each move from ``home`` to ``target``.

    A move with a null ``node`` merges the whole community into the target.
    """

    members: DataFrame
    moves: DataFrame
    modularity: float
    best_gain: float
    rounds: int


def detect_communities(
    edges: DataFrame, initial_communities: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Assign each ``node`` a ``community`` ID such that no move or merge raises modularity by more than ``tolerance``.

    ``edges`` (``a``, ``b``, ``weight``) must contain both directions of each edge and no self-loops.
    ``initial_communities`` (``node``, ``community``) assigns a community to every node in ``edges``. The result's
    modularity is at least that of the initial assignment.
    """
    edges = materialize(edges)
    normalised_edges = edges.withColumn(
        "weight", col("weight") / (collect_scalar(edges, F.sum("weight")) or 1)
    )
    degrees = normalised_edges.groupBy(col("a").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    state = _evaluate_communities(
        normalised_edges,
        initial_communities.select("node", col("community").cast("bigint")).join(
            degrees, "node"
        ),
        0,
    )

    while state.best_gain > 0:
        candidate_state = _apply_moves(
            normalised_edges, state, _select_best_moves(state.moves)
        )
        if candidate_state.modularity <= state.modularity + tolerance:
            break
        state = candidate_state
    while state.best_gain > tolerance:
        state = _apply_moves(
            normalised_edges, state, _select_independent_moves(state.moves, tolerance)
        )
    return state.members.select("node", "community")


def _select_best_moves(moves: DataFrame) -> DataFrame:
    improving_moves = moves.filter(isnotnull("node") & (col("gain") > 0))
    return best_per_group(
        improving_moves, ["node"], build_ranking_order("gain", "target")
    )


def _select_independent_moves(moves: DataFrame, tolerance: float) -> DataFrame:
    """Select moves with a gain above ``tolerance`` that rank first for both their source and target communities."""
    candidates = moves.filter(col("gain") > tolerance).withColumn(
        "touched", explode(array("home", "target"))
    )
    best_moves = best_per_group(
        candidates, ["touched"], build_ranking_order("gain", "node", "home", "target")
    )
    return (
        best_moves.groupBy("node", "home", "target").count().filter(col("count") == 2)
    )


def _apply_moves(
    normalised_edges: DataFrame, state: _CommunityState, moves: DataFrame
) -> _CommunityState:
    node_moves = moves.select("node", "target")
    merges = (
        moves.filter(isnull("node"))
        .select("home", "target")
        .toDF("community", "merged")
    )
    joined = state.members.join(node_moves, "node", "left").join(
        merges, "community", "left"
    )
    members = joined.select(
        "node", coalesce("target", "merged", "community").alias("community"), "degree"
    )
    return _evaluate_communities(normalised_edges, members, state.rounds + 1)


def _evaluate_communities(
    normalised_edges: DataFrame, members: DataFrame, iteration: int
) -> _CommunityState:
    members = materialize(
        members.withColumn(
            "volume", F.sum("degree").over(Window.partitionBy("community"))
        )
    )
    source_nodes = members.select("node", "community", "degree", "volume").toDF(
        "a", "home", "degree", "home_volume"
    )
    target_nodes = members.select("node", "community", "volume").toDF(
        "b", "target", "volume"
    )

    def build_move(*values: Column) -> Column:
        return struct(*(value.alias(name) for value, name in zip(values, _MOVE_FIELDS)))

    target_fields = col("target"), col("volume"), col("weight")
    candidate_moves = array(
        build_move(col("a"), col("degree"), *target_fields),
        build_move(lit(None), col("home_volume"), *target_fields),
        build_move(
            col("a"), col("degree"), xxhash64("a", lit(iteration)), lit(0.0), lit(0.0)
        ),
    )
    move_weights = (
        normalised_edges.join(source_nodes, "a")
        .join(target_nodes, "b")
        .select("home", "home_volume", inline(candidate_moves))
        .groupBy("node", "home", "target")
        .agg(
            F.sum("tie").alias("tie"),
            *(F.max(name).alias(name) for name in ("size", "volume", "home_volume"))
        )
    )
    size = col("size")
    weight = col("tie")
    is_internal = col("target") == col("home")
    is_node = isnotnull("node")
    internal_weight = zeroifnull(
        F.sum(when(is_internal & is_node, weight)).over(
            Window.partitionBy("node", "home")
        )
    )
    gain = 2 * (
        weight
        - size * col("volume")
        - internal_weight
        + size * (col("home_volume") - size)
    )
    moves = materialize(
        move_weights.withColumn("gain", when(~is_internal, F.round(gain, _DECIMALS)))
    )
    metrics = [F.sum(when(is_internal & ~is_node, weight - size * size)), F.max("gain")]
    return _CommunityState(
        members, moves, *moves.agg(*map(zeroifnull, metrics)).first(), iteration
    )
