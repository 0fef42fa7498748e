"""Connected components of an arbitrary graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each step maps every node to the first of itself and its neighbours in a pseudo-random order. This removes a constant
fraction of the nodes regardless of topology, so a chain of a million nodes takes about twenty steps on progressively
smaller tables, whereas label propagation would take a million. The first steps order by node ID, which immediately
contracts cliques and stars centred on their smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillsight.sources.scratch import materialize

_STEPS_IN_NODE_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another by ``edges`` (``a``, ``b``) with a representative of its ``component``.

    All joins are between materialized tables, so adaptive execution can split partitions skewed by high-degree nodes.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_assign_component_labels(edges, step=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            _deduplicate_edges(_follow(_follow(edges, "a", mapping), "b", mapping))
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _follow(mapping, "component", labels)
    return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _assign_component_labels(edges: DataFrame, step: int) -> DataFrame:
    node = explode(array("a", "b")).alias("node")
    if step < _STEPS_IN_NODE_ORDER:
        return (
            edges.select(node, "a").groupBy("node").agg(F.min("a").alias("component"))
        )
    endpoints = [
        struct(xxhash64(lit(step), name).alias("order"), col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(node, least(*endpoints).alias("offer"))
    return candidates.groupBy("node").agg(
        F.min("offer").getField("id").alias("component")
    )


def _follow(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.select("node", "component").toDF(column, "leader"), column, "left"
    )
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)
