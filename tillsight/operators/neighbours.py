"""Exact nearest neighbours by cosine similarity, without materializing a row for every pair."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from tillsight.operators.ranking import build_ranking_order, top_n_per_group
from tillsight.sources.scratch import materialize

MAX_BLOCK_ITEMS = 1024
MAX_BLOCK_CELLS = 8_000_000
TIE_DECIMALS = 9


def find_cosine_neighbours(
    vectors: DataFrame, k: int, max_block_items: int = MAX_BLOCK_ITEMS
) -> DataFrame:
    """For each ``item``, return the top ``k`` others (``neighbour``) by positive ``similarity``, with their ``rank``.

    ``vectors`` holds sparse vectors with one ``weight`` per ``item`` and ``feature``. Similarities equal to nine
    decimal places are tied, and ties are broken by the smaller neighbour ID.

    All pairs are compared. Items are hashed into blocks that fit in memory, with at least one block pair per core.
    Each task multiplies two blocks and emits only the local top ``k`` per item. Together, these candidates are
    guaranteed to contain the global top ``k``.
    """
    vectors = materialize(
        vectors.select("item", "feature", col("weight").cast("double"))
    )
    num_items, num_features = vectors.agg(
        approx_count_distinct("item"), approx_count_distinct("feature")
    ).first()
    min_blocks = math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
    num_blocks = max(
        min_blocks,
        math.ceil(num_items / max_block_items),
        math.ceil(num_items * num_features / MAX_BLOCK_CELLS),
    )
    block_cols = ["seeker_block", "candidate_block"]

    def replicate_blocks(block_col: str, other_block_col: str) -> DataFrame:
        blocked = vectors.withColumn(block_col, pmod(F.hash("item"), num_blocks))
        blocked = blocked.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return blocked.repartition(num_blocks * num_blocks, *block_cols)

    def find_local_top_k(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        left, right = (
            block.pivot(index="item", columns="feature", values="weight").fillna(0.0)
            for block in (queries, candidates)
        )
        shared_features = left.columns.intersection(right.columns)
        norm_products = np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
        similarity = (
            left[shared_features].to_numpy()
            @ right[shared_features].to_numpy().T
            / norm_products
        )
        similarity[np.equal.outer(left.index.to_numpy(), right.index.to_numpy())] = 0.0
        score = similarity.round(TIE_DECIMALS)
        # Candidates are in ascending order, so a stable sort breaks ties by the smaller ID.
        col_idx = np.argsort(
            np.where(similarity > 0, -score, np.inf), axis=1, kind="stable"
        )[:, :k]
        row_idx = np.repeat(np.arange(len(left)), col_idx.shape[1])
        col_idx = col_idx.ravel()
        top_k = pd.DataFrame(
            {"item": left.index[row_idx], "neighbour": right.index[col_idx]}
        )
        return top_k.assign(
            similarity=similarity[row_idx, col_idx], score=score[row_idx, col_idx]
        ).query("similarity > 0")

    item_type = vectors.schema["item"].dataType.simpleString()
    local_top_k = (
        replicate_blocks(*block_cols)
        .groupBy(*block_cols)
        .cogroup(replicate_blocks(*reversed(block_cols)).groupBy(*block_cols))
        .applyInPandas(
            find_local_top_k,
            f"item {item_type}, neighbour {item_type}, similarity double, score double",
        )
    )
    return top_n_per_group(
        local_top_k, ["item"], build_ranking_order("score", "neighbour"), k
    ).drop("score")
