"""Weighted co-occurrence of items, such as cities in which the same merchant sells."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKETS_PER_BATCH = 512
MAX_ITEMS_IN_MEMORY = 2048


def compute_cooccurrence(
    baskets: DataFrame, max_items_in_memory: int = MAX_ITEMS_IN_MEMORY
) -> DataFrame:
    """Compute the ``weight`` of co-occurring items ``a`` and ``b``: the product of their weights, summed over baskets.

    Each basket is a row with an array of distinct ``items`` and a parallel array of positive ``weights``. The result
    includes both directions of each pair, as well as self-pairs.

    Baskets are never exploded into pairs. Each task builds a basket-item matrix, multiplies it by its transpose and
    keeps a running sum, which is flushed at the end of the partition or once it exceeds ``max_items_in_memory`` items.
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compute_gram_matrix(chunk: pd.DataFrame) -> pd.DataFrame:
            items, col_idx = np.unique(
                np.concatenate(chunk["items"].to_numpy()), return_inverse=True
            )
            row_idx = np.repeat(np.arange(len(chunk)), chunk["items"].map(len))
            matrix = np.zeros((len(chunk), len(items)))
            matrix[row_idx, col_idx] = np.concatenate(chunk["weights"].to_numpy())
            return pd.DataFrame(matrix.T @ matrix, index=items, columns=items)

        def to_pairs(total: pd.DataFrame) -> pd.DataFrame:
            a, b = np.nonzero(total.to_numpy() > 0)
            return pd.DataFrame(
                {
                    "a": total.index[a],
                    "b": total.columns[b],
                    "weight": total.to_numpy()[a, b],
                }
            )

        total = None
        for batch in batches:
            for start in range(0, len(batch), BASKETS_PER_BATCH):
                partial_sum = compute_gram_matrix(
                    batch.iloc[start : start + BASKETS_PER_BATCH]
                )
                total = (
                    partial_sum
                    if total is None
                    else total.add(partial_sum, fill_value=0.0)
                )
                if len(total) > max_items_in_memory:
                    yield to_pairs(total)
                    total = None
        if total is not None:
            yield to_pairs(total)

    item_type = baskets.schema["items"].dataType.elementType.simpleString()
    partial_sums = baskets.select("items", "weights").mapInPandas(
        aggregate_partition, f"a {item_type}, b {item_type}, weight double"
    )
    return partial_sums.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
