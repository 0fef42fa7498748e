"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from tillsight.operators.sketches import find_frequent_values
from tillsight.sources.scratch import materialize

HOT_KEY_MIN_SHARE = 0.005
SMALL_TABLE_BYTES = 16 * 2**20
# At this share, salting hot keys grows the shuffle by a third. Above it, their rows are better left unshuffled.
MAX_SALTED_SHARE = 0.25

_SALT = "_salt"
# Salts hash to arbitrary partitions, so many are needed for an even distribution.
_SALTS_PER_PARTITION = 32


class HotKeys(list):
    """A list of hot keys with their combined ``share`` of all rows."""

    def __init__(self, keys: Sequence, share: float):
        super().__init__(keys)
        self.share = share


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits within ``max_bytes``, which defaults to the session's broadcast threshold.

    Stored tables use their size on disk. Anything else uses Spark's estimate, which assumes that filters and
    aggregations remove no rows.
    """
    if max_bytes is None:
        max_bytes = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return _size(df) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Prepare a table that shouldn't grow with the data, such as one row per city, for a join.

    The table is broadcast if its estimated or measured size fits. Otherwise it is materialized so that the join
    reshuffles it, which lets adaptive execution split skewed partitions on the other side.
    """
    df = _materialize_for_size_stats(df, max_bytes)
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def find_hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_MIN_SHARE) -> HotKeys:
    """Find keys, including null, with roughly ``share`` of the rows or more. Returns at most about ``1 / share``."""
    frequent_values = find_frequent_values(df, [], key, share).collect()
    return HotKeys(
        [row[0] for row in frequent_values],
        sum(count / total for _, count, total in frequent_values),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, allow_salting: bool = False
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` of any size with one row per ``key``, keeping each input row exactly once.

    A small lookup is broadcast. Otherwise rows with hot keys are broadcast-joined to their few lookup rows. Only the
    remaining rows are shuffled and joined to the materialized lookup, so that adaptive execution can handle any
    residual skew. This scans ``df`` up to three times, so it should be read directly from storage. Aggregated data
    has no hot keys and should use a plain join.

    ``allow_salting`` saves one scan by salting hot keys across all partitions and shuffling them with the other rows.
    It applies only if hot keys hold a small share of the rows and the lookup is small enough for a shuffle hash join,
    which avoids sorting.
    """
    lookup = _materialize_for_size_stats(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup, key, "left")

    is_hot = col(key).isNull() | col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    if (
        allow_salting
        and hot_keys.share <= MAX_SALTED_SHARE
        and _fits_hash_join(df, lookup)
    ):
        return _join_salted(df, lookup, key, is_hot)
    hot_joined = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, "left")
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup, key, "left"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _fits_hash_join(df: DataFrame, lookup: DataFrame) -> bool:
    """Return whether the lookup is the smaller side and small enough per partition, as hash tables can't spill."""
    return _size(lookup) <= min(
        _size(df), _get_shuffle_partitions(df) * SMALL_TABLE_BYTES
    )


def _join_salted(
    df: DataFrame, lookup: DataFrame, key: str, is_hot: Column
) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    # Salting by row position also spreads duplicates. Positions of rows read from storage are stable on task retry.
    salted = df.withColumn(
        _SALT, when(is_hot, monotonically_increasing_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, _SALT], "left").drop(
        _SALT
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def _size(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _materialize_for_size_stats(
    df: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    is_materialized = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    return df if is_materialized or fits_broadcast(df, max_bytes) else materialize(df)
