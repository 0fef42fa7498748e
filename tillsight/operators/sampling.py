"""Exact-size stratified sampling that is independent of input partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    xxhash64,
)

from tillsight.operators.joins import broadcast_if_small, join_null_safe
from tillsight.operators.key_filter import BloomFilter
from tillsight.operators.running import with_running_totals
from tillsight.operators.summaries import collect_scalar
from tillsight.sources.scratch import materialize

COPIES_PER_TASK = 100_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    downsample_factor: int,
    seed: int,
    headroom: float = 6.0,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` rows from each stratum of ``n`` rows, uniformly and without replacement.

    The result adds ``stratum_rows``, which is ``n``, and ``weight``, the number of rows each sampled row represents.

    Each row's sort key is a hash of the seed, its values and its index among duplicates; the rows with the lowest keys
    are sampled. Only candidates are ranked: rows whose key is below a threshold set ``headroom`` standard deviations
    above the expected cutoff. If a stratum has too few candidates, sampling is retried with a higher threshold. The
    final sample does not depend on the threshold.

    Full rows are shuffled only after candidate filtering. Duplicates are counted using only their hashes.
    """
    sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    sizes = materialize(
        sizes.withColumn("_quota", ceil(col("stratum_rows") / downsample_factor))
    )

    threshold = (col("_quota") + headroom * sqrt("_quota") + headroom**2) / col(
        "stratum_rows"
    )
    row_hash = xxhash64(lit(seed), *df.columns, *(isnull(name) for name in df.columns))
    hashed = join_null_safe(df, broadcast_if_small(sizes), strata).withColumns(
        {"_hash": row_hash, "_bound": threshold}
    )
    sort_key = xxhash64("_hash", "_copy")
    is_candidate = sort_key / 2.0**64 + 0.5 <= col("_bound")

    # Round the threshold up to a power of two so it compresses to almost nothing in the shuffle that counts all rows.
    hashes = hashed.select("_hash", F.pow(2, ceil(log2("_bound"))).alias("_bound"))
    duplicate_indices = materialize(
        _number_duplicates(hashes).filter(is_candidate).drop("_bound")
    )
    hashed = BloomFilter(duplicate_indices.select("_hash")).mark(
        hashed, ["_hash"], "_is_copied"
    )
    hashed = hashed.withColumn("_copy", lit(1).cast("bigint"))
    first_occurrences = materialize(
        hashed.filter(is_candidate | col("_is_copied")).distinct()
    )
    duplicates = (
        first_occurrences.filter("_is_copied")
        .drop("_copy")
        .join(duplicate_indices, "_hash")
    )
    candidates = first_occurrences.unionByName(duplicates).filter(is_candidate)
    candidates = candidates.withColumn("_lot", sort_key).drop(
        "_hash", "_bound", "_is_copied"
    )

    ranked = with_running_totals(
        candidates, ["_lot", "_copy", *df.columns], {"_place": lit(1)}, strata
    )
    sampled = ranked.filter(col("_place") <= col("_quota"))
    if sampled.count() < (collect_scalar(sizes, F.sum("_quota")) or 0):
        return stratified_sample(df, strata, downsample_factor, seed, 2 * headroom + 1)
    return sampled.select(
        *df.columns,
        "stratum_rows",
        (col("stratum_rows") / col("_quota")).alias("weight"),
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Return each row's duplicates, numbered from 2 in ``_copy``.

    Duplicates are regenerated from their counts, which avoids shuffling them all to a single task.
    """
    counts = materialize(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    is_skewed = col("_copies") > COPIES_PER_TASK
    chunk_starts = explode(sequence(lit(2), "_copies", lit(COPIES_PER_TASK)))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    skewed = (
        counts.filter(is_skewed)
        .withColumn("_first", chunk_starts)
        .repartition(parallelism, "_first", *df.columns)
    )
    chunks = counts.filter(~is_skewed).withColumn("_first", lit(2)).unionByName(skewed)
    duplicate_indices = sequence(
        "_first", least("_copies", col("_first") + COPIES_PER_TASK - 1)
    )
    return chunks.select(*df.columns, explode(duplicate_indices).alias("_copy"))
