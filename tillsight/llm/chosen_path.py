"""Chosen-path search (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).

Sets are represented by MinHash signatures, with one token per position. A bucket is split by sampling
``1 / threshold`` positions on average, and sets that share a sampled token go to the same child bucket. A similar pair
therefore shares one bucket per level on average, while dissimilar pairs separate quickly. Small buckets are searched
by brute force, and the search is repeated enough times to reach the target recall.

Spark splits buckets until they fit in a single task, which then continues the recursion locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tillsight.llm.batches import map_groups, binary_to_matrix
from tillsight.llm.exact_links import iter_components
from tillsight.llm.frames import stored
from tillsight.llm.shingles import SIMILARITY_THRESHOLD

# Buckets keyed on a single token are never small in a large corpus, so split them again without counting.
_INITIAL_DEPTH = 2
_SAMPLING_RANGE = 2**30


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for chosen-path search.

    ``recall`` is the worst-case probability of finding a pair: one exactly at ``threshold``, in buckets that stay large
    down to ``max_depth``. Buckets up to ``small_bucket`` are brute-forced, and those up to ``task_bucket`` fit a task.
    """

    threshold: float = SIMILARITY_THRESHOLD
    recall: float = 0.99
    signature_size: int = 128
    max_depth: int = 8
    small_bucket: int = 128
    task_bucket: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.max_depth >= _INITIAL_DEPTH
        ):
            raise ValueError(
                f"threshold and recall must be shares, and the depth at least {_INITIAL_DEPTH}: {self}"
            )
        if not self.min_agreement:
            raise ValueError(
                f"the signatures are too short for this threshold and recall: {self}"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching signature positions for a candidate pair. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        agreement = np.linspace(0, 1, self.signature_size + 1)[self.min_agreement :]
        miss_prob = np.zeros_like(agreement)
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        agreement_pmf = self._agreement_odds()[self.min_agreement :]
        return next(
            n_runs
            for n_runs in count(1)
            if agreement_pmf @ (1 - miss_prob**n_runs) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        n, p = self.signature_size, self.threshold
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def find_candidate_edges(
    signatures: DataFrame, search: ChosenPathSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all candidates in a materialized table of ``node`` and ``signature``.

    Each bucket emits at most one edge per member. If a bucket is still too large for a task at the maximum depth, all
    its members are connected and left to exact verification.
    """
    signatures = signatures.select("node", "signature")
    roots = explode(
        array(*(xxhash64(lit(search.seed), lit(run)) for run in range(search.runs)))
    )
    members = signatures.withColumn("path", roots)
    for _ in range(_INITIAL_DEPTH - 1):
        members = _split_buckets(members, search)

    task_buckets = []
    for depth in range(_INITIAL_DEPTH, search.max_depth + 1):
        members = _split_buckets(members, search).select("path", "node")
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("first")
        )
        candidates = stored(
            members.join(stored(buckets.filter(col("size") > 1)), "path")
        )
        task_buckets.append(
            candidates.filter(col("size") <= search.task_bucket).withColumn(
                "depth", lit(depth)
            )
        )
        oversized = candidates.filter(col("size") > search.task_bucket)
        if oversized.isEmpty():
            break
        members = oversized.join(signatures, "node")

    buckets = (
        reduce(DataFrame.union, task_buckets)
        .select("path", "depth", "node")
        .join(signatures, "node")
    )
    edges = map_groups(
        buckets,
        ["path"],
        ["node"],
        partial(_search_buckets, search=search),
        "a long, b long",
    )
    return edges.union(oversized.select("first", "node"))


def _split_buckets(members: DataFrame, search: ChosenPathSettings) -> DataFrame:
    """Assign each member to child buckets of its ``path``. The sampled positions depend only on the path."""
    n_branches = floor(
        1 / search.threshold
        + pmod(xxhash64("path"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    position = pmod(xxhash64("path", "branch"), lit(search.signature_size)).cast("int")
    child_path = xxhash64("path", "branch", substring("signature", 4 * position + 1, 4))
    exploded = members.withColumn("branch", explode(sequence(lit(1), n_branches)))
    return exploded.select(child_path.alias("path"), "node", "signature")


def _search_buckets(
    rows: pa.RecordBatch, buckets: np.ndarray, search: ChosenPathSettings
) -> dict[str, np.ndarray]:
    signatures = binary_to_matrix(rows["signature"], np.uint32)
    min_agreement = search.min_agreement
    paths = rows["path"].to_pylist()
    depths = rows["depth"].to_pylist()

    def is_candidate(index: int, other_indices: np.ndarray) -> np.ndarray:
        return (signatures[other_indices] == signatures[index]).sum(
            axis=1
        ) >= min_agreement

    edges = set()
    for start, stop in pairwise(buckets):
        for leaf in _iter_leaf_buckets(
            signatures,
            np.arange(start, stop),
            [paths[start] % 2**64],
            depths[start],
            search,
        ):
            edges.update(
                (first, other)
                for first, *others in iter_components(leaf, is_candidate)
                for other in others
            )
    endpoints = rows["node"].to_numpy()[np.array(list(edges), np.int64).reshape(-1, 2)]
    return {"a": endpoints[:, 0], "b": endpoints[:, 1]}


def _iter_leaf_buckets(
    signatures: np.ndarray,
    members: np.ndarray,
    path: list[int],
    depth: int,
    search: ChosenPathSettings,
) -> Iterator[np.ndarray]:
    """Split a bucket recursively and yield the leaf buckets for brute-force search."""
    if len(members) <= search.small_bucket or depth >= search.max_depth:
        yield members
        return
    rng = np.random.default_rng(path)
    positions = rng.integers(
        search.signature_size, size=int(1 / search.threshold + rng.random())
    )
    for branch, position in enumerate(positions):
        ordered = members[np.argsort(signatures[members, position], kind="stable")]
        tokens, starts, sizes = np.unique(
            signatures[ordered, position], return_index=True, return_counts=True
        )
        for token, start, size in zip(
            tokens[sizes > 1], starts[sizes > 1], sizes[sizes > 1]
        ):
            yield from _iter_leaf_buckets(
                signatures,
                ordered[start : start + size],
                [*path, branch, token],
                depth + 1,
                search,
            )
