"""Exact Jaccard verification of near-duplicate candidates.

Candidates arrive as groups, never as pairs. Each group is split into blocks, and each pair of blocks forms a tile of
bounded size whose intersection sizes come from one matrix product. A tile returns one row per member, so links are
counted and connected components are preserved without materializing any pairs.

A large group mostly consists of slight variants of one text, so its members are first compared with a representative.
Those similar enough to it form a *core* whose links can be inferred, and only pairs with a non-core member need tiles.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.llm.batches import Columns, flatten_binary, map_batches, map_groups
from tillsight.llm.frames import stored
from tillsight.llm.shingles import Shingles

BLOCK_ROWS = 1024

_SHINGLES_PER_BLOCK_ROW = 512
_COLUMNS_PER_PRODUCT = 2048


def required_block_count(block_rows: int = BLOCK_ROWS) -> Column:
    """Return an aggregate for the number of blocks a group needs, given each member's shingle count in ``size``."""
    return ceil(
        greatest(count("*"), F.sum("size") / _SHINGLES_PER_BLOCK_ROW) / block_rows
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Convert each ``text`` to a set of ``shingles`` and materialize it with its ``node`` and ``copies``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = Shingles.of(batch["text"], shingle_words).sets()
        return {
            "node": batch["node"],
            "copies": batch["copies"],
            "shingles": shingle_sets,
        }

    schema = "node long, copies long, shingles binary"
    return stored(
        map_batches(texts.select("node", "copies", "text"), shingle_batch, schema)
    )


def count_exact_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Count the links within each group whose Jaccard similarity is at least ``threshold``.

    ``members`` has ``group``, its number of ``blocks``, and ``node``. ``shingle_sets`` has each node's ``shingles`` and
    its number of ``copies``. A ``node`` may have several result rows: their ``links`` sum to the number of copies it is
    linked to, and each ``root`` is a node in the same connected component.

    Jaccard distance is a metric, so all sets within half the allowed distance of one set are linked to each other.
    """
    return _verify_groups(
        members, shingle_sets, threshold, (1 + threshold) / 2, block_rows
    )


def find_connecting_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as ``count_exact_links``.

    Link counts aren't needed here, so cores can have twice the radius.
    """
    return (
        _verify_groups(members, shingle_sets, threshold, threshold, block_rows)
        .select("root", "node")
        .toDF("a", "b")
    )


def iter_components(
    nodes: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield the connected components of two or more ``nodes``, each starting with its first node in input order.

    The breadth-first search compares each node only with unvisited ones. That means all pairs for unrelated nodes, but
    few comparisons for duplicates.
    """
    while len(nodes) > 1:
        component, nodes = [nodes[0]], nodes[1:]
        for node in component:
            if not len(nodes):
                break
            is_neighbor = is_linked(node, nodes)
            component.extend(nodes[is_neighbor])
            nodes = nodes[~is_neighbor]
        if len(component) > 1:
            yield component


def _verify_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    core_threshold: float,
    block_rows: int,
) -> DataFrame:
    multi_block = members.filter(col("blocks") > 1)
    single_block = members.filter(col("blocks") == 1).select(
        "group", "node", lit(0).alias("block"), "blocks"
    )
    if multi_block.isEmpty():
        return _verify_blocks(single_block, shingle_sets, threshold)
    assigned = _assign_blocks(
        multi_block.join(shingle_sets, "node"), core_threshold, block_rows
    )
    core_links = assigned.filter("in_core").select(
        "node", "root", (col("all_copies") - col("copies")).alias("links")
    )
    tile_links = _verify_blocks(
        single_block.union(assigned.select(*single_block.columns)),
        shingle_sets,
        threshold,
    )
    return tile_links.union(core_links.filter(col("links") > 0))


def _assign_blocks(
    members: DataFrame, core_threshold: float, block_rows: int
) -> DataFrame:
    """Assign each member a ``block`` and the number of ``blocks`` to compare it with. Core blocks are numbered last."""

    def flag_core_members(batch: pa.RecordBatch) -> Columns:
        pairs = zip(
            batch["shingles"].to_pylist(), batch["typical"].fill_null(b"").to_pylist()
        )
        in_core = [
            _jaccard_similarity(np.frombuffer(member + representative, np.uint64))
            >= core_threshold
            for member, representative in pairs
        ]
        sizes = np.diff(flatten_binary(batch["shingles"])[1]) // 8
        return {name: batch[name] for name in ("group", "node", "copies")} | {
            "size": sizes,
            "in_core": in_core,
        }

    block = pmod(xxhash64("node"), "blocks")
    sample = members.filter(block == 0)
    representatives = stored(
        map_groups(
            sample,
            ["group"],
            ["node"],
            _select_representatives,
            "group long, typical binary",
        )
    )
    schema = "group long, node long, copies long, size long, in_core boolean"
    flagged = stored(
        map_batches(
            members.join(representatives, "group", "left"), flag_core_members, schema
        )
    )

    subgroups = flagged.groupBy("group", "in_core").agg(
        required_block_count(block_rows).alias("blocks"),
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("root"),
    )
    in_core = col("in_core")
    group_window = Window.partitionBy("group")
    non_core_blocks = zeroifnull(
        F.sum(when(~in_core, col("blocks"))).over(group_window)
    )
    first_block = when(in_core, non_core_blocks).otherwise(0)
    blocks_to_compare = when(in_core, non_core_blocks).otherwise(
        F.sum("blocks").over(group_window)
    )
    assigned = flagged.join(
        stored(
            subgroups.withColumns({"first": first_block, "to_meet": blocks_to_compare})
        ),
        ["group", "in_core"],
    )
    return assigned.withColumns(
        {"block": col("first") + block, "blocks": col("to_meet")}
    )


def _select_representatives(rows: pa.RecordBatch, groups: np.ndarray) -> Columns:
    """For each group, select the set most similar to the shingles that occur in over half of the group's sets."""
    data, byte_offsets = flatten_binary(rows["shingles"])
    shingles = data.view(np.uint64)
    offsets = byte_offsets // 8
    selected = []
    for start, stop in pairwise(groups):
        _, shingle_ids, counts = np.unique(
            shingles[offsets[start] : offsets[stop]],
            return_inverse=True,
            return_counts=True,
        )
        in_majority = 2 * counts > stop - start
        overlaps = np.add.reduceat(
            in_majority[shingle_ids],
            offsets[start:stop] - offsets[start],
            dtype=np.int64,
        )
        selected.append(
            start
            + np.argmax(
                overlaps
                / (np.diff(offsets[start : stop + 1]) + in_majority.sum() - overlaps)
            )
        )
    return {
        "group": rows["group"].take(selected),
        "typical": rows["shingles"].take(selected),
    }


def _verify_blocks(
    assigned: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    members = assigned.filter(col("blocks") > 0).join(shingle_sets, "node")
    members = members.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    tile_key = [
        col("group"),
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    ]
    tiles = members.select(*tile_key, "block", "node", "copies", "shingles")
    verify = partial(_verify_tiles, threshold=threshold)
    return stored(
        map_groups(
            tiles,
            ["group", "low", "high"],
            ["node"],
            verify,
            "node long, root long, links long",
        )
    )


def _verify_tiles(
    rows: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> dict[str, np.ndarray]:
    data, byte_offsets = flatten_binary(rows["shingles"])
    shingles = data.view(np.uint64)
    offsets = byte_offsets // 8
    nodes, copies, blocks, low, high = (
        rows[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    roots = nodes.copy()
    links = np.zeros(len(nodes), np.int64)
    for start, stop in pairwise(tiles):
        if stop - start == 2 and low[start] == high[start]:
            # Fast path: most tiles are a single pair, for which a matrix product would cost ten times as much.
            if (
                _jaccard_similarity(shingles[offsets[start] : offsets[stop]])
                >= threshold
            ):
                roots[start:stop], links[start:stop] = (
                    nodes[start],
                    copies[start:stop][::-1],
                )
            continue
        sizes = np.diff(offsets[start : stop + 1])
        left, right = (
            np.flatnonzero(blocks[start:stop] == side[start]) for side in (low, high)
        )
        overlaps = _intersection_sizes(
            shingles[offsets[start] : offsets[stop]], sizes, left, right
        )
        adjacency = np.zeros((stop - start, stop - start), bool)
        adjacency[left[:, None], right] = (
            overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        links[start:stop] = adjacency @ copies[start:stop]
        for component in iter_components(
            np.flatnonzero(links[start:stop]),
            lambda node, others: adjacency[node, others],
        ):
            roots[start:stop][component] = nodes[start + component[0]]
    return {
        "node": nodes[links > 0],
        "root": roots[links > 0],
        "links": links[links > 0],
    }


def _jaccard_similarity(concatenated_sets: np.ndarray) -> float:
    merged = np.sort(concatenated_sets)
    overlap = np.count_nonzero(merged[1:] == merged[:-1])
    return overlap / (len(merged) - overlap)


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each left set shares with each right set.

    Shingles that occur in only one set get no column in the incidence matrix.
    """
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    column_indices = np.cumsum(~equals_previous[is_shared]) - 1
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    overlaps = np.zeros((len(left), len(right)))
    num_columns = column_indices.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(column_indices, [start, start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_PER_PRODUCT, num_columns - start)), np.float32
        )
        incidence[row_indices[chunk], column_indices[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
