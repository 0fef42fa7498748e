"""Brute-force reference implementations used to compute expected results."""

import hashlib
import re
from collections.abc import Sequence


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").lower())
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def find_neighbours(texts: Sequence[str | None]) -> list[set[int]]:
    """For each text, return the indices of the other texts with a shingle Jaccard similarity of at least 0.8."""
    shingle_sets = [shingle_set(text) for text in texts]
    return [
        {
            j
            for j, right in enumerate(shingle_sets)
            if j != i and 5 * len(left & right) >= 4 * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]


def find_component(start: int, adjacency: list[set[int]]) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = set().union(*(adjacency[node] for node in frontier)) - visited
    return visited
