"""Split texts into pieces by minimizer, so that identical byte windows can be grouped wherever they occur.

A window's *anchor* is its minimizer, the smallest hash among its fixed-length substrings, so identical windows have the
same anchor. Adjacent windows usually share an anchor, and a *piece* is the text covered by one such run (Roberts et
al., "Reducing storage requirements for biological sequence comparison", 2004). Every window of a text belongs to
exactly one piece.
"""

from typing import NamedTuple

import numpy as np

from tillsight.llm.batches import concat_ranges, mix64

# Number of windows hashed at a time, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 32_768


class Pieces(NamedTuple):
    """Each piece's text row index, byte offsets in the concatenated texts, and anchor.

    ``occurrences`` exceeds 1 when the anchor is unchanged after its first substring leaves the window. Only then can a
    piece contain duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def split_into_pieces(
    content: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
) -> Pieces:
    """Split the concatenated texts in ``content`` into pieces, each shorter than two windows."""
    n_windows = max(len(content) - window + 1, 0)
    anchors = np.empty(n_windows, np.int64)
    starts_with_anchor = np.empty(n_windows, bool)
    for start in range(0, n_windows, _CHUNK_SIZE):
        hashes = _rolling_hashes(
            content[start : start + _CHUNK_SIZE + window - 1], anchor_bytes
        ).view(np.int64)
        minima = anchors[start : start + _CHUNK_SIZE] = sliding_minima(
            hashes, window - anchor_bytes + 1
        )
        starts_with_anchor[start : start + _CHUNK_SIZE] = (
            hashes[: len(minima)] == minima
        )

    starts = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, bounds[bounds < n_windows]
    )
    rows = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(np.append(starts, n_windows)[1:], bounds[rows + 1] - window + 1)
    # Skip runs of windows that cross a text boundary, and split the long runs of periodic text into several pieces.
    piece_counts = np.maximum(-((starts - ends) // window), 0)
    starts = np.repeat(starts, piece_counts) + window * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    last_windows = np.minimum(starts + window, np.repeat(ends, piece_counts)) - 1
    n_before_first, n_before_last = np.searchsorted(
        np.flatnonzero(starts_with_anchor), [starts, last_windows]
    )
    occurrences = 1 + n_before_last - n_before_first
    return Pieces(
        np.repeat(rows, piece_counts),
        starts,
        last_windows + window,
        anchors[starts],
        occurrences,
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a span from 1 to ``width`` by repeatedly combining it with a shifted copy."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _rolling_hashes(content: np.ndarray, width: int) -> np.ndarray:
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    hashes = byte_hashes.take(content)
    for step, multiplier in zip(_doubling_steps(width), byte_hashes | np.uint64(1)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
