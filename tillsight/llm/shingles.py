"""Vectorized word shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillsight.llm.batches import (
    counts_to_offsets,
    flatten_binary,
    concat_ranges,
    mix64,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """Concatenated 64-bit shingle ``hashes`` for a batch of texts, with each text's offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int = SHINGLE_WORDS) -> "Shingles":
        """Lowercase the texts, split them on ASCII whitespace and hash each shingle of ``width`` words.

        A text with fewer than ``width`` words produces a single shingle.
        """
        content, offsets = flatten_binary(_lower_case(texts))
        word_starts, word_stops = find_words(content, offsets)
        word_hashes = _hash_words(content, word_starts, word_stops)
        word_counts = np.diff(np.searchsorted(word_starts, offsets))
        padding = np.maximum(width - word_counts, 0)
        word_hashes = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), padding), 0
        )
        word_counts = word_counts + padding
        rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for i in range(width):
            rolling_hashes *= _MULTIPLIER
            rolling_hashes += word_hashes[i : i + len(rolling_hashes)]
        starts = concat_ranges(
            counts_to_offsets(word_counts)[:-1], word_counts - width + 1
        )
        return cls(
            mix64(rolling_hashes[starts]), counts_to_offsets(word_counts - width + 1)
        )

    def counts(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Texts with the same word sequence have the same digest."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.bounds)
        ]

    def sets(self) -> list[bytes]:
        """Return each text's sorted, distinct shingle hashes as packed bytes."""
        sorted_hashes = (
            np.sort(self.hashes[start:stop]) for start, stop in pairwise(self.bounds)
        )
        return [
            hashes[:1].tobytes() + hashes[1:][hashes[1:] != hashes[:-1]].tobytes()
            for hashes in sorted_hashes
        ]

    def signatures(self, num_perm: int, seed: int) -> np.ndarray:
        """Return a MinHash signature of ``num_perm`` values per text.

        The fraction of positions at which two signatures match estimates the Jaccard similarity of their shingle sets.
        """
        multipliers = (
            mix64(
                np.arange(1, num_perm + 1, dtype=np.uint64) + np.uint64(seed << 32)
            ).astype(np.uint32)
            | 1
        )
        hashes32 = self.hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        min_hashes = np.empty((num_perm, len(self.bounds) - 1), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted),
                self.bounds[:-1],
                out=row,
            )
        return min_hashes.T


def find_words(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the words in a buffer of concatenated texts."""
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _lower_case(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return pc.utf8_lower(texts)


def _hash_words(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each salted with the remaining byte count."""
    chunk_counts = (stops - starts + 7) >> 3
    positions = np.repeat(starts, chunk_counts) + 8 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining_bytes = (np.repeat(stops, chunk_counts) - positions).astype(np.uint64)
    uint64_view = np.ndarray(len(content), "<u8", np.pad(content, (0, 8)), strides=1)
    chunks = uint64_view[positions] << 8 * (8 - np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(chunks + remaining_bytes * _MULTIPLIER),
        counts_to_offsets(chunk_counts)[:-1],
    )
