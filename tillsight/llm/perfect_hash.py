"""A minimal perfect hash function over one shard of digests (Limasset, Rizk, Chikhi and Peterlongo, "BBHash", 2017).

Each digest is hashed to a bit in the first level. Digests without a collision set their bit, and the rest move on to
the next level. A digest's slot is its rank, the number of set bits before its own, so ``n`` digests map to slots 0 to
``n - 1`` using fewer than four bits each.
"""

from dataclasses import dataclass

import numpy as np

from tillsight.llm.batches import mix64

_BITS_PER_DIGEST = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over digests, given as the rows of a matrix of 64-bit words."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function for one or more digests, which must be distinct."""
        levels = []
        while len(digests):
            size = _BITS_PER_DIGEST * len(digests)
            positions = _hash_to_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. A digest outside the build set maps to an arbitrary occupied slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(digests), np.int64)
        pending = np.arange(len(digests))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _hash_to_positions(digests[pending], level, size)
            is_set = bits[positions]
            slots[pending[is_set]] = ranks[positions[is_set]]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _hash_to_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for words in digests.T:
        hashes = mix64(hashes ^ words)
    return (hashes % np.uint64(size)).astype(np.int64)
