"""Seed-and-extend text alignment: extend an exact match in both directions, tolerating small edits.

Texts are arrays of shingle hashes, and all positions are shingle indices.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

Span = tuple[int, int]
# An exact match (start, stop, shift), where text[start:stop] equals source[start - shift : stop - shift].
Run = tuple[int, int, int]


@dataclass(frozen=True)
class AlignmentSettings:
    """Minimum length (``min_words``) and similarity to the source (``threshold``) for a duplicate passage."""

    min_words: int
    shingle_words: int
    threshold: float

    @property
    def min_shingles(self) -> int:
        """Minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1

    @property
    def sure_run(self) -> int:
        """Exact run length guaranteed in a near-duplicate, as each edit alters ``shingle_words - 1`` or more shingles."""
        if self.threshold == 1:
            return self.min_shingles
        return min(
            max(
                int(self.threshold / (1 - self.threshold) * (self.shingle_words - 1)), 1
            ),
            self.min_shingles,
        )

    def passages(
        self,
        text: np.ndarray,
        source: np.ndarray,
        matches: Iterable[Run],
        offset: int | None = None,
    ) -> Iterator[tuple[Span, Span]]:
        """Yield candidate passages around ``matches`` as pairs of spans in ``text`` and ``source``.

        If the source is a slice of the text itself, ``offset`` is its start position. Exact runs are also yielded
        individually, so they survive even if the enclosing near-duplicate passage is rejected.
        """
        spans_by_shift = defaultdict(list)
        covered = np.zeros(len(text), bool)
        for start, stop, shift in sorted(matches):
            if covered[start:stop].all() or any(
                lo <= start and stop <= hi for lo, hi in spans_by_shift[shift]
            ):
                continue
            runs = self._runs_around(text, source, start, shift, offset)
            for lo, hi, run_shift in runs:
                spans_by_shift[run_shift].append((lo, hi))
                covered[lo:hi] |= hi - lo >= self.min_shingles
            for chain in [*([run] for run in runs), *self._similar_chains(runs)]:
                (lo, _, first_shift), (_, hi, last_shift) = chain[0], chain[-1]
                pairs = [((lo, hi), (lo - first_shift, hi - last_shift))]
                if (
                    offset is not None
                    and hi - last_shift + offset + self.shingle_words - 1 > lo
                ):
                    pairs = self._periods(chain, offset)
                yield from (
                    pair
                    for pair in pairs
                    if all(end - begin >= self.min_shingles for begin, end in pair)
                )

    def _runs_around(
        self,
        text: np.ndarray,
        source: np.ndarray,
        pos: int,
        shift: int,
        offset: int | None,
    ) -> list[Run]:
        left_runs = list(self._follow(text[:pos][::-1], source[: pos - shift][::-1]))
        right_runs = list(self._follow(text[pos:], source[pos - shift :]))
        runs = [
            (pos - i - length, pos - i, shift - i + j)
            for i, j, length in reversed(left_runs[1:])
        ]
        runs.append((pos - left_runs[0][2], pos + right_runs[0][2], shift))
        runs.extend(
            (pos + i, pos + i + length, shift + i - j)
            for i, j, length in right_runs[1:]
        )
        return [run for run in runs if offset is None or run[2] > offset]

    def _follow(
        self, text: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield exact runs as (text position, source position, length), stopping at a gap of ``min_words``."""
        i = 0
        j = 0
        lookahead = self.min_words + self.shingle_words - 1
        while True:
            length = _common_prefix_length(text[i:], source[j:])
            yield i, j, length
            i, j = i + length, j + length
            text_gaps, source_gaps = np.nonzero(
                text[i : i + lookahead, None] == source[j : j + lookahead]
            )
            if not len(text_gaps):
                return
            nearest = np.argmin(text_gaps + source_gaps)
            i = i + int(text_gaps[nearest])
            j = j + int(source_gaps[nearest])

    def _similar_chains(self, runs: list[Run]) -> Iterator[list[Run]]:
        """Yield a minimal set of run chains that meet the threshold and cover every other chain that does."""
        if len(runs) < 2:
            return
        starts, stops, shifts = np.array(runs).T
        cum_matched = np.append(0, np.cumsum(stops - starts))
        # Scores weigh matched against total shingles. A chain meets the threshold if end score >= start score.
        start_scores = (1 + self.threshold) * cum_matched[:-1] - self.threshold * (
            2 * starts - shifts
        )
        end_scores = (1 + self.threshold) * cum_matched[1:] - self.threshold * (
            2 * stops - shifts
        )
        ends = (
            len(runs)
            - 1
            - np.searchsorted(
                np.maximum.accumulate(end_scores[::-1]), start_scores - 1e-6
            )
        )
        max_ends, i = np.maximum.accumulate(ends), 0
        while i < len(runs) - 1:
            if max_ends[i] > i:
                yield runs[np.searchsorted(max_ends, max_ends[i]) : max_ends[i] + 1]
            i = max(max_ends[i], i + 1)

    def _periods(self, chain: list[Run], offset: int) -> Iterator[tuple[Span, Span]]:
        """Split a chain that overlaps its source into spans of whole periods.

        Each span meets the minimum length and is paired with the previous one.
        """

        def get_step(pos: int) -> int:
            period = (
                chain[bisect_right(chain, pos, key=lambda run: run[0]) - 1][2] - offset
            )
            return -(-self.min_words // period) * period

        (start, _, shift), stop, overlap = (
            chain[0],
            chain[-1][1],
            self.shingle_words - 1,
        )
        repeat_start = pos = start - shift + offset + get_step(start)
        while pos < stop + overlap:
            span_start = max(min(pos, stop - self.min_shingles), repeat_start)
            first_step = get_step(span_start)
            last_step = get_step(pos + get_step(span_start) - self.shingle_words)
            pos += min(first_step, last_step)
            span_stop = min(pos - overlap, stop)
            yield (span_start, span_stop), (
                max(span_start - first_step - offset, 0),
                span_stop - last_step - offset,
            )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length, limit = 0, min(len(left), len(right))
    while length < limit:
        stop = min(2 * length + 256, limit)
        mismatches = np.flatnonzero(left[length:stop] != right[length:stop])
        if len(mismatches):
            return length + int(mismatches[0])
        length = stop
    return length
