"""Suffix array and longest common prefix (LCP) construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array
construction", 2011). LCP computation follows Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix
array", 2009.

The input text must be an array of small integers terminated by a unique zero sentinel.
"""

from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillsight.llm.batches import counts_to_offsets, concat_ranges

_FIRST_STEP = 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    A suffix is S-type if it is smaller than the next suffix, and L-type if it is larger. The order of the leftmost
    S-type (LMS) suffixes induces the order of all others. To sort the LMS suffixes, each LMS substring is named by its
    rank, and the reduced text, which is at most half as long, is sorted recursively.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(text), -1)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    lms_order = lms_indices[_induced_sort(text, is_s_type, lms_positions)]
    lms_order = lms_order[lms_order >= 0]
    reduced_text = _name_lms_substrings(text, lms_positions, lms_order)
    if reduced_text.max() + 1 < len(reduced_text):
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in the suffix array and the length of their longest common prefix.

    If both suffixes are preceded by the same symbol, the LCP is that of the previous position minus one. Only the
    remaining (irreducible) positions are compared directly.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    starts = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    match_ends = np.zeros_like(suffix_array)
    padded = np.pad(text, (0, len(text) + _FIRST_STEP))
    pos = starts
    pred_pos = predecessors[starts]
    step = _FIRST_STEP
    while len(starts):
        windows = sliding_window_view(padded, step)
        mismatches = windows[pos] != windows[pred_pos]
        match_ends[starts], is_match = pos + mismatches.argmax(axis=1), ~mismatches.any(
            axis=1
        )
        starts = starts[is_match]
        pos = pos[is_match] + step
        pred_pos = pred_pos[is_match] + step
        step = 2 * step
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A suffix's type is determined by the next differing symbol."""
    deltas = np.append(np.diff(text), 1)
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of ``lms_positions`` within each bucket.

    Each symbol has an L-type and an S-type bucket. In the forward pass, each suffix appends the suffix that starts one
    position earlier to its bucket if that suffix is L-type. The backward pass does the same for S-type suffixes.
    """
    bucket_ids = 2 * text + is_s_type
    buckets = [[] for _ in range(2 * int(text.max()) + 2)]
    for lms_position, bucket_id in zip(
        lms_positions.tolist(), bucket_ids[lms_positions].tolist()
    ):
        buckets[bucket_id].append(lms_position)

    # Bucket 0 is always empty because no L-type suffix starts with the sentinel, so 0 can mean "skip in this pass".
    target_buckets = np.where(is_s_type, 0, bucket_ids).tolist()
    for position in chain.from_iterable(buckets):
        if bucket_id := target_buckets[position := position - 1]:
            buckets[bucket_id].append(position)

    for l_bucket, s_bucket in zip(buckets[2::2], buckets[3::2]):
        l_bucket.reverse()
        s_bucket.clear()
    target_buckets = np.where(is_s_type, bucket_ids, 0).tolist()
    target_buckets[-1] = 0
    for position in chain.from_iterable(reversed(buckets)):
        if bucket_id := target_buckets[position := position - 1]:
            buckets[bucket_id].append(position)
    return np.fromiter(chain.from_iterable(reversed(buckets)), np.int64, len(text))[
        ::-1
    ]


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    ties = np.flatnonzero(~differs)[1:]
    if len(ties):
        pos = concat_ranges(starts[ties], lengths[ties])
        pred_pos = pos + np.repeat(starts[ties - 1] - starts[ties], lengths[ties])
        differs[ties] = np.logical_or.reduceat(
            text[pos] != text[pred_pos], counts_to_offsets(lengths[ties])[:-1]
        )
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(differs)
    return names
