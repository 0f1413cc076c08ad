"""Build a shard's suffix array and longest common prefix (LCP) array, to the depth deduplication needs."""

import numpy as np

_LANE_LENGTH = 61
# The number of these thresholds above the XOR of two big-endian words is their common prefix length in bytes.
_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same prefix so far form a group,
    ranked by its position in the array. Each pass sorts only the unsorted groups, by the rank of the
    suffix that starts after the shared prefix, which doubles the sorted length.
    """
    size = len(text)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    unsorted_indices = np.arange(size)
    starts = np.arange(size)
    keys = _uint64_windows(text, 0)[:size]
    sorted_length = 8
    while len(unsorted_indices):
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        starts = starts[sort_order]
        suffix_array[unsorted_indices] = starts
        if sorted_length >= depth:
            break
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        group_ranks = ranks[starts] = (
            np.maximum.accumulate(unsorted_indices * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted_indices = unsorted_indices[tied]
        starts = starts[tied]
        keys = (group_ranks[tied] << 32) | ranks.take(
            starts + sorted_length, mode="clip"
        )
        sorted_length *= 2
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``suffix_array``, capped at ``depth``.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one byte from one
    suffix to the next, so comparison resumes from there. The text is split into vectorized lanes that are
    compared in lockstep, eight bytes at a time. Bytes past the end of the text are treated as zeros.
    """
    size = len(text)
    words = _uint64_windows(text, depth)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        predecessor_starts = predecessors[starts]
        match_lengths = np.zeros(len(starts), np.int64)
        if step:
            # Suffixes tied at full depth are in arbitrary order, so reuse their LCP only for the same pair shifted by one.
            previous_lcp = lcp[starts - 1]
            can_reuse = (previous_lcp < depth) | (
                predecessor_starts == predecessors[starts - 1] + 1
            )
            match_lengths = np.maximum(previous_lcp - 1, 0) * (
                can_reuse & (predecessor_starts < size)
            )
        active_lanes = np.flatnonzero(predecessor_starts < size)
        while len(active_lanes):
            offsets = match_lengths[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + offsets]
                ^ words[predecessor_starts[active_lanes] + offsets]
            )
            offsets += 8 - np.searchsorted(_BYTE_STEPS, diff_bits, side="right")
            match_lengths[active_lanes] = offsets
            active_lanes = active_lanes[(diff_bits == 0) & (offsets < depth)]
        lcp[starts] = np.minimum(match_lengths, depth)
    return lcp[suffix_array]


def _uint64_windows(text: bytes, padding: int) -> np.ndarray:
    """Read eight bytes as a big-endian uint64 at each offset of the text, extended by ``padding`` zero bytes."""
    padded = text + bytes(padding + 8)
    return np.ndarray(len(text) + padding + 1, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
