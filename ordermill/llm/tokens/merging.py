"""Byte-pair merging with a priority queue over a doubly linked list, in O(n log n) for n symbols."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise


def merge_pairs(
    symbols: list[str | None], get_rank: Callable[[tuple[str, str]], float | None]
) -> int:
    """Merge adjacent symbols in place, lowest rank first, breaking ties by leftmost position.

    The merged symbol replaces the left symbol, and the right one is set to ``None``. Returns the
    number of merges. ``get_rank`` must return ``None`` for a pair that can't be merged.
    """
    n_symbols = len(symbols)
    prev_indices = list(range(-1, n_symbols))
    next_indices = list(range(1, n_symbols + 1))
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, (left_symbol, right_symbol) = heappop(heap)
        right = next_indices[left]
        # Symbols only grow, so a heap entry is stale if and only if either of its symbols has changed.
        if symbols[left] != left_symbol or symbols[right] != right_symbol:
            continue
        merged = symbols[left] = left_symbol + right_symbol
        symbols[right] = None
        n_merges += 1
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        if (
            prev_idx >= 0
            and (rank := get_rank(pair := (symbols[prev_idx], merged))) is not None
        ):
            heappush(heap, (rank, prev_idx, pair))
        if (
            next_idx < n_symbols
            and (rank := get_rank(pair := (merged, symbols[next_idx]))) is not None
        ):
            heappush(heap, (rank, left, pair))
    return n_merges
