"""64-bit hashes of words and of runs of symbols, and small array helpers, for use inside tasks."""

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one onto ones that look random."""
    values = values * _MULTIPLIER
    values ^= values >> 32
    return values


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` codes."""
    return mix64(rolling_reduce(codes, length, lambda left, right: mix64(left) + right))


def rolling_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each run of ``length`` values, by combining shorter runs that may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """The start and stop of each maximal run of true values, as rows."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
