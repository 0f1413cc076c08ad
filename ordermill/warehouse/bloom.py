"""Building and probing Bloom filters inside tasks. The module is sent along with the job."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A file is read if any one of a batch's keys passes, so false positives must be rare: 1 in 5 million.
_BITS_PER_KEY = 32
_NUM_PROBES = 22
_KEYS_PER_BLOCK = 4096
# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ``file``, ``key`` and ``hash``, sorted by the first two, into a filter per block of a file."""
    for batch in batches:
        files = batch["file"].to_numpy()
        keys = batch["key"]
        hashes = batch["hash"].to_numpy()
        starts = np.union1d(
            np.flatnonzero(np.diff(files)) + 1,
            np.arange(0, len(files), _KEYS_PER_BLOCK),
        )
        for start, stop in pairwise([*starts, len(files)]):
            bounds = {
                "least": keys[start : start + 1],
                "greatest": keys[stop - 1 : stop],
            }
            yield pa.record_batch(
                {"file": [files[start]], **bounds, "bits": [build(hashes[start:stop])]}
            )


def in_order(keys: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """A table's ``key`` values in ascending order, and the ``hash`` of each."""
    ordered = keys.sort_by("key")
    return ordered["key"].to_pylist(), ordered["hash"].to_numpy()


def find_candidate_files(
    blocks: pa.RecordBatch | pa.Table, keys: list[bytes], hashes: np.ndarray
) -> pa.Table:
    """Each ``file`` that may hold one of the sorted keys. Without ``bits``, only ranges count."""

    def may_hold(block: dict) -> bool:
        within = hashes[
            bisect_left(keys, block["least"]) : bisect_right(keys, block["greatest"])
        ]
        return (
            might_contain_any(block["bits"], within)
            if "bits" in block
            else len(within) > 0
        )

    files = set()
    for block in blocks.to_pylist():
        if block["file"] not in files and may_hold(block):
            files.add(block["file"])
    return pa.table({"file": pa.array(files, pa.int64())})


def place(
    blocks: pa.RecordBatch, leasts: list[bytes], greatests: list[bytes]
) -> pa.RecordBatch:
    """Add the ``first`` and ``last`` of some ascending, disjoint ranges that each block overlaps."""
    first = pa.array(
        [bisect_left(greatests, key) for key in blocks["least"].to_pylist()], pa.int64()
    )
    last = pa.array(
        [bisect_right(leasts, key) - 1 for key in blocks["greatest"].to_pylist()],
        pa.int64(),
    )
    return blocks.append_column("first", first).append_column("last", last)


def build(hashes: np.ndarray) -> bytes:
    """A filter that all the given 64-bit hashes pass."""
    bits = np.zeros(_BITS_PER_KEY * max(len(hashes), 32), bool)
    states = hashes.view(np.uint64)
    for _ in range(_NUM_PROBES):
        states, places = _next_probe(states, len(bits))
        bits[places] = True
    return np.packbits(bits, bitorder="little").tobytes()


def might_contain_any(bits: bytes, hashes: np.ndarray) -> bool:
    """False only if the filter was built from none of the hashes. Each probe rules out half of them."""
    octets = np.frombuffer(bits, np.uint8)
    states = hashes.view(np.uint64)
    for _ in range(_NUM_PROBES):
        if not len(states):
            break
        states, places = _next_probe(states, 8 * len(octets))
        states = states[(octets[places >> 3] >> (places & 7)) & 1 == 1]
    return len(states) > 0


def _next_probe(states: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    states = (states ^ (states >> np.uint64(29))) * _HASH_MULTIPLIER
    return states, (states >> np.uint64(32)).astype(np.int64) % size
