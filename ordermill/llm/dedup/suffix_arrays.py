"""Byte-level exact substring deduplication using suffix arrays (based on Lee et al., 2022).

Each shard of passages gets a suffix array, in which equal windows are adjacent and share a long common
prefix; all but the earliest are removed. Shards are equal-sized, so a bucket may span several of them.
Each shard emits sorted runs of its remaining windows that may also occur in another shard, and these
runs are merged using binary search.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ordermill.llm.corpus import KEY_BYTES
from ordermill.llm.dedup.passages import (
    BYTES,
    split_into_even_shards,
    remove_spans,
    rows_to_arrow_table,
    search_shards,
    find_candidate_passages,
)
from ordermill.llm.dedup.suffix_sorting import build_lcp_array, build_suffix_array
from ordermill.llm.hashing import find_run_starts, rolling_hashes, find_true_runs
from ordermill.storage import materialize_and_clean_shuffle

_SPAN_SCHEMA = "doc_key binary, start bigint, stop bigint"
_RUN_SCHEMA = "home bigint, lane bigint, windows binary, places binary"
# A window's start location, encoded so that bytewise comparison gives corpus order.
_LOCATION_DTYPE = np.dtype([("doc_key", f"V{KEY_BYTES}"), ("start", ">u4")])
# Sorted runs are much larger than their source text, so spread them over many merge partitions (lanes).
_LANES_PER_PART = 16


class _SortedRun(NamedTuple):
    """Distinct windows in ascending order, each with its earliest known location."""

    windows: np.ndarray
    places: np.ndarray


def remove_repeated_bytes(
    documents: DataFrame, *, window: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document, even if
    the occurrences overlap. Substrings never cross documents, and matching uses the original input rather
    than the remaining text. Returns ``doc_id``, ``n_bytes`` in UTF-8, ``n_removed``, the merged
    ``removed`` spans (start and stop) and the ``kept`` bytes, which may contain partial characters.
    ``shard_bytes`` doesn't affect the result.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count as one
    document and each get its result. Different texts with the same id are ordered by hash, and null ids
    sort last. Other columns are ignored, and empty input produces an empty result.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_runs(batches, window)

    shards = split_into_even_shards(
        find_candidate_passages(documents, BYTES, window), shard_bytes
    )
    results = search_shards(
        shards,
        lambda shard: _search_shard(shard, window),
        f"{_SPAN_SCHEMA}, {_RUN_SCHEMA}",
    )
    local_spans = results.filter("doc_key IS NOT NULL").select(
        "doc_key", "start", "stop"
    )
    runs = results.filter("doc_key IS NULL").drop(*local_spans.columns)
    cross_shard_spans = materialize_and_clean_shuffle(
        runs.groupBy("home", "lane").applyInArrow(merge_partition, _SPAN_SCHEMA)
    )
    deduplicated = remove_spans(documents, local_spans.union(cross_shard_spans), BYTES)
    return deduplicated.withColumnRenamed("n_symbols", "n_bytes")


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the duplicate spans within a shard, plus sorted runs for buckets that span several shards."""
    text = b"".join(shard["text"].to_pylist())
    lengths = pc.binary_length(shard["text"]).to_numpy()
    ends = np.cumsum(lengths)
    doc_keys = np.frombuffer(
        b"".join(shard["doc_key"].to_pylist()), _LOCATION_DTYPE["doc_key"]
    )
    offset_deltas = shard["start"].to_numpy() - (ends - lengths)

    def to_locations(positions: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(ends, positions, side="right")
        return np.rec.fromarrays(
            [doc_keys[rows], positions + offset_deltas[rows]], dtype=_LOCATION_DTYPE
        )

    suffix_array = build_suffix_array(text, window)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, window) < window)
    window_mask = np.arange(window, len(text) + window) <= np.repeat(ends, lengths)
    has_full_window = window_mask[suffix_array]
    first_starts = np.minimum.reduceat(
        suffix_array[has_full_window], find_run_starts(group_ids[has_full_window])
    )
    window_mask[first_starts] = False
    starts, stops = find_true_runs(window_mask).T
    spans = _build_span_table(to_locations(starts), stops - starts + window - 1)

    runs = []
    windows = sliding_window_view(np.frombuffer(text, np.uint8), window)
    for bucket, num_parts, begin, end in _find_split_buckets(shard, ends):
        bucket_offsets = (
            first_starts[(begin <= first_starts) & (first_starts < end)] - begin
        )
        for partition, offsets in _partition_windows(
            text[begin:end], bucket_offsets, window, num_parts * _LANES_PER_PART
        ):
            runs.append(
                (
                    bucket,
                    partition,
                    windows[begin + offsets].tobytes(),
                    to_locations(begin + offsets).tobytes(),
                )
            )
    runs = rows_to_arrow_table(
        runs, home=pa.int64(), lane=pa.int64(), windows=pa.binary(), places=pa.binary()
    )
    return pa.concat_tables([spans, runs], promote_options="default")


def _find_split_buckets(
    shard: pa.Table, ends: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each bucket that spans several shards, its shard count, and its start and end offsets in this shard."""
    buckets = shard["home"].to_numpy()
    parts = shard["parts"].to_numpy()
    first_rows = find_run_starts(buckets)
    bounds = np.append(0, ends)[np.append(first_rows, len(buckets))].tolist()
    for index in np.flatnonzero(parts[first_rows] > 1):
        yield int(buckets[first_rows[index]]), int(parts[first_rows[index]]), bounds[
            index
        ], bounds[index + 1]


def _partition_windows(
    text: bytes, starts: np.ndarray, window: int, count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition windows by content into ``count`` merge partitions, preserving their order."""
    partition_ids = rolling_hashes(BYTES.codes(text), window)[starts] % count
    sort_order = np.argsort(partition_ids, kind="stable")
    partition_starts = find_run_starts(partition_ids[sort_order])
    return zip(
        partition_ids[sort_order[partition_starts]].tolist(),
        np.split(starts[sort_order], partition_starts[1:]),
    )


def _merge_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted runs and yield the spans of duplicate windows.

    Runs of similar length are merged as they arrive, so memory holds little more than the distinct windows.
    """
    stack: list[_SortedRun] = []

    def merge_top_runs() -> np.ndarray:
        merged, duplicates = _merge(stack.pop(), stack.pop())
        stack.append(merged)
        return duplicates

    def to_span_batches(duplicates: list[np.ndarray]) -> list[pa.RecordBatch]:
        return (
            _build_span_table(
                np.concatenate(duplicates).view(_LOCATION_DTYPE), window
            ).to_batches()
            if duplicates
            else []
        )

    for batch in batches:
        duplicates = []
        for run in zip(
            batch["windows"].to_pylist(), batch["places"].to_pylist(), strict=True
        ):
            stack.append(
                _SortedRun(
                    *map(
                        np.frombuffer,
                        run,
                        (f"S{window}", f"S{_LOCATION_DTYPE.itemsize}"),
                    )
                )
            )
            while len(stack) > 1 and len(stack[-2].windows) <= 2 * len(
                stack[-1].windows
            ):
                duplicates.append(merge_top_runs())
        yield from to_span_batches(duplicates)
    yield from to_span_batches([merge_top_runs() for _ in range(len(stack) - 1)])


def _merge(new: _SortedRun, old: _SortedRun) -> tuple[_SortedRun, np.ndarray]:
    """Return the merged run and the later location of each window that occurs in both runs."""
    indices = np.searchsorted(old.windows, new.windows)
    is_duplicate = old.windows.take(indices, mode="clip") == new.windows
    location_pairs = np.sort(
        [old.places[indices[is_duplicate]], new.places[is_duplicate]], axis=0
    )
    locations = old.places.copy()
    locations[indices[is_duplicate]] = location_pairs[0]
    merged = _SortedRun(
        np.insert(old.windows, indices[~is_duplicate], new.windows[~is_duplicate]),
        np.insert(locations, indices[~is_duplicate], new.places[~is_duplicate]),
    )
    return merged, location_pairs[1]


def _build_span_table(places: np.ndarray, lengths: np.ndarray | int) -> pa.Table:
    starts = places["start"].astype(np.int64)
    doc_keys = pa.array(places["doc_key"].tolist(), pa.binary())
    return pa.table({"doc_key": doc_keys, "start": starts, "stop": starts + lengths})
