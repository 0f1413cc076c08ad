"""Distributed selection: find the k-th smallest key in a table without sorting it.

In each iteration, every partition reports the median and count of its remaining keys. The count-weighted
median of medians has at least a quarter of all remaining keys on either side, so each iteration discards
at least a quarter of them, and usually half (Saukas and Song, "Efficient Selection Algorithms on
Distributed Memory Computers", 1998). The driver collects at most three rows per partition per iteration.
"""

import logging
from collections.abc import Iterator
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.storage import eager_checkpoint

log = logging.getLogger(__name__)

# Compact once stored keys outnumber remaining keys by this factor; until then, just filter out discarded keys.
_COMPACTION_THRESHOLD = 8


class PartitionMedian(NamedTuple):
    """The median of ``size`` keys in one partition."""

    key: Any
    size: int


def select_kth_smallest(
    keys: DataFrame, rank: int, *, keys_per_task: int = 1 << 20
) -> Any:
    """Return the ``rank``-th smallest value (1-based) of a table with one numeric, string or binary column.

    Nulls are ignored and duplicate keys count separately. Raises ``ValueError`` if ``rank`` is out of range.
    """
    remaining = keys.toDF("key").dropna()
    n_stored = remaining.count()
    if not 1 <= rank <= n_stored:
        raise ValueError(f"There is no rank {rank} among {n_stored} keys")
    remaining = _repartition_keys(remaining, n_stored, keys_per_task)
    _, medians, _ = _compute_partition_medians(remaining, None)
    while True:
        pivot = weighted_median(medians)
        below, equal, above = _compute_partition_medians(remaining, pivot)
        if rank <= _total_size(below):
            remaining = remaining.filter(F.col("key") < F.lit(pivot))
            medians = below
        elif rank > _total_size(below + equal):
            remaining = remaining.filter(F.col("key") > F.lit(pivot))
            medians = above
            rank -= _total_size(below + equal)
        else:
            return pivot
        log.debug("%d keys remain", _total_size(medians))
        if n_stored > max(keys_per_task, _COMPACTION_THRESHOLD * _total_size(medians)):
            n_stored = _total_size(medians)
            remaining = _repartition_keys(remaining, n_stored, keys_per_task)


def weighted_median(medians: list[PartitionMedian]) -> Any:
    """Return the smallest partition median at which the cumulative size reaches half of the total."""
    sorted_medians = sorted(medians)
    total = _total_size(medians)
    cumulative_sizes = accumulate(median.size for median in sorted_medians)
    return next(
        median.key
        for median, cumulative in zip(sorted_medians, cumulative_sizes)
        if 2 * cumulative >= total
    )


def _total_size(medians: list[PartitionMedian]) -> int:
    return sum(median.size for median in medians)


def _repartition_keys(keys: DataFrame, count: int, keys_per_task: int) -> DataFrame:
    """Checkpoint the keys to shared storage in evenly sized partitions that each fit in task memory."""
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    return eager_checkpoint(
        keys.repartition(max(parallelism, -(-count // keys_per_task)))
    )


def _compute_partition_medians(
    keys: DataFrame, pivot: Any
) -> list[list[PartitionMedian]]:
    """Compute per-partition medians of the keys below, equal to and above the pivot.

    If the pivot is ``None``, all keys count as equal to it. A single pass both ranks the current pivot
    and provides the medians for choosing the next, whichever side remains.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (arrays := [batch["key"] for batch in batches]):
            return
        values = pa.concat_arrays(arrays)
        comparisons = enumerate((pc.less, pc.equal, pc.greater))
        sides = (
            {1: values}
            if pivot is None
            else {side: values.filter(op(values, pivot)) for side, op in comparisons}
        )
        for side, side_keys in sides.items():
            if len(side_keys):
                median_index = (len(side_keys) - 1) // 2
                median = side_keys.take(
                    pc.partition_nth_indices(side_keys, pivot=median_index).slice(
                        median_index, 1
                    )
                )
                yield pa.record_batch(
                    {"side": [side], "key": median, "size": [len(side_keys)]}
                )

    key_type = keys.schema["key"].dataType.simpleString()
    rows = keys.mapInArrow(
        summarize_partition, f"side bigint, key {key_type}, size bigint"
    ).collect()
    return [
        [PartitionMedian(row.key, row.size) for row in rows if row.side == side]
        for side in range(3)
    ]
