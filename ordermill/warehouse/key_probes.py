"""Probe a table's key filters with a batch's keys, regardless of the size of either.

A small batch is broadcast to the tasks that read the filters. A larger one is range-partitioned into
slices, and each filter is shuffled only to the slices that its key range overlaps. New order numbers
fall beyond every stored range, so most slices of a large batch overlap no filter at all.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.joins import materialize_and_broadcast_if_small
from ordermill.operators.ranking import with_row_number
from ordermill.warehouse import bloom

cloudpickle.register_pickle_by_value(bloom)

# Takes filter blocks and returns the ``file`` ID of each block that may contain a batch key.
Probe = Callable[[DataFrame], DataFrame]

# Maximum keys per task, and therefore also the broadcast threshold.
_KEYS_PER_SLICE = 200_000
# About 32 MB of filters.
_BLOCKS_PER_LANE = 2_048


@contextmanager
def probing_for(keys: DataFrame, may_slice: bool = True) -> Iterator[Probe]:
    """Yield a probe for a DataFrame of distinct binary ``key`` values, each with its ``hash``.

    If ``may_slice`` is false and the batch is too large to broadcast, every block is treated as a match.
    """
    collected_keys = keys.limit(_KEYS_PER_SLICE + 1).toArrow()
    if len(collected_keys) > _KEYS_PER_SLICE:
        yield (
            _SlicedKeys(keys).probe
            if may_slice
            else lambda blocks: blocks.select("file")
        )
        return
    broadcast_keys = keys.sparkSession.sparkContext.broadcast(
        bloom.in_order(collected_keys)
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from bloom.find_candidate_files(
                batch, *broadcast_keys.value
            ).to_batches()

    try:
        yield lambda blocks: blocks.mapInArrow(probe_partition, "file bigint")
    finally:
        broadcast_keys.destroy()


class _SlicedKeys:
    """Sorted keys in shared storage. Only each slice's min and max keys are collected to the driver."""

    def __init__(self, keys: DataFrame):
        numbered_keys = with_row_number(keys, ["key"], "number")
        self._keys = numbered_keys.selectExpr(
            f"(number - 1) DIV {_KEYS_PER_SLICE} AS slice", "key", "hash"
        )
        ranges = (
            self._keys.groupBy("slice")
            .agg(F.min("key"), F.max("key"))
            .toArrow()
            .sort_by("slice")
        )
        self._ranges = [bounds.to_pylist() for bounds in ranges.columns[1:]]

    def probe(self, blocks: DataFrame) -> DataFrame:
        """Return the ``file`` ID of each block that may contain a batch key.

        To limit skew, each slice's blocks are salted into lanes and its keys are replicated to every lane.
        """
        blocks_by_slice = self._visits(blocks.select("least", "greatest")).groupBy(
            "slice"
        )
        lane_counts = materialize_and_broadcast_if_small(
            blocks_by_slice.agg(F.expr(f"ceil(count(*) / {_BLOCKS_PER_LANE}) AS lanes"))
        )
        block_salt = F.expr("pmod(xxhash64(file, least), lanes)")
        all_salts = F.expr("explode(sequence(0L, lanes - 1))")
        salted_blocks = (
            self._visits(blocks)
            .join(lane_counts, "slice")
            .withColumn("lane", block_salt)
        )
        replicated_keys = self._keys.join(lane_counts, "slice").withColumn(
            "lane", all_salts
        )
        cogrouped = salted_blocks.groupBy("slice", "lane").cogroup(
            replicated_keys.drop("lanes").groupBy("slice", "lane")
        )
        return cogrouped.applyInArrow(
            lambda lane_blocks, keys: bloom.find_candidate_files(
                lane_blocks, *bloom.in_order(keys)
            ),
            "file bigint",
        )

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Explode each block into one row per ``slice`` that its key range overlaps."""
        ranges = self._ranges
        schema = StructType([*blocks.schema]).add("first", "long").add("last", "long")
        with_slice_bounds = blocks.mapInArrow(
            lambda batches: (bloom.place(batch, *ranges) for batch in batches), schema
        )
        slice_expr = "explode(sequence(first, last)) AS slice"
        return with_slice_bounds.filter("first <= last").selectExpr(
            *blocks.columns, slice_expr
        )
