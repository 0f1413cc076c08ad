"""Find which of each document's fingerprints occur more than once in the corpus.

A corpus has about as many fingerprints as words, too many to shuffle as individual rows. Instead,
documents are hash-partitioned into shards. Each shard counts its fingerprints and sends one array to
each bucket of the key space. Each bucket sums the counts and returns only the repeated fingerprints.

With millions of shards, those arrays would hold one entry each, and a fingerprint present in every
shard would overload its bucket. The exchange therefore uses as many stages as needed to bound each
task's fan-in and fan-out: one for up to 100 GB of text, two for up to 1.6 PB. Each stage partially
aggregates the counts before forwarding them.

Fingerprints are truncated to 32 bits within their bucket. A rare collision inflates a count equally
for all documents, so it can cause extra work for callers but doesn't affect their results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.llm.corpus import doc_id, doc_key, text_bytes
from ordermill.llm.hashing import find_run_starts, mix64

_SHARD_BYTES = 6 << 20
_ROW_OVERHEAD_BYTES = 64
# Above this fan-out, the per-row overhead of the arrays would cost more than an extra stage.
_MAX_PARTNERS = 1 << 14
_MAX_COUNT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Tally:
    """Keys with their counts and, optionally, the minimum caller-supplied value per key (``marks``)."""

    buckets: int
    keys: np.ndarray
    counts: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(
        cls, num_buckets: int, fingerprints: np.ndarray, marks: np.ndarray | None
    ) -> "Tally":
        """Build an aggregated tally from a shard's fingerprints."""
        keys = _keys(fingerprints, num_buckets)
        if marks is not None:
            return cls(
                num_buckets, keys, np.ones(len(keys), np.int32), marks
            ).combined()[0]
        keys.sort()
        starts = find_run_starts(keys).astype(np.int32)
        return cls(
            num_buckets,
            keys[starts],
            np.diff(starts, append=np.int32(len(keys))),
            np.empty(0, np.int64),
        )

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in this aggregated tally, returning a match mask and the index of each match."""
        return self.find_keys(_keys(fingerprints, self.buckets))

    def find_keys(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.keys, keys)
        found = indices < len(self.keys)
        found[found] = self.keys[indices[found]] == keys[found]
        return found, indices[found]

    def take(self, indices: np.ndarray) -> "Tally":
        marks = self.marks[indices] if len(self.marks) else self.marks
        return Tally(self.buckets, self.keys[indices], self.counts[indices], marks)

    def repeated_entries(self) -> np.ndarray:
        """Return the sorted indices of entries whose key has a total count of at least two."""
        sort_order = np.argsort(self.keys)
        sorted_keys = self.keys[sort_order]
        ties = sorted_keys[1:] == sorted_keys[:-1]
        is_repeated = self.counts > 1
        is_repeated[sort_order[1:][ties]] = is_repeated[sort_order[:-1][ties]] = True
        return np.flatnonzero(is_repeated)

    def combined(self) -> tuple["Tally", np.ndarray]:
        """Aggregate by key, returning the sorted tally and the new index of each original entry."""
        keys, inverse = np.unique(self.keys, return_inverse=True)
        counts = np.minimum(np.bincount(inverse, self.counts), _MAX_COUNT).astype(
            np.int32
        )
        marks = self.marks
        if len(marks):
            marks = np.full(len(keys), np.iinfo(np.int64).max)
            np.minimum.at(marks, inverse, self.marks)
        return Tally(self.buckets, keys, counts, marks), inverse


@dataclass(frozen=True)
class _ExchangeStage:
    """One stage of a butterfly exchange in which senders, receivers and buckets share an id range.

    With ids written in radix ``base``, an entry's receiver is its sender's id with the digit at ``place``
    replaced by that of the entry's bucket. Once all digits are replaced, the entry has reached its
    bucket. Responses keep the same sender and receiver ids and are routed in reverse.
    """

    buckets: int
    base: int
    place: int

    @property
    def is_last(self) -> bool:
        """Whether this is the final stage, where the receiver is the bucket and keys can omit the bucket id."""
        return self.place == 1

    @property
    def schema(self) -> str:
        key_type = "int" if self.is_last else "bigint"
        return f"sender bigint, receiver bigint, keys array<{key_type}>, counts array<int>, marks array<bigint>"

    def write(self, tally: Tally, senders: np.ndarray | int) -> pa.Table:
        """Serialize a tally as one message per run of entries with the same sender and receiver."""
        leading_digits = (tally.keys >> 32) // self.place
        starts = find_run_starts(senders * self.buckets + leading_digits)
        offsets = np.append(starts, len(tally.keys))
        sender = np.broadcast_to(senders, len(tally.keys))[starts]
        digit_delta = (
            leading_digits[starts] % self.base - sender // self.place % self.base
        )
        keys = tally.keys.astype(np.int32) if self.is_last else tally.keys
        return pa.table(
            {
                "sender": sender,
                "receiver": sender + digit_delta * self.place,
                "keys": pa.ListArray.from_arrays(offsets, keys),
                "counts": pa.ListArray.from_arrays(offsets, tally.counts),
                "marks": pa.ListArray.from_arrays(
                    np.minimum(offsets, len(tally.marks)), tally.marks
                ),
            }
        )

    def read(self, messages: pa.Table) -> Tally:
        arrays = messages.select(["keys", "counts", "marks"]).columns
        keys, counts, marks = (pc.list_flatten(array).to_numpy() for array in arrays)
        if self.is_last:
            keys = (_repeat_per_key(messages, "receiver") << 32) | keys.view(np.uint32)
        return Tally(self.buckets, keys, counts, marks)

    def read_answers(self, responses: pa.Table) -> Tally:
        """Deserialize the responses to one sender into an aggregated tally."""
        return self.read(responses.sort_by("receiver"))


def map_with_repeated_fingerprints(
    documents: DataFrame,
    fingerprint_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    map_fn: Callable[[pa.Table, Tally], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each shard of documents, with the global tally of its repeated fingerprints.

    A shard has the columns ``doc_id``, ``doc_key`` and ``text`` (bytes). ``fingerprint_fn`` returns all
    of a shard's fingerprints and, optionally, a value for each (see ``Tally.marks``). The text is
    shuffled once.
    """
    total_bytes = (
        documents.agg(
            F.sum(F.octet_length(text_bytes()) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_shards = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _SHARD_BYTES),
    )
    stage, *next_stages = _plan_exchange_stages(num_shards)

    def group_by_shard() -> GroupedData:
        texts = documents.select(doc_id(), doc_key(), text_bytes())
        return texts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_key"), F.lit(num_shards))
        ).groupBy("shard")

    def count_shard(shard: pa.Table) -> pa.Table:
        return stage.write(
            Tally.of(stage.buckets, *fingerprint_fn(shard)), shard["shard"][0].as_py()
        )

    def map_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return map_fn(shard, stage.read_answers(responses))

    responses = _aggregate_repeated_counts(
        group_by_shard().applyInArrow(count_shard, stage.schema), stage, *next_stages
    )
    return (
        group_by_shard()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(map_shard, schema)
    )


def _plan_exchange_stages(num_shards: int) -> list[_ExchangeStage]:
    """Plan the fewest stages needed to route ``num_shards`` shards to at least as many buckets."""
    num_digits = next(n for n in count(1) if _MAX_PARTNERS**n >= num_shards)
    base = next(n for n in count(1) if n**num_digits >= num_shards)
    return [
        _ExchangeStage(base**num_digits, base, base**digit)
        for digit in reversed(range(num_digits))
    ]


def _aggregate_repeated_counts(
    partial_counts: DataFrame, stage: _ExchangeStage, *next_stages: _ExchangeStage
) -> DataFrame:
    """Return the global counts of the repeated keys among the ``partial_counts`` sent through ``stage``."""

    def aggregate_totals(messages: pa.Table) -> pa.Table:
        tally = stage.read(messages)
        repeated_indices = tally.repeated_entries()
        totals, inverse = tally.take(repeated_indices).combined()
        return stage.write(
            totals.take(inverse), _repeat_per_key(messages, "sender")[repeated_indices]
        )

    def forward_subtotals(messages: pa.Table) -> pa.Table:
        subtotals, _ = stage.read(messages).combined()
        return next_stages[0].write(subtotals, messages["receiver"][0].as_py())

    def route_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        totals = next_stages[0].read_answers(responses)
        is_repeated, indices = totals.find_keys(stage.read(messages).keys)
        return stage.write(
            totals.take(indices), _repeat_per_key(messages, "sender")[is_repeated]
        )

    def group_by_receiver() -> GroupedData:
        # Re-alias the columns on each call, or Spark can't distinguish the two sides of a cogroup.
        return partial_counts.toDF(*partial_counts.columns).groupBy(F.col("receiver"))

    if stage.is_last:
        return group_by_receiver().applyInArrow(aggregate_totals, stage.schema)
    responses = _aggregate_repeated_counts(
        group_by_receiver().applyInArrow(forward_subtotals, next_stages[0].schema),
        *next_stages,
    )
    return (
        group_by_receiver()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(route_responses, stage.schema)
    )


def _keys(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys with the bucket id in the upper 32 bits and the truncated fingerprint in the lower 32."""
    return (mix64(fingerprints) % np.uint64(num_buckets << 32)).view(np.int64)


def _repeat_per_key(messages: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        messages[column].to_numpy(), pc.list_value_length(messages["keys"]).to_numpy()
    )
