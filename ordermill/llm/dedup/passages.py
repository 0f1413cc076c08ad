"""Find and co-locate candidate duplicate passages in a corpus, and remove duplicate spans.

A window is a fixed number of consecutive symbols (words or bytes). Its minimizer is the minimum hash
of its k-grams (Roberts et al., 2004), so equal windows have equal minimizers. A window whose
minimizer occurs only once in the corpus can't be a duplicate, which filters out most of the text.

Every other window is assigned to a bucket (the ``home`` column): the document section in which its
minimizer first occurs. Consecutive windows in the same bucket form a passage. All occurrences of a
window share a bucket, so buckets can be searched independently. Hashes are only used to partition
the text, never to confirm a match.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.llm.corpus import doc_id, doc_key, split_batches, text_bytes
from ordermill.llm.dedup.tally import Tally, map_with_repeated_fingerprints
from ordermill.llm.hashing import (
    find_run_starts,
    rolling_reduce,
    rolling_hashes,
    word_hashes,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_number
from ordermill.storage import materialize_and_clean_shuffle

PASSAGE_SCHEMA = "home bigint, doc_key binary, start bigint, text binary"

_SECTION_BITS = 12
_ROW_GROUP_BYTES = 8 << 20
_WINDOWS_AT_ONCE = 1 << 20
_POSITION_MASK = np.uint64((1 << 32) - 1)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass(frozen=True)
class Symbols:
    """Tokenization scheme: how to split text into symbols, rejoin them and encode them as integers."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    codes: Callable[[Sequence], np.ndarray]

    def without(self, sequence: Sequence, spans: list[tuple[int, int]]) -> bytes:
        """Return the text with ``spans`` removed. The spans must be in ascending order."""
        bounds = [0, *chain.from_iterable(spans), len(sequence)]
        return self.separator.join(
            self.join(sequence[a:b]) for a, b in batched(bounds, 2) if a < b
        )


WORDS = Symbols(bytes.split, b" ".join, b" ", word_hashes)
BYTES = Symbols(
    bytes, bytes, b"", lambda text: np.frombuffer(text, np.uint8).astype(np.uint64)
)


def find_candidate_passages(
    documents: DataFrame, symbols: Symbols, window: int
) -> DataFrame:
    """Return passages covering all repeated windows, with each occurrence in exactly one passage.

    ``start`` is the passage's offset in its document, in symbols. The result is materialized.
    """
    if window < 2:
        raise ValueError("A window needs at least two symbols")

    def compute_fingerprints(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        doc_runs = [
            _split_by_minimizer(symbols.split(text), symbols, window)
            for text in shard["text"].to_pylist()
        ]
        starts, minimizers = map(np.concatenate, zip(*doc_runs))
        doc_ids = np.repeat(
            shard["doc_id"].fill_null(-1).to_numpy(),
            [len(run_starts) for run_starts, _ in doc_runs],
        )
        return minimizers, (doc_ids << 16) + (starts >> _SECTION_BITS)

    def extract_passages(shard: pa.Table, repeated: Tally) -> pa.Table:
        rows = []
        for key, text in zip(
            shard["doc_key"].to_pylist(), shard["text"].to_pylist(), strict=True
        ):
            sequence = symbols.split(text)
            for bucket, start, stop in _find_candidate_runs(
                sequence, symbols, window, repeated
            ):
                rows.append(
                    (
                        bucket,
                        key,
                        start,
                        symbols.join(sequence[start : stop + window - 1]),
                    )
                )
        return rows_to_arrow_table(
            rows,
            home=pa.int64(),
            doc_key=pa.binary(),
            start=pa.int64(),
            text=pa.binary(),
        )

    return materialize_and_clean_shuffle(
        map_with_repeated_fingerprints(
            documents, compute_fingerprints, extract_passages, PASSAGE_SCHEMA
        )
    )


def pack_into_shards(passages: DataFrame, shard_bytes: int) -> GroupedData:
    """Group materialized passages into shards of about ``shard_bytes``, splitting only oversized buckets."""
    total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = max(
        passages.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / shard_bytes),
    )
    large_buckets = (
        passages.groupBy("home")
        .agg(
            F.expr(f"sum(length(text)) / {shard_bytes} AS load"),
            F.expr("count(*) AS passages"),
        )
        .filter("load > 0.25")
        .selectExpr("home", "ceil(least(load, passages / 4)) AS parts")
    )
    sharded = lookup_join(passages, large_buckets, "home").selectExpr(
        *passages.columns,
        "coalesce(parts, 1) AS parts",
        "if(parts IS NULL, NULL, home) AS large_home",
        f"if(parts IS NULL, pmod(xxhash64(home), {num_shards}), pmod(xxhash64(doc_key, start), parts)) AS part",
    )
    return sharded.groupBy("large_home", "part")


def split_into_even_shards(passages: DataFrame, shard_bytes: int) -> GroupedData:
    """Range-partition materialized passages into equal-sized shards, ignoring bucket boundaries.

    Buckets get consecutive byte ranges and each passage is hashed to an offset in its bucket's range,
    so large and small buckets are handled the same way. Shards hold about ``shard_bytes``, or less if
    that would leave cores idle.
    """
    bucket_sizes = materialize_and_clean_shuffle(
        passages.groupBy("home").agg(F.expr("sum(length(text)) AS size"))
    )
    total_bytes = bucket_sizes.agg(F.sum("size")).first()[0] or 1
    target_bytes = min(
        shard_bytes,
        math.ceil(total_bytes / passages.sparkSession.sparkContext.defaultParallelism),
    )
    bucket_ranges = with_row_number(
        bucket_sizes, ["home"], "number", running_totals={"reach": "size"}
    )
    sharded = lookup_join(passages, bucket_ranges, "home", "inner").selectExpr(
        *passages.columns,
        f"(reach - 1) DIV {target_bytes} - (reach - size) DIV {target_bytes} + 1 AS parts",
        f"(reach - size + pmod(xxhash64(doc_key, start), size)) DIV {target_bytes} AS shard",
    )
    return sharded.groupBy("shard")


def search_shards(
    shards: GroupedData, search_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``search_fn`` to each shard, sorted by bucket and corpus order, and materialize the result.

    Passages in a bucket that spans several shards have ``parts`` greater than 1. The caller must compare
    their unmatched text across shards.
    """

    def sort_and_search(shard: pa.Table) -> pa.Table:
        # Duplicate rows are the same document, so drop them to avoid matching it against itself.
        distinct = shard.group_by(shard.column_names, use_threads=False).aggregate([])
        return search_fn(
            distinct.sort_by(
                [(name, "ascending") for name in ("home", "doc_key", "start")]
            )
        )

    results = shards.applyInArrow(sort_and_search, schema)
    # Spark reads thousands of rows per batch regardless of their width, but never more than one row group.
    return materialize_and_clean_shuffle(
        results, **{"parquet.block.size": _ROW_GROUP_BYTES}
    )


def remove_spans(
    documents: DataFrame, spans: DataFrame, symbols: Symbols, keep_layout: bool = False
) -> DataFrame:
    """Remove ``spans`` (doc_key, start, stop), which may overlap, from their documents.

    Returns ``doc_id``, ``n_symbols``, ``n_removed``, the merged ``removed`` spans and the ``kept`` bytes.
    With ``keep_layout``, the remaining words keep their trailing whitespace instead of being rejoined.
    """
    columns = {
        "n_symbols": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept": pa.binary(),
    }

    def remove_from_document(text: bytes, doc_spans: pa.ListScalar) -> tuple:
        sequence = symbols.split(text)
        removed = _merge_spans(doc_spans.values) if doc_spans.is_valid else []
        remaining_text = (
            _remove_word_spans(text, removed)
            if keep_layout
            else symbols.without(sequence, removed)
        )
        return (
            len(sequence),
            sum(stop - start for start, stop in removed),
            removed,
            remaining_text,
        )

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = list(
                map(remove_from_document, batch["text"].to_pylist(), batch["spans"])
            )
            yield from rows_to_arrow_table(rows, **columns).add_column(
                0, "doc_id", batch["doc_id"]
            ).to_batches()

    spans_by_doc = spans.groupBy("doc_key").agg(
        F.expr("sort_array(collect_set((start, stop))) AS spans")
    )
    docs_with_spans = lookup_join(
        documents.select(doc_id(), doc_key(), text_bytes()), spans_by_doc, "doc_key"
    )
    schema = """doc_id bigint, n_symbols bigint, n_removed bigint,
        removed array<struct<start: bigint, stop: bigint>>, kept binary"""
    return docs_with_spans.mapInArrow(remove_from_batches, schema)


def rows_to_arrow_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))


def _split_by_minimizer(
    sequence: Sequence, symbols: Symbols, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split a text's windows into runs that share a minimizer, and return each run's start and minimizer."""
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    # About a third of a window: long enough to be rare, short enough to be shared by many windows.
    kgram_size = max(window * 8 // 25, 1)
    for offset in range(0, len(sequence) - window + 1, _WINDOWS_AT_ONCE):
        hashes = rolling_hashes(
            symbols.codes(sequence[offset : offset + _WINDOWS_AT_ONCE + window - 1]),
            kgram_size,
        )
        hashes_with_positions = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_mins = rolling_reduce(
            hashes_with_positions, window - kgram_size + 1, np.minimum
        )
        run_starts = find_run_starts(window_mins)
        run_minimizers = hashes[window_mins[run_starts] & _POSITION_MASK]
        # Periodic text yields the same minimizer many times in a row. Two are enough to count it as repeated.
        keep_mask = np.ones(len(run_minimizers), bool)
        keep_mask[2:] = (run_minimizers[2:] != run_minimizers[1:-1]) | (
            run_minimizers[2:] != run_minimizers[:-2]
        )
        starts.append(offset + run_starts[keep_mask])
        minimizers.append(run_minimizers[keep_mask])
    return np.concatenate(starts), np.concatenate(minimizers)


def _find_candidate_runs(
    sequence: Sequence, symbols: Symbols, window: int, repeated: Tally
) -> Iterator[tuple[int, int, int]]:
    """Yield (bucket, start, stop) for each run of windows that have repeated minimizers and share a bucket."""
    starts, minimizers = _split_by_minimizer(sequence, symbols, window)
    is_repeated, indices = repeated.find(minimizers)
    if not len(indices):
        return
    stops = np.append(starts[1:], len(sequence) - window + 1)[is_repeated]
    starts = starts[is_repeated]
    buckets = repeated.marks[indices]
    is_boundary = (buckets[1:] != buckets[:-1]) | (starts[1:] != stops[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    for bucket, start, stop in zip(
        buckets[is_first].tolist(), starts[is_first].tolist(), stops[is_last].tolist()
    ):
        for chunk_start in range(start, stop, 1 << _SECTION_BITS):
            yield bucket, chunk_start, min(chunk_start + (1 << _SECTION_BITS), stop)


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    offsets = [*map(re.Match.start, re.finditer(rb"\S+", text)), len(text)]
    return BYTES.without(
        text, [(offsets[start], offsets[stop]) for start, stop in spans]
    )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or are adjacent."""
    starts, stops = (field.to_numpy() for field in spans.flatten())
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_stops[np.append(has_gap, True)].tolist(),
        )
    )
