"""Sharded storage for a tokenized corpus, which can be read back or searched without decoding it.

The directory contains two Parquet tables. ``shards`` has one compressed file per shard, holding
whole documents in ascending ``doc_id`` order: their ids, their lengths, and one wavelet matrix of
all their tokens. ``manifest`` stores each shard's start position in the corpus and is written last.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import doc_id, doc_key, split_batches, text_bytes
from ordermill.llm.tokens import chunks
from ordermill.llm.tokens.encoders import build_tokenizer_cache
from ordermill.llm.tokens.wavelet import WaveletMatrix
from ordermill.operators.joins import broadcast_if_small
from ordermill.operators.ranking import with_row_number
from ordermill.storage import Location, materialize_and_clean_shuffle

_SHARD_SCHEMA = "n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary, ranks binary"
_MANIFEST = "shard bigint, shard_start bigint"
# Bit planes don't benefit from dictionary encoding or a higher compression level.
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "_Shard":
        matrix = WaveletMatrix.from_bytes(
            *(row[name].as_py() for name in ("n_tokens", "planes", "ranks"))
        )
        offsets = np.append(0, np.cumsum(row["lengths"].values.to_numpy()))
        return cls(row["shard_start"].as_py(), row["doc_ids"].values, offsets, matrix)


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based token indices in the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        corpus_dir = Location(spark, path)
        self._manifest = spark.read.schema(_MANIFEST).parquet(
            (corpus_dir / "manifest").escaped_path()
        )
        shards = spark.read.schema(f"shard bigint, {_SHARD_SCHEMA}").parquet(
            (corpus_dir / "shards").escaped_path()
        )
        self._shards = shards.join(
            broadcast_if_small(self._manifest, self._manifest.count()), "shard"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``, including the EOS token."""

        def decode_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": chunks.pack(
                    shard.matrix.tokens().astype(chunks.TOKEN_ID), shard.offsets
                ),
            }

        return _map_shards(
            self._shards,
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, pruning shards outside the range."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            )
            return {
                "position": shard.start + positions,
                "token": shard.matrix.access(positions),
            }

        bound_exprs = (
            f"max(if(shard_start <= {position:d}, shard, 0))"
            for position in (start, stop - 1)
        )
        shards_in_range = self._shards.filter(
            F.col("shard").between(*self._manifest.selectExpr(*bound_exprs).first())
        )
        return _map_shards(shards_in_range, read_range, "position bigint, token bigint")

    def counts(self, *tokens: int) -> DataFrame:
        """Return the ``count`` of each given ``token`` in the corpus, or no rows if the corpus is empty."""
        distinct_tokens = sorted(set(tokens))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [shard.matrix.count(token) for token in distinct_tokens]
            return {
                "token": pa.array(distinct_tokens, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        partial_counts = _map_shards(
            self._shards, count_in_shard, "token bigint, count bigint"
        )
        return partial_counts.groupBy("token").agg(F.expr("sum(count) AS count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, in-document ``offset`` and corpus ``position`` of each occurrence of a token."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
                "position": shard.start + positions,
            }

        return _map_shards(
            self._shards,
            find_occurrences,
            "doc_id bigint, offset bigint, position bigint",
        )


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Encode documents with the tokenizers library, append the EOS token ``end_id``, and write shards.

    A shard is flushed after the document that brings it to at least ``shard_tokens``. A null or empty
    text produces only the EOS token. Rows with the same id, including exact duplicates, are all
    written, ordered by text hash; null ids sort last. Other columns are ignored, and empty input
    produces a directory with no shards. An existing corpus at ``path`` is never overwritten.
    """
    if not 0 <= end_id < 1 << 32 or shard_tokens < 1:
        raise ValueError(
            "The end id must fit 32 unsigned bits, and a shard must hold tokens"
        )
    spark = documents.sparkSession
    corpus_dir = Location(documents.sparkSession, path)
    get_encoder = chunks.load_once_per_worker(
        spark,
        tokenizer_path,
        lambda content: build_tokenizer_cache(chunks.load_tokenizer(content)),
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, token_arrays, n_tokens = [], [], 0
        for batch in split_batches(batches):
            ids, offsets = get_encoder().concatenated(batch["text"])
            for document_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                doc_ids.append(document_id)
                token_arrays.append(doc_tokens)
                n_tokens += len(doc_tokens) + 1
                if n_tokens >= shard_tokens:
                    yield _build_shard_row(doc_ids, token_arrays, end_id)
                    doc_ids, token_arrays, n_tokens = [], [], 0
        if doc_ids:
            yield _build_shard_row(doc_ids, token_arrays, end_id)

    sorted_docs = documents.select(doc_id(), doc_key(), text_bytes()).orderBy("doc_key")
    shards = sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    shard_sizes = materialize_and_clean_shuffle(
        shards, corpus_dir / "shards", **_SHARD_WRITE_OPTIONS
    ).select("shard", "n_tokens")
    shard_ends = with_row_number(
        shard_sizes, ["shard"], "number", running_totals={"shard_end": "n_tokens"}
    )
    shard_ends.selectExpr("shard", "shard_end - n_tokens AS shard_start").write.parquet(
        (corpus_dir / "manifest").path
    )
    return TokenShards(spark, path)


def _build_shard_row(
    doc_ids: list[int | None], token_arrays: list[np.ndarray], end_id: int
) -> pa.RecordBatch:
    eos = np.array([end_id], chunks.TOKEN_ID)
    matrix = WaveletMatrix.build(
        np.concatenate(
            [part for doc_tokens in token_arrays for part in (doc_tokens, eos)]
        )
    )
    return pa.record_batch(
        {
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [[len(doc_tokens) + 1 for doc_tokens in token_arrays]],
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
    )


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(shard_fn(_Shard.from_row(row)))

    return shards.mapInArrow(map_partition, schema)
