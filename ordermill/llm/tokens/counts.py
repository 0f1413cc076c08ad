"""Per-document token counts for a SentencePiece BPE model, computed without materializing token ids.

A text's token count is its number of initial symbols minus the number of merges. No shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermill.llm.corpus import doc_id, split_batches, text_bytes
from ordermill.llm.tokens.chunks import ChunkCache, between, load_once_per_worker
from ordermill.llm.tokens.merging import merge_pairs

# Placeholder for one byte of an out-of-vocabulary character. No piece can contain it, so it never merges.
_RAW_BYTE = "\udc80"


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 size ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    Counts match the sentencepiece library without BOS and EOS tokens, for a BPE model with byte
    fallback and no user-defined symbols. A null or empty text has zero tokens, and a count equal
    to the limit is not flagged. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    get_counter = load_once_per_worker(
        documents.sparkSession, model_path, _build_token_counter
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            model, cache = get_counter()
            normalized = [model.normalize(text) for text in batch["text"].to_pylist()]
            counts, offsets = cache.results(pa.array(normalized, pa.binary()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(
                        np.append(0, np.cumsum(counts.to_numpy()))[offsets]
                    ),
                }
            )

    texts = documents.select(doc_id(), text_bytes())
    token_counts = texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _build_token_counter(content: bytes) -> tuple[SentencePieceProcessor, ChunkCache]:
    model = SentencePieceProcessor(model_proto=content)
    ids = range(model.get_piece_size())
    regular_ids = [
        i
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
    is_supported_vocab = ranks.keys() >= set("".join(ranks)) and not any(
        map(model.is_unused, ids)
    )
    if not is_supported_vocab or not any(map(model.is_byte, ids)):
        raise ValueError(
            "Expected a BPE model with byte fallback whose pieces all grow from its characters"
        )

    # Splitting between two characters is safe if no piece contains the byte pair at their boundary.
    split_table = np.ones((256, 256), bool)
    for piece in ranks:
        for pair in pairwise(piece.encode()):
            split_table[pair] = False
    split_table[:, 0x80:0xC0] = False

    def count_chunk_tokens(chunk: str) -> int:
        symbols = []
        for char in chunk:
            symbols += char if char in ranks else _RAW_BYTE * len(char.encode())
        return len(symbols) - merge_pairs(
            symbols, lambda pair: ranks.get(pair[0] + pair[1])
        )

    return model, ChunkCache(
        partial(between, pairs=split_table), count_chunk_tokens, pa.int64()
    )
