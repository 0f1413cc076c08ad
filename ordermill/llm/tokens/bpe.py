"""Byte-pair encoding and decoding of documents with the vocabulary in a ``tokenizer.json`` file.

The file's normalizer and pre-tokenizer split text into words; this module implements merging and
decoding. Token ids are packed as little-endian unsigned 32-bit integers. No shuffle is required.
"""

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import doc_id, split_batches, text_bytes
from ordermill.llm.tokens import chunks
from ordermill.llm.tokens.merging import merge_pairs

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, *, decode: bool = False
) -> DataFrame:
    """Encode documents to ``doc_id``, ``n_tokens``, packed ``ids`` and, with ``decode``, ``decoded_text``.

    The ids match the tokenizers library's output without added special tokens, truncation or padding.
    A special-token string within the text is encoded as that token. Null or empty text has no ids.
    Duplicate rows and null document ids are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    get_codec = chunks.load_once_per_worker(
        documents.sparkSession, tokenizer_path, _Codec
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = get_codec().encode(batch["text"])
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": chunks.pack(ids, offsets),
                }
            )
            yield get_codec().with_decoded_text(encoded) if decode else encoded

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded_text string" if decode else ""
    )
    return documents.select(doc_id(), text_bytes()).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and packed ``ids`` to ``doc_id`` and ``decoded_text``.

    Special tokens are included in the text, out-of-vocabulary ids are skipped, and null ``ids`` are treated
    as empty. If the file defines no decoder, tokens are joined with spaces, as in the tokenizers library.
    """
    get_codec = chunks.load_once_per_worker(
        encoded.sparkSession, tokenizer_path, _Codec
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield get_codec().with_decoded_text(batch).drop_columns("ids")

    rows = encoded.select(doc_id(), F.expr("coalesce(ids, X'') AS ids"))
    return rows.mapInArrow(decode_partition, "doc_id bigint, decoded_text string")


class _Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        self.encode = _build_encoder(spec, chunks.load_tokenizer(content)).concatenated
        self._spellings = _spellings(spec)
        self._separator = b"" if spec["decoder"] else b" "

    def with_decoded_text(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = chunks.unpack(batch["ids"], chunks.TOKEN_ID)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        oov_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
        tokens_by_text = pa.ListArray.from_arrays(
            offsets - np.searchsorted(oov_indices, offsets), tokens.drop_null()
        )
        texts = pc.binary_join(tokens_by_text, self._separator).to_pylist()
        return batch.append_column(
            "decoded_text", pa.array(text.decode(errors="replace") for text in texts)
        )


def _build_encoder(spec: dict, tokenizer: chunks.Tokenizer) -> chunks.ChunkCache:
    model = spec["model"]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        model["type"] != "BPE"
        or pre_tokenizer is None
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
    ):
        raise ValueError(
            f"Expected a BPE model with a pre-tokenizer and without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if normalizer is not None and any(
        token["normalized"] for token in spec["added_tokens"]
    ):
        raise ValueError(
            "Added tokens that are matched after normalization aren't supported"
        )
    normalize = str if normalizer is None else normalizer.normalize_str
    vocabulary = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {(first, second): rank for rank, (first, second) in enumerate(merges)}
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    added_token_regex = re.compile(f"({added_token_pattern or '(?!)'})")

    def encode_word(word: str) -> list[int]:
        symbols = [
            symbol
            for symbol in (*word[:-1], word[-1] + word_suffix)
            if symbol in vocabulary
        ]
        merge_pairs(symbols, ranks.get)
        return [vocabulary[symbol] for symbol in symbols if symbol]

    def encode_chunk(chunk: str) -> bytes:
        ids = []
        for part in added_token_regex.split(chunk):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(normalize(part)):
                    ids += encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    return chunks.ChunkCache(
        chunks.build_word_split_rule(tokenizer), encode_chunk, pa.binary()
    )


def _spellings(spec: dict) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing null entry for unknown ids."""
    decoder = spec["decoder"] and spec["decoder"]["type"]
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"The {decoder} decoder isn't supported")
    tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    byte_decoder = {symbol: byte for byte, symbol in enumerate(chunks.BYTE_SYMBOLS)}

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(byte_decoder.get, token))
            if decoder and byte_decoder.keys() >= set(token)
            else token.encode()
        )

    return pa.array(
        [to_bytes(tokens[i]) if i in tokens else None for i in range(max(tokens) + 2)],
        pa.binary(),
    )
