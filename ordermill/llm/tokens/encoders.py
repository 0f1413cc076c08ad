"""Encoders that wrap the tokenizer libraries in a ``ChunkCache`` and map tokens back to their bytes."""

import codecs
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm.tokens import chunks

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_NORMALIZER_PROBE = "  A\t\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\n "
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf for normalizer_spec { add_dummy_prefix: false }. Append it to a model to override the setting.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
# During alignment a worker holds two tokenizers, their caches, and both tokenizations of a batch.
_CACHE_SHRINK = 3


class Tokens(NamedTuple):
    """A text's token ids and the end byte offset of each token."""

    ids: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class OffsetEncoder:
    """Encodes texts into token ids and byte offsets, without adding a prefix space or special tokens."""

    cut_rule: chunks.SplitRule
    memo: chunks.ChunkCache
    spellings: pa.Array

    def encode(self, texts: pa.Array) -> Iterator[Tokens | None]:
        """Yield each text's tokens, or ``None`` if they don't round-trip to the exact input bytes."""
        ids, offsets = self.memo.concatenated(texts)
        decoded_bytes, byte_offsets = chunks.unpack(self.spellings.take(ids))
        lossless_mask = pc.equal(
            chunks.pack(decoded_bytes, byte_offsets[offsets]), texts
        ).to_pylist()
        for (start, stop), is_lossless in zip(pairwise(offsets), lossless_mask):
            ends = byte_offsets[start + 1 : stop + 1] - byte_offsets[start]
            yield Tokens(ids[start:stop], ends) if is_lossless else None


def build_tokenizer_cache(tokenizer: Tokenizer, shrink: int = 1) -> chunks.ChunkCache:
    """Build a cache that maps each chunk to its packed token ids from the tokenizers library."""
    # Byte-level pre-tokenization never splits a plain word, and calling the model directly is much faster.
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    use_fast_path = _is_byte_level(tokenizer) and not any(
        token.content.isalpha() for token in added_tokens
    )

    def encode_chunk(chunk: str) -> bytes:
        if use_fast_path and _PLAIN_WORD_PATTERN.fullmatch(chunk):
            symbols, _ = codecs.charmap_decode(
                chunk.encode(), "strict", chunks.BYTE_SYMBOLS
            )
            return _pack_ids([token.id for token in model.tokenize(symbols)])
        return _pack_ids(tokenizer.encode(chunk, add_special_tokens=False).ids)

    return chunks.ChunkCache(
        chunks.build_word_split_rule(tokenizer), encode_chunk, pa.binary(), shrink
    )


def load_encoder(content: bytes) -> OffsetEncoder:
    """Load an encoder from a byte-level ``tokenizer.json`` or a SentencePiece model.

    The tokenizer must not normalize its input. Special token strings are encoded as ordinary text.
    """
    return (
        _build_byte_level_encoder(content)
        if content.startswith(b"{")
        else _build_sentencepiece_encoder(content)
    )


def _build_byte_level_encoder(content: bytes) -> OffsetEncoder:
    tokenizer = chunks.load_tokenizer(content)
    if not _is_byte_level(tokenizer) or tokenizer.pre_tokenizer.add_prefix_space:
        raise ValueError(
            "Expected a byte-level tokenizer that leaves its input as it is"
        )
    tokenizer.encode_special_tokens = True
    symbol_to_byte = codecs.charmap_build(chunks.BYTE_SYMBOLS)
    vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        codecs.charmap_encode(token or "", "ignore", symbol_to_byte)[0]
        for token in vocab
    ]
    cache = build_tokenizer_cache(tokenizer, _CACHE_SHRINK)
    return OffsetEncoder(
        chunks.build_word_split_rule(tokenizer), cache, pa.array(token_bytes)
    )


def _build_sentencepiece_encoder(content: bytes) -> OffsetEncoder:
    model = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX_PROTO)
    if (
        model.normalize(_NORMALIZER_PROBE).replace(_SPACE_MARK, " ")
        != _NORMALIZER_PROBE
    ):
        raise ValueError(
            "Expected a SentencePiece model that leaves its input as it is"
        )

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        return (
            bytes([int(piece.strip("<>"), 16)])
            if model.is_byte(token_id)
            else piece.encode()
        )

    token_bytes = list(map(decode_token, range(model.get_piece_size())))
    # Splitting between two characters is safe if no piece contains the byte pair at their boundary.
    split_table = np.ones((256, 256), bool)
    for pair in {pair for piece in token_bytes for pair in pairwise(piece)}:
        split_table[pair] = False
    split_table[:, 0x80:0xC0] = False
    split_rule = partial(chunks.between, pairs=split_table)
    cache = chunks.ChunkCache(
        split_rule,
        lambda chunk: _pack_ids(model.encode(chunk)),
        pa.binary(),
        _CACHE_SHRINK,
    )
    return OffsetEncoder(split_rule, cache, pa.array(token_bytes))


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    return (
        isinstance(tokenizer.pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
