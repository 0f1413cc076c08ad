"""Chunk-level caching, so that each distinct word is tokenized only once.

Texts are split into chunks at boundaries that no token can span. Chunks repeat heavily in a corpus,
so each worker tokenizes a chunk once, caches the result, and assembles the output with Arrow.
"""

import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordermill.llm.hashing import mix64

T = TypeVar("T")

# Maps UTF-8 bytes to a boolean mask of the positions where a chunk may start.
SplitRule = Callable[[np.ndarray], np.ndarray]

TOKEN_ID = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and all others to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_SYMBOLS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(i) if i in _NON_PRINTABLE_BYTES else i)
    for i in range(256)
)

_MAX_REMEMBERED_BYTES = 64 << 20
_SLOT_BITS = 23
# UTF-8 lead bytes of the Unicode whitespace characters.
_WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\n\n  Très  bien.\nA.b,c\n\td \n e...\r\n x-y\nz"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_once_per_worker(
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a getter that loads it once per Python worker.

    The file is also loaded on the driver, so that an invalid file fails before any task starts.
    """
    content = Path(path).read_bytes()
    load(content)
    broadcast_state = spark.sparkContext.broadcast({"content": content})

    def get_or_load() -> T:
        state = broadcast_state.value
        if "loaded" not in state:
            state["loaded"] = load(state["content"])
        return state["loaded"]

    return get_or_load


class ChunkCache:
    """Applies a function to every chunk in a batch of texts, caching the results in bounded memory.

    The cache is direct-mapped: a chunk hashes to one slot, which points to the latest entry stored for
    it. A hit requires an exact chunk match, so a hash collision only costs an extra function call.
    ``shrink`` divides the memory budget, for workers that hold several caches.
    """

    def __init__(
        self,
        split_rule: SplitRule,
        tokenize: Callable[[str], bytes | int],
        result_type: pa.DataType,
        shrink: int = 1,
    ):
        self._cut_rule = split_rule
        self._tokenize = tokenize
        self._result_type = result_type
        self._shrink = shrink
        self._forget()

    def results(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results in order, and each text's offset into them."""
        data, offsets = unpack(texts)
        is_chunk_start = np.append(self._cut_rule(data), True)
        is_chunk_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = pack(data, chunk_offsets).dictionary_encode()
        return self._look_up(chunks.dictionary).take(chunks.indices), np.searchsorted(
            chunk_offsets, offsets
        )

    def concatenated(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order, and each text's offset into them. Results must be packed ids."""
        results, text_offsets = self.results(texts)
        ids, chunk_offsets = unpack(results, TOKEN_ID)
        return ids, chunk_offsets[text_offsets]

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if (
            self._chunks.nbytes + self._results.nbytes
            > _MAX_REMEMBERED_BYTES // self._shrink
        ):
            self._forget()
        slots = _hash_to_slots(distinct_chunks) // self._shrink
        entries = self._entries.take(slots)
        misses = pc.indices_nonzero(
            pc.not_equal(self._chunks.take(entries), distinct_chunks)
        ).to_numpy()
        entries[misses] = self._entries[slots[misses]] = len(self._chunks) + np.arange(
            len(misses)
        )
        new_chunks = distinct_chunks.take(misses)
        new_results = [
            self._tokenize(chunk.decode(errors="replace"))
            for chunk in new_chunks.to_numpy(False)
        ]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._results = pa.concat_arrays(
            [self._results, pa.array(new_results, self._result_type)]
        )
        return self._results.take(entries)

    def _forget(self) -> None:
        """Clear the cache by pointing every slot at the empty chunk, a sentinel that no text produces."""
        self._entries = np.zeros(-(-(1 << _SLOT_BITS) // self._shrink), np.int32)
        self._chunks, self._results = pa.array([b""]), pa.array(
            [self._tokenize("")], self._result_type
        )


def build_word_split_rule(tokenizer: Tokenizer) -> SplitRule:
    """Build a rule that splits at a word's leading space, after a lone newline, and between a letter and punctuation.

    The rule is valid for tokenizers that pre-tokenize into words and punctuation, as GPT-2's does.
    Tokenizers that fail a check on a probe text are rejected. Added tokens are never split, including
    at their leading space.
    """
    is_word_start = np.ones(256, bool)
    is_word_start[list(_WHITE_SPACE_LEAD_BYTES)] = False
    split_table = np.zeros((256, 256), bool)
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?)#*$%&|\n"))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.content.split() != [token.content]
        ):
            raise ValueError(
                f"The added token {token.content!r} depends on the white space around it"
            )
        content = token.content.encode()
        is_word_start[content[0]] = False
        for pair in pairwise(content):
            split_table[pair] = False

    def find_splits(data: np.ndarray) -> np.ndarray:
        split_mask = between(data, split_table)
        word_start_mask = np.frombuffer(
            data.tobytes().translate(is_word_start.tobytes()), bool
        )
        split_mask[:-1] |= (data[:-1] == ord(" ")) & word_start_mask[1:]
        is_visible = (data[:-2] > ord(" ")) & (data[:-2] <= ord("~"))
        split_mask[2:] |= is_visible & (data[1:-1] == ord("\n")) & word_start_mask[2:]
        return split_mask

    def encode(text: bytes) -> list[int]:
        return tokenizer.encode(text.decode(), add_special_tokens=False).ids

    probe = _PROBE_TEXT.encode()
    chunk_offsets = [
        0,
        *np.flatnonzero(find_splits(np.frombuffer(probe, np.uint8))),
        len(probe),
    ]
    if encode(probe) != [
        token
        for start, stop in pairwise(chunk_offsets)
        for token in encode(probe[start:stop])
    ]:
        raise ValueError("This tokenizer doesn't encode a text word by word")
    return find_splits


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from the contents of its JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def between(data: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Look up each (previous byte, byte) pair in a 256x256 boolean table. The first byte maps to False."""
    mask = np.zeros(len(data), bool)
    mask[1:] = pairs.take((data[:-1].astype(np.uint16) << 8) | data[1:])
    return mask


def unpack(
    binary_array: pa.Array, dtype: np.dtype = np.dtype(np.uint8)
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary column without nulls into an array of ``dtype`` values and its row offsets."""
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // dtype.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. This is the inverse of ``unpack``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _hash_to_slots(chunks: pa.Array) -> np.ndarray:
    """Hash each chunk to a cache slot using its length and its first, middle and last eight bytes."""
    data, offsets = unpack(chunks)
    words = np.ndarray(len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=(1,))
    starts = offsets[:-1]
    extra_bytes = np.diff(offsets) - 8
    overread_bits = (8 * np.maximum(-extra_bytes, 0)).astype(np.uint64)
    hashes = extra_bytes.astype(np.uint64)
    for i in range(3):
        hashes = mix64(
            hashes
            + (words[starts + np.maximum(extra_bytes, 0) * i // 2] << overread_bits)
        )
    return (hashes >> (64 - _SLOT_BITS)).astype(np.int64)
