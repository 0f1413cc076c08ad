"""Tests comparing tokenization with the reference libraries, and token shards with plain Python lists."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ordermill.llm.tokens import chunks
from ordermill.llm.tokens.bpe import decode_documents, encode_documents
from ordermill.llm.tokens.chunks import resolve_tokenizer_path
from ordermill.llm.tokens.counts import count_tokens
from ordermill.llm.tokens.merging import merge_pairs
from ordermill.llm.tokens.shards import TokenShards, write_token_shards
from ordermill.llm.tokens.wavelet import WaveletMatrix
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, create_texts_df
from tests.support import assert_same_rows, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def scrambled_texts() -> list[tuple[int, str]]:
    """Concatenate random slices of the edge-case texts so every kind of character appears at a boundary."""
    rng = random.Random(2)
    source_text = "".join(text[:80] for text in EDGE_CASE_TEXTS if text)

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([1, 1, 2, 5, 20])]

    return [
        (i, "".join(sample_substring() for _ in range(rng.randrange(30))))
        for i in range(1500)
    ]


def test_merges_lowest_rank_then_leftmost_and_skips_stale_pairs():
    symbols = list("aaabcab")
    ranks = {("b", "c"): 0, ("a", "a"): 1, ("a", "b"): 2, ("a", "bc"): 3}
    assert merge_pairs(symbols, ranks.get) == 4
    assert [symbol for symbol in symbols if symbol] == ["aa", "abc", "ab"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_reference_tokenizer(
    spark, scrambled_texts, name
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    ids_by_doc = {
        i: tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in scrambled_texts
    }
    assert_same_rows(
        encode_documents(
            create_texts_df(spark, scrambled_texts),
            resolve_tokenizer_path(name),
            decode=True,
        ),
        [
            (i, len(ids), brute_force.packed(ids), tokenizer.decode(ids, False))
            for i, ids in ids_by_doc.items()
        ],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    id_lists = [
        [],
        [999_999],
        *(rng.choices([*range(300), 49_407, 50_256, 70_000], k=9) for _ in range(300)),
    ]
    rows = [*enumerate(map(brute_force.packed, id_lists)), (None, None)]
    decoded_df = decode_documents(
        create_df(spark, "doc_id bigint, ids binary", rows),
        resolve_tokenizer_path(name),
    )
    assert_same_rows(
        decoded_df,
        [
            *((i, tokenizer.decode(ids, False)) for i, ids in enumerate(id_lists)),
            (None, ""),
        ],
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="word by word"):
        encode_documents(create_texts_df(spark, []), str(tmp_path / "other.json"))


def test_token_counts_match_reference_tokenizer_and_limit_is_inclusive(
    spark, scrambled_texts
):
    expected = [
        (*row[:3], row[2] > 20) for row in brute_force.token_counts(scrambled_texts)
    ]
    assert 20 in {row[2] for row in expected}
    counts_df = count_tokens(
        create_texts_df(spark, scrambled_texts),
        resolve_tokenizer_path("piece_bpe_32k.model"),
        20,
    )
    assert_same_rows(counts_df, expected)


def test_chunk_is_tokenized_once_until_cache_is_full(monkeypatch):
    calls = []
    cache = chunks.ChunkCache(
        lambda data: data == ord(" "),
        lambda chunk: calls.append(chunk) or 1,
        pa.int64(),
    )
    texts = pa.array([b" a b a", b"", b" b"])
    assert [list(cache.results(texts)[1]) for _ in range(2)] == [[0, 3, 3, 4]] * 2
    assert calls == ["", " a", " b"]
    monkeypatch.setattr(chunks, "_MAX_REMEMBERED_BYTES", 0)
    cache.results(texts)
    assert calls == ["", " a", " b"] * 2


@pytest.mark.parametrize("shrink", [1, 3])
def test_chunk_cache_handles_hash_collisions(monkeypatch, shrink):
    monkeypatch.setattr(chunks, "_SLOT_BITS", 1)
    cache = chunks.ChunkCache(lambda data: data == ord(" "), len, pa.int64(), shrink)
    texts = pa.array([b" a bb a ccc", b" dddddddddddd bb"])
    assert [cache.results(texts)[0].to_pylist() for _ in range(3)] == [
        [2, 3, 2, 4, 13, 3]
    ] * 3


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize(
    "alphabet", [[0], [0, 1], [2, 255, 256, 50_256], [7, 2**32 - 1]]
)
def test_wavelet_matrix_queries_match_plain_sequence(length, alphabet):
    tokens = np.random.default_rng(length).choice(np.array(alphabet, np.uint32), length)
    original = WaveletMatrix.build(tokens)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (*alphabet, -1, 3, 2**40):
        positions = [
            position for position, value in enumerate(tokens.tolist()) if value == token
        ]
        assert (matrix.count(token), matrix.occurrences(token).tolist()) == (
            len(positions),
            positions,
        )


def test_token_shards_can_be_read_back_and_searched(
    spark, scrambled_texts, tmp_path, as_on_a_cluster
):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    output_path = str(tmp_path / "tokens [1]")
    documents_df = create_texts_df(spark, scrambled_texts[::-1])
    write_token_shards(
        documents_df, output_path, tokenizer_path, end_id=50_256, shard_tokens=3000
    )
    tokenizer, stream, expected = Tokenizer.from_file(tokenizer_path), [], []
    for doc_id, text in scrambled_texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 50_256]
        expected.append((doc_id, len(stream), len(ids), brute_force.packed(ids)))
        stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]

    shards = TokenShards(spark, output_path)
    assert len(list(Path(output_path, "shards").glob("*.parquet"))) > len(stream) / 3500
    assert collect_sorted_rows(shards.documents()) == expected
    assert collect_sorted_rows(shards.between(2990, 9000)) == [
        (i, stream[i][0]) for i in range(2990, 9000)
    ]
    space_occurrences = [
        (doc_id, offset, i)
        for i, (token, doc_id, offset) in enumerate(stream)
        if token == 220
    ]
    assert collect_sorted_rows(shards.occurrences(220)) == space_occurrences
    assert collect_sorted_rows(shards.counts(220, 60_000)) == [
        (220, len(space_occurrences)),
        (60_000, 0),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents_df, output_path, tokenizer_path, end_id=2)
