"""Tests for substring deduplication: data structures on random input, and Spark jobs on many small shards."""

import os
import random

import pytest

from ordermill.llm.dedup import passages, suffix_arrays
from ordermill.llm.dedup.automaton import SuffixAutomaton
from ordermill.llm.dedup.substrings import remove_repeated_words
from ordermill.llm.dedup.suffix_arrays import remove_repeated_bytes
from ordermill.llm.dedup.suffix_sorting import build_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.samples import make_repetitive_corpus, create_texts_df
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def generate_repetitive_bytes(rng: random.Random, length: int) -> bytes:
    """Generate random bytes, including null bytes, with many repeated substrings."""
    text = b""
    while len(text) < length:
        start = rng.randrange(len(text) + 1)
        text += text[start : start + rng.randrange(150)] + bytes(
            [rng.choice(b"\0\0ab\xff")]
        )
    return text[:length]


@pytest.mark.parametrize("depth", [2, 8, 9, 16, 100, 128])
def test_suffix_array_is_sorted_and_lcp_array_is_exact(depth):
    rng = random.Random(depth)
    for length in [0, 1, 2, *rng.choices(range(600), k=40)]:
        text = generate_repetitive_bytes(rng, length)
        suffix_array = build_suffix_array(text, depth)
        prefixes = [
            text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
        ]
        assert sorted(suffix_array) == list(range(length)) and prefixes == sorted(
            prefixes
        )
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("window", [2, 5, 20])
def test_automaton_detects_windows_indexed_at_earlier_positions(window):
    rng = random.Random(window)
    words = [b"%d" % byte for byte in generate_repetitive_bytes(rng, 2000)]
    corpus = [
        (b" ".join(words[start : start + 50]), start) for start in range(0, 2000, 50)
    ]
    automaton = SuffixAutomaton.build(corpus[::2])
    seen = set()
    for index, passage in enumerate(corpus):
        expected = []
        for ngram in brute_force.sliding_windows(passage[0].split(), window):
            expected.append(ngram in seen)
            seen |= set() if index % 2 else {ngram}
        assert automaton.seen_earlier(passage, window).tolist() == expected


@pytest.mark.parametrize(("window", "broadcast_passages"), [(20, 0), (6, 3)])
def test_removes_repeated_words_across_shards(spark, window, broadcast_passages):
    texts = make_repetitive_corpus()
    deduped_df = remove_repeated_words(
        create_texts_df(spark, texts),
        window=window,
        broadcast_passages=broadcast_passages,
        shard_bytes=1500,
    )
    rows = collect_sorted_rows(deduped_df, "doc_id n_words n_removed text")
    digests = [
        (*row[:3], brute_force.digest(" ".join(brute_force.split_words(row[3]))))
        for row in rows
    ]
    assert_same_rows(digests, brute_force.substring_dedup(texts, window))


@pytest.mark.parametrize("window", [100, 16])
def test_removes_repeated_bytes_across_shards(spark, monkeypatch, configure, window):
    monkeypatch.setattr(passages, "_WINDOWS_AT_ONCE", 333)
    monkeypatch.setattr(passages, "_SECTION_BITS", 8)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = make_repetitive_corpus()
    deduped_df = remove_repeated_bytes(
        create_texts_df(spark, texts), window=window, shard_bytes=2000
    )
    digests_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "sha2(kept, 256)"
    )
    assert_same_rows(digests_df, brute_force.suffix_array_dedup(texts, window))


def test_merge_finds_cross_shard_duplicates_with_default_settings(spark, monkeypatch):
    texts = make_repetitive_corpus()
    expected = sum(
        n_removed for _, _, n_removed, *_ in brute_force.suffix_array_dedup(texts, 100)
    )

    def count_removed_bytes() -> int:
        return (
            remove_repeated_bytes(create_texts_df(spark, texts))
            .selectExpr("sum(n_removed)")
            .first()[0]
        )

    assert count_removed_bytes() == expected
    monkeypatch.setattr(
        suffix_arrays,
        "_merge_runs",
        lambda batches, window: (b for b in batches if False),
    )
    assert count_removed_bytes() < expected


def test_shards_are_balanced_despite_skewed_key(spark):
    rows = ((i % 3 and i // 7, i.to_bytes(16), 0, bytes(100)) for i in range(30_000))
    shards = passages.split_into_even_shards(
        create_df(spark, passages.PASSAGE_SCHEMA, rows), shard_bytes=30_000
    )
    counts = [count for (count,) in collect_sorted_rows(shards.count(), "count")]
    assert (
        sum(counts) == 30_000 and len(counts) >= 100 and max(counts) < 1.5 * min(counts)
    )


def test_preserves_line_breaks_in_remaining_text(spark):
    texts = [(1, "a b c d"), (2, " x\na\tb  c\nd\n\ny b c\n"), (3, "d x a")]
    assert collect_sorted_rows(
        remove_repeated_words(create_texts_df(spark, texts), window=3),
        "doc_id removed text",
    ) == [
        (1, [], "a b c d"),
        (2, [{"start": 1, "stop": 5}], " x\ny b c\n"),
        (3, [], "d x a"),
    ]


def test_matches_may_overlap_and_split_characters_but_never_cross_documents(spark):
    texts = [(1, "aaaaaa"), (2, "wx"), (3, "yz"), (4, "wxyz"), (5, "123é"), (6, "123è")]
    rows = collect_sorted_rows(
        remove_repeated_bytes(create_texts_df(spark, texts), window=4), "doc_id kept"
    )
    assert [text for _, text in rows] == [
        b"a",
        b"wx",
        b"yz",
        b"wxyz",
        "123é".encode(),
        b"\xa8",
    ]
