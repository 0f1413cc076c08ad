"""Tests for source mixing. Each synthetic word encodes its document ID and position."""

import random
import statistics
from collections import Counter

import pytest

from ordermill.llm.mixing import plan_mix, assign_round_robin_weights
from tests.llm import brute_force
from tests.llm.samples import DOCUMENTS_SCHEMA
from tests.support import create_df, collect_sorted_rows

# Sources are in code point order, with null last.
DOCUMENT_COUNTS = {"Z": 30, "hot": 200, "tiny": 1, "void": 2, "é": 9, None: 40}
WEIGHTS = dict(zip(DOCUMENT_COUNTS, [1, 2, 3, 1, 2, 3]))
OPTIONS = {"block_words": 8, "shard_blocks": 25}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, records = random.Random(6), []
    for source, count in DOCUMENT_COUNTS.items():
        for doc_id in range(len(records), len(records) + count):
            words = (
                f"{doc_id}:{position}"
                for position in range(0 if source == "void" else rng.randrange(1, 60))
            )
            records.append((doc_id, text := "\n".join(words), "en", source, len(text)))
    return records


@pytest.fixture(scope="module")
def mix(spark, rows):
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    return plan_mix(
        documents_df, assign_round_robin_weights(documents_df, (1, 2, 3)), **OPTIONS
    )


@pytest.fixture(scope="module")
def blocks(mix) -> list:
    words_expr = r"flatten(transform(pieces.text, text -> regexp_extract_all(text, r'\S+', 0))) AS words"
    return mix.blocks().selectExpr("*", words_expr).collect()


def test_each_source_meets_capped_target_to_nearest_word(rows, mix):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(text.split())
    targets = brute_force.source_targets(source_sizes, WEIGHTS, source_sizes.total())
    assert (
        targets["tiny"] == 3 * source_sizes["tiny"]
        and targets["hot"] < source_sizes["hot"]
    )
    for doc_id, size, source_size, target, n_sampled, _ in collect_sorted_rows(
        mix.usage()
    ):
        source = rows[doc_id][3]
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert size * (target // max(source_size, 1)) <= n_sampled <= 3 * size
        sampled_counts[source] += n_sampled
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_word_counts_match_across_blocks_documents_and_usage(rows, mix, blocks):
    block_word_counts = Counter(word for block in blocks for word in block.words)
    documents = mix.mixed_documents().collect()
    assert (
        Counter(word for row in documents for word in row.text.split())
        == block_word_counts
    )
    assert all(
        row.n_chars == len(row.text) and row.source == rows[row.doc_id][3]
        for row in documents
    )
    assert all(row.text in rows[row.doc_id][1] for row in documents)
    assert collect_sorted_rows(mix.usage(mix.blocks())) == collect_sorted_rows(
        mix.usage()
    )
    sampled_counts = Counter(dict(collect_sorted_rows(mix.usage(), "doc_id taken")))
    assert (
        Counter(int(word.split(":")[0]) for word in block_word_counts.elements())
        == sampled_counts
    )
    assert (
        max(Counter(block.source for block in blocks if len(block.words) != 8).values())
        <= 3
    )


def test_shards_sample_sources_randomly_and_blocks_are_permuted_within_source(
    mix, blocks
):
    hot_blocks = [block for block in blocks if block.source == "hot"]
    hot_fraction = len(hot_blocks) / len(blocks)
    counts_by_shard = Counter(block.shard for block in hot_blocks)
    counts = [counts_by_shard[shard] for shard in range(len(blocks) // 25 * 3 // 4)]
    assert statistics.mean(counts) == pytest.approx(25 * hot_fraction, rel=0.2)
    assert statistics.variance(counts) == pytest.approx(
        25 * hot_fraction * (1 - hot_fraction), rel=0.6
    )
    doc_positions = dict(collect_sorted_rows(mix.sizes, "doc_id doc_no"))
    first_doc_positions = [
        doc_positions[int(block.words[0].split(":")[0])] for block in hot_blocks
    ]
    assert (
        abs(
            statistics.correlation(
                [block.slot for block in hot_blocks], first_doc_positions
            )
        )
        < 0.2
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, rows, mix, as_on_a_cluster):
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(5)
    weights_df = create_df(spark, "source string, weight int", WEIGHTS.items())
    same_seed_usage, other_seed_usage = (
        collect_sorted_rows(
            plan_mix(documents_df, weights_df, seed=seed, **OPTIONS).usage()
        )
        for seed in (0, 1)
    )
    assert same_seed_usage == collect_sorted_rows(mix.usage()) != other_seed_usage


def test_all_but_last_shard_are_full_and_source_slots_are_sequential(blocks):
    sorted_blocks = sorted(blocks, key=lambda block: block.position)
    assert [(block.position, block.shard) for block in sorted_blocks] == [
        (i, i // 25) for i in range(len(blocks))
    ]
    for source in DOCUMENT_COUNTS:
        slots = [block.slot for block in sorted_blocks if block.source == source]
        assert slots == list(range(len(slots)))


def test_excludes_unweighted_sources_even_if_target_is_unmet(spark, rows):
    weights_df = create_df(
        spark,
        "source string, weight double",
        [("Z", 0.1), ("hot", 0.0), ("absent", 5.0)],
    )
    usage = collect_sorted_rows(
        plan_mix(create_df(spark, DOCUMENTS_SCHEMA, rows), weights_df).usage(),
        "doc_id size taken",
    )
    assert all(
        n_sampled == (3 * size if rows[doc_id][3] == "Z" else 0)
        for doc_id, size, n_sampled in usage
    )
