"""Test the generic operators against brute-force results, with multiple partitions and skewed keys."""

import random
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components
from ordermill.operators.edit_distance import edit_distance_join
from ordermill.operators.following import with_next_value
from ordermill.operators.joins import (
    broadcast_if_small,
    lookup_join,
    find_existing_keys,
)
from ordermill.operators.median import lower_median
from ordermill.operators.ranking import with_row_number
from ordermill.operators.rows import deduplicate_by_key, mode_by_key
from tests.brute_force import edit_distance
from tests.support import get_final_plan, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng():
    return random.Random(1)


def test_row_numbers_and_running_totals_span_partitions(spark, rng):
    rows = [(key, Decimal(rng.randrange(-999, 999)) / 100) for key in range(500)]
    shuffled = create_df(
        spark, "key int, value decimal(9,2)", rng.sample(rows, len(rows))
    )
    numbered = with_row_number(
        shuffled, ["key"], "id", after=40, running_totals={"sum": "value"}
    )
    totals = accumulate(value for _, value in rows)
    assert collect_sorted_rows(numbered) == [
        (*row, 41 + row[0], total) for row, total in zip(rows, totals, strict=True)
    ]
    assert "SinglePartition" not in get_final_plan(numbered)


def test_row_number_handles_empty_input(spark):
    assert with_row_number(
        spark.range(100).filter("id % 2 = 2"), ["id"], "number"
    ).isEmpty()


def test_deduplication_keeps_whole_rows_and_sorts_nulls_last(spark):
    rows = [
        ("k", None, "a"),
        ("k", "b", None),
        ("k", "c", "a"),
        (None, None, None),
        ("j", "z", "y"),
    ]
    df = create_df(spark, "key string, name string, place string", rows)
    assert collect_sorted_rows(deduplicate_by_key(df, "key", ["name", "place"])) == [
        rows[4],
        rows[1],
        rows[3],
    ]
    assert collect_sorted_rows(
        mode_by_key(df.dropna(subset="key"), "key", "place")
    ) == [("j", "y"), ("k", "a")]


def test_next_value_is_found_within_and_across_blocks(spark, rng):
    rows = [
        (key, position, position * 10 if rng.random() < 0.15 else None)
        for key in "ab"
        for position in rng.sample(range(-100, 100), 120)
    ]
    df = create_df(spark, "key string, position bigint, value int", rows)

    def find_next_non_null(key, position):
        candidates = [
            (p, v) for k, p, v in rows if k == key and p > position and v is not None
        ]
        return min(candidates, default=(None, None))

    result = with_next_value(df, "key", "position", "value", block_size=7)
    assert collect_sorted_rows(result) == sorted(
        (*row, *find_next_non_null(*row[:2])) for row in rows
    )


def test_lower_median_is_exact(spark, rng):
    cents_by_key = {
        "close": [10**9 + rng.randrange(400_000) for _ in range(1_000)],
        "wide": [rng.randrange(1, 10 ** rng.randrange(1, 15)) for _ in range(301)],
        "equal": [5] * 10,
        "pair": [1, 900],
        "single": [3],
    }
    rows = [
        (key, Decimal(cents) / 100)
        for key, all_cents in cents_by_key.items()
        for cents in all_cents
    ]
    df = create_df(
        spark, "key string, price decimal(15,2)", [*rows, ("single", Decimal(0))]
    )
    assert collect_sorted_rows(lower_median(df, "key", "price")) == sorted(
        (key, len(cents), Decimal(sorted(cents)[(len(cents) - 1) // 2]) / 100)
        for key, cents in cents_by_key.items()
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, rng, max_edits):
    alphabet = "abđ🚲 "

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    targets = {"".join(rng.choices(alphabet, k=length)) for length in [*range(30)] * 2}
    probes = {add_typos(target) for target in sorted(targets) * 4}
    pairs = edit_distance_join(
        create_df(spark, "text string", zip(probes)),
        create_df(spark, "text string", zip(targets)),
        max_edits,
    )
    distances = (
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    )
    assert collect_sorted_rows(pairs) == sorted(
        pair for pair in distances if pair[2] <= max_edits
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, rng):
    chain = rng.sample(range(200), 200)
    star = range(200, 500)
    ring = [502, 500, 503, 501]
    edges = [
        *pairwise(chain),
        *((499, leaf) for leaf in star),
        *pairwise(ring * 2),
        (600, 600),
    ]
    roots = connected_components(create_df(spark, "a int, b int", edges))
    assert collect_sorted_rows(roots) == sorted(
        (node, min(nodes))
        for nodes in (chain, star, ring)
        for node in nodes
        if node != min(nodes)
    )


def test_skew_join_optimization_applies_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 150_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    totals = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(totals)


def test_broadcasts_only_when_row_count_is_small(spark):
    keys = spark.range(10)
    assert "BroadcastHashJoin" in get_final_plan(
        keys.join(broadcast_if_small(keys, 10), "id")
    )
    assert "BroadcastHashJoin" not in get_final_plan(
        keys.join(broadcast_if_small(keys, 10**9), "id")
    )


def test_duplicate_batch_keys_do_not_fan_out_existing_keys(spark):
    batch, history = (
        create_df(spark, "key int", zip(keys))
        for keys in ([1, 1, 2, None], [1, 3, None])
    )
    assert collect_sorted_rows(find_existing_keys(batch, history, "key")) == [(1,)]
