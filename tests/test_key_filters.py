"""Tests for looking up batch keys with Bloom filters to avoid a full table scan. All keys are synthetic."""

import shutil

import numpy as np
import pytest

from ordermill.storage import Location
from ordermill.warehouse import bloom, key_filters, key_probes
from ordermill.warehouse.key_filters import KeyFilters
from tests.metrics import measuring
from tests.support import create_df, collect_sorted_rows

FILES, ROWS = 20, 5_000


def make_key_filters(spark, folder) -> KeyFilters:
    return KeyFilters(
        Location(spark, folder / "log.parquet"),
        "id",
        Location(spark, folder / "filters"),
    )


def append(spark, folder, *keys: str | None) -> None:
    create_df(spark, "id string", zip(keys)).coalesce(1).write.mode("append").parquet(
        str(folder / "log.parquet")
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Build an indexed table whose files all span the full key range, so min/max pruning alone skips none."""
    folder = tmp_path_factory.mktemp("history")
    keys_df = spark.range(FILES * ROWS, numPartitions=FILES).selectExpr(
        f"concat(id % {ROWS}, 'é', id) AS id"
    )
    keys_df.write.parquet(str(folder / "log.parquet"))
    make_key_filters(spark, folder).update()
    return folder


@pytest.fixture
def folder(history, tmp_path):
    return shutil.copytree(history, tmp_path / "moved [1] é")


def look_up_keys(spark, folder, *keys: str | None) -> tuple[set[str], int]:
    """Return the matched keys and the number of table rows scanned to find them."""
    candidates_df = make_key_filters(spark, folder).candidates(
        create_df(spark, "id string", zip(keys))
    )
    with measuring(spark) as metrics:
        matched_keys = {key for (key,) in candidates_df.collect()}.intersection(keys)
    return matched_keys, metrics.rows_read


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 204_096)
    bloom_filter = bloom.build(hashes[:4_096])
    assert all(
        bloom.might_contain_any(bloom_filter, hashes[i : i + 1]) for i in range(4_096)
    )
    assert (
        sum(
            bloom.might_contain_any(bloom_filter, absent_hashes)
            for absent_hashes in np.split(hashes[4_096:], 100)
        )
        <= 1
    )


def test_lookup_scans_only_files_with_matching_keys(spark, folder):
    new_keys = [f"{i}é-new" for i in range(2_000)]
    assert look_up_keys(spark, folder, None, *new_keys) == (set(), 0)
    assert look_up_keys(spark, folder) == (set(), 0)
    existing_keys = {"0é0", "999é999", "17é35017"}
    assert look_up_keys(spark, folder, *new_keys, *existing_keys) == (
        existing_keys,
        2 * ROWS,
    )


def test_unindexed_file_is_always_scanned_and_update_is_incremental(spark, folder):
    append(spark, folder, "late", "", None)
    assert look_up_keys(spark, folder, "late") == ({"late"}, 3)
    with measuring(spark) as metrics:
        make_key_filters(spark, folder).update()
    assert metrics.rows_read < 100
    assert look_up_keys(spark, folder, "other") == (set(), 0) and look_up_keys(
        spark, folder, ""
    ) == ({""}, 3)


def test_compaction_drops_filters_only_for_deleted_files(spark, folder, monkeypatch):
    monkeypatch.setattr(key_filters, "_SPARE_PARTS", -4)
    next((folder / "log.parquet").glob("part-00000-*")).unlink()
    append(spark, folder, "late")
    make_key_filters(spark, folder).update()
    (part_file,) = (folder / "filters/00000002").glob("part-*")
    indexed_files_df = (
        spark.read.parquet(Location(spark, part_file).escaped_path())
        .select("file")
        .distinct()
    )
    assert len(collect_sorted_rows(indexed_files_df)) == FILES
    assert look_up_keys(spark, folder, "0é0", "17é35017", "late") == (
        {"17é35017", "late"},
        ROWS + 1,
    )


def test_large_batch_falls_back_to_full_scan_of_small_table(spark, folder, monkeypatch):
    monkeypatch.setattr(key_probes, "_KEYS_PER_SLICE", 2)
    assert look_up_keys(spark, folder, "a", "b", "0é0") == ({"0é0"}, FILES * ROWS)


def test_batch_too_large_to_broadcast_prunes_same_files(spark, folder, monkeypatch):
    monkeypatch.setattr(key_filters, "_BYTES_WORTH_SLICING", 0)
    monkeypatch.setattr(key_probes, "_KEYS_PER_SLICE", 300)
    new_keys = [f"{i}é-new" for i in range(2_000)]
    existing_keys = {"0é0", "999é999", "17é35017"}
    assert look_up_keys(spark, folder, None, *new_keys, *new_keys) == (set(), 0)
    assert look_up_keys(spark, folder, *new_keys, *existing_keys) == (
        existing_keys,
        2 * ROWS,
    )
    assert look_up_keys(spark, folder, *(f"beyond {i}" for i in range(1_000))) == (
        set(),
        0,
    )


def test_finds_keys_on_both_slice_and_block_boundaries(spark, folder, monkeypatch):
    monkeypatch.setattr(key_filters, "_BYTES_WORTH_SLICING", 0)
    monkeypatch.setattr(key_probes, "_KEYS_PER_SLICE", 1)
    boundary_keys = {"0é0", "9é95009"}
    assert look_up_keys(spark, folder, "", "z", *boundary_keys) == (
        boundary_keys,
        2 * ROWS,
    )


def test_skewed_slice_overlapping_all_blocks_is_spread_across_tasks(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(key_probes, "_KEYS_PER_SLICE", 2)
    monkeypatch.setattr(key_probes, "_BLOCKS_PER_LANE", 50)
    keys_df = create_df(
        spark, "key binary, hash bigint", [(b"b", 1), (b"y", 2), (b"zz", 3)]
    )
    max_key_expr = "binary(if(id % 1000 = 0, 'y', 'x')) AS greatest"
    blocks_df = spark.range(4_000).selectExpr(
        "id AS file", "binary('c') AS least", max_key_expr
    )
    with key_probes.probing_for(keys_df) as probe, measuring(spark) as metrics:
        assert collect_sorted_rows(probe(blocks_df)) == [
            (0,),
            (1_000,),
            (2_000,),
            (3_000,),
        ]
    assert metrics.most_rows_shuffled_to_a_task < 1_200
