"""Tests for counting duplicate fingerprints with single-stage and multi-stage shuffles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.dedup import tally
from tests.llm.samples import create_texts_df
from tests.support import assert_same_rows, get_final_plan


@pytest.mark.parametrize(("max_partners", "hops"), [(1000, 1), (7, 2), (4, 3)])
def test_counts_and_marks_are_independent_of_exchange_stage_count(
    spark, monkeypatch, max_partners, hops
):
    # Each text is a synthetic list of fingerprints. Most contain 0, making it a hot key.
    rng = random.Random(3)
    fingerprints_by_doc = {
        doc_id: [0, *rng.choices(range(3000), k=9)][: doc_id % 11]
        for doc_id in range(400)
    }
    texts = [
        (doc_id, " ".join(map(str, values)).ljust(64))
        for doc_id, values in fingerprints_by_doc.items()
    ]
    monkeypatch.setattr(tally, "_SHARD_BYTES", 1280)
    monkeypatch.setattr(tally, "_MAX_PARTNERS", max_partners)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def extract_fingerprints(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        parsed = [list(map(int, text.split())) for text in shard["text"].to_pylist()]
        return np.array(sum(parsed, []), np.uint64), shard["doc_id"].to_numpy().repeat(
            list(map(len, parsed))
        )

    def find_duplicates(shard: pa.Table, duplicates: tally.Tally) -> pa.Table:
        fingerprints, doc_ids = extract_fingerprints(shard)
        matched, indices = duplicates.find(fingerprints)
        columns = (
            doc_ids[matched],
            fingerprints[matched].astype(np.int64),
            duplicates.counts[indices],
            duplicates.marks[indices],
        )
        return pa.table(list(columns), names=["doc_id", "fingerprint", "count", "mark"])

    schema = "doc_id bigint, fingerprint bigint, count int, mark bigint"
    result_df = tally.map_with_repeated_fingerprints(
        create_texts_df(spark, texts), extract_fingerprints, find_duplicates, schema
    )
    occurrences = [
        (doc_id, fp) for doc_id, values in fingerprints_by_doc.items() for fp in values
    ]
    counts = Counter(fp for _, fp in occurrences)
    first_doc_ids = {fp: doc_id for doc_id, fp in reversed(occurrences)}
    assert_same_rows(
        result_df,
        [
            (doc_id, fp, counts[fp], first_doc_ids[fp])
            for doc_id, fp in occurrences
            if counts[fp] > 1
        ],
    )
    assert get_final_plan(result_df).count("ReusedExchange") == hops


@pytest.mark.parametrize(
    ("terabytes", "hops"), [(0.1, 1), (0.2, 2), (100, 2), (1600, 2), (2000, 3)]
)
def test_task_fan_out_is_bounded_at_any_input_size(terabytes, hops):
    n_shards = int(terabytes * 1e12 / tally._SHARD_BYTES)
    stages = tally._plan_exchange_stages(n_shards)
    assert len(stages) == hops and stages[-1].is_last
    assert all(
        stage.base <= tally._MAX_PARTNERS
        and n_shards <= stage.buckets < 1.02 * n_shards
        for stage in stages
    )
