"""Tests for the corpus pipeline stages, in sequence and in isolation, using synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from ordermill.storage import materialize_and_clean_shuffle
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    create_documents_df,
    apply_random_edits,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(doc_id, generate_prose(doc_id, 400)) for doc_id in range(1, 7)] + [
        (None, generate_prose(7, 30_000))
    ]
    duplicate_rows = [
        clean_rows[0],
        (12, clean_rows[1][1]),
        (13, apply_random_edits(clean_rows[2][1], 0, 2)),
    ]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=20),
        (40, clean_rows[3][1].upper()),
    ]
    documents_df = create_documents_df(
        spark, clean_rows + duplicate_rows + low_quality_rows
    )
    input_dtypes = documents_df.dtypes
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_and_clean_shuffle(stage(spark, documents_df, ""))
        assert documents_df.dtypes == input_dtypes
        stage_outputs.append(collect_sorted_rows(documents_df, "doc_id text"))
    assert_same_rows(stage_outputs[0], clean_rows + duplicate_rows)
    assert [doc_id for doc_id, _ in stage_outputs[1]] == [1, 3, 4, 5, 6, 12, 13, None]
    assert [doc_id for doc_id, _ in stage_outputs[2]] == [1, 3, 4, 5, 6, 12, None]
    n_words_before, n_words_after = (
        sum(len(text.split()) for _, text in rows) for rows in stage_outputs[2:]
    )
    assert (
        abs(n_words_after - n_words_before) <= 1
        and max(Counter(stage_outputs[3]).values()) == 3
    )
    assert all(
        text in dict(stage_outputs[2])[doc_id] for doc_id, text in stage_outputs[3]
    )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, "")
    digests_df = encoded_df.selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256)", "sha2(decoded_text, 256)"
    )
    assert_same_rows(digests_df, brute_force.bpe_round_trip(stage_outputs[3]))


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, None]),
        ("exact_dedup", [2, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("source_mix", None),
        ("bpe_round_trip", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, name, kept_ids):
    texts = [
        (3, generate_prose(3, 90)),
        (1, None),
        (2, ""),
        (3, generate_prose(3, 90)),
        (None, generate_prose(7, 30_000)),
        (4, " \n"),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, texts), ""
    )
    if kept_ids:
        assert collect_sorted_rows(result_df, "doc_id") == list(zip(kept_ids))
    else:
        word_counts = Counter(
            doc_id
            for doc_id, text in collect_sorted_rows(result_df, "doc_id text")
            for _ in text.split()
        )
        assert word_counts == {3: 3 * 180, None: 30_180 - 3 * 180}


def test_pipeline_handles_empty_table(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(create_documents_df(spark, []), tmp_path)
    )
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_text"]
        and result_df.isEmpty()
    )
