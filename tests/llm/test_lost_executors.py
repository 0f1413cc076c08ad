"""Tests that operators with a shuffle return the same rows despite repeated executor loss."""

import pytest

from ordermill.llm import queries
from tests.failures import losing_executors
from tests.llm import brute_force
from tests.llm.samples import (
    write_data_folder,
    create_documents_df,
    make_repetitive_corpus,
)
from tests.support import assert_same_rows

TEXTS = [*make_repetitive_corpus(), (1000, "under the MIT License"), (1001, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_data_folder(
        create_documents_df(spark, TEXTS).repartition(5),
        tmp_path_factory.mktemp("corpus"),
    )


@pytest.mark.parametrize(
    ("query", "solve"),
    [
        (queries.license_scan, brute_force.license_scan),
        (queries.jaccard_join, brute_force.jaccard_components),
        (queries.token_shards, brute_force.token_shards),
        (queries.exact_dedup, brute_force.exact_dedup),
        (queries.substring_dedup, brute_force.substring_dedup),
        (queries.suffix_array_dedup, brute_force.suffix_array_dedup),
        (queries.line_dedup, brute_force.line_dedup),
        (queries.token_alignment, brute_force.token_alignment),
        (queries.importance_resampling, brute_force.importance_resampling),
    ],
)
def test_query_matches_brute_force_after_executor_loss(spark, folder, query, solve):
    expected = list(solve(TEXTS))
    with losing_executors(spark):
        rows = query(spark, folder).collect()
    assert_same_rows([row[: len(expected[0])] for row in rows], expected)


def test_source_mix_is_unaffected_by_executor_loss(spark, folder):
    with losing_executors(spark):
        rows = queries.source_mix(spark, folder).collect()
    assert_same_rows(queries.source_mix(spark, folder), rows)
