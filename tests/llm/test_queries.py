"""Query tests: edge cases against brute force, duplicate rows, empty input, and parity with SQL definitions."""

from collections import Counter

import pytest

from ordermill.definitions import load_sql_definition
from ordermill.llm import queries
from ordermill.llm.corpus import read_documents
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    create_documents_df,
    apply_random_edits,
    generate_prose,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

BRUTE_FORCE_BY_QUERY = {
    queries.license_scan: brute_force.license_scan,
    queries.jaccard_join: brute_force.jaccard_components,
    queries.token_shards: brute_force.token_shards,
    queries.quality_rules: brute_force.quality_counts,
    queries.bpe_round_trip: brute_force.bpe_round_trip,
    queries.token_counts: brute_force.token_counts,
    queries.exact_dedup: brute_force.exact_dedup,
    queries.substring_dedup: brute_force.substring_dedup,
    queries.suffix_array_dedup: brute_force.suffix_array_dedup,
    queries.line_dedup: brute_force.line_dedup,
    queries.token_alignment: brute_force.token_alignment,
    queries.importance_resampling: brute_force.importance_resampling,
}
ALL_QUERIES = [*BRUTE_FORCE_BY_QUERY, queries.source_mix]

_LONG_TEXT = f"{generate_prose(1, 60_000)} {generate_prose(2, 80)} under the GNU General Public License"
_EDGE_CASE_CORPUS = [
    *EDGE_CASE_TEXTS,
    None,
    generate_prose(2, 80),
    generate_prose(2, 80),
    apply_random_edits(generate_prose(2, 80), 0, 1),
    _LONG_TEXT,
    _LONG_TEXT + " too",
]
EDGE_CASE_ROWS = [
    *zip(range(len(_EDGE_CASE_CORPUS) - 3, -3, -1), _EDGE_CASE_CORPUS),
    (2**63 - 1, generate_prose(3, 60)),
    (-(2**63), generate_prose(3, 60)),
]

_SHARED = generate_prose(4, 60) + " MIT License"
_OTHER = generate_prose(5, 55)
DUPLICATE_ROWS = [
    (1, _SHARED),
    (1, _SHARED),
    (1, _OTHER),
    (2, _SHARED),
    (None, _SHARED),
    (None, None),
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    tables = {"odd": EDGE_CASE_ROWS, "repeated": DUPLICATE_ROWS, "empty": []}
    return {
        name: write_data_folder(
            create_documents_df(spark, texts), tmp_path_factory.mktemp(name)
        )
        for name, texts in tables.items()
    }


@pytest.mark.parametrize("query", BRUTE_FORCE_BY_QUERY)
def test_query_matches_brute_force_on_edge_cases(spark, folders, query):
    expected = list(BRUTE_FORCE_BY_QUERY[query](EDGE_CASE_ROWS))
    result_df = query(spark, folders["odd"])
    assert_same_rows(result_df.select(result_df.columns[: len(expected[0])]), expected)


def test_source_mix_matches_brute_force_on_edge_cases(spark, folders):
    expected = brute_force.source_mix(
        collect_sorted_rows(read_documents(spark, folders["odd"]), "doc_id text source")
    )
    assert_same_rows(
        queries.source_mix(spark, folders["odd"]).drop("first_shard"), expected
    )


@pytest.mark.parametrize(
    ("query", "column", "values"),
    [
        (queries.license_scan, "n_base", [1, 1, 0, 1, 1, 0]),
        (queries.jaccard_join, "component_id", [1, 1, 1, 1, 1, None]),
        (queries.token_shards, "n_tokens > 1", [True] * 5 + [False]),
        (queries.quality_rules, "kept", [True] * 5 + [False]),
        (queries.bpe_round_trip, "n_tokens > 0", [True] * 5 + [False]),
        (queries.token_counts, "n_tokens > 0", [True] * 5 + [False]),
        (queries.exact_dedup, "keep_id", [2, 2, 1, 2, 2, None]),
        (queries.source_mix, "size", [62, 62, 55, 62, 62, 0]),
        (queries.substring_dedup, "n_removed", [0, 0, 0, 62, 62, 0]),
        (
            queries.suffix_array_dedup,
            "n_removed",
            [0, 0, 0, len(_SHARED), len(_SHARED), 0],
        ),
        (queries.line_dedup, "n_dropped", [5, 5, 0, 0, 5, 0]),
        (queries.token_alignment, "n_links > 0", [True] * 5 + [False]),
        (queries.importance_resampling, "n_features", [123, 123, 109, 123, 123, 0]),
    ],
)
def test_query_preserves_duplicate_rows_and_null_ids(
    spark, folders, query, column, values
):
    result_df = query(spark, folders["repeated"]).selectExpr("doc_id", column)
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        zip((doc_id for doc_id, _ in DUPLICATE_ROWS), values)
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_returns_no_rows_for_empty_table(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.exact_dedup, "exact_copies"),
        (queries.jaccard_join, "near_copies"),
        (queries.substring_dedup, "unrepeated_words"),
        (queries.line_dedup, "uncommon_lines"),
    ],
)
def test_query_matches_sql_definition(spark, data_dir, duck, query, definition):
    duck.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_matches_sql(query(spark, data_dir), duck, load_sql_definition(definition))
