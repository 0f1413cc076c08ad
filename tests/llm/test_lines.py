"""Tests for line-level deduplication across documents, using synthetic texts."""

from pyspark.sql import functions as F

from ordermill.llm.dedup.lines import drop_common_lines, remove_common_lines
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_prose,
    make_repetitive_corpus,
    create_texts_df,
)
from tests.metrics import measuring
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "Sign up for our newsletter"


def select_text_digests(df):
    return df.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))


def test_keeps_common_line_only_in_document_with_max_id(spark):
    texts = [
        (1, f"{FOOTER}\nfirst\n\n \t{FOOTER.upper()}\r\n"),
        (2, FOOTER),
        (3, f"{FOOTER}\nlast\n{FOOTER}"),
        (4, f"\N{NO-BREAK SPACE}{FOOTER}"),
        (5, None),
    ]
    assert collect_sorted_rows(remove_common_lines(create_texts_df(spark, texts))) == [
        (1, 5, 2, [0, 3], "first\n\n"),
        (2, 1, 1, [0], ""),
        (3, 3, 0, [], texts[2][1]),
        (4, 1, 0, [], texts[3][1]),
        (5, 1, 0, [], ""),
    ]


def test_thresholds_are_inclusive_and_case_folding_is_ascii_only(spark):
    shared_lines = f"{'🚲' * 19}\n {'é' * 19} \n{'é' * 20}"
    texts = [(i, f"{shared_lines}\n{letter * 20}Z") for i, letter in enumerate("ééÉ")]
    texts += [(7, "\n".join([FOOTER] * 5)), (8, FOOTER)]
    dropped = dict(
        collect_sorted_rows(
            remove_common_lines(create_texts_df(spark, texts)), "doc_id dropped"
        )
    )
    assert dropped == {0: [2], 1: [2], 2: [], 7: [], 8: []}


def test_duplicate_rows_count_as_one_document_and_tied_ids_keep_the_line(spark):
    duplicates_df = create_texts_df(spark, [(1, FOOTER), (1, FOOTER), (2, FOOTER)])
    assert (
        collect_sorted_rows(remove_common_lines(duplicates_df), "n_dropped")
        == [(0,)] * 3
    )
    tied_ids_df = create_texts_df(
        spark, [(None, FOOTER), (2, FOOTER), (2, f"{FOOTER}\n")]
    )
    assert collect_sorted_rows(
        remove_common_lines(tied_ids_df), "doc_id n_dropped"
    ) == [(2, 0), (2, 0), (None, 1)]


def test_matches_brute_force_with_custom_settings_and_large_document(spark):
    long_text = "\n".join(
        FOOTER if i % 2 else f"line number {i}" for i in range(200_000)
    )
    texts = [*make_repetitive_corpus(), (1000, long_text), (1001, FOOTER)]
    deduped_df = remove_common_lines(
        create_texts_df(spark, texts), min_documents=2, min_length=5, salts=3
    )
    assert_same_rows(
        select_text_digests(deduped_df),
        brute_force.line_dedup(texts, min_documents=2, min_length=5),
    )


def test_salting_spreads_skewed_line_across_tasks(spark, as_on_a_cluster):
    texts = [(i, f"{generate_prose(i, 2)[:19]}\n{FOOTER}") for i in range(4_000)]
    with measuring(spark) as metrics:
        rows = collect_sorted_rows(
            select_text_digests(
                remove_common_lines(create_texts_df(spark, texts), salts=64)
            )
        )
    assert_same_rows(rows, brute_force.line_dedup(texts))
    assert 0 < metrics.most_rows_shuffled_to_a_task < len(texts) / 2


def test_drop_common_lines_changes_only_affected_documents(spark):
    unchanged_rows = [(8, None), (7, ""), (9, FOOTER), (6, generate_prose(1, 50_000))]
    input_rows = [
        (1, f"a\n{FOOTER}\nb"),
        (1, f"a\n{FOOTER}\nb"),
        (None, FOOTER),
        *unchanged_rows,
    ]
    expected_rows = [(1, "a\nb"), (1, "a\nb"), (None, ""), *unchanged_rows]
    documents_df = create_documents_df(spark, input_rows)
    cleaned_df = drop_common_lines(documents_df)
    assert cleaned_df.dtypes == documents_df.dtypes
    assert_same_rows(
        cleaned_df, collect_sorted_rows(create_documents_df(spark, expected_rows))
    )
    assert drop_common_lines(documents_df.limit(0)).isEmpty()
