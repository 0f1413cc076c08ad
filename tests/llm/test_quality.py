"""Tests for the quality rules, using synthetic prose and low-quality text."""

import math

import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.languages import REFERENCES, LanguageReference
from ordermill.llm.quality import (
    QualityRules,
    assess_quality,
    build_corpus_references,
    filter_quality,
    jensen_shannon_distance,
)
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, generate_prose, create_texts_df
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)

GERMAN_TEXT = (
    "Am Morgen fuhr die Händlerin mit dem Rad in die Stadt, um neue Ware für den Laden zu bestellen. "
    "Der Weg war lang, und es regnete ohne Pause. Als sie ankam, hatte das Lager schon geöffnet. "
    "Ein junger Mann half ihr beim Tragen der Kisten und gab ihr eine Liste mit den Preisen von gestern."
)
KEYWORD_TEXT = " ".join(
    word for word in generate_prose(1, 900).split() if len(word) > 5
)


def get_kept_flags(spark, rows, rules=QualityRules()) -> list[bool]:
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    documents_df = create_df(
        spark, "doc_id bigint, text string, lang string", rows_with_ids
    )
    return [
        is_kept
        for _, is_kept in collect_sorted_rows(
            assess_quality(documents_df, rules), "doc_id kept"
        )
    ]


def test_jensen_shannon_distance_matches_definition(spark):
    partial_overlap_distance = math.sqrt(
        (math.log2(4 / 3) + math.log2(2 / 3) / 2 + 1 / 2) / 2
    )
    cases = [
        ([3, 3, 0], 0),
        ([0, 0, 7], 1),
        ([5, 0, 0], partial_overlap_distance),
        ([0, 0, 0], None),
    ]
    distances = (
        jensen_shannon_distance(F.lit(counts), [0.5, 0.5, 0]) for counts, _ in cases
    )
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [value for _, value in cases]
    )


def test_keeps_prose_regardless_of_language_tag_and_rejects_low_quality_text(spark):
    text = generate_prose(0, 300)
    assert (
        get_kept_flags(
            spark,
            [
                (text, "en"),
                (GERMAN_TEXT, "de"),
                (GERMAN_TEXT, "en"),
                (GERMAN_TEXT, None),
            ],
        )
        == [True] * 4
    )
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(map(str, range(300))),
        KEYWORD_TEXT,
    ]
    assert (
        get_kept_flags(spark, [(text, "en") for text in low_quality_texts])
        == [False] * 4
    )


def test_common_word_check_requires_reference_and_enough_words(spark):
    assert get_kept_flags(
        spark, [(KEYWORD_TEXT, "vi"), (KEYWORD_TEXT.upper(), "vi")]
    ) == [True, False]
    assert get_kept_flags(
        spark, [(KEYWORD_TEXT, "en")], QualityRules(word_guard=1000)
    ) == [True]
    custom_rules = QualityRules(
        references={"vi": LanguageReference.from_ranking("và của là có không")}
    )
    assert get_kept_flags(spark, [(KEYWORD_TEXT, "vi")], custom_rules) == [False]


def test_normalizes_language_tags_and_checks_untagged_text(spark):
    tags = ["EN", "en-US", " en_GB", "", "und", "english", None]
    assert get_kept_flags(spark, [(KEYWORD_TEXT, tag) for tag in tags]) == [
        False
    ] * len(tags)


def test_corpus_references_tolerate_one_third_noise_and_results_match_brute_force(
    spark,
):
    # Simulate another language by substituting letters in the synthetic prose.
    char_map = str.maketrans("aeot", "ươôk")
    foreign_texts = [
        generate_prose(seed, 150 + seed).translate(char_map) for seed in range(60)
    ]
    tagged_texts = [*foreign_texts, *["MUA ngay 1234 " * 50] * 30]
    texts = list(
        enumerate(
            [
                *tagged_texts,
                foreign_texts[0],
                generate_prose(0, 300),
                GERMAN_TEXT,
                KEYWORD_TEXT,
                generate_prose(0, 300).upper(),
            ]
        )
    )
    rows = (
        (doc_id, text, "XX-yy" if doc_id < len(tagged_texts) else None)
        for doc_id, text in texts
    )
    documents_df = create_df(spark, "doc_id bigint, text string, lang string", rows)
    references = build_corpus_references(documents_df)
    common_words = "the of and to a in is that for it was on with as".translate(
        char_map
    ).split()
    expected_reference = brute_force.build_language_reference(
        foreign_texts, common_words
    )
    assert references == REFERENCES | {"xx": expected_reference}

    expected = list(
        brute_force.compute_quality_results(
            texts, [expected_reference, *REFERENCES.values()]
        )
    )
    assert [row[1] for row in expected] == [True] * 60 + [False] * 30 + [
        True,
        True,
        True,
        False,
        False,
    ]
    quality_df = assess_quality(documents_df).select(
        "doc_id", "kept", "character_distance", "word_distance"
    )
    assert_same_rows(quality_df, expected)


def test_document_exactly_at_base_thresholds_passes(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join(
            [*(f"w{i}" for i in range(n_distinct)), *["again"] * n_repeated]
        )

    texts = enumerate(
        [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)]
    )
    actual = collect_sorted_rows(
        assess_quality(create_texts_df(spark, texts)),
        "doc_id n_repeat_words base_failed",
    )
    assert actual == [(0, 0, True), (1, 0, False), (2, 25, False), (3, 26, True)]


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark):
    documents_df = create_documents_df(
        spark, [(1, generate_prose(0, 300)), (2, "short")]
    )
    filtered_df = filter_quality(
        documents_df.hint("coalesce", 1), QualityRules(references=REFERENCES)
    )
    plan = get_final_plan(filtered_df)
    assert plan.count("xxhash64") == plan.count("map_from_arrays") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert (
        filtered_df.collect()
        == filter_quality(documents_df).collect()
        == documents_df.filter("doc_id = 1").collect()
    )


def test_quality_results_agree_with_sample_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    quality_df = queries.quality_rules(spark, data_dir).join(labels_df, "doc_id")
    pass_rates = dict(
        quality_df.groupBy("quality")
        .agg(F.expr("avg(if(base_failed, NULL, int(kept)))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15
