"""Test that the license scan's filters cause no false negatives. The notices are synthetic or paraphrased."""

import random
from fractions import Fraction

import pytest

from ordermill.llm.licenses import scan_licenses
from ordermill.llm.notices import TEMPLATES, Template
from tests.llm import brute_force
from tests.llm.samples import create_texts_df
from tests.support import assert_same_rows, collect_sorted_rows


def test_scan_matches_brute_force(spark):
    rng = random.Random(1)
    words = "abcdefghijklmnopqrst"
    templates = [
        Template(f"t{size}", " ".join(rng.sample(words[:14], size)))
        for size in range(3, 10)
    ]
    templates += [
        Template("pair", "a a", True, base=True),
        Template("triple", "a b a", True, base=True),
    ]
    templates += [
        Template("name", "b a", True, unless="a t"),
        Template("m", "a b c", needs="s", unless="t"),
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        (i, " ".join(rng.choices(words, weights, k=rng.randrange(60))))
        for i in range(300)
    ]
    expected = list(brute_force.license_scan(texts, templates, Fraction(3, 5)))
    assert {0, 0.6, 1} <= {row[-1] for row in expected}
    assert_same_rows(
        scan_licenses(create_texts_df(spark, texts), templates, 0.6), expected
    )


def get_license_labels(spark, texts, templates=TEMPLATES) -> list[str]:
    result_df = scan_licenses(create_texts_df(spark, enumerate(texts)), templates)
    return [labels for _, labels in collect_sorted_rows(result_df, "doc_id labels")]


def test_matches_reworded_notice_at_any_offset_but_not_scattered_words(spark):
    mit_grant = next(
        template.wording
        for template in TEMPLATES
        if "hereby granted, free" in template.wording
    )
    notice = mit_grant.replace("granted", "given").replace("\n", "\n * ")
    texts = [(offset, "word " * offset + notice) for offset in range(260)]
    texts.append(
        (260, f"mit {'word ' * 3} license, all {'word ' * 40} rights reserved")
    )
    actual = collect_sorted_rows(
        scan_licenses(create_texts_df(spark, texts)), "doc_id base_labels labels score"
    )
    assert actual == [
        *((offset, "", "mit", actual[0][3]) for offset in range(260)),
        (260, "", "", 0),
    ]
    assert 0.97 < actual[0][3] < 1


def test_labels_full_notices_and_names_without_matching_related_licenses(spark):
    expected = {
        template.wording: template.label
        for template in TEMPLATES
        if not template.phrase
    } | {
        "We reserved all the seats for the debate on human rights.": "",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "Creative Commons Attribution 4.0 International License": "cc-by",
        "Mozilla Public License Version 2.0": "mpl",
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": "all-rights-reserved,cc-by,cc-by-nc-sa",
    }
    assert get_license_labels(spark, expected) == list(expected.values())


def test_long_template_does_not_increase_block_size_of_short_template(spark):
    templates = [
        Template("short", "red green blue"),
        Template("long", " ".join(map(str, range(170)))),
    ]
    texts = [f"red {'word ' * 20} green blue", "blue, green and red"]
    assert get_license_labels(spark, texts, templates) == ["", "short"]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="each with words"):
        scan_licenses(create_texts_df(spark, []), [Template("none", "...")])
