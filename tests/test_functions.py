"""Table-driven edge case tests for column functions. The garbled names are synthetic."""

import sys
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.definitions import WHITE_SPACE
from ordermill.extraction.header import order_number_hint
from ordermill.functions import amounts, dates, names, text
from ordermill.quality.outputs import suggested_action
from ordermill.rules import Rules
from tests.support import create_df

NBSP = "\N{NO-BREAK SPACE}"


def check(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    """Assert that ``column_fn`` maps each key in ``cases`` to its expected value."""
    results = (
        create_df(spark, f"value {data_type}", zip(cases))
        .select(column_fn("value"))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_locale_decimal_parses_vietnamese_numbers(spark):
    cases = {
        "1.898.148": "1898148",
        "1.898.148,50": "1898148.5",
        "1,5": "1.5",
        "1.5": "15",
        "-2": "-2",
        "+7,": "7",
        ",25": "0.25",
        f"{NBSP}12\n": "12",
        "0,00005": "0.0001",
        "-0,00005": "-0.0001",
        "0" * 50 + "1": "1",
    }
    check(
        spark,
        amounts.locale_decimal,
        {key: Decimal(value) for key, value in cases.items()},
    )


def test_locale_decimal_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        " ",
        "abc",
        "1,2,3",
        "1e3",
        "NaN",
        "1 000",
        "-",
        ",",
        "５",
        "9" * 19,
        "9" * 60,
    ]
    check(spark, amounts.locale_decimal, dict.fromkeys(malformed))


def test_sql_whitespace_definition_matches_spark(spark):
    characters = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    )
    matched = (
        spark.range(1)
        .select(F.regexp_replace(F.lit(characters), r"(?U)\S", ""))
        .first()[0]
    )
    assert matched == WHITE_SPACE


def test_text_cleaning(spark):
    raw_text = f"\t a{NBSP}{NBSP}b\r\nc\N{IDEOGRAPHIC SPACE}"
    check(spark, text.trim, {raw_text: f"a{NBSP}{NBSP}b\r\nc", NBSP: "", None: None})
    check(spark, text.clean_text, {raw_text: "a b c", NBSP: "", None: None})
    check(spark, text.blank_to_null, {" x ": "x", NBSP: None})
    check(spark, text.words, {raw_text: ["a", "b", "c"], " ": []})
    check(spark, text.file_stem, {"a/scan.v2 1.eml": "scan.v2 1", "a.b/c": "c"})


def test_order_number_hint(spark):
    cases = {
        "emails/BH26_0935.eml": "BH26.0935",
        "emails/BH26_1_again.eml": "BH26.1_again",
        "emails/BH260935.eml": None,
        "emails/bh26_0935.eml": None,
        "BH26_1/other.eml": None,
    }
    check(spark, order_number_hint, cases)


def test_detects_garbled_names(spark):
    garbled_names = ["XE nnP", "C■A HÀNG", "Cn  PHAN", "x THnNG", "NHnT", "SÔNG HnNG."]
    intact_names = ["CÔNG TY SAO MAI", "ánnp", "nnp_", "hnngá", "", None]
    check(
        spark,
        names.is_garbled_name,
        dict.fromkeys(garbled_names, True) | dict.fromkeys(intact_names, False),
    )


def test_detects_seller_names(spark):
    seller_names = ["XE ĐẠP LỮ HẠC", "lu hac", "LuHac", f"lữ{NBSP}hạc xanh"]
    other_names = ["Lữ Hac", "Lu Hạc", "Sao Mai", "", None]
    check(
        spark,
        names.is_seller_name,
        dict.fromkeys(seller_names, True) | dict.fromkeys(other_names, False),
    )


def test_seller_name_is_configurable(spark):
    rules = Rules(seller_name="Đất (Việt)")
    cases = {"ĐẤT (VIỆT)": True, "dat (viet)": True, "Đất Việt": False, "Lữ Hạc": False}
    check(spark, lambda name: names.is_seller_name(name, rules), cases)


def test_name_matching_keys(spark):
    decomposed = "Ha\N{COMBINING DOT BELOW}c"
    check(
        spark,
        names.fold_name,
        {f" ĐẠI  Lý{NBSP}Đức ": "dai ly duc", decomposed: "hac", None: None},
    )
    check(
        spark,
        names.damage_mask,
        {"Xe đạp bé": "Xe nnp bé", "Xe ■■p bé": "Xe nnp bé", "🚲": "n"},
    )
    check(spark, names.is_clean_name, {"Xe đạp": True, "Xe bé": False, "đ■p": False})


def test_calendar_functions(spark):
    def build_calendar_struct(date_column):
        return F.struct(*dates.fiscal_calendar(date_column).values())

    cases = {date(2026, 3, 31): (2026, 1, 3, 14), date(2025, 12, 29): (2025, 4, 12, 1)}
    check(spark, build_calendar_struct, cases, "date")
    check(spark, dates.week_start, {date(2026, 3, 1): date(2026, 2, 23)}, "date")
    timestamps = [
        datetime(2026, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    check(
        spark,
        dates.utc_date,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_suggested_action_maps_flags_to_actions(spark):
    expected_actions = (
        "Verify the product code and add the SKU | Confirm who the real customer is"
    )
    cases = {
        ("UNKNOWN_PRODUCT(3)", "OTHER", "SELLER_AS_CUSTOMER"): expected_actions,
        (): "",
    }
    check(spark, suggested_action, cases, "array<string>")
