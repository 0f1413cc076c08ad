"""Test validation, flags and statuses. All emails, including malformed ones, are synthetic."""

import pytest

from ordermill.quality import outputs
from ordermill.quality.outcomes import check_orders, classify_status
from ordermill.quality.validation import (
    check_order_validity,
    validate_lines,
    validate_orders,
)
from ordermill.sources.masters import NO_MASTERS, Masters, read_master_keys
from ordermill.sources.tables import read_table
from ordermill.storage import eager_checkpoint
from tests.samples import make_decoded_email, line, order_docs
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def checked(spark):
    docs = order_docs(
        spark,
        make_decoded_email("a"),
        make_decoded_email(
            "b", line(1, "X"), line(2, "X"), line(3, ""), tax="99999999"
        ),
        make_decoded_email("c", body="Tên: XE ■■P Lu Hac", tax="99999999"),
        make_decoded_email(
            "d", line(2, quantity="0", amount="0"), line(1, price="-5"), name="■"
        ),
        make_decoded_email("e", day="30/02/2026"),
        ("emails/f.eml", "f", "", None, None, None),
        (*make_decoded_email("g")[:-1], "locked"),
        make_decoded_email("h", tax=None),
    )
    return eager_checkpoint(check_orders(docs))


@pytest.fixture(scope="module")
def masters(spark):
    dealer = table(spark, "dealer", "tax_code", ("10000001",), ("10000001",), (None,))
    return Masters.of(dealer, table(spark, "product", "product_code", ("P1",), ("",)))


def test_every_email_gets_one_status(checked, masters):
    log = collect_sorted_rows(
        classify_status(checked, masters),
        "path so_number processing_status error_message",
    )
    assert [row[1:] for row in log] == [
        ("BH26.0001", "OK", None),
        ("BH26.0001", "REVIEW_REQUIRED", "NEW_MST; UNKNOWN_PRODUCT(2)"),
        (
            "BH26.0001",
            "REVIEW_REQUIRED",
            "GARBLED_CUSTOMER_NAME; SELLER_AS_CUSTOMER; NEW_MST",
        ),
        (
            "BH26.0001",
            "VALIDATION_ERROR",
            "Line 2: quantity ≤ 0; Line 1 (P1): qty × price = -10 ≠ line_total 3000; "
            "Line 1: unit_price < 0",
        ),
        (None, "PARSE_ERROR", "Order date missing or invalid"),
        (None, "NO_ATTACHMENT", "Email has no PDF attachment"),
        (None, "PARSE_ERROR", "locked"),
        ("BH26.0001", "OK", None),
    ]


def test_soft_flagged_orders_are_accepted_and_hard_flagged_are_rejected(
    checked, masters
):
    def collect_stems(df):
        return "".join(path[7] for (path,) in collect_sorted_rows(df, "path"))

    assert collect_stems(outputs.accepted_orders(checked)) == "abh"
    assert collect_stems(outputs.flatten_order_lines(checked)) == "abbbh"
    assert (
        collect_stems(outputs.review_queue(classify_status(checked, masters))) == "bc"
    )


def test_missing_masters_disable_flags_but_empty_masters_flag_all_keys(spark, checked):
    valid_order = checked.filter("path = 'emails/a.eml'")
    empty_masters = Masters.of(table(spark, "dealer"), table(spark, "product"))
    assert classify_status(valid_order, NO_MASTERS).first().flags == []
    assert classify_status(valid_order, empty_masters).first().flags == [
        "NEW_MST",
        "UNKNOWN_PRODUCT(1)",
    ]


def test_unreadable_masters_raise_unless_optional(spark, tmp_path):
    def read(name):
        return read_table(spark, str(tmp_path), name)

    assert read_master_keys(read, optional=True) == NO_MASTERS
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_master_keys(read)


def test_line_validation_at_tolerance_boundaries(spark):
    cases = {
        (2, 500, 1010): [],
        (2, 500, 1011): ["MISMATCH"],
        (1, 100_000_000, 100_001_000): [],
        (1, 100_000_000, 100_001_001): ["MISMATCH"],
        (1, "1000.50", 990): [],
        (1, "1001.50", 991): ["MISMATCH"],
        (1, 0, 0): [],
        (0, 500, 0): ["QUANTITY"],
        (1, -5, -5): ["PRICE"],
        (-1, -50, 0): ["MISMATCH", "PRICE", "QUANTITY"],
        ("99999999.99", "9999999999999.99", 1): ["MISMATCH"],
    }
    lines = [(line_no, *amounts) for line_no, amounts in enumerate(cases)]
    issues = validate_lines(
        table(spark, "stage_ol", "line_no quantity unit_price line_total", *lines)
    )
    expected = [
        (line_no, issue)
        for line_no, line_issues in enumerate(cases.values())
        for issue in line_issues
    ]
    assert collect_sorted_rows(issues, "line_no issue") == expected
    assert (
        issues.filter("line_no = 1").first().message
        == "Line 1 (): qty × price = 1000 ≠ line_total 1011"
    )


def test_order_level_validation(spark):
    orders = table(
        spark,
        "stage_so",
        "so_number total_amount",
        ("A", 210),
        ("A", 211),
        ("B", 50),
        ("C", 100),
    )
    lines = table(
        spark, "stage_ol", "so_number quantity", ("A", 1), ("A", 1), ("C", 0), ("D", 1)
    )
    assert collect_sorted_rows(check_order_validity(orders, lines)) == [
        ("A", 210, 2, 200, 0, False, True),
        ("A", 211, 2, 200, 0, True, False),
        ("B", 50, 0, 0, 0, False, False),
        ("C", 100, 1, 100, 2, False, False),
    ]
    assert collect_sorted_rows(validate_orders(orders, lines)) == [
        ("A", "TOTAL", "Sum line_total (200.00) ≠ total_amount header (211.00)"),
        ("B", "NO_LINES", "Order has no lines"),
        ("C", "MISMATCH", "Line 1 (): qty × price = 0 ≠ line_total 100"),
        ("C", "QUANTITY", "Line 1: quantity ≤ 0"),
    ]
