"""Test reports and audits against small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from ordermill.audits.documents import body_format_coverage, customer_source_conflicts
from ordermill.audits.integrity import find_orphaned_foreign_keys
from ordermill.audits.mail_log import reconcile_log_and_orders
from ordermill.audits.worklists import pending_master_records
from ordermill.reports import revenue
from ordermill.reports.dealers import dealer_cohort_retention
from ordermill.reports.mail import heavy_senders
from tests.samples import make_decoded_email, order_docs
from tests.support import assert_same_rows, collect_sorted_rows, table

JANUARY = date(2026, 1, 31)
MARCH = date(2026, 3, 1)
APRIL = date(2026, 4, 2)
SALES_TABLES = ("order_line", "sales_order", "product")
ROWS = {
    "province": (
        "province_id province_name region",
        (1, "Mây", "Bắc"),
        (2, "Gió", None),
    ),
    "dealer": (
        "customer_code province_id",
        ("A", 1),
        ("KH-NEW-1", 2),
        ("KH-NEW-2", 9),
        ("kh-new-3", None),
    ),
    "product_line": ("line_id group_code", (1, "G"), (2, None)),
    "product": (
        "product_code line_id is_active",
        *[("P", 1, True), ("Q", 1, True), ("R", 2, True), ("S", None, True)],
        *[("HELD", None, False), ("IDLE", 7, False), ("UNSURE", 1, None)],
    ),
    "sales_order": (
        "order_id customer_code order_date total_amount",
        *[(1, "A", JANUARY, 1), (2, "A", MARCH, 2), (3, "KH-NEW-1", JANUARY, 4)],
        *[(4, None, MARCH, 8), (5, "gone", APRIL, 16), (6, "A", MARCH, 32)],
    ),
    "order_line": (
        "order_id product_code line_total",
        *[
            (1, "P", 30),
            (1, "Q", 30),
            (2, "P", 20),
            (2, "unknown", 999),
            (3, "R", 5),
            (3, "HELD", 7),
        ],
        *[
            (3, "unknown", 100),
            (4, "R", -5),
            (5, "S", 20),
            (5, "HELD", -2),
            (99, "HELD", 999),
        ],
    ),
}


@pytest.fixture
def read(spark):
    return lambda name: table(spark, name, *ROWS[name])


def test_revenue_by_geography_keeps_null_as_a_group_at_each_level(read):
    assert_same_rows(
        revenue.revenue_by_geography(*map(read, (*SALES_TABLES, "dealer", "province"))),
        [
            (2026, 1, "PROVINCE", "Bắc", 1, "Mây", 2, 1, 80),
            (2026, 1, "PROVINCE", None, 2, "Gió", 1, 1, 12),
            (2026, 1, "PROVINCE", None, None, None, 1, 0, -5),
            (2026, 1, "REGION", "Bắc", None, None, 2, 1, 80),
            (2026, 1, "REGION", None, None, None, 2, 1, 7),
            (2026, 1, "TOTAL", None, None, None, 4, 2, 87),
            *(
                (2026, 2, level, None, None, None, 1, 1, 18)
                for level in ("PROVINCE", "REGION", "TOTAL")
            ),
        ],
    )


def test_product_hierarchy_share_is_null_when_parent_has_no_revenue(read):
    assert_same_rows(
        revenue.revenue_by_product_hierarchy(
            *map(read, (*SALES_TABLES, "product_line"))
        ),
        [
            ("TOTAL", None, None, None, 5, 6, 100, None),
            ("GROUP", "G", None, None, 2, 3, 80, 0.8),
            ("GROUP", None, None, None, 3, 3, 20, 0.2),
            ("LINE", "G", 1, None, 2, 3, 80, 1.0),
            ("LINE", None, 2, None, 2, 2, 0, 0.0),
            ("LINE", None, None, None, 1, 1, 20, 1.0),
            ("PRODUCT", "G", 1, "P", 2, 2, 50, 0.625),
            ("PRODUCT", "G", 1, "Q", 1, 1, 30, 0.375),
            ("PRODUCT", None, 2, "R", 2, 2, 0, None),
            ("PRODUCT", None, None, "S", 1, 1, 20, 1.0),
        ],
    )


def test_top_products_use_empty_string_for_unknown_region(read):
    top_products = revenue.top_products_by_region(
        *map(read, (*SALES_TABLES, "dealer", "province"))
    )
    assert collect_sorted_rows(
        top_products, "fiscal_month region position product_code revenue"
    ) == [
        (1, "", 1, "R", 5),
        (1, "Bắc", 1, "P", 30),
        (1, "Bắc", 2, "Q", 30),
        (3, "", 1, "R", -5),
        (3, "Bắc", 1, "P", 20),
        (4, "", 1, "S", 20),
    ]


def test_top_products_limit_to_ten_and_break_ties_in_code_point_order(spark, read):
    codes = "abcdefABCDEF"
    lines = table(
        spark, "order_line", "order_id product_code", *((1, code) for code in codes)
    )
    products = table(
        spark, "product", "product_code is_active", *((code, True) for code in codes)
    )
    orders, dealers, provinces = map(read, ("sales_order", "dealer", "province"))
    top_products = revenue.top_products_by_region(
        lines, orders, products, dealers, provinces
    )
    assert collect_sorted_rows(top_products, "position product_code") == list(
        enumerate("ABCDEFabcd", start=1)
    )


def test_cohort_retention_uses_calendar_months_and_omits_months_without_orders(read):
    assert collect_sorted_rows(dealer_cohort_retention(read("sales_order"))) == [
        (date(2026, 1, 1), 0, 2, 2, 5, 1.0),
        (date(2026, 1, 1), 2, 2, 1, 34, 0.5),
        (date(2026, 4, 1), 0, 1, 1, 16, 1.0),
    ]


def test_pending_master_records_include_records_without_order_lines(read):
    pending = pending_master_records(
        *map(read, ("dealer", "product", "sales_order", "order_line"))
    )
    assert collect_sorted_rows(pending.drop("name")) == [
        ("DEALER", "KH-NEW-1", 1, 112, JANUARY, JANUARY),
        ("DEALER", "KH-NEW-2", 0, 0, None, None),
        ("PRODUCT", "HELD", 2, 5, JANUARY, APRIL),
        ("PRODUCT", "IDLE", 0, 0, None, None),
    ]


def test_orphaned_foreign_keys_include_nulls(read):
    assert collect_sorted_rows(find_orphaned_foreign_keys(read)) == [
        ("dealer", "province_id", "9", 1),
        ("dealer", "province_id", None, 1),
        ("order_line", "order_id", "99", 1),
        ("order_line", "product_code", "unknown", 2),
        ("product", "line_id", "7", 1),
        ("product", "line_id", None, 2),
        ("sales_order", "customer_code", "gone", 1),
        ("sales_order", "customer_code", None, 1),
    ]


def test_heavy_senders_normalizes_addresses_and_includes_exactly_one_percent(spark):
    senders = ["a@x", " A@X ", "a@X", *(f"{i}@x" for i in range(297)), None, " "]
    rows = [*((sender, "PARSE_ERROR") for sender in senders), *[("fine@x", "OK")] * 50]
    email_log = table(spark, "email_log", "from_address processing_status", *rows)
    assert collect_sorted_rows(heavy_senders(email_log)) == [("a@x", 3, 300)]


def test_reconciliation_reports_first_matching_finding_per_order_number(spark):
    ok, review = ("OK", None), "REVIEW_REQUIRED"
    log_rows = [
        *[
            ("lost", *ok),
            ("lost", review, "NEW_MST"),
            ("twice", *ok),
            ("twice", review, None),
        ],
        *[
            ("refused", review, "NEW_MST; SELLER_AS_CUSTOMER"),
            ("refused", "PARSE_ERROR", None),
        ],
        *[
            ("fine", *ok),
            ("fine", review, "GARBLED_CUSTOMER_NAME"),
            ("never", "VALIDATION_ERROR", "x"),
        ],
        (None, *ok),
    ]
    findings = reconcile_log_and_orders(
        table(
            spark, "email_log", "so_number processing_status error_message", *log_rows
        ),
        table(
            spark,
            "sales_order",
            "so_number",
            *zip(["twice", "refused", "fine", "FINE"]),
        ),
    )
    assert collect_sorted_rows(findings) == [
        ("FINE", "NOT_LOGGED", 4, 0, 0),
        ("lost", "NOT_STORED", None, 2, 2),
        ("refused", "ONLY_REFUSED", 2, 2, 0),
        ("twice", "ACCEPTED_TWICE", 1, 2, 2),
    ]


def test_body_format_coverage_groups_by_domain_after_last_at_sign(spark):
    emails = [
        *[
            ("a@b@Shop.example", "Tên: A\nKhách hàng: B\nMST: 12345678"),
            ("c@shop.example", "Khách hàng: C"),
        ],
        *[("d@shop.example", "Đơn vị: D"), ("e@SHOP.example", "MST: 12345678")],
        *[(None, "Đại lý: E"), ("nobody", None)],
    ]
    assert collect_sorted_rows(
        body_format_coverage(
            table(spark, "order_docs", "from_address body_text", *emails)
        )
    ) == [
        ("", "DAI_LY", 1, 0, 0.5),
        ("", "NONE", 1, 0, 0.5),
        ("shop.example", "DON_VI", 1, 0, 0.25),
        ("shop.example", "KHACH_HANG", 2, 1, 0.5),
        ("shop.example", "NONE", 1, 1, 0.25),
    ]


def test_seller_in_body_takes_precedence_over_other_conflicts(spark):
    seller = "0000000042"
    known = "11111111"
    other_known = "22222222"
    unknown = "33333333"
    other_unknown = "033333333"
    tax_code_pairs = [
        (seller, known),
        (known, other_known),
        (known, unknown),
        (unknown, known),
        (unknown, other_unknown),
    ]
    tax_code_pairs += [(known, known), (known, None)]
    emails = [
        make_decoded_email(str(i), body=f"MST: {body_code}", tax=doc_code)
        for i, (body_code, doc_code) in enumerate(tax_code_pairs)
    ]
    dealers = table(
        spark, "dealer", "tax_code", *zip([seller, known, known, other_known])
    )
    conflicts = customer_source_conflicts(order_docs(spark, *emails), dealers)
    assert [row[1:] for row in collect_sorted_rows(conflicts)] == [
        (seller, known, True, True, "SELLER_IN_BODY"),
        (known, other_known, True, True, "BOTH_KNOWN"),
        (known, unknown, True, False, "BODY_KNOWN"),
        (unknown, known, False, True, "DOCUMENT_KNOWN"),
        (unknown, other_unknown, False, False, "NEITHER_KNOWN"),
    ]
