"""Tests for audit edge cases not covered by the sample data. All documents are synthetic."""

from datetime import UTC, date, datetime, timedelta

from ordermill.audits import documents, mail_log, staged, worklists
from tests.samples import TABLE_HEADER, line
from tests.support import collect_sorted_rows, table


def test_printed_total_check_detects_continuation_table_without_header(spark):
    def make_total_row(amount):
        return [" ", "Tổng", None, None, None, None, amount]

    tables = {
        "lost": [
            [TABLE_HEADER, line(1), make_total_row("3.000")],
            [line(2), make_total_row("6.000"), make_total_row("xem sau")],
        ],
        "whole": [[TABLE_HEADER, line(1), make_total_row("3.010")], None],
        "no lines": [[make_total_row("11")]],
        "no total": [[TABLE_HEADER, line(1)]],
        "no tables": None,
    }
    mismatches_df = documents.printed_total_check(
        table(spark, "order_docs", "path doc_tables", *tables.items())
    )
    assert collect_sorted_rows(mismatches_df) == [
        ("lost", 6_000, 3_000, 1, 3_000),
        ("no lines", 11, 0, 0, 11),
    ]


def test_rejection_recovery_matches_first_strictly_later_acceptance(spark):
    start = datetime(2026, 3, 1, tzinfo=UTC)
    seconds_per_year = 365 * 86_400
    emails = [(0, "VALIDATION_ERROR"), (0, "OK"), (5.9, "OK"), (5.9, "OK")]
    emails += [
        (6, "OTHER"),
        (6 + seconds_per_year, "OK"),
        (7 + seconds_per_year, "OTHER"),
    ]
    rows = [
        ("A", start + timedelta(seconds=offset), status) for offset, status in emails
    ]
    log_df = table(
        spark,
        "email_log",
        "so_number received_at processing_status",
        *rows,
        ("A", None, "X"),
    )
    recovery_rows = collect_sorted_rows(
        mail_log.rejection_recovery(log_df), "log_id resend_log_id wait_seconds"
    )
    assert recovery_rows == [(1, 3, 5), (5, 6, seconds_per_year), (7, None, None)]


def test_order_number_gaps_of_any_size_are_reported_as_ranges(spark):
    stored_numbers = [
        "BH26.0001",
        "BH26.00002",
        "BH26.0002",
        "BH26.0005",
        "BH26.999999999999999",
    ]
    stored_numbers += ["BH25.0003", "BH26.0003\n"]
    logged_numbers = [
        "BH26.0003",
        "BH26.00003",
        "BH26.0005",
        "BH26.0000",
        "BH26.7000000",
        "BH25.0004",
        "x",
        None,
    ]
    gaps_df = mail_log.order_number_gaps(
        table(spark, "sales_order", "so_number", *zip(stored_numbers)),
        table(spark, "email_log", "so_number", *zip(logged_numbers)),
    )
    assert collect_sorted_rows(gaps_df) == [
        ("BH26", 3, 4, 2, 1),
        ("BH26", 6, 10**15 - 2, 10**15 - 7, 1),
    ]


def test_resent_lines_are_compared_as_multisets(spark):
    changes_df = staged.changed_resends(
        table(spark, "stage_so", "so_number", *zip("AABCD")),
        table(
            spark,
            "stage_ol",
            "so_number product_code",
            ("A", None),
            ("B", "P"),
            ("B", "P"),
            ("B", "P"),
        ),
        table(spark, "sales_order", "so_number", *zip("ABC")),
        table(
            spark, "order_line", "order_id product_code", (1, ""), (2, "P"), (2, "Q")
        ),
    )
    assert collect_sorted_rows(changes_df) == [
        ("A", 1, 0, 0, 0, False),
        ("B", 2, 2, 1, 100, True),
        ("C", 3, 0, 0, 0, False),
    ]


def test_price_outliers_are_strictly_above_double_or_below_half_median(spark):
    historical_prices = [
        ("P", price) for price in (0, 0, 90, 95, 100, 110, 120, 9_000)
    ] + [("rare", 1)] * 4
    staged_prices = [("P", price) for price in (0, 49, 50, 200, 201)] + [("rare", 99)]
    outliers_df = staged.price_outliers(
        table(spark, "stage_ol", "product_code unit_price", *staged_prices),
        table(spark, "order_line", "product_code unit_price", *historical_prices),
    )
    assert collect_sorted_rows(
        outliers_df, "unit_price median_price history_lines direction"
    ) == [
        (49, 100, 6, "LOW"),
        (201, 100, 6, "HIGH"),
    ]


def test_onboarding_worklist_deduplicates_orders(spark):
    first_date = date(2026, 3, 1)
    second_date = date(2026, 3, 2)
    orders = [
        ("1", "A", "a", 10, second_date),
        ("1 ", "A", "a", 7, first_date),
        ("1", "B", "b", 1, second_date),
        ("1", "C", "b", 1, second_date),
        ("2", "D", None, 12, first_date),
        ("3", "E", "known", 99, first_date),
    ]
    columns = "customer_tax_code so_number customer_name total_amount order_date"
    worklist_df = worklists.dealer_onboarding_worklist(
        table(spark, "stage_so", columns, *orders),
        table(spark, "dealer", "tax_code", ("3",)),
    )
    assert collect_sorted_rows(worklist_df) == [
        ("1", "b", 2, 3, 12, first_date, second_date, 1),
        ("2", None, 0, 1, 12, first_date, first_date, 2),
    ]
