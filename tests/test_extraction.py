"""Tests for extracting order headers, customers and lines. All emails and documents are synthetic."""

from datetime import date
from decimal import Decimal

from ordermill.extraction.customer import (
    body_columns,
    document_columns,
    override_customer,
)
from ordermill.extraction.header import header_columns
from ordermill.extraction.orders import assemble_orders
from ordermill.schemas import DOCUMENT_TABLES
from tests.samples import (
    TABLE_HEADER,
    LETTERHEAD,
    make_decoded_email,
    make_document_text,
    line,
    order_docs,
)
from tests.support import create_df, collect_sorted_rows


def extract_columns(spark, columns: dict, source_column: str, texts) -> dict:
    df = create_df(
        spark,
        f"path string, {source_column} string",
        (("e/BH26_9.eml", text) for text in texts),
    )
    return {
        text: tuple(values) for _, text, *values in df.withColumns(columns).collect()
    }


def assemble_documents(spark, *documents: tuple) -> list:
    schema_ddl = f"path string, doc_text string, doc_tables {DOCUMENT_TABLES}"
    return assemble_orders(
        create_df(spark, schema_ddl, (("e/x.eml", *doc) for doc in documents))
    ).collect()


def test_extracts_customer_fields_across_body_layouts(spark):
    all_nulls = (None,) * 5
    cases = {
        "Chào,\n\n  Khách hàng  : SAO MAI\n  MST  : 100000001\n  Địa chỉ : 1 Phố  Gió\n": (
            ("KHACH_HANG", "SAO MAI", "100000001", "1 Phố Gió", None)
        ),
        "Chi tiết đại lý:\n  Tên : GIÓ NAM\n  MST : 100000002\n  Tel : (+00) 0000.002\n": (
            ("TEN", "GIÓ NAM", "100000002", None, "(+00) 0000.002")
        ),
        "  Đại lý : SÔNG XANH\n  Liên hệ : anh Ba\n  SDT: 000 003\n4 thùng": (
            ("DAI_LY", "SÔNG XANH", None, None, "000 003")
        ),
        "Đơn vị: B\nKhách hàng: A\nKhach hang: C": (
            "KHACH_HANG",
            "A",
            None,
            None,
            None,
        ),
        "ĐẠI LÝ： A   B\r\nmst: 100000004\r\nTel: 1\r\n": (
            "DAI_LY",
            "A B",
            "100000004",
            None,
            "1",
        ),
        "Đại lý:\n\n  Tên : A\n": ("DAI_LY", "A", None, None, None),
        "Đơn vị: B\nKhách hàng:  \n": ("DON_VI", "B", None, None, None),
        "xMST: 111111111, (MST:1234567890123456)": (
            None,
            None,
            "123456789012345",
            None,
            None,
        ),
        "Dai ly: A\nMST: 1234567\n> Tên: B": all_nulls,
        "": all_nulls,
        None: all_nulls,
    }
    assert extract_columns(spark, body_columns(), "body_text", cases) == cases


def test_finds_label_at_end_of_very_long_body(spark):
    body = " \n" * 300_000 + "> cũ\n" * 100_000 + "Đơn vị: A"
    assert extract_columns(spark, body_columns(), "body_text", [body])[body][:2] == (
        "DON_VI",
        "A",
    )


def test_extracts_order_number_and_date(spark):
    file_name_fallback = ("BH26.9", "FILE_NAME")
    cases = {
        "In 02/02/2026 xBH26.123456y Ngày:\n 01/03/2026": (
            "BH26.123456",
            "TEXT",
            date(2026, 3, 1),
        ),
        "BH26.123 ngày 29/02/2024": (*file_name_fallback, date(2024, 2, 29)),
        "01/01/2026 Ngày: 31/02/2026": (*file_name_fallback, None),
        "Ngày: 01/01/0000": (*file_name_fallback, None),
        "Ngày: 1/3/2026": (*file_name_fallback, None),
    }
    assert extract_columns(spark, header_columns(), "doc_text", cases) == cases


def test_document_customer_extraction_skips_seller(spark):
    cases = {
        f"{LETTERHEAD}Đại lý: SAO MAI  MST: 100000001\nĐịa chỉ: 1 Phố Gió,\nXã An\nSTT Mã hàng": (
            ("SAO MAI", "100000001", "1 Phố Gió, Xã An")
        ),
        "CÔNG TY xe đạp lữ hạc\n  HỘ KINH DOANH BA \r\nĐịa chỉ: Xã An\n1 P1": (
            ("HỘ KINH DOANH BA", None, "Xã An")
        ),
        f"{LETTERHEAD}công ty Ba\nĐịa chỉ: ": ("UNKNOWN", None, None),
    }
    assert extract_columns(spark, document_columns(), "doc_text", cases) == cases


def test_email_body_overrides_document_customer_per_field(spark):
    docs_df = order_docs(
        spark,
        make_decoded_email("a", body="MST: 22222222"),
        make_decoded_email("b", body="Tên: B\nĐịa chỉ: Xã An", tax=None),
        make_decoded_email("c", body="Đại lý:\nTên:"),
    )
    columns = (
        "path customer_name name_source customer_tax_code tax_source address_source"
    )
    assert [
        row[1:] for row in collect_sorted_rows(override_customer(docs_df), columns)
    ] == [
        ("CỬA HÀNG SAO MAI", "DOCUMENT", "22222222", "BODY", "DOCUMENT"),
        ("B", "BODY", None, None, "BODY"),
        ("CỬA HÀNG SAO MAI", "DOCUMENT", "10000001", "DOCUMENT", "DOCUMENT"),
    ]


def test_extracts_lines_only_from_complete_numbered_rows_of_item_tables(spark):
    item_table = [
        TABLE_HEADER,
        [" 1 ", " P1 ", "Xe 20", None, "1,5", "1.500.000", "2.250.000", "extra"],
        None,
        [],
        ["2", "short"],
        line("*"),
        [None, "Tổng:", None, None, None, None, "9"],
    ]
    uppercase_header_table = [
        [cell.upper() for cell in TABLE_HEADER],
        ["7", None, None, " Mét", "1,5", "100", "150"],
    ]
    (order,) = assemble_documents(
        spark,
        (
            make_document_text(),
            [None, [], item_table, [line(3), line(4)], uppercase_header_table],
        ),
    )
    assert order.lines == [
        (1, "P1", "Xe 20", "Chiếc", Decimal("1.5"), 1_500_000, 2_250_000),
        (7, "", "", "Mét", Decimal("1.5"), 100, 150),
    ]
    assert (order.total_amount, order.total_quantity, order.line_count) == (
        2_250_150,
        2,
        2,
    )
    assert order.parse_error is None


def test_reports_only_first_parse_error(spark):
    invalid_tables = [
        [TABLE_HEADER, line(1), line(5, quantity="abc"), line(2, amount=None)]
    ]
    orders = assemble_documents(
        spark,
        ("nothing", invalid_tables),
        ("BH26.0001", invalid_tables),
        (make_document_text(), invalid_tables),
        (make_document_text(), [[TABLE_HEADER, line("9" * 20, price="")]]),
        (make_document_text(), [[TABLE_HEADER]]),
        (make_document_text(), None),
    )
    assert [order.parse_error for order in orders] == [
        "Order number not found",
        "Order date missing or invalid",
        "Row 5 could not be parsed",
        "Row could not be parsed",
        "Order has no lines",
        "Order has no lines",
    ]
