"""Test data builders for order emails and documents. All names, addresses and codes are fictitious."""

import json
from datetime import date
from email.message import EmailMessage

from pyspark.sql import DataFrame, SparkSession

from ordermill.warehouse.batch import Batch
from ordermill.warehouse.store import BASE_TABLES
from tests.support import table

TABLE_HEADER = ["STT", "Mã hàng", "Tên hàng", "ĐVT", "SL", "Đơn giá", "Thành tiền"]
LETTERHEAD = "CÔNG TY XE ĐẠP LỮ HẠC\nMST: 0000000042\n"


def line(
    number=1, code="P1", quantity="2", price="1.500", amount="3.000", name="Xe 20"
) -> list:
    return [str(number), code, name, "Chiếc", quantity, price, amount]


def make_document_text(
    number="BH26.0001", day="01/03/2026", name="CỬA HÀNG SAO MAI", tax="10000001"
) -> str:
    tax_line = f"MST: {tax}\n" if tax else ""
    return f"{LETTERHEAD}Số: {number} Ngày: {day}\nĐại lý: {name}\n{tax_line}Địa chỉ: 1 Phố Gió\nSTT"


def make_decoded_email(stem: str, *lines: list, body: str = "", **header) -> tuple:
    """Build a row for ``order_docs``, with one valid order line by default."""
    tables = [[TABLE_HEADER, *(lines or [line()])]]
    return (
        f"emails/{stem}.eml",
        f"{stem}@test.example",
        body,
        make_document_text(**header),
        tables,
        None,
    )


def order_docs(spark: SparkSession, *emails: tuple) -> DataFrame:
    columns = "path message_id body_text doc_text doc_tables read_error"
    return table(spark, "order_docs", columns, *emails)


def make_document_bytes(*lines: list, **header) -> bytes:
    page = {
        "text": make_document_text(**header),
        "tables": [[TABLE_HEADER, *(lines or [line()])]],
    }
    return json.dumps({"pages": [page]}).encode()


def make_email_bytes(
    *attachments: tuple[str | None, str, bytes], body="Xin chào", **headers
) -> bytes:
    """Build a MIME message with attachments given as (file name, media type, content)."""
    message = EmailMessage()
    for name, value in headers.items():
        message[name.replace("_", "-")] = value
    message.set_content(body, cte="quoted-printable")
    for name, media_type, content in attachments:
        maintype, subtype = media_type.split("/")
        message.add_attachment(
            content, maintype=maintype, subtype=subtype, filename=name
        )
    return message.as_bytes()


def make_order_email(*lines: list, **header) -> bytes:
    return make_email_bytes(
        ("order.pdf", "application/pdf", make_document_bytes(*lines, **header))
    )


def make_base_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build minimal warehouse tables with one product, a duplicate tax code, and one order in each of two months."""
    dealers = [
        ("KH-00001", "10000001"),
        ("KH-00002", "10000001"),
        ("KH-NEW-99999", "7"),
    ]
    orders = [
        (5, "BH26.9001", date(2026, 2, 1), "KH-00001"),
        (7, "BH26.9002", date(2026, 3, 1), "?"),
    ]
    lines = [(10, 5, "P1"), (20, 7, "P1")]
    return {name: table(spark, name) for name in BASE_TABLES} | {
        "dealer": table(spark, "dealer", "customer_code tax_code", *dealers),
        "product": table(spark, "product", "product_code is_active", ("P1", True)),
        "sales_order": table(
            spark, "sales_order", "order_id so_number order_date customer_code", *orders
        ),
        "order_line": table(
            spark, "order_line", "line_id order_id product_code", *lines
        ),
        "email_log": table(
            spark, "email_log", "log_id message_id processing_status", (3, "old", "OK")
        ),
    }


def make_single_line_orders(
    spark: SparkSession, *orders: tuple[str, str, str], day=date(2026, 3, 2)
) -> Batch:
    """Build a batch from (order number, tax code, product code) tuples, using order numbers as message IDs."""
    headers = [(number, tax_code, day) for number, tax_code, _ in orders]
    return Batch.from_exports(
        table(spark, "stage_so", "so_number customer_tax_code order_date", *headers),
        table(
            spark,
            "stage_ol",
            "so_number product_code",
            *(order[::2] for order in orders),
        ),
        table(spark, "stage_log", "message_id", *(order[:1] for order in orders)),
    )


def write_files(root, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def make_unreadable(root, paths) -> None:
    """Replace each file with a directory so that any attempt to read it fails the job."""
    for path in paths:
        (root / path).unlink()
        (root / path).mkdir()


# Files that Spark's built-in file source would skip, and their expected email log rows.
EDGE_CASE_FILES = {
    "emails/.c.eml": make_order_email(),
    "emails/_b.eml": make_email_bytes(),
    "emails/empty.eml": b"",
    "pdfs/_b.pdf": make_document_bytes(),
}
EDGE_CASE_EMAIL_LOG = [
    ("emails/.c.eml", "OK", "order.pdf"),
    ("emails/_b.eml", "OK", "_b.pdf"),
    ("emails/empty.eml", "NO_ATTACHMENT", None),
]
