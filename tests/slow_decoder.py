"""Reference decoder that parses the sample emails sequentially with the standard library's strict but slow API."""

import json
import re
from datetime import UTC
from email import message_from_bytes, policy

import duckdb
import pyarrow as pa

from ordermill.rules import RUN_AT


def decode_source_files(conn: duckdb.DuckDBPyConnection) -> None:
    """Decode the emails in ``source_files`` and replace the ``order_docs`` view with the result."""
    files = dict(conn.sql("SELECT path, content FROM source_files").fetchall())
    records = [
        _decode_email(path, match[1], files)
        for path in files
        if (match := re.fullmatch(r"emails/([^/]+)\.eml", path))
    ]
    columns = {
        name: [record.get(name) for record in records] for name in set().union(*records)
    }
    conn.register("decoded_mails", pa.table(columns))
    conn.execute("CREATE OR REPLACE VIEW order_docs AS SELECT * FROM decoded_mails")


def _decode_email(path: str, stem: str, files: dict[str, bytes]) -> dict:
    record = {
        "path": path,
        "message_id": stem,
        "from_address": "",
        "received_at": RUN_AT,
    }
    message = message_from_bytes(files[path], policy=policy.default)
    body = message.get_body(("plain", "html"))
    try:
        record["body_text"] = (
            "" if body is None else body.get_content().replace("\r\n", "\n")
        )
    except LookupError:
        return record | {"read_error": "unreadable mail"}

    record |= {
        "from_name": "",
        "subject": str(message["Subject"] or ""),
        "origin": "NONE",
    }
    if message["Message-ID"]:
        record["message_id"] = message["Message-ID"][1:-1]
    if message["From"]:
        sender = message["From"].addresses[0]
        record |= {"from_address": sender.addr_spec, "from_name": sender.display_name}
    if sent_at := message["Date"] and message["Date"].datetime:
        record["received_at"] = sent_at.replace(
            tzinfo=sent_at.tzinfo or UTC
        ).astimezone(UTC)

    documents = [
        ("ATTACHED", part.get_filename(""), part.get_content())
        for part in message.iter_attachments()
        if part.get_content_subtype() == "pdf"
        or part.get_filename("").upper().endswith(".PDF")
    ]
    if f"pdfs/{stem}.pdf" in files:
        documents.append(("SIDECAR", f"{stem}.pdf", files[f"pdfs/{stem}.pdf"]))
    if documents:
        record["origin"], record["attachment_name"], record["document"] = documents[0]
        record |= _extract_content(record["document"])
    return record


def _extract_content(document: bytes) -> dict:
    try:
        pages = json.loads(document.decode())["pages"]
    except ValueError:
        return {"read_error": "unreadable document"}
    return {
        "page_count": len(pages),
        "doc_text": "\n".join(page["text"] or "" for page in pages),
        "doc_tables": [table for page in pages for table in page["tables"] or []],
    }
