"""Tests for the streaming jobs, which are restarted after every micro-batch. All input is synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from ordermill.streaming import monitors
from ordermill.streaming.late_orders import read_pending_mails, recover_late_orders
from ordermill.streaming.orders import (
    load_order_stream,
    process_order_stream,
    read_stream_output,
)
from ordermill.streaming.sidecars import match_sidecars, read_sidecar_pairs
from ordermill.warehouse.facts import FACT_SOURCES
from tests.samples import (
    make_decoded_email,
    make_document_bytes,
    line,
    make_email_bytes,
    order_docs,
    make_order_email,
)
from tests.support import get_file_mtimes, collect_sorted_rows, table

NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)


def hours_after_noon(offset: float) -> datetime:
    return NOON + timedelta(hours=offset)


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a helper that appends rows to the landing directory and runs a job on all available input."""
    configure({"spark.sql.shuffle.partitions": "2"})
    landing_dir = str(tmp_path / "landing")

    def append_and_run(job, df: DataFrame, *, crash_in: str | None = None) -> None:
        def run_available_now() -> None:
            stream_df = spark.readStream.schema(df.schema).parquet(landing_dir)
            job(stream_df).trigger(availableNow=True).start().awaitTermination()

        df.write.mode("append").parquet(landing_dir)
        run_available_now()
        if crash_in:
            # Delete the last checkpoint commit file to simulate a crash just before the micro-batch commits.
            commits_dir = Path(crash_in, "_progress", "commits")
            last_commit = max(commits_dir.glob("[0-9]*"))
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
            run_available_now()
            assert last_commit.exists()

    return append_and_run


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_emails_are_processed_exactly_once(spark, deliver, out):
    def make_files(*rows):
        return table(spark, "source_files", "path content", *rows)

    def job(stream_df):
        return process_order_stream(
            stream_df, lambda: make_files(("pdfs/b.pdf", make_document_bytes())), out
        )

    malformed_email = b"Content-Type: text/plain; charset=zz\n\nx"
    deliver(
        job,
        make_files(
            ("emails/a.eml", make_order_email(line(1), line(2))),
            ("emails/x.eml", malformed_email),
        ),
    )
    deliver(
        job,
        make_files(("emails/b.eml", make_email_bytes()), ("notes.txt", b"x")),
        crash_in=out,
    )
    assert collect_sorted_rows(
        read_stream_output(spark, out, "email_log"), "path processing_status batch"
    ) == [
        ("emails/a.eml", "OK", 0),
        ("emails/b.eml", "OK", 1),
        ("emails/x.eml", "PARSE_ERROR", 0),
    ]
    assert read_stream_output(spark, out, "order_line").count() == 3


def test_order_deduplication_keeps_first_valid_record(spark, deliver, warehouse):
    def job(stream_df):
        return load_order_stream(stream_df, warehouse)

    first_batch_df = order_docs(
        spark,
        make_decoded_email("a", number="BH26.0001", tax=None),
        make_decoded_email("b", line(code="NEW"), number="BH26.0001", tax="33333333"),
        make_decoded_email("c", number="BH26.0001", tax="44444444"),
    )
    second_batch_df = order_docs(
        spark,
        make_decoded_email("d", number="BH26.0001"),
        make_decoded_email(
            "e", line(code="NEW"), number="BH25.0002", tax="33333333", day="01/11/2025"
        ),
    )
    deliver(job, first_batch_df)
    deliver(job, second_batch_df, crash_in=warehouse.root.path)
    assert collect_sorted_rows(
        warehouse.read("fact_sales"), "order_id line_id customer_code fiscal_month"
    ) == [
        (7, 20, None, 3),
        (8, 21, "KH-NEW-100000", 3),
        (9, 22, "KH-NEW-100000", 11),
    ]
    assert [
        warehouse.read(name).count() for name in ("dealer", "product", "email_log")
    ] == [4, 2, 6]
    assert collect_sorted_rows(warehouse.read("set_aside"), "order_key reason") == [
        ("emails/a.eml", "NO_TAX_CODE")
    ]


def test_late_log_row_is_counted_without_overwriting_newer_status(spark, deliver, out):
    def make_log(*rows):
        return table(
            spark, "email_log", "log_id so_number received_at error_message", *rows
        )

    def job(stream_df):
        return monitors.track_order_status(stream_df, out)

    null_timestamp_rows = [(2, "BH25.0001", None, "x"), (3, "BH24.0001", None, "x")]
    deliver(
        job, make_log((1, "BH26.0001", hours_after_noon(2), None), *null_timestamp_rows)
    )
    deliver(job, make_log((4, None, hours_after_noon(9), "no order")))
    deliver(
        job,
        make_log(
            (5, "BH26.0001", hours_after_noon(1), "old"), (6, "BH25.0001", None, None)
        ),
        crash_in=out,
    )
    assert collect_sorted_rows(monitors.ORDER_STATUS.read(spark, out)) == [
        ("BH24.0001", 1, None, None, 3, "OK", "x"),
        ("BH25.0001", 2, None, None, 6, "OK", None),
        ("BH26.0001", 2, hours_after_noon(1), hours_after_noon(2), 1, "OK", None),
    ]


def test_late_emails_are_aggregated_by_event_date(spark, deliver, out):
    def make_log(*rows):
        return table(
            spark, "email_log", "received_at processing_status error_message", *rows
        )

    def job(stream_df):
        return monitors.track_flag_alerts(stream_df, out)

    flagged = ("REVIEW_REQUIRED", "NEW_MST")
    deliver(
        job,
        make_log(
            (hours_after_noon(-12), *flagged),
            (hours_after_noon(24 * 300), *flagged),
            (None, *flagged),
        ),
    )
    deliver(job, make_log(*[(hours_after_noon(11.9), "OK", None)] * 9), crash_in=out)
    assert collect_sorted_rows(monitors.read_flag_alerts(spark, out)) == [
        (date(2026, 3, 10), "NEW_MST", 1, 10, 0.1, False),
        (date(2027, 1, 4), "NEW_MST", 1, 1, 1.0, True),
    ]


def test_revenue_is_aggregated_exactly_once_by_order_date(
    spark, deliver, out, warehouse
):
    def make_lines(*rows):
        return table(spark, "order_line", "order_id product_code line_total", *rows)

    def job(stream_df):
        return monitors.track_daily_revenue(
            stream_df, *map(warehouse.read, FACT_SOURCES[1:]), out
        )

    deliver(job, make_lines((7, "P1", 10), (7, "unknown", 1), (99, "P1", 1)))
    deliver(job, make_lines((7, "P1", -3), (5, "P1", 4)), crash_in=out)
    assert collect_sorted_rows(monitors.DAILY_REVENUE.read(spark, out)) == [
        (date(2026, 2, 1), "", "", 1, 1, 4),
        (date(2026, 3, 1), "", "", 2, 2, 7),
    ]


def test_sidecar_matching_retains_unmatched_files_across_restarts_and_matches_late_files(
    spark, deliver, out
):
    def make_files(offsets_by_path: dict[str, float]):
        rows = [
            (path, hours_after_noon(offset), b"123")
            for path, offset in offsets_by_path.items()
        ]
        return table(spark, "source_files", "path modified_at content", *rows)

    def job(stream_df):
        return match_sidecars(stream_df, out)

    deliver(job, make_files({"emails/a.eml": 0, "pdfs/b.pdf": 0, "emails/c.eml": 0}))
    deliver(
        job,
        make_files({"pdfs/a.pdf": 24, "emails/b.eml": 1.0001, "pdfs/c.pdf": 24.001}),
    )
    mtimes_before = get_file_mtimes(f"{out}/pairs")
    deliver(job, make_files({"emails/d.eml": 0, "emails/newest.eml": 24 * 30}))
    deliver(
        job,
        make_files({"pdfs/d.pdf": 1, "emails/e.eml": 2, "pdfs/e.pdf": 2}),
        crash_in=out,
    )
    assert collect_sorted_rows(
        read_sidecar_pairs(spark, out), "stem lag_seconds sidecar_bytes"
    ) == [
        ("a", 86_400, 3),
        ("b", -3_600, 3),
        ("d", 3_600, 3),
        ("e", 0, 3),
    ]
    assert mtimes_before.items() < get_file_mtimes(f"{out}/pairs").items()


def test_pending_email_is_processed_exactly_once_when_sidecar_arrives(
    spark, deliver, out
):
    def make_files(*rows):
        timestamped_rows = [
            (path, hours_after_noon(offset), content) for path, offset, content in rows
        ]
        return table(
            spark, "source_files", "path modified_at content", *timestamped_rows
        )

    def job(stream_df):
        return recover_late_orders(stream_df, out, run_at=hours_after_noon(1e-7))

    def collect_pending():
        return collect_sorted_rows(read_pending_mails(spark, out), "path received_at")

    assert collect_pending() == []
    body_only = make_email_bytes(body="MST: 22222222")
    malformed = b"Content-Type: text/plain; charset=zz\n\nx"
    emails = [
        ("emails/late.eml", 0, body_only),
        ("emails/never.eml", 0, body_only),
        ("emails/x.eml", 0, malformed),
    ]
    deliver(
        job,
        make_files(
            *emails,
            ("emails/whole.eml", 0, make_order_email()),
            ("pdfs/early.pdf", 0, b"{cut off"),
        ),
    )
    assert collect_pending() == [
        ("emails/late.eml", hours_after_noon(1e-7)),
        ("emails/never.eml", hours_after_noon(1e-7)),
    ]

    sidecar = ("pdfs/late.pdf", 72.0001, make_document_bytes(line(1), line(2)))
    deliver(job, make_files(sidecar, ("emails/early.eml", 80, body_only)), crash_in=out)
    assert collect_sorted_rows(
        read_stream_output(spark, out, "email_log"), "path processing_status batch"
    ) == [
        ("emails/early.eml", "PARSE_ERROR", 1),
        ("emails/late.eml", "OK", 1),
        ("emails/whole.eml", "OK", 0),
        ("emails/x.eml", "PARSE_ERROR", 0),
    ]
    assert collect_sorted_rows(
        read_stream_output(spark, out, "recovered"), "wait_seconds"
    ) == [(0,), (72 * 3_600,)]
    orders = collect_sorted_rows(
        read_stream_output(spark, out, "sales_order"), "customer_tax_code line_count"
    )
    assert orders == [("10000001", 1), ("22222222", 2)]
    assert collect_pending() == [("emails/never.eml", hours_after_noon(1e-7))]
    assert spark.read.format("statestore").load(f"{out}/_progress").count() == 1
