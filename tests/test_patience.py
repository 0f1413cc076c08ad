"""Test state timeouts for sidecars that never arrive. All emails are synthetic."""

import time
from datetime import UTC, datetime, timedelta

import pytest

from ordermill.cli import main
from ordermill.sources.tables import read_table_stream
from ordermill.streaming.late_orders import read_pending_mails, recover_late_orders
from ordermill.streaming.orders import read_stream_output
from ordermill.streaming.sidecars import match_sidecars, read_sidecar_pairs
from tests.samples import make_document_bytes, make_email_bytes
from tests.support import collect_sorted_rows, table


def run_stream_on_files(
    spark, base_dir, build_job, files: dict[str, bytes], timeout: timedelta, year: int
) -> str:
    """Append files with a modification time in `year`, restart the stream, and return its output directory."""
    landing_dir = str(base_dir / "landing")
    output_dir = str(base_dir / "out")
    rows = (
        (path, content, datetime(year, 3, 1, tzinfo=UTC))
        for path, content in files.items()
    )
    table(spark, "source_files", "path content modified_at", *rows).write.parquet(
        landing_dir, mode="append"
    )
    job = build_job(
        read_table_stream(spark, landing_dir, "source_files"),
        output_dir,
        patience=timeout,
    )
    job.trigger(availableNow=True).start().awaitTermination()
    return output_dir


def ingest_and_get_statuses(
    spark, base_dir, files: dict[str, bytes], timeout: timedelta, year: int = 2026
) -> list[tuple]:
    output_dir = run_stream_on_files(
        spark, base_dir, recover_late_orders, files, timeout, year
    )
    return collect_sorted_rows(
        read_stream_output(spark, output_dir, "email_log"), "path processing_status"
    )


def ingest_and_get_pairs(
    spark, base_dir, paths: str, timeout: timedelta, year: int = 2026
) -> list[tuple]:
    output_dir = run_stream_on_files(
        spark,
        base_dir,
        match_sidecars,
        dict.fromkeys(paths.split(), b"x"),
        timeout,
        year,
    )
    return collect_sorted_rows(
        read_sidecar_pairs(spark, output_dir), "stem lag_seconds"
    )


def test_timeout_evicts_state_and_logs_expired_email_once(spark, tmp_path):
    timeout = timedelta(seconds=1)
    first_batch = {
        "emails/a.eml": make_email_bytes(),
        "emails/b.eml": make_email_bytes(),
        "pdfs/stray.pdf": make_document_bytes(),
    }
    assert ingest_and_get_statuses(spark, tmp_path, first_batch, timeout) == []
    time.sleep(timeout.total_seconds())
    log = ingest_and_get_statuses(
        spark,
        tmp_path,
        {"pdfs/b.pdf": make_document_bytes(), "emails/c.eml": make_email_bytes()},
        timeout,
    )
    assert log == [("emails/a.eml", "NO_ATTACHMENT"), ("emails/b.eml", "OK")]
    assert collect_sorted_rows(
        read_pending_mails(spark, str(tmp_path / "out")), "path"
    ) == [("emails/c.eml",)]
    assert (
        spark.read.format("statestore").load(str(tmp_path / "out/_progress")).count()
        == 1
    )


def test_timeout_uses_processing_time_not_modification_time(spark, tmp_path):
    timeout = timedelta(days=7)
    assert (
        ingest_and_get_statuses(
            spark, tmp_path, {"emails/a.eml": make_email_bytes()}, timeout
        )
        == []
    )
    backdated = {
        "pdfs/a.pdf": make_document_bytes(),
        "emails/b.eml": make_email_bytes(),
    }
    assert ingest_and_get_statuses(spark, tmp_path, backdated, timeout, year=2020) == [
        ("emails/a.eml", "OK")
    ]
    assert collect_sorted_rows(
        read_pending_mails(spark, str(tmp_path / "out")), "path"
    ) == [("emails/b.eml",)]


def test_pairing_evicts_expired_files_but_keeps_emitted_pairs(spark, tmp_path):
    timeout = timedelta(seconds=1)
    assert ingest_and_get_pairs(
        spark, tmp_path, "emails/a.eml pdfs/a.pdf emails/b.eml", timeout
    ) == [("a", 0)]
    time.sleep(2 * timeout.total_seconds())
    assert ingest_and_get_pairs(spark, tmp_path, "pdfs/b.pdf", timeout) == [("a", 0)]
    state = spark.read.format("statestore").load(str(tmp_path / "out/_progress"))
    assert collect_sorted_rows(state.select("key.path").distinct()) == [("pdfs/b.pdf",)]


def test_backdated_sidecar_within_timeout_is_paired_once(spark, tmp_path):
    timeout = timedelta(days=7)
    assert (
        ingest_and_get_pairs(spark, tmp_path, "emails/a.eml", timeout, year=2020) == []
    )
    assert (
        ingest_and_get_pairs(spark, tmp_path, "emails/a.eml emails/b.eml", timeout)
        == []
    )
    assert ingest_and_get_pairs(spark, tmp_path, "pdfs/a.pdf", timeout, year=2020) == [
        ("a", 0)
    ]


def test_timeout_must_be_positive_and_requires_sidecar_matching(spark, tmp_path):
    for build_job in (recover_late_orders, match_sidecars):
        with pytest.raises(ValueError, match="patience"):
            build_job(
                table(spark, "source_files"), str(tmp_path), patience=timedelta(0)
            )
    with pytest.raises(SystemExit):
        main(["watch", "in", "out", "--patience-days", "7"])
