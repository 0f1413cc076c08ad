"""Tests for archiving a source folder to Parquet. All emails are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from ordermill.cli import main
from ordermill.sources.archive import read_archive
from tests.samples import make_document_bytes, make_email_bytes, write_files
from tests.support import read_csv_records


def test_archived_email_only_matches_sidecar_in_same_root(spark, tmp_path):
    emails = {
        f"{day}/emails/a.eml": make_email_bytes(Message_ID=f"<{day}@x>")
        for day in ("mon", "tue", "wed")
    }
    sidecars = {
        "mon/pdfs/a.pdf": make_document_bytes(),
        "tue/pdfs/a.pdf": make_document_bytes(number="BH26.0002"),
    }
    archive_dir = str(tmp_path / "packed")
    output_dir = tmp_path / "out"
    main(
        [
            "pack",
            write_files(tmp_path / "in", emails | sidecars),
            archive_dir,
            "--roots",
            "*",
        ]
    )
    main(["process", archive_dir, str(output_dir), "--archive", "--documents", "json"])
    log_rows = sorted(
        (row["message_id"], row["so_number"])
        for row in read_csv_records(output_dir / "email_log.csv")
    )
    assert log_rows == [("mon@x", "BH26.0001"), ("tue@x", "BH26.0002"), ("wed@x", "")]


def test_read_archive_rejects_non_archive_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No archive"):
        read_archive(spark, str(tmp_path))
