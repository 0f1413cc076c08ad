"""Tests for large source folders, multiple input roots and the folder watcher. All emails are synthetic."""

import os
import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.plans.process import process_orders
from tests.samples import make_document_bytes, make_email_bytes, write_files
from tests.support import collect_sorted_rows

MB = 1 << 20


def get_recorded_paths(spark, ledger_dir) -> list[str]:
    files_df = spark.read.schema("path string").parquet(
        str(ledger_dir), recursiveFileLookup=True
    )
    return [path for (path,) in collect_sorted_rows(files_df)]


def test_processes_all_emails_when_input_exceeds_batch_size(spark, tmp_path):
    padding_attachment = ("photo.jpg", "image/jpeg", bytes(220_000))
    order_attachment = ("order.pdf", "application/pdf", make_document_bytes())
    write_files(
        tmp_path,
        {"emails/0.eml": make_email_bytes(order_attachment, padding_attachment)},
    )
    for index in range(1, 600):
        os.link(tmp_path / "emails/0.eml", tmp_path / f"emails/{index}.eml")
    log_df = process_orders(spark, str(tmp_path), str(tmp_path / "out")).email_log
    assert collect_sorted_rows(
        log_df.groupBy("processing_status").agg(F.count_distinct("path"))
    ) == [("OK", 600)]
