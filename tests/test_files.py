"""Tests for on-disk source folders, CSV exports and scratch storage. The malformed records are synthetic."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from ordermill.plans.process import process_orders
from ordermill.schemas import TABLES
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import read_csv, read_staged_csv, write_csv
from ordermill.storage import (
    materialize_and_clean_shuffle,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    short_lived_folder,
)
from tests.samples import (
    EDGE_CASE_FILES,
    EDGE_CASE_EMAIL_LOG,
    write_files,
)
from tests.support import read_csv_records, get_final_plan, collect_sorted_rows, table

EDGE_CASE_TEXTS = [
    "007",
    "  padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "dos\r\nbreak",
    "old\rbreak",
    "ends\r",
    "#hash",
    "unmapped glyph, \0",
    "null",
    "Ha\N{COMBINING DOT BELOW}c 🚲",
    "x" * 100_000,
]


def test_logs_every_email_regardless_of_file_name_or_size(spark, tmp_path):
    source_dir = write_files(tmp_path / "[in]", EDGE_CASE_FILES)
    log_df = process_orders(spark, source_dir, str(tmp_path / "out")).email_log
    assert (
        collect_sorted_rows(log_df, "path processing_status attachment_name")
        == EDGE_CASE_EMAIL_LOG
    )


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    timestamp = datetime(2026, 3, 1, 1, 2, 3, 456, tzinfo=UTC)
    rows = [(text, timestamp, text) for text in EDGE_CASE_TEXTS]
    columns = "message_id received_at error_message"
    write_csv(
        table(spark, "stage_log", columns, ("old", timestamp, None)),
        str(tmp_path),
        "log",
    )
    write_csv(
        table(spark, "stage_log", columns, *rows, ("empty", timestamp, "")),
        str(tmp_path),
        "log",
    )

    round_trip_df = read_csv(spark, str(tmp_path), "log", TABLES["stage_log"])
    assert collect_sorted_rows(round_trip_df, columns) == sorted(
        [*rows, ("empty", timestamp, None)]
    )
    records = read_csv_records(tmp_path / "log.csv")
    assert sorted(record["error_message"] for record in records) == sorted(
        [*EDGE_CASE_TEXTS, ""]
    )
    assert {datetime.fromisoformat(record["received_at"]) for record in records} == {
        timestamp
    }


def write_exports(folder, order_line: str, line_terminator: str = "\n") -> str:
    records = {
        "sales_order": ("stage_so", "A,,,2026-03-01,,007,Ba,,1.50,1,1"),
        "order_line": ("stage_ol", order_line),
        "email_log": ("stage_log", "m,,2026-03-01T07:00:00+07:00,,A,OK,"),
    }
    for name, (staging_table, record) in records.items():
        text = f"{','.join(TABLES[staging_table])}\n{record}\n"
        (folder / f"{name}.csv").write_text(
            text, encoding="utf-8-sig", newline=line_terminator
        )
    return str(folder)


def test_reads_single_file_csvs_with_bom_and_crlf(spark, tmp_path):
    _, lines_df, log_df = read_staged_csv(
        spark, write_exports(tmp_path, "A,1,P1,Xe,Bo,1.0050,1.5,1.5", "\r\n")
    )
    assert str(lines_df.first().quantity) == "1.01"
    assert collect_sorted_rows(log_df, "received_at error_message") == [
        (datetime(2026, 3, 1, tzinfo=UTC), None)
    ]


@pytest.mark.parametrize(
    "record",
    [
        "A,1,P1,Xe,Bo,two,1,1",
        'A,1,P1,Xe,Bo,"1,5",1,1',
        "A,1,P1,Xe,Bo,1,1",
        "A,1,P1,Xe,Bo,1,1,1,1",
        ",1,P1,Xe,Bo,1,1,1",
    ],
)
def test_malformed_record_raises_error(spark, tmp_path, record):
    with pytest.raises(Exception, match="order_line.csv"):
        read_staged_csv(spark, write_exports(tmp_path, record))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_folder_is_created_in_shared_storage_and_removed_on_exit(spark):
    with short_lived_folder(spark) as folder:
        (folder / "note.json").write_json({"a": 1})
        assert (folder / "note.json").read_json() == {"a": 1}
        assert folder.path.startswith(get_shared_folder(spark).path)
    assert not folder.exists() and get_shared_folder(spark).exists()


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_folder = create_scratch_folder(spark)
    assert (
        outer_folder.exists()
        and create_scratch_folder(spark).exists()
        and not scoped_folder.exists()
    )


def test_materialize_truncates_lineage_and_leaves_config_unchanged(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    parity_counts_df = (
        spark.range(6).selectExpr("id % 2 AS parity").groupBy("parity").count()
    )
    materialized_df, *_ = run_concurrently(
        spark, *[lambda: materialize_and_clean_shuffle(parity_counts_df)] * 4
    )
    assert collect_sorted_rows(materialized_df) == [(0, 3), (1, 3)]
    assert (
        "Exchange" not in get_final_plan(materialized_df)
        and spark.conf.get(config_key) == "false"
    )
