"""End-to-end CLI tests, from a folder of synthetic emails to a report."""

import pytest

from ordermill.cli import main, discover_queries
from ordermill.sources.tables import read_table
from ordermill.streaming.orders import read_stream_output
from tests.samples import (
    EDGE_CASE_FILES,
    EDGE_CASE_EMAIL_LOG,
    make_document_bytes,
    make_email_bytes,
    make_order_email,
    write_files,
)
from tests.support import read_csv_records, collect_sorted_rows, table


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_export_offline_then_load_and_report(spark, tiny_warehouse_dir, tmp_path):
    source_dir = write_files(tmp_path / "in", {"thu/a.eml": make_order_email()})
    output_dir = tmp_path / "out [March]"
    warehouse_dir = tmp_path / "warehouse [March]"
    run("init", tiny_warehouse_dir, "--warehouse", warehouse_dir)
    run(
        "process", source_dir, output_dir, "--documents", "json", "--mail-folder", "thu"
    )
    run("load-staged", output_dir, "--warehouse", warehouse_dir, "--month", "2026-02")
    assert read_table(spark, warehouse_dir, "fact_sales").count() == 2
    run("refresh-facts", "--warehouse", warehouse_dir)
    run("query", "monthly_revenue", warehouse_dir, "--out", output_dir)
    revenue_rows = read_csv_records(output_dir / "monthly_revenue.csv")
    assert sorted(row["revenue"] for row in revenue_rows) == ["100.00", "3100.00"]
    assert read_table(spark, warehouse_dir, "fact_sales").count() == 3
    run("correct", "order-totals", "--warehouse", warehouse_dir)
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, "sales_order"), "total_amount"
    ) == [(100,), (100,), (3000,)]


def test_activate_reads_csv_decisions_and_compact_preserves_lines(
    spark, warehouse, tmp_path
):
    warehouse.append(
        "product_line", table(spark, "product_line", "line_id line_name", (1, "Đua"))
    )
    decisions = {
        "product_decision.csv": "product_code,product_name,line_id\nP1,Xe đạp,1\n".encode()
    }
    run(
        "activate",
        write_files(tmp_path / "staff", decisions),
        "--warehouse",
        warehouse.root.path,
    )
    run("compact", "--warehouse", warehouse.root.path)
    assert (
        collect_sorted_rows(warehouse.read("fact_sales"), "product_name line_name")
        == [("Xe đạp", "Đua")] * 2
    )
    assert collect_sorted_rows(warehouse.read("order_line"), "line_id") == [
        (10,),
        (20,),
    ]


def test_watch_processes_only_new_emails(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_batch = {"emails/a: 1.eml": make_order_email()}
    second_batch = {
        "emails/b.eml": make_email_bytes(),
        "pdfs/b.pdf": make_document_bytes(),
    }
    for files in (first_batch, second_batch):
        run(
            "watch",
            write_files(source_dir, files),
            output_dir,
            "--documents",
            "json",
            "--once",
        )
    log_rows = collect_sorted_rows(
        read_stream_output(spark, str(output_dir), "email_log"),
        "path processing_status batch",
    )
    assert log_rows == [("emails/a: 1.eml", "OK", 0), ("emails/b.eml", "OK", 1)]


def test_watch_can_defer_emails_until_sidecars_arrive(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_batch = {"mon/emails/a.eml": make_email_bytes(), "mon/_SUCCESS": b""}
    second_batch = {"mon/pdfs/a.pdf": make_document_bytes()}
    for files in (first_batch, second_batch):
        options = "--documents", "json", "--roots", "*", "--await-sidecars", "--once"
        run("watch", write_files(source_dir, files), output_dir, *options)
    log_rows = collect_sorted_rows(
        read_stream_output(spark, str(output_dir), "email_log"),
        "path processing_status batch",
    )
    assert log_rows == [("mon/emails/a.eml", "OK", 1)]


def test_watch_logs_every_email_when_optional_master_data_is_unavailable(
    spark, tmp_path
):
    source_dir = write_files(tmp_path / "in [1]", EDGE_CASE_FILES)
    output_dir = tmp_path / "out [1]"
    master_data_options = "--warehouse", tmp_path / "nowhere", "--masters-optional"
    run(
        "watch",
        source_dir,
        output_dir,
        "--documents",
        "json",
        "--once",
        *master_data_options,
    )
    log_df = read_stream_output(spark, str(output_dir), "email_log")
    assert (
        collect_sorted_rows(log_df, "path processing_status attachment_name")
        == EDGE_CASE_EMAIL_LOG
    )


def test_load_option_requires_warehouse():
    with pytest.raises(SystemExit):
        run("process", "in", "out", "--load")


def test_missing_mail_folder_prints_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("process", tmp_path, tmp_path / "out", "--documents", "json")
    assert capsys.readouterr().err.endswith(
        f"The mail folder {tmp_path}/emails doesn't exist\n"
    )


def test_queries_command_lists_builtin_queries_with_descriptions(capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }
