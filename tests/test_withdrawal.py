"""Tests for load journal lookups and load withdrawal (rollback). All orders are synthetic."""

from datetime import date

import pytest

from ordermill.cli import main
from ordermill.rules import RUN_AT
from ordermill.warehouse.changes import Change
from ordermill.warehouse.facts import rebuild_facts, find_stale_fact_months
from ordermill.warehouse.loader import load_batch
from ordermill.warehouse.loads import LoadJournal
from ordermill.warehouse.store import Warehouse
from ordermill.warehouse.withdrawal import withdraw_load
from tests.samples import make_single_line_orders
from tests.support import copy_warehouse, get_file_mtimes, collect_sorted_rows

ORDERS_TO_WITHDRAW = [
    ("A", "only", "ONLY"),
    ("B", "shared", "SHARED"),
    ("BH26.9001", "7", "P1"),
]
EXPECTED_REPORT = [
    ("dealer", 1, None, 4, None),
    ("email_log", 3, None, 2, None),
    ("fact_sales", 2, 200, 3, 300),
    ("order_line", 2, 200, 3, 300),
    ("product", 1, None, 2, None),
    ("sales_order", 2, 200, 3, 100),
]


@pytest.fixture(scope="module")
def two_loads_dir(spark, tiny_warehouse_dir, tmp_path_factory) -> str:
    warehouse = copy_warehouse(
        spark, tiny_warehouse_dir, tmp_path_factory.mktemp("loaded")
    )
    rebuild_facts(warehouse)
    first_stats = load_batch(
        warehouse,
        make_single_line_orders(spark, *ORDERS_TO_WITHDRAW, day=date(2026, 1, 5)),
        RUN_AT,
    )
    second_stats = load_batch(
        warehouse,
        make_single_line_orders(
            spark, ("C", "shared", "SHARED"), ORDERS_TO_WITHDRAW[0]
        ),
        RUN_AT,
    )
    assert (first_stats.number, second_stats.number) == (1, 2)
    return warehouse.root.path


@pytest.fixture
def loaded(spark, two_loads_dir, tmp_path) -> Warehouse:
    return copy_warehouse(spark, two_loads_dir, tmp_path)


def test_withdrawal_deletes_only_unreferenced_rows_inserted_by_load(loaded):
    assert collect_sorted_rows(withdraw_load(loaded, 1)) == EXPECTED_REPORT
    assert collect_sorted_rows(loaded.read("sales_order"), "order_id so_number")[
        1:
    ] == [(7, "BH26.9002"), (10, "C")]
    facts = collect_sorted_rows(loaded.read("fact_sales"), "line_id product_code")
    assert facts == [(10, "P1"), (20, "P1"), (23, "SHARED")]
    assert collect_sorted_rows(loaded.read("email_log"), "log_id message_id") == [
        (3, "old"),
        (7, "C"),
    ]
    assert find_stale_fact_months(loaded).isEmpty()

    mtimes = get_file_mtimes(loaded.root.path)
    assert (
        collect_sorted_rows(withdraw_load(loaded, 1)) == EXPECTED_REPORT
        and get_file_mtimes(loaded.root.path) == mtimes
    )
    for invalid_load_number in (0, 3, 4):
        with pytest.raises(ValueError, match="no record of a load"):
            withdraw_load(loaded, invalid_load_number)


class CrashBeforeLogReplaceWarehouse(Warehouse):
    def replace(self, name, df):
        if name == "email_log":
            raise InterruptedError
        super().replace(name, df)


def test_restarted_withdrawal_matches_uninterrupted_run(spark, loaded):
    with pytest.raises(InterruptedError):
        withdraw_load(CrashBeforeLogReplaceWarehouse(spark, loaded.root.path), 1)
    assert collect_sorted_rows(withdraw_load(loaded, 1)) == EXPECTED_REPORT


def test_withdrawn_batch_can_be_reloaded_with_new_ids(spark, loaded):
    main(["withdraw", "2", "--warehouse", loaded.root.path])
    reload_stats = load_batch(
        loaded, make_single_line_orders(spark, ("C", "third", "P1")), RUN_AT
    )
    assert (reload_stats.orders_inserted, reload_stats.email_logs_inserted) == (1, 1)
    latest_fact = collect_sorted_rows(
        loaded.read("fact_sales"), "order_id line_id customer_code"
    )[-1]
    assert latest_fact == (11, 24, "KH-NEW-100002")
    history_df = LoadJournal(loaded).loads_of_order("C")
    assert collect_sorted_rows(history_df, "load_number state withdrawn_by") == [
        (2, "WITHDRAWN", 3),
        (4, "LOADED", None),
    ]


def test_journal_reports_insert_statistics_per_load(
    spark, two_loads_dir, tmp_path, capsys
):
    warehouse = copy_warehouse(spark, two_loads_dir, tmp_path / "_changes/7 [x]")
    january = date(2026, 1, 5)
    march = date(2026, 3, 2)
    assert collect_sorted_rows(LoadJournal(warehouse).loads()) == [
        (1, "LOADED", None, RUN_AT, 2, 2, 2, 2, 3, 0, 200, january, january),
        (2, "LOADED", None, RUN_AT, 0, 0, 1, 1, 1, 0, 100, march, march),
    ]
    main(["loads", "--warehouse", warehouse.root.path, "--order", "A"])
    stdout = capsys.readouterr().out
    assert str(january) in stdout and str(march) not in stdout


def test_journal_excludes_uncommitted_withdrawal(loaded, monkeypatch):
    monkeypatch.setattr(Change, "commit", lambda *_: 0)
    withdraw_load(loaded, 1)
    assert (
        collect_sorted_rows(LoadJournal(loaded).loads(), "state withdrawn_by")
        == [("LOADED", None)] * 2
    )


def test_journal_starts_empty_and_marks_interrupted_load_as_stopped(
    spark, warehouse, monkeypatch
):
    assert collect_sorted_rows(LoadJournal(warehouse).loads()) == []
    monkeypatch.setattr(Change, "_apply", lambda *_, **__: 0)
    load_batch(warehouse, make_single_line_orders(spark, *ORDERS_TO_WITHDRAW), RUN_AT)
    assert collect_sorted_rows(
        LoadJournal(warehouse).loads(), "load_number state orders"
    ) == [(1, "STOPPED", 2)]
