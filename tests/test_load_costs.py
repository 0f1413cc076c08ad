"""Read, write and shuffle costs of incremental loads and full-history jobs on the sample warehouse."""

import shutil
from datetime import date
from functools import partial

import pytest

from ordermill.operators import joins
from ordermill.rules import RUN_AT
from ordermill.sources.tables import read_table
from ordermill.warehouse import store
from ordermill.warehouse.batch import Batch
from ordermill.warehouse.facts import (
    FACT_SOURCES,
    build_fact_sales,
    rebuild_facts,
    refresh_fact_months,
    find_stale_fact_months,
)
from ordermill.warehouse.loader import load_batch
from ordermill.warehouse.maintenance import (
    compact_order_lines,
    find_drifted_order_totals,
)
from ordermill.warehouse.store import Warehouse
from ordermill.warehouse.withdrawal import withdraw_load
from tests.metrics import measuring
from tests.samples import make_single_line_orders
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows, table


@pytest.fixture(scope="module")
def history_dir(spark, data_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("history"))
    rebuild_facts(
        Warehouse.create(
            spark, root, partial(read_table, spark, data_dir), line_buckets=5
        )
    )
    return root


@pytest.fixture
def history(spark, history_dir, tmp_path) -> Warehouse:
    return Warehouse(spark, shutil.copytree(history_dir, tmp_path / "it's [moved]"))


def find_drifted_totals(warehouse: Warehouse):
    return find_drifted_order_totals(
        warehouse.read("sales_order"), warehouse.read("order_line")
    )


def test_small_load_with_old_order_reads_and_writes_few_rows(spark, history):
    orders = history.read("sales_order")
    oldest_so_number, order_count = orders.selectExpr(
        "min(so_number)", "count(*)"
    ).first()
    headers = [
        (oldest_so_number, "1", date(2025, 1, 2)),
        ("BH26.999999", "made-up", date(2026, 2, 2)),
    ]
    batch = Batch.from_exports(
        table(spark, "stage_so", "so_number customer_tax_code order_date", *headers),
        table(
            spark,
            "stage_ol",
            "so_number product_code",
            *[("BH26.999999", "made-up")] * 3
        ),
        table(
            spark,
            "stage_log",
            "message_id",
            ("0@made-up.example",),
            ("z@made-up.example",),
        ),
    )
    with measuring(spark) as metrics:
        stats = load_batch(history, batch, RUN_AT)
    assert (stats.orders_inserted, stats.orders_skipped, stats.fact_rows_inserted) == (
        1,
        1,
        3,
    )
    assert metrics.rows_written < 30
    # Repeated scans of the master tables dominate reads. A full order_line scan would add eight rows per order.
    assert metrics.rows_read < 3 * order_count
    assert find_stale_fact_months(history).isEmpty()


def test_bucketed_join_to_orders_does_not_shuffle_lines(
    spark, data_dir, history, as_on_a_cluster
):
    line_count = history.read("order_line").count()
    with measuring(spark) as metrics:
        drifted_totals = collect_sorted_rows(find_drifted_totals(history))
    assert metrics.rows_shuffled == history.read("sales_order").count() < line_count / 5
    assert_same_rows(find_drifted_totals(Warehouse(spark, data_dir)), drifted_totals)

    plan = get_final_plan(build_fact_sales(*map(history.read, FACT_SOURCES)))
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning(order_id") == 1
    )


def test_fact_build_shuffles_lines_only_when_products_exceed_broadcast_limit(
    spark, history, as_on_a_cluster, monkeypatch
):
    def build_and_measure() -> tuple[list[tuple], int]:
        with measuring(spark) as metrics:
            facts = collect_sorted_rows(
                build_fact_sales(*map(history.read, FACT_SOURCES))
            )
        return facts, metrics.rows_shuffled

    facts, rows_shuffled = build_and_measure()
    assert (
        rows_shuffled
        <= 2 * sum(history.read(name).count() for name in FACT_SOURCES[1:])
        < len(facts)
    )

    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 10)
    facts_no_broadcast, rows_shuffled_no_broadcast = build_and_measure()
    assert (
        facts_no_broadcast == facts
        and rows_shuffled_no_broadcast >= rows_shuffled + len(facts)
    )


def test_only_appended_lines_are_shuffled_until_compaction(
    spark, history, as_on_a_cluster
):
    order_count, order_id = (
        history.read("sales_order").selectExpr("count(*)", "min(order_id)").first()
    )
    appended = table(
        spark, "order_line", "line_id order_id", (-1, order_id), (-2, order_id)
    )
    history.append("order_line", appended)
    with measuring(spark) as metrics_before:
        before = collect_sorted_rows(find_drifted_totals(history))
    compact_order_lines(history)
    with measuring(spark) as metrics_after:
        after = collect_sorted_rows(find_drifted_totals(history))
    assert before == after and before[0][0] == order_id
    assert (metrics_before.rows_shuffled, metrics_after.rows_shuffled) == (
        order_count + 2,
        order_count,
    )


def test_fact_writes_avoid_shuffle_regardless_of_month_count(
    spark, history, monkeypatch
):
    fact_count = history.read("fact_sales").count()
    with measuring(spark) as rebuild_metrics:
        rebuild_facts(history)
    monkeypatch.setattr(store, "_OPEN_MONTHS", 3)
    with measuring(spark) as refresh_metrics:
        assert refresh_fact_months(history, history.months("fact_sales")) == fact_count
    assert (
        max(rebuild_metrics.rows_shuffled, refresh_metrics.rows_shuffled)
        < fact_count / 2
    )
    assert find_stale_fact_months(history).isEmpty()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_withdrawal_preserves_bucketing_of_remaining_lines(spark, history):
    lines = collect_sorted_rows(history.read("order_line"))
    bad_load = load_batch(
        history,
        make_single_line_orders(spark, ("BH26.999999", "made-up", "made-up")),
        RUN_AT,
    )
    with measuring(spark) as metrics:
        withdraw_load(history, bad_load.number)
    assert metrics.rows_shuffled < len(lines) / 2
    assert len((history.root / "order_line.parquet").file_sizes()) == 5
    assert (
        collect_sorted_rows(history.read("order_line")) == lines
        and find_stale_fact_months(history).isEmpty()
    )
