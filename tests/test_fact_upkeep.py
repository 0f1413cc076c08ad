"""Tests for appending facts incrementally instead of rebuilding monthly partitions. All orders are synthetic."""

import pytest

from ordermill.rules import RUN_AT, Month
from ordermill.warehouse import facts
from ordermill.warehouse.fact_status import read_fresh_months
from ordermill.warehouse.loader import load_batch
from ordermill.warehouse.store import Warehouse
from tests.samples import make_single_line_orders
from tests.support import get_file_mtimes, table

FEBRUARY, MARCH = Month(2026, 2), Month(2026, 3)


def load(
    warehouse: Warehouse,
    order_number: str,
    tax_code: str = "7",
    product: str = "P1",
    **options,
) -> int:
    """Load a single-line order dated in March and return the number of fact rows inserted."""
    batch = make_single_line_orders(warehouse.spark, (order_number, tax_code, product))
    return load_batch(warehouse, batch, RUN_AT, **options).fact_rows_inserted


def test_month_partition_is_rebuilt_once_then_appended_to_then_compacted(
    warehouse, monkeypatch
):
    monkeypatch.setattr(facts, "_APPENDS_BEFORE_COMPACTION", 1)
    march_partition = (
        f"{warehouse.root.path}/fact_sales.parquet/fiscal_year=2026/fiscal_month=3"
    )
    assert load(warehouse, "A") == 2
    rebuilt_mtimes = get_file_mtimes(march_partition)
    assert (
        load(warehouse, "B") == 1
        and rebuilt_mtimes.items() < get_file_mtimes(march_partition).items()
    )
    assert (
        load(warehouse, "C") == 4
        and not rebuilt_mtimes.keys() & get_file_mtimes(march_partition).keys()
    )
    assert read_fresh_months(warehouse) == {MARCH: 0}
    assert facts.find_stale_fact_months(warehouse).filter("fiscal_month = 3").isEmpty()


def test_large_load_appends_facts_without_materializing_them(warehouse, monkeypatch):
    facts.rebuild_facts(warehouse)
    monkeypatch.setattr(facts, "_MIN_ORDERS_PER_FILE", 0)
    monkeypatch.delattr(facts, "pin_counted")
    assert load(warehouse, "A") == 1
    assert read_fresh_months(warehouse) == {FEBRUARY: 0, MARCH: 1}
    assert load(warehouse, "B", product="") == 0
    assert facts.find_stale_fact_months(warehouse).isEmpty()


def test_write_without_fact_refresh_invalidates_fresh_months(spark, warehouse):
    facts.rebuild_facts(warehouse)
    assert read_fresh_months(warehouse) == {FEBRUARY: 0, MARCH: 0}
    load(warehouse, "A", fact_months=[FEBRUARY])
    assert read_fresh_months(warehouse) == {FEBRUARY: 0}
    warehouse.append("dealer", table(spark, "dealer", "customer_code", ("?",)))
    assert read_fresh_months(warehouse) == {}


def test_backfills_facts_for_late_arriving_dealer_or_product(spark, warehouse):
    orders_df = table(
        spark, "sales_order", "order_id customer_code", (1, "KH-NEW-100000")
    )
    warehouse.append("sales_order", orders_df.replace(3, 1, "fiscal_month"))
    warehouse.append(
        "order_line",
        table(spark, "order_line", "order_id product_code", (1, "P1"), (5, "NEW")),
    )
    facts.rebuild_facts(warehouse)
    assert load(warehouse, "A", "unseen", "NEW") == 4
    assert facts.find_stale_fact_months(warehouse).isEmpty()


class CrashAfterFactAppendWarehouse(Warehouse):
    """Warehouse that crashes after a fact append, leaving duplicates in the Hadoop committer's temp directory."""

    def append(self, name, df):
        super().append(name, df)
        if name == "fact_sales":
            task_dir = (
                f"{self.root.path}/fact_sales.parquet/_temporary/0/task_1_0001_m_000000"
            )
            df.write.parquet(task_dir, partitionBy=["fiscal_year", "fiscal_month"])
            raise InterruptedError


def test_facts_match_full_rebuild_after_crash_during_append(spark, warehouse):
    facts.rebuild_facts(warehouse)
    with pytest.raises(InterruptedError):
        load(CrashAfterFactAppendWarehouse(spark, warehouse.root.path), "A")
    assert load(warehouse, "B") == 1
    assert (
        warehouse.read("fact_sales").count() == 4
        and facts.find_stale_fact_months(warehouse).isEmpty()
    )
