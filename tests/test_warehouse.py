"""Tests for loads, crash recovery, the fact table and data corrections, using a small synthetic warehouse."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.plans.load import load_warehouse
from ordermill.rules import CLOSING_MONTH, RUN_AT, Month
from ordermill.warehouse import maintenance
from ordermill.warehouse.additions import assign_line_ids
from ordermill.warehouse.batch import Batch, prepare_staged_lines
from ordermill.warehouse.facts import (
    rebuild_facts,
    refresh_fact_months,
    find_stale_fact_months,
)
from ordermill.warehouse.loader import UnloadableBatchError, load_batch
from ordermill.warehouse.status import compute_control_totals
from ordermill.warehouse.store import Warehouse, WarehouseCopy
from tests.failures import losing_executors
from tests.samples import make_decoded_email, line, order_docs
from tests.support import get_file_mtimes, collect_sorted_rows, table

# Expected control totals after loading the ``exports`` batch into the test warehouse once.
TOTALS_AFTER_LOAD = [
    ("dealer", 5, 5, None),
    ("email_log", 2, 2, None),
    ("fact_sales", 3, 3, 300),
    ("order_line", 6, 6, 600),
    ("product", 2, 2, None),
    ("sales_order", 6, 6, 418),
]


@pytest.fixture(scope="module")
def exports(spark) -> Batch:
    march = date(2026, 3, 2)
    january = date(2026, 1, 5)
    orders = [
        ("A", " 10000001 ", "known", march, 9),
        ("B", "9", "b", january, 9),
        ("C", "9", "", march, 9),
        ("D", "10", "d", march, 9),
        ("BH26.9002", "55", "stored", march, 9),
        ("TWICE", "56", "x", march, 9),
        ("TWICE", "56", "y", march, 9),
        ("UNTAXED", "\t", "z", march, 9),
    ]
    lines = [
        ("A", 2, "NEW", "second", "1.5"),
        ("A", 1, "NEW", "first", "1.5"),
        ("A", 3, "", "no code", 1),
        ("B", 1, "P1", "", 1),
        ("TWICE", 1, "DROPPED", "", 1),
        ("ORPHAN", 1, "DROPPED", "", 1),
    ]
    early, late = (datetime(2026, 3, day, tzinfo=UTC) for day in (1, 2))
    log_rows = [
        ("old", "", early, "PARSE_ERROR"),
        ("new", "a", late, "OK"),
        ("new", "", early, "PARSE_ERROR"),
    ]
    order_columns = "so_number customer_tax_code customer_name order_date total_amount"
    return Batch.from_exports(
        table(spark, "stage_so", order_columns, *orders),
        table(
            spark,
            "stage_ol",
            "so_number line_no product_code product_name quantity",
            *lines,
        ),
        table(
            spark,
            "stage_log",
            "message_id from_address received_at processing_status",
            *log_rows,
        ),
    )


def load(warehouse: Warehouse, batch: Batch):
    return load_batch(
        warehouse, batch, RUN_AT, fact_months=[CLOSING_MONTH], set_aside=True
    )


def test_load_inserts_new_records_and_is_idempotent(
    warehouse, exports, as_on_a_cluster
):
    first_stats = load(warehouse, exports)
    assert list(first_stats.counters().values()) == [2, 1, 4, 1, 3, 4, 1, 2, 3]
    assert collect_sorted_rows(
        warehouse.read("dealer").filter("customer_name IS NOT NULL")
    ) == [
        ("KH-NEW-100000", "d", "10", None, None),
        ("KH-NEW-100001", "b", "9", None, None),
    ]
    assert collect_sorted_rows(warehouse.read("product"))[0] == (
        "NEW",
        "first",
        None,
        None,
        "Chiếc",
        False,
    )
    order_columns = "order_id so_number customer_code total_amount total_quantity line_count fiscal_month"
    assert collect_sorted_rows(warehouse.read("sales_order"), order_columns)[2:] == [
        (8, "A", "KH-00002", 300, 3, 3, 3),
        (9, "B", "KH-NEW-100001", 100, 1, 1, 1),
        (10, "C", "KH-NEW-100001", 9, 0, 0, 3),
        (11, "D", "KH-NEW-100000", 9, 0, 0, 3),
    ]
    new_lines = collect_sorted_rows(
        warehouse.read("order_line"), "line_id order_id product_code"
    )[2:]
    assert [row[0] for row in new_lines] == [21, 22, 23, 24]
    sorted_lines = sorted((row[1:] for row in new_lines), key=lambda row: row[0])
    assert sorted_lines == [(8, "NEW"), (8, "NEW"), (8, None), (9, "P1")]
    assert collect_sorted_rows(
        warehouse.read("email_log"),
        "log_id from_address processing_status processed_at",
    ) == [
        (3, None, "OK", None),
        (4, None, "PARSE_ERROR", RUN_AT),
    ]

    second_stats = load(warehouse, exports)
    assert list(second_stats.counters().values()) == [0, 0, 0, 5, 3, 0, 0, 3, 3]
    assert collect_sorted_rows(compute_control_totals(warehouse)) == TOTALS_AFTER_LOAD
    assert collect_sorted_rows(warehouse.read("set_aside"), "so_number reason") == [
        ("TWICE", "REPEATED"),
        ("TWICE", "REPEATED"),
        ("UNTAXED", "NO_TAX_CODE"),
    ]


def test_invalid_batch_is_rejected_before_any_write(warehouse, exports):
    mtimes_before = get_file_mtimes(warehouse.root.path)
    with pytest.raises(UnloadableBatchError, match="'REPEATED': 2, 'NO_TAX_CODE': 1"):
        load_batch(warehouse, exports, RUN_AT)
    assert get_file_mtimes(warehouse.root.path) == mtimes_before


def test_load_rejects_uninitialized_warehouse(spark, tmp_path, exports):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        load(Warehouse(spark, str(tmp_path)), exports)


class CrashDuringLineAppendWarehouse(Warehouse):
    def append(self, name, df):
        if name != "order_line":
            return super().append(name, df)
        super().append(name, df.filter("line_id % 2 = 0"))
        raise InterruptedError


class CrashBeforeCommitWarehouse(Warehouse):
    """Simulate a crash before job commit, leaving task output in the Hadoop output committer's temporary directory."""

    def append(self, name, df):
        if name != "order_line":
            return super().append(name, df)
        df.write.parquet(
            f"{self.root.path}/order_line.parquet/_temporary/0/task_1_0001_m_000000"
        )
        raise InterruptedError


class CrashDuringStagingWarehouse(Warehouse):
    def read(self, name):
        if name == "product":
            raise InterruptedError
        return super().read(name)


@pytest.mark.parametrize(
    "crashing",
    [
        CrashDuringLineAppendWarehouse,
        CrashBeforeCommitWarehouse,
        CrashDuringStagingWarehouse,
    ],
)
def test_restarted_load_matches_uninterrupted_run(spark, warehouse, exports, crashing):
    with pytest.raises(InterruptedError):
        load(crashing(spark, warehouse.root.path), exports)
    load(warehouse, exports)
    assert collect_sorted_rows(compute_control_totals(warehouse)) == TOTALS_AFTER_LOAD


def test_emails_are_loaded_in_arrival_order_with_half_up_rounding(spark, warehouse):
    half_cent_line = line(9, "NEW", "1,995", "0,005", "0,005", name="z first")
    docs_df = order_docs(
        spark,
        make_decoded_email(
            "b",
            line(1, "NEW", name="a third"),
            number="BH26.0001",
            name="A",
            tax="33333333",
        ),
        make_decoded_email(
            "a",
            half_cent_line,
            half_cent_line,
            number="BH26.0002",
            name="Z",
            tax="33333333",
            day="05/01/2026",
        ),
        make_decoded_email(
            "c", line(quantity="1" + "0" * 9, price="0", amount="0"), number="BH26.0003"
        ),
        make_decoded_email("d", number="BH26.0004", name="LỮ HẠC"),
    )
    load_warehouse(warehouse, docs_df)
    assert collect_sorted_rows(
        warehouse.read("dealer").filter("tax_code = '33333333'"), "customer_name"
    ) == [("Z",)]
    assert collect_sorted_rows(
        warehouse.read("product").filter("NOT is_active"), "product_name"
    ) == [("z first",)]
    assert collect_sorted_rows(
        warehouse.read("sales_order"), "order_id so_number total_amount total_quantity"
    )[2:] == [
        (8, "BH26.0002", Decimal("0.02"), 4),
        (9, "BH26.0001", 3000, 2),
    ]
    assert collect_sorted_rows(warehouse.read("set_aside"), "order_key reason") == [
        ("emails/c.eml", "TOO_LARGE")
    ]
    assert collect_sorted_rows(warehouse.read("fact_sales"), "fiscal_month") == [
        (1,),
        (1,),
        (3,),
        (3,),
    ]
    assert warehouse.read("email_log").count() == 5


def staged(
    spark, orders: list[tuple], lines: list[tuple] = (), message: str = "m"
) -> Batch:
    return Batch.from_exports(
        table(spark, "stage_so", "so_number customer_tax_code", *orders),
        table(spark, "stage_ol", "so_number product_code quantity line_total", *lines),
        table(spark, "stage_log", "message_id", (message,)),
    )


def test_ids_stay_unique_after_external_append_between_loads(spark, warehouse):
    load(warehouse, staged(spark, [("A", "7")], [("A", "P1", 1, 1)]))
    warehouse.append(
        "sales_order", table(spark, "sales_order", "order_id so_number", (9, "OUTSIDE"))
    )
    warehouse.append(
        "order_line",
        table(spark, "order_line", "line_id order_id product_code", (22, 9, "P1")),
    )
    warehouse.append(
        "email_log", table(spark, "email_log", "log_id message_id", (5, "outside"))
    )
    load(warehouse, staged(spark, [("B", "7")], [("B", "P1", 1, 1)], message="n"))
    assert collect_sorted_rows(warehouse.read("sales_order"), "order_id") == list(
        zip([5, 7, 8, 9, 10])
    )
    assert collect_sorted_rows(warehouse.read("fact_sales"), "line_id") == list(
        zip([20, 21, 22, 23])
    )
    assert collect_sorted_rows(warehouse.read("email_log"), "log_id") == list(
        zip([3, 4, 5, 6])
    )


def test_email_order_is_quarantined_only_if_exact_totals_overflow(spark, warehouse):
    max_line = line(
        quantity="1", price="9.999.999.999.999,99", amount="9.999.999.999.999,99"
    )
    half_cent_line = line(2, quantity="1", price="0,005", amount="0,005")
    at_limit = make_decoded_email("a", max_line)
    over_limit = make_decoded_email("b", max_line, half_cent_line, number="BH26.0002")
    load_warehouse(warehouse, order_docs(spark, at_limit, over_limit))
    assert collect_sorted_rows(warehouse.read("sales_order"), "total_amount")[2:] == [
        (Decimal("9999999999999.99"),)
    ]
    assert collect_sorted_rows(warehouse.read("set_aside"), "so_number reason") == [
        ("BH26.0002", "TOO_LARGE")
    ]


def test_staged_orders_keep_stated_totals_on_overflow_and_duplicates_are_quarantined(
    spark, warehouse, caplog
):
    orders = [
        ("AMOUNT", "1"),
        ("QUANTITY", "2"),
        ("SOUND", "7"),
        ("TWIN", "3"),
        ("TWIN", "3"),
    ]
    lines = [("AMOUNT", "X", 1, 9 * 10**12)] * 2 + [
        ("QUANTITY", "Y", 99_999_999, 1)
    ] * 22
    batch = staged(spark, orders, [*lines, ("SOUND", "P1", 1, "9999999999999.99")])
    assert [load(warehouse, batch).orders_dropped for _ in range(2)] == [2, 2]
    assert (
        collect_sorted_rows(warehouse.read("set_aside"), "so_number reason")
        == [("TWIN", "REPEATED")] * 2
    )
    assert collect_sorted_rows(
        warehouse.read("sales_order"), "order_id total_amount total_quantity line_count"
    )[2:] == [
        (8, 0, 0, 0),
        (9, 0, 0, 0),
        (10, Decimal("9999999999999.99"), 1, 1),
    ]
    assert [
        warehouse.read(name).count() for name in ("order_line", "dealer", "product")
    ] == [27, 5, 3]
    assert caplog.text.count("2 orders keep their stated totals") == 1


def test_load_writes_master_data_then_headers_then_lines(spark, warehouse, exports):
    tables_written_before = {}

    class WriteOrderRecordingWarehouse(Warehouse):
        def append(self, name, df):
            written_tables = set(tables_written_before)
            super().append(name, df)
            tables_written_before[name] = written_tables

    load(WriteOrderRecordingWarehouse(spark, warehouse.root.path), exports)
    assert {"dealer", "product"} <= tables_written_before["sales_order"]
    assert "sales_order" in tables_written_before["order_line"]


def test_line_id_assignment_distributes_identical_rows_across_partitions(
    spark, as_on_a_cluster
):
    lines_df = prepare_staged_lines(
        table(spark, "stage_ol", "so_number", *[("A",)] * 3_000)
    )
    numbered_df = assign_line_ids(lines_df, 0)
    assert collect_sorted_rows(numbered_df, "line_id") == list(zip(range(1, 3_001)))
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_fact_refresh_overwrites_only_requested_month_partitions(warehouse):
    rebuild_facts(warehouse)
    fact_columns = "fiscal_month line_id customer_code"
    assert collect_sorted_rows(warehouse.read("fact_sales"), fact_columns) == [
        (2, 10, "KH-00001"),
        (3, 20, None),
    ]
    february_partition = (
        f"{warehouse.root.path}/fact_sales.parquet/fiscal_year=2026/fiscal_month=2"
    )
    mtimes_before = get_file_mtimes(february_partition)
    stale_df = warehouse.read("fact_sales").withColumn(
        "fiscal_month", F.col("fiscal_month") + 1
    )
    warehouse.append("fact_sales", stale_df)

    assert refresh_fact_months(warehouse, [Month(2026, 4)]) == 0
    for _ in range(2):
        assert refresh_fact_months(warehouse, [Month(2026, 3)]) == 1
    assert collect_sorted_rows(warehouse.read("fact_sales"), fact_columns) == [
        (2, 10, "KH-00001"),
        (3, 20, None),
    ]
    assert mtimes_before and get_file_mtimes(february_partition) == mtimes_before


def test_fact_month_is_stale_when_rows_are_missing_or_dimension_names_change(
    spark, warehouse
):
    refresh_fact_months(warehouse, [Month(2026, 2)])
    assert collect_sorted_rows(find_stale_fact_months(warehouse)) == [(2026, 3, 0, 1)]
    warehouse.replace(
        "dealer",
        table(spark, "dealer", "customer_code customer_name", ("KH-00001", "Mới")),
    )
    assert collect_sorted_rows(find_stale_fact_months(warehouse)) == [
        (2026, 2, 1, 1),
        (2026, 3, 0, 1),
    ]


def test_recompute_order_totals_corrects_mismatches_and_is_idempotent(spark, warehouse):
    warehouse.append(
        "sales_order",
        table(spark, "sales_order", "order_id line_count", (8, 4), (9, 0)),
    )
    unchanged_columns = "order_id so_number order_date customer_code fiscal_month"
    rows_before = collect_sorted_rows(warehouse.read("sales_order"), unchanged_columns)
    assert collect_sorted_rows(
        maintenance.recompute_order_totals(warehouse), "order_id"
    ) == [(5,), (7,), (8,)]
    totals = collect_sorted_rows(
        warehouse.read("sales_order"), "order_id total_amount total_quantity line_count"
    )
    assert totals == [(5, 100, 1, 1), (7, 100, 1, 1), (8, 0, 0, 0), (9, 0, 0, 0)]
    assert (
        collect_sorted_rows(warehouse.read("sales_order"), unchanged_columns)
        == rows_before
    )
    assert maintenance.recompute_order_totals(warehouse).isEmpty()


def test_recompute_order_totals_leaves_header_and_partition_unchanged_on_overflow(
    spark, warehouse, caplog
):
    warehouse.append(
        "order_line",
        table(spark, "order_line", "order_id line_total", *[(5, 9 * 10**12)] * 2),
    )
    february_partition = (
        f"{warehouse.root.path}/sales_order.parquet/fiscal_year=2026/fiscal_month=2"
    )
    mtimes_before = get_file_mtimes(february_partition)
    mismatched_df = maintenance.recompute_order_totals(warehouse)
    assert collect_sorted_rows(mismatched_df, "total_amount corrected") == [
        (100, True),
        (18 * 10**12 + 100, False),
    ]
    totals = collect_sorted_rows(
        warehouse.read("sales_order"), "total_amount total_quantity line_count"
    )
    assert totals == [(0, 0, 0), (100, 1, 1)]
    assert mtimes_before and get_file_mtimes(february_partition) == mtimes_before
    assert "1 headers are left uncorrected" in caplog.text


def test_warehouse_copy_overrides_only_replaced_month_partitions(
    spark, warehouse, tmp_path
):
    copy = WarehouseCopy(spark, str(tmp_path / "copy"), warehouse.root.path)
    copy.replace_months(
        "sales_order", table(spark, "sales_order", "order_id", (70,)), [CLOSING_MONTH]
    )
    assert collect_sorted_rows(copy.read("sales_order"), "order_id") == [(5,), (70,)]


def test_warehouse_copy_updates_are_idempotent_and_do_not_modify_base(
    spark, warehouse, tmp_path
):
    base_mtimes = get_file_mtimes(warehouse.root.path)
    copy = WarehouseCopy(spark, str(tmp_path / "copy"), warehouse.root.path)
    copy.append(
        "product",
        table(spark, "product", "product_code is_active", ("X", False), ("Y", None)),
    )
    # The corrupted product names are synthetic.
    names = ["Xe ■ạp"] * 3 + ["Xe nnp"] * 3 + ["Xe đạp b", "Xe đạp a", None]
    line_rows = [(code, name) for code in ("P1", "X", "Y") for name in names]
    lines_df = table(spark, "stage_ol", "product_code product_name", *line_rows)
    log_df = table(spark, "stage_log", "message_id", ("old",), ("new",))

    assert collect_sorted_rows(
        maintenance.update_placeholder_names(copy, lines_df)
    ) == [("X",)]
    assert maintenance.update_placeholder_names(copy, lines_df).isEmpty()
    assert [maintenance.append_email_log(copy, log_df, RUN_AT) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(copy.read("product"), "product_name") == [
        ("Xe đạp a",),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(copy.read("email_log"), "log_id message_id") == [
        (3, "old"),
        (4, "new"),
    ]
    assert get_file_mtimes(warehouse.root.path) == base_mtimes


def test_load_writes_rows_exactly_once_despite_repeated_executor_loss(
    spark, warehouse, exports
):
    with losing_executors(spark):
        stats = load(warehouse, exports)
    assert list(stats.counters().values()) == [2, 1, 4, 1, 3, 4, 1, 2, 3]
    assert collect_sorted_rows(compute_control_totals(warehouse)) == TOTALS_AFTER_LOAD
