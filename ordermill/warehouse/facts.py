"""The sales fact table: order lines denormalized with calendar, dealer, geography and product attributes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.dates import in_months, iso_week
from ordermill.operators.joins import broadcast_if_small, filter_by_keys
from ordermill.rules import Month
from ordermill.schemas import FISCAL_MONTH_COLUMNS, FISCAL_PERIOD, TABLES
from ordermill.storage import pin_counted
from ordermill.warehouse.fact_status import read_fresh_months, record_fresh_months
from ordermill.warehouse.store import Warehouse, with_concurrent_writers

FACT_SOURCES = (
    "order_line",
    "sales_order",
    "product",
    "product_line",
    "dealer",
    "province",
)

# Each append creates a small file, and a rebuild compacts them. Larger months are compacted less often,
# which caps the amortized cost per append at this many bytes regardless of partition size.
_APPENDS_BEFORE_COMPACTION = 32
_COMPACTED_BYTES_PER_APPEND = 8 << 20
# Rebalance a load's facts by month if the output files would otherwise average fewer orders than this.
_MIN_ORDERS_PER_FILE = 1_000


def build_fact_sales(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    product_line: DataFrame,
    dealer: DataFrame,
    province: DataFrame,
) -> DataFrame:
    """Build one fact row per line whose order and product exist. Other unmatched dimensions yield nulls.

    The joins avoid shuffling the lines, by far the largest table, when they are bucketed by order:
    dealers and provinces are joined to the orders first, and products are broadcast. Products are counted
    eagerly, and a shuffle join is used only if there are too many to broadcast.
    """
    orders = (
        sales_order.selectExpr(
            "order_id", "order_date", *FISCAL_PERIOD, "customer_code AS ordered_by"
        )
        .withColumn("week_of_year", iso_week("order_date"))
        .join(
            dealer.join(province, "province_id", "left"),
            F.expr("ordered_by = customer_code"),
            "left",
        )
    )
    product_dim = product.join(product_line, "line_id", "left").withColumnRenamed(
        "line_id", "line_id_fk"
    )
    return (
        order_line.join(orders, "order_id")
        .join(broadcast_if_small(product_dim, product.count()), "product_code")
        .selectExpr(*TABLES["fact_sales"])
    )


def get_order_months(orders: DataFrame) -> list[Month]:
    """Return the distinct fiscal months of the given orders."""
    return [
        Month(*month)
        for month in orders.select(*FISCAL_MONTH_COLUMNS).distinct().collect()
    ]


def find_months_with_products(warehouse: Warehouse, products: DataFrame) -> list[Month]:
    """Return the fiscal months of stored orders that contain any of the given ``product_code`` values."""
    lines = filter_by_keys(warehouse.read("order_line"), products, "product_code")
    order_ids, order_count = pin_counted(lines.select("order_id").distinct())
    orders = warehouse.read("sales_order").join(
        broadcast_if_small(order_ids, order_count), "order_id", "left_semi"
    )
    return get_order_months(orders) if order_count else []


def rebuild_facts(warehouse: Warehouse) -> None:
    """Rebuild and overwrite the entire fact table."""
    warehouse.replace("fact_sales", build_fact_sales(*_read_fact_sources(warehouse)))
    record_fresh_months(warehouse, dict.fromkeys(warehouse.months("fact_sales"), 0))


def refresh_fact_months(warehouse: Warehouse, months: Collection[Month]) -> int:
    """Rebuild the given fact months from all their stored orders and return the number of rows written."""
    return update_facts(warehouse, read_fresh_months(warehouse), months)


def update_facts(
    warehouse: Warehouse,
    fresh_months: dict[Month, int],
    changed_months: Collection[Month],
    append_only_months: Collection[Month] = (),
    orders_after: int = 0,
) -> int:
    """Update the fact table after a change to its sources and return the number of rows written.

    ``fresh_months`` is the result of ``read_fresh_months`` before the change. ``changed_months`` are
    rebuilt. ``append_only_months`` have only received orders with IDs above ``orders_after``, so their
    facts are appended incrementally, unless the month wasn't known to be fresh or is due for compaction.
    """
    incremental_months = {
        month: fresh_months[month] + 1
        for month in set(append_only_months)
        .intersection(fresh_months)
        .difference(changed_months)
        if not _is_due_for_compaction(warehouse, month, fresh_months[month])
    }
    rebuild_months = sorted(
        {*changed_months, *append_only_months}.difference(incremental_months)
    )
    rows_written = 0
    if rebuild_months:
        rows_written += warehouse.replace_months(
            "fact_sales",
            _build_facts_for_orders(warehouse, in_months(rebuild_months)),
            rebuild_months,
        )
    if incremental_months:
        rows_written += _append_facts(warehouse, incremental_months, orders_after)
    record_fresh_months(
        warehouse, fresh_months | incremental_months | dict.fromkeys(rebuild_months, 0)
    )
    return rows_written


def find_stale_fact_months(warehouse: Warehouse) -> DataFrame:
    """Return the months whose facts differ from a full rebuild, with stored and expected row counts.

    Late-arriving orders and master data corrections can both make a month stale. Each side is aggregated
    to a row count and a checksum per month, so no fact rows are shuffled or written.
    """
    checksum = f"xxhash64({', '.join(TABLES['fact_sales'])}) AS checksum"
    stored = warehouse.read("fact_sales").selectExpr(
        *FISCAL_MONTH_COLUMNS, checksum, "true AS is_stored"
    )
    expected = build_fact_sales(*_read_fact_sources(warehouse)).selectExpr(
        *FISCAL_MONTH_COLUMNS, checksum, "false"
    )
    return (
        stored.union(expected)
        .groupBy(*FISCAL_MONTH_COLUMNS)
        .agg(
            F.expr("count_if(is_stored) AS stored_rows"),
            F.expr("count_if(NOT is_stored) AS due_rows"),
            F.expr("bit_xor(checksum) AS difference"),
        )
        .filter("stored_rows <> due_rows OR difference <> 0")
        .drop("difference")
    )


def _append_facts(
    warehouse: Warehouse, months: Collection[Month], orders_after: int
) -> int:
    is_new = in_months(months) & (F.col("order_id") > orders_after)
    facts = _build_facts_for_orders(warehouse, is_new)
    order_count = warehouse.read("sales_order").filter(is_new).count()
    task_count = (
        warehouse.layout().get("line_buckets")
        or warehouse.spark.sparkContext.defaultParallelism
    )
    if order_count < _MIN_ORDERS_PER_FILE * task_count * len(months):
        facts, row_count = pin_counted(facts)
        warehouse.append("fact_sales", facts.hint("rebalance", *FISCAL_MONTH_COLUMNS))
        return row_count
    observation = Observation()
    warehouse.append(
        "fact_sales",
        with_concurrent_writers(facts).observe(observation, F.expr("count(*) AS rows")),
    )
    return observation.get["rows"]


def _is_due_for_compaction(
    warehouse: Warehouse, month: Month, append_count: int
) -> bool:
    budget_bytes = (
        append_count + 1 - _APPENDS_BEFORE_COMPACTION
    ) * _COMPACTED_BYTES_PER_APPEND
    return budget_bytes > 0 and budget_bytes > warehouse.month_bytes(
        "fact_sales", month
    )


def _build_facts_for_orders(warehouse: Warehouse, order_filter: Column) -> DataFrame:
    lines, orders, *dimensions = _read_fact_sources(warehouse)
    orders = orders.filter(order_filter)
    # Lines have no date column, but IDs increase over time, so an ID range filter prunes old row groups.
    min_id, max_id = orders.selectExpr(
        "nvl(min(order_id), 1)", "nvl(max(order_id), 0)"
    ).first()
    lines = lines.filter(f"order_id >= {min_id} AND order_id <= {max_id}")
    return build_fact_sales(lines, orders, *dimensions)


def _read_fact_sources(warehouse: Warehouse) -> list[DataFrame]:
    """Read the ``FACT_SOURCES`` tables.

    If ``product_group`` exists, group codes and names come from it, and unmatched groups become null.
    """
    tables = {name: warehouse.read(name) for name in FACT_SOURCES}
    if warehouse.has("product_group"):
        product_lines = tables["product_line"].selectExpr(
            "line_id", "line_name", "group_code AS named"
        )
        groups = warehouse.read("product_group")
        tables["product_line"] = product_lines.join(
            groups, F.expr("named = group_code"), "left"
        ).drop("named")
    return list(tables.values())
