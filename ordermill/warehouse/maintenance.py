"""Maintenance operations run between loads. Unlike loads, these corrections update existing rows."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import in_months
from ordermill.functions.names import is_clean_name
from ordermill.operators.joins import broadcast_if_small, lookup_join
from ordermill.operators.rows import mode_by_key
from ordermill.schemas import (
    FISCAL_MONTH_COLUMNS,
    ORDER_TOTALS,
    TABLES,
    cast_expressions,
)
from ordermill.storage import eager_checkpoint, pin_counted
from ordermill.warehouse.additions import max_id_subquery, build_new_email_logs
from ordermill.warehouse.batch import LOG_CONTENT_ORDER, prepare_staged_log
from ordermill.warehouse.changes import Change, ChangePlan
from ordermill.warehouse.facts import get_order_months
from ordermill.warehouse.screening import TOTALS_IN_RANGE_SQL, aggregate_line_totals
from ordermill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_STORED_TOTAL_COLUMNS = {
    "total_amount": "stored_amount",
    "total_quantity": "stored_quantity",
    "line_count": "stored_line_count",
}


def append_email_log(
    warehouse: Warehouse, stage_log: DataFrame, run_at: datetime
) -> int:
    """Append new rows from an exported log without loading its orders; return the number of rows added."""
    change = Change.begin(warehouse)
    existing_logs = warehouse.read("email_log")
    last_id = max_id_subquery(existing_logs, "log_id")
    new_logs = build_new_email_logs(
        prepare_staged_log(stage_log), existing_logs, LOG_CONTENT_ORDER, run_at, last_id
    )
    inserted_count = change.stage("email_log", new_logs)
    change.commit(ChangePlan(append=["email_log"] if inserted_count else []))
    return inserted_count


def compact_order_lines(warehouse: Warehouse) -> int:
    """Rewrite all order lines so that rows appended by loads are bucketed; return the total row count."""
    change = Change.begin(warehouse)
    change.stage_replacement("order_line", warehouse.read("order_line"))
    change.commit(ChangePlan(replace=["order_line"], covers_facts=True))
    return change.staged("order_line").count()


def find_drifted_order_totals(
    sales_order: DataFrame, order_line: DataFrame
) -> DataFrame:
    """Return orders whose header totals differ from their line totals, with recomputed and stored values.

    ``corrected`` indicates whether all three recomputed totals fit the header's column types.
    """
    mismatch_sql = " OR ".join(
        f"{computed} <> {stored}" for computed, stored in _STORED_TOTAL_COLUMNS.items()
    )
    output_columns = (
        "order_id",
        "so_number",
        *FISCAL_MONTH_COLUMNS,
        *ORDER_TOTALS,
        *_STORED_TOTAL_COLUMNS.values(),
    )
    return (
        sales_order.withColumnsRenamed(_STORED_TOTAL_COLUMNS)
        .join(aggregate_line_totals(order_line, "order_id"), "order_id", "left")
        .fillna(0, list(ORDER_TOTALS))
        .filter(mismatch_sql)
        .selectExpr(*output_columns, f"{TOTALS_IN_RANGE_SQL} AS corrected")
    )


def recompute_order_totals(warehouse: Warehouse) -> DataFrame:
    """Reconcile header totals with their order lines; return the orders that had drifted.

    Only months containing a corrected header are rewritten. If any recomputed total would overflow its
    column, the whole header is left unchanged and a warning is logged.
    """
    change = Change.begin(warehouse)
    orders = warehouse.read("sales_order")
    drifted_orders, drifted_count = pin_counted(
        find_drifted_order_totals(orders, warehouse.read("order_line"))
    )
    if overflow_count := drifted_orders.filter("NOT corrected").count():
        log.warning(
            "%d headers are left uncorrected: their right totals are too large to store",
            overflow_count,
        )
    correctable = drifted_orders.filter("corrected")
    if months := get_order_months(correctable):
        corrections = correctable.selectExpr(
            "order_id", f"struct({', '.join(cast_expressions(ORDER_TOTALS))}) AS fix"
        )
        orders_to_rewrite = orders.filter(in_months(months)).join(
            broadcast_if_small(corrections, drifted_count), "order_id", "left"
        )
        total_exprs = {
            column: F.expr(f"nvl(fix.{column}, {column})") for column in ORDER_TOTALS
        }
        change.stage("sales_order", orders_to_rewrite.withColumns(total_exprs))
        change.commit(ChangePlan(order_months=months, covers_facts=True))
    return drifted_orders.drop(*FISCAL_MONTH_COLUMNS)


def with_clean_placeholder_names(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the product master with each placeholder renamed to its most frequent clean name, if any.

    ``updated`` indicates whether the name changed.
    """
    placeholders = product.filter("NOT is_active").select("product_code")
    candidate_names = lookup_join(
        lines, placeholders, "product_code", "left_semi"
    ).filter(is_clean_name("product_name"))
    most_frequent_names = mode_by_key(
        candidate_names, "product_code", "product_name"
    ).toDF("product_code", "clean")
    column_updates = {
        "product_name": F.expr("nvl(clean, product_name)"),
        "updated": F.expr("nvl(clean, product_name) IS DISTINCT FROM product_name"),
    }
    return (
        product.join(most_frequent_names, "product_code", "left")
        .withColumns(column_updates)
        .selectExpr(*TABLES["product"], "updated")
    )


def update_placeholder_names(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Update placeholder products with clean names from order lines; return the renamed products' codes.

    Fact rows keep the old names until their months are next rebuilt.
    """
    change = Change.begin(warehouse)
    products = eager_checkpoint(
        with_clean_placeholder_names(warehouse.read("product"), lines)
    )
    updated_codes = products.filter("updated").select("product_code")
    if not updated_codes.isEmpty():
        change.stage("product", products)
        change.commit(ChangePlan(replace=["product"]))
    return updated_codes
