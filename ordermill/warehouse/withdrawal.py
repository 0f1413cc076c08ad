"""Roll back an incorrectly loaded batch so that it can be corrected and reloaded."""

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import in_months
from ordermill.operators.joins import materialize_and_broadcast_if_small, filter_by_keys
from ordermill.session import run_concurrently
from ordermill.warehouse.changes import Change, ChangePlan
from ordermill.warehouse.facts import get_order_months
from ordermill.warehouse.store import ROW_ID_COLUMNS, Warehouse

# Tables included in the withdrawal report, each mapped to the amount column to sum, if any.
_AMOUNT_COLUMNS = {
    "dealer": None,
    "product": None,
    "sales_order": "total_amount",
    "order_line": "line_total",
    "email_log": None,
    "fact_sales": "line_total",
}
_SUM_TYPE = "decimal(25,2)"
WITHDRAWAL_NOTE_PREFIX = "withdrawn_by_"

TableTotals = dict[str, tuple[int, str | None]]


def withdraw_load(warehouse: Warehouse, load_number: int) -> DataFrame:
    """Delete the orders, order lines and log rows added by load ``load_number``, and their fact rows.

    Dealers and products added by the load are also deleted, unless remaining rows reference them. All other
    rows are unchanged, and freed ids and dealer codes are never reused. Later loads treat the order numbers
    and message ids as new. Order lines and the log are not partitioned by month, so both are fully rewritten.

    The operation is crash-safe and idempotent. Every run, including a rerun, returns one row per
    ``table_name`` with the withdrawal's ``removed_rows`` and ``removed_amount``, and the table's current
    ``row_count`` and ``amount``.
    """
    change = Change.begin(warehouse)
    load = Change(warehouse, load_number)
    if not load.is_committed() or not load.plan().is_load:
        raise ValueError(
            f"{warehouse.root.path} has no record of a load with the number {load_number}"
        )
    removed_totals = _get_committed_withdrawal(load) or _apply_withdrawal(load, change)

    def summarize_table(name: str) -> DataFrame:
        row_count, amount = removed_totals[name]
        return _aggregate_totals(name, warehouse.read(name)).select(
            F.lit(name).alias("table_name"),
            F.lit(row_count).cast("bigint").alias("removed_rows"),
            F.lit(amount and Decimal(amount)).cast(_SUM_TYPE).alias("removed_amount"),
            "*",
        )

    return reduce(DataFrame.union, map(summarize_table, _AMOUNT_COLUMNS))


def _get_committed_withdrawal(load: Change) -> TableTotals | None:
    """Return the totals of the load's committed withdrawal, or None if there is none.

    Totals are saved in the load's folder before the commit, so those of uncommitted withdrawals are ignored.
    """
    for note_file in load.folder.names(f"{WITHDRAWAL_NOTE_PREFIX}*.json"):
        change_number = int(
            note_file.removeprefix(WITHDRAWAL_NOTE_PREFIX).removesuffix(".json")
        )
        if Change(load.warehouse, change_number).is_committed():
            return (load.folder / note_file).read_json()
    return None


def _apply_withdrawal(load: Change, change: Change) -> TableTotals:
    warehouse = load.warehouse
    spark = load.warehouse.spark
    tables = {name: warehouse.read(name) for name in _AMOUNT_COLUMNS}
    load_predicates = {name: _is_added_by_load(load, name) for name in ROW_ID_COLUMNS}
    to_delete = {
        name: tables[name].filter(predicate)
        for name, predicate in load_predicates.items()
    }
    to_retain = {
        name: tables[name].filter(~predicate)
        for name, predicate in load_predicates.items()
    }

    survivor_codes = warehouse.read("dealer_alias").selectExpr(
        "survivor_code AS customer_code"
    )
    references = {
        "dealer": to_retain["sales_order"]
        .select("customer_code")
        .union(survivor_codes),
        "product": to_retain["order_line"].select("product_code"),
    }
    for name, referenced_keys in references.items():
        unreferenced_keys = _find_unreferenced_keys(
            load.appended(name), referenced_keys
        )
        to_delete[name] = tables[name].join(
            unreferenced_keys, unreferenced_keys.columns, "left_semi"
        )
        to_retain[name] = tables[name].join(
            unreferenced_keys, unreferenced_keys.columns, "left_anti"
        )

    months = get_order_months(to_delete["sales_order"])
    to_retain["sales_order"] = to_retain["sales_order"].filter(in_months(months))
    to_delete["fact_sales"] = tables["fact_sales"].filter(
        in_months(months) & load_predicates["sales_order"]
    )
    totals = run_concurrently(
        spark, *(partial(_collect_totals, *table) for table in to_delete.items())
    )
    removed_totals = dict(zip(to_delete, totals, strict=True))
    if affected_tables := [name for name in to_retain if removed_totals[name][0]]:
        run_concurrently(
            spark,
            *(
                partial(change.stage_replacement, name, to_retain[name])
                for name in affected_tables
            ),
        )
        (load.folder / f"{WITHDRAWAL_NOTE_PREFIX}{change.number}.json").write_json(
            removed_totals
        )
        full_rewrites = [name for name in affected_tables if name != "sales_order"]
        change.commit(
            ChangePlan(
                replace=full_rewrites,
                order_months=months,
                fact_months=months,
                covers_facts=True,
            )
        )
    return removed_totals


def _is_added_by_load(load: Change, name: str) -> Column:
    """Return a predicate for the load's rows, whose ids are contiguous and end at its recorded last id."""
    last_id = load.plan().last_ids[name]
    return F.col(ROW_ID_COLUMNS[name]).between(
        last_id - load.appended(name).count() + 1, last_id
    )


def _find_unreferenced_keys(
    added_df: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    (key,) = referenced_keys.columns
    matched_keys = filter_by_keys(referenced_keys, added_df, key).distinct()
    return materialize_and_broadcast_if_small(
        added_df.select(key).join(matched_keys, key, "left_anti")
    )


def _aggregate_totals(name: str, rows: DataFrame) -> DataFrame:
    amount_expr = (
        f"nvl(sum({_AMOUNT_COLUMNS[name]}), 0)" if _AMOUNT_COLUMNS[name] else "NULL"
    )
    return rows.selectExpr(
        "count(*) AS row_count", f"CAST({amount_expr} AS {_SUM_TYPE}) AS amount"
    )


def _collect_totals(name: str, rows: DataFrame) -> tuple[int, str | None]:
    return tuple(
        _aggregate_totals(name, rows).selectExpr("row_count", "string(amount)").first()
    )
