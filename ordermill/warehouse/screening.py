"""Pre-load validation that determines which of a batch's orders are loadable before anything is written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, find_existing_keys
from ordermill.schemas import LINE_AMOUNTS, ORDER_TOTALS

# Verdicts, in evaluation order.
NO_HEADER = "NO_HEADER"
STORED = "STORED"
REPEATED = "REPEATED"
NO_TAX_CODE = "NO_TAX_CODE"
TOO_LARGE = "TOO_LARGE"
LATER_COPY = "LATER_COPY"
LOADABLE = "LOADABLE"

# Skipped orders are expected. Unloadable orders require manual review.
SKIPPED_VERDICTS = (STORED, LATER_COPY)
UNLOADABLE_VERDICTS = (REPEATED, NO_TAX_CODE, TOO_LARGE)

TOTALS_IN_RANGE_SQL = " AND ".join(
    f"try_cast({column} AS {data_type}) IS NOT NULL"
    for column, data_type in ORDER_TOTALS.items()
)


def aggregate_line_totals(lines: DataFrame, key: str) -> DataFrame:
    """Compute the three header totals per order, and whether all its line amounts are non-null (``lines_fit``).

    Each quantity is truncated to an integer before summing.
    """
    return lines.groupBy(key).agg(
        F.expr("sum(line_total) AS total_amount"),
        F.expr("sum(bigint(quantity)) AS total_quantity"),
        F.expr("count(*) AS line_count"),
        F.expr(f"count({', '.join(LINE_AMOUNTS)}) = count(*) AS lines_fit"),
    )


def screen_orders(
    orders: DataFrame,
    sales_order: DataFrame,
    lines: DataFrame | None = None,
    *,
    first_copy_wins: bool = False,
    own_totals_suffice: bool = False,
) -> DataFrame:
    """Assign a ``verdict`` to each order in a batch.

    An order whose number already exists is skipped even if its content has changed. Orders that share
    a new number are all REPEATED, since there is no way to tell which is correct. With ``first_copy_wins``
    the first valid one is loaded instead, as if the duplicates had arrived in a later batch.

    If ``lines`` is provided, orders also get their exact line ``totals``, which are null if there are no
    lines or the sums ``overflow`` the header's columns. An order is TOO_LARGE if a line does not fit its
    column types, or if its totals overflow and ``own_totals_suffice`` is false. Without ``lines``, only
    keys are validated.
    """
    if lines is None:
        orders = orders.withColumn("fits", F.lit(True))
    else:
        orders = _with_totals(orders, lines, own_totals_suffice)
    existing_keys = find_existing_keys(orders, sales_order, "so_number").selectExpr(
        "*", "true AS is_stored"
    )
    order_number_stats = (
        orders.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("so_number")
        .agg(
            F.expr("any(is_stored) AS is_stored"),
            F.expr("count(order_key) AS copies"),
            F.expr(
                "min(order_key) FILTER (WHERE tax_code IS NOT NULL AND fits) AS first_key"
            ),
        )
    )
    verdict_conditions = {
        STORED: "is_stored",
        REPEATED: "false" if first_copy_wins else "copies > 1",
        NO_TAX_CODE: "tax_code IS NULL",
        TOO_LARGE: "NOT fits",
        LATER_COPY: "order_key <> first_key" if first_copy_wins else "false",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'"
        for verdict, condition in verdict_conditions.items()
    )
    return lookup_join(orders, order_number_stats, "so_number").selectExpr(
        "* EXCEPT (fits, copies, first_key, is_stored)",
        f"CASE {when_clauses} ELSE '{LOADABLE}' END AS verdict",
    )


def filter_loadable_orders(screened_orders: DataFrame) -> DataFrame:
    """Return the LOADABLE orders without the ``verdict`` column."""
    return screened_orders.filter(f"verdict = '{LOADABLE}'").drop("verdict")


def build_screening_report(screened_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``header_rows``, ``line_rows`` and ``verdict`` for each order number in an export."""
    header_counts = screened_orders.groupBy("order_key", "verdict").agg(
        F.expr("count(*) AS header_rows")
    )
    line_counts = lines.groupBy("order_key").agg(F.expr("count(*) AS line_rows"))
    return header_counts.join(line_counts, "order_key", "full").selectExpr(
        "order_key AS so_number",
        "nvl(header_rows, 0) AS header_rows",
        "nvl(line_rows, 0) AS line_rows",
        f"nvl(verdict, '{NO_HEADER}') AS verdict",
    )


def _with_totals(
    orders: DataFrame, lines: DataFrame, own_totals_suffice: bool
) -> DataFrame:
    totals = aggregate_line_totals(lines, "order_key").selectExpr(
        "order_key",
        f"if({TOTALS_IN_RANGE_SQL}, struct({', '.join(ORDER_TOTALS)}), NULL) AS totals",
        f"NOT ({TOTALS_IN_RANGE_SQL}) AS overflow",
        f"lines_fit AND ({own_totals_suffice} OR {TOTALS_IN_RANGE_SQL}) AS fits",
    )
    return lookup_join(orders, totals, "order_key").fillna({"fits": True})
