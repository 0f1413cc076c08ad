"""Build the rows to append to each warehouse table from a batch's loadable orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import fiscal_calendar
from ordermill.operators.joins import lookup_join, find_existing_keys
from ordermill.operators.ranking import with_row_number
from ordermill.operators.rows import deduplicate_by_key
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.schemas import LINE_AMOUNTS, MONEY, ORDER_TOTALS, TABLES
from ordermill.storage import eager_checkpoint
from ordermill.warehouse.screening import UNLOADABLE_VERDICTS


def max_id_subquery(df: DataFrame, id_column: str) -> Column:
    """Return a scalar subquery for the maximum value of an ID column, or 0 if there is none."""
    return df.selectExpr(f"nvl(max({id_column}), 0)").scalar()


def get_max_code_number(dealers: DataFrame, prefix: str) -> DataFrame:
    """Return one row with the maximum numeric suffix of any ``customer_code`` with the prefix, or 0."""
    prefixed_dealers = dealers.filter(F.col("customer_code").startswith(prefix))
    return prefixed_dealers.selectExpr(
        r"nvl(max(try_cast(regexp_substr(customer_code, r'[0-9]+\z') AS bigint)), 0)"
    )


def build_new_customers(
    orders: DataFrame,
    dealer: DataFrame,
    precedence: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    last_code: int | None = None,
) -> DataFrame:
    """Build one dealer per new tax code, using the name and address of its first order by ``precedence``.

    Customer code numbering starts after ``last_code``, which defaults to the maximum in ``dealer``.
    """
    customers = deduplicate_by_key(
        orders.select("tax_code", "customer_name", "address", "order_key"),
        "tax_code",
        precedence,
    )
    new_customers = customers.join(
        dealer.select("tax_code").distinct(), "tax_code", "left_anti"
    )
    prefix = rules.new_dealer_prefix
    last_number = (
        get_max_code_number(dealer, prefix).scalar() if last_code is None else last_code
    )
    return assign_customer_codes(new_customers, prefix, last_number).selectExpr(
        "customer_code",
        "customer_name",
        "tax_code",
        "address",
        "bigint(NULL) AS province_id",
    )


def assign_customer_codes(
    customers: DataFrame, prefix: str, last_number: Column | int
) -> DataFrame:
    """Assign provisional ``customer_code`` values in lexicographic tax code order. Gaps are not reused."""
    numbered = with_row_number(customers, ["tax_code"], "_number", after=last_number)
    code = F.format_string("%s%05d", F.lit(prefix), "_number")
    return numbered.withColumn("customer_code", code).drop("_number")


def resolve_customer_codes(
    orders: DataFrame, dealer: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Add each order's ``customer_code`` and its number of matching master records (``master_matches``).

    If a tax code is duplicated in the dealer master, the maximum customer code is used to avoid join fan-out.
    """
    code_lookup = (
        dealer.selectExpr("tax_code", "customer_code", "1 AS in_master")
        .union(new_customers.selectExpr("tax_code", "customer_code", "0"))
        .groupBy("tax_code")
        .agg(
            F.expr("max(customer_code) AS customer_code"),
            F.expr("sum(in_master) AS master_matches"),
        )
    )
    return lookup_join(orders, code_lookup, "tax_code")


def filter_lines_by_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that belong to the given orders, dropping orphan lines."""
    return lookup_join(lines, orders.select("order_key"), "order_key", "left_semi")


def build_placeholder_products(
    lines: DataFrame, product: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an inactive product for each unknown code so that its sales appear in the fact table.

    The product name comes from the first line with that code.
    """
    product_refs = lines.filter("product_code <> ''").select(
        "product_code", "order_key", "line_no", "product_name"
    )
    unmatched = lookup_join(
        product_refs, product.select("product_code"), "product_code", "left_anti"
    )
    return deduplicate_by_key(
        unmatched, "product_code", ["order_key", "line_no", "product_name"]
    ).select(
        "product_code",
        "product_name",
        F.expr("bigint(NULL) AS line_id"),
        F.expr("string(NULL) AS color"),
        F.lit(rules.default_unit).alias("unit"),
        F.expr("false AS is_active"),
    )


def assign_order_ids(orders: DataFrame, last_id: Column | int) -> DataFrame:
    """Assign deterministic, sequential order IDs in load order."""
    return with_row_number(orders, ["order_key"], "order_id", after=last_id)


def assign_line_ids(lines: DataFrame, last_id: Column | int) -> DataFrame:
    """Assign deterministic, sequential line IDs, sorting by order key, line number and content."""
    # A checkpointed unique tiebreaker lets the sort spread identical lines across tasks, avoiding skew.
    tagged = eager_checkpoint(
        lines.selectExpr(
            "* EXCEPT (product_name)", "monotonically_increasing_id() AS _tag"
        )
    )
    sort_keys = [
        "order_key",
        "line_no",
        F.asc_nulls_last("product_code"),
        *LINE_AMOUNTS,
        "_tag",
    ]
    return with_row_number(tagged, sort_keys, "line_id", after=last_id).drop("_tag")


def resolve_order_ids(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to their orders to add ``order_id`` and ``so_number``."""
    return lookup_join(
        lines, orders.select("order_key", "order_id", "so_number"), "order_key", "inner"
    )


def build_order_headers(orders: DataFrame) -> DataFrame:
    """Build ``sales_order`` rows from screened orders that already have IDs and customer codes.

    Totals come from the stored line values, falling back to the header totals when those are null.
    """
    totals = {name: F.expr(f"nvl(totals.{name}, {name})") for name in ORDER_TOTALS}
    return orders.withColumns(totals | fiscal_calendar("order_date")).selectExpr(
        *TABLES["sales_order"]
    )


def build_new_email_logs(
    batch_log: DataFrame,
    email_log: DataFrame,
    precedence: Sequence[str],
    run_at: datetime,
    last_id: Column | int,
) -> DataFrame:
    """Build one log row per new message ID, chosen by ``precedence``. Existing rows are never overwritten."""
    deduplicated = deduplicate_by_key(batch_log, "message_id", precedence)
    new_logs = deduplicated.join(
        find_existing_keys(batch_log, email_log, "message_id"),
        "message_id",
        "left_anti",
    )
    numbered = with_row_number(
        new_logs, [precedence[0], "message_id"], "log_id", after=last_id
    )
    return numbered.withColumn("processed_at", F.lit(run_at)).selectExpr(
        *TABLES["email_log"]
    )


def get_quarantined_orders(screened: DataFrame) -> DataFrame:
    """Return the orders that cannot be loaded, with their rejection reason."""
    quarantined = screened.filter(
        F.col("verdict").isin(*UNLOADABLE_VERDICTS)
    ).withColumns(
        {
            "reason": F.col("verdict"),
            "total_amount": F.expr(f"try_cast(total_amount AS {MONEY})"),
        }
    )
    return quarantined.selectExpr(*TABLES["set_aside"])
