"""Worklists for manual review of new dealers and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.matching.dealers import filter_unknown_dealer_orders
from ordermill.matching.products import find_nearest_product_codes
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_number
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.storage import eager_checkpoint


def dealer_onboarding_worklist(stage_so: DataFrame, dealer: DataFrame) -> DataFrame:
    """Rank a batch's unknown tax codes by total order amount, with ``priority`` 1 for the highest."""
    unmatched_orders = filter_unknown_dealer_orders(stage_so, dealer)
    order_stats = (
        unmatched_orders.groupBy("tax_code", "so_number")
        .agg(
            F.expr("max(total_amount) AS amount"),
            F.expr("min(order_date) AS order_date"),
        )
        .groupBy("tax_code")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(amount) AS amount"),
            F.expr("min(order_date) AS first_date"),
            F.expr("max(order_date) AS last_date"),
        )
    )
    most_common_name_expr = (
        "min_by(customer_name, struct(customer_name IS NULL, -orders, customer_name))"
    )
    name_stats = (
        unmatched_orders.groupBy("tax_code", "customer_name")
        .agg(F.expr("count(DISTINCT so_number) AS orders"))
        .groupBy("tax_code")
        .agg(
            F.expr(f"{most_common_name_expr} AS usual_name"),
            F.expr("count(customer_name) AS spellings"),
        )
    )
    return with_row_number(
        name_stats.join(order_stats, "tax_code"),
        [F.desc("amount"), "tax_code"],
        "priority",
    )


def unknown_product_worklist(stage_ol: DataFrame, product: DataFrame) -> DataFrame:
    """List a batch's unknown product codes, with affected sales and suggested corrections for typos."""
    known_codes = product.select("product_code").filter("product_code <> ''")
    unknown_products = eager_checkpoint(
        lookup_join(
            stage_ol.fillna({"product_code": ""}),
            known_codes,
            "product_code",
            "left_anti",
        )
        .groupBy("product_code")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT so_number) AS orders"),
            F.expr("sum(line_total) AS amount"),
        )
    )
    suggestions = find_nearest_product_codes(
        unknown_products.filter("product_code <> ''"), product
    )
    return unknown_products.join(suggestions, "product_code", "left")


def pending_master_records(
    dealer: DataFrame,
    product: DataFrame,
    sales_order: DataFrame,
    order_line: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List provisional dealers and placeholder products, with the revenue attributed to each."""
    is_provisional = F.col("customer_code").startswith(rules.new_dealer_prefix)
    placeholders = product.filter("NOT is_active")
    pending_records = (
        dealer.filter(is_provisional)
        .selectExpr(
            "'DEALER' AS kind", "customer_code AS code", "customer_name AS name"
        )
        .union(placeholders.selectExpr("'PRODUCT'", "product_code", "product_name"))
    )
    sales_columns = ("order_id", "order_date", "line_total")
    dealer_sales = lookup_join(
        order_line, sales_order.filter(is_provisional), "order_id", "inner"
    ).selectExpr("'DEALER' AS kind", "customer_code AS code", *sales_columns)
    placeholder_lines = order_line.join(placeholders, "product_code", "left_semi")
    product_sales = lookup_join(
        placeholder_lines, sales_order, "order_id", "inner"
    ).selectExpr("'PRODUCT'", "product_code", *sales_columns)
    sales_summary = (
        dealer_sales.union(product_sales)
        .groupBy("kind", "code")
        .agg(
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("sum(line_total) AS revenue"),
            F.expr("min(order_date) AS first_date"),
            F.expr("max(order_date) AS last_date"),
        )
    )
    return pending_records.join(sales_summary, ["kind", "code"], "left").fillna(
        0, ["orders", "revenue"]
    )
