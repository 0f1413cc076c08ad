"""Audits of a staged batch against historical warehouse data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from ordermill.operators.median import lower_median
from ordermill.schemas import LINE_AMOUNTS


def changed_resends(
    stage_so: DataFrame,
    stage_ol: DataFrame,
    sales_order: DataFrame,
    order_line: DataFrame,
) -> DataFrame:
    """Compare staged and stored lines for each order that a load would skip as already stored.

    Lines are compared as multisets of code, quantity, price and amount.
    """
    resent_orders = materialize_and_broadcast_if_small(
        lookup_join(
            sales_order,
            stage_so.select("so_number").distinct(),
            "so_number",
            "left_semi",
        )
        .groupBy("so_number")
        .agg(F.expr("min(order_id) AS order_id"))
    )
    line_exprs = ("so_number", "nvl(product_code, '') AS product_code", *LINE_AMOUNTS)
    staged = lookup_join(stage_ol, resent_orders, "so_number", "inner").selectExpr(
        *line_exprs, "1 AS sign"
    )
    stored = lookup_join(
        order_line.drop("so_number"), resent_orders, "order_id", "inner"
    ).selectExpr(*line_exprs, "-1")
    differences = (
        staged.union(stored)
        .groupBy("so_number", "product_code", *LINE_AMOUNTS)
        .agg(F.expr("sum(sign) AS surplus"))
        .groupBy("so_number")
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS added"),
            F.expr("sum(greatest(-surplus, 0)) AS removed"),
            F.expr("sum(surplus * line_total) AS change"),
        )
    )
    return resent_orders.join(differences, "so_number", "left").selectExpr(
        "so_number",
        "order_id",
        "nvl(added, 0) AS lines_added",
        "nvl(removed, 0) AS lines_removed",
        "CAST(nvl(change, 0) AS decimal(26,2)) AS amount_change",
        "nvl(added + removed, 0) > 0 AS changed",
    )


def price_outliers(
    stage_ol: DataFrame, order_line: DataFrame, *, factor: int = 2, min_history: int = 5
) -> DataFrame:
    """Find staged lines priced more than ``factor`` times above or below the product's median.

    A price with an extra zero can still be consistent with its line total, so validation misses it.
    """
    priced_lines = stage_ol.filter("unit_price > 0 AND product_code <> ''")
    medians = lower_median(
        order_line.filter("product_code <> ''"), "product_code", "unit_price"
    )
    return (
        lookup_join(
            priced_lines,
            medians.filter(f"count >= {min_history}"),
            "product_code",
            "inner",
        )
        .filter(f"unit_price > median * {factor} OR unit_price * {factor} < median")
        .selectExpr(
            "so_number",
            "line_no",
            "product_code",
            "unit_price",
            "median AS median_price",
            "count AS history_lines",
            "if(unit_price > median, 'HIGH', 'LOW') AS direction",
        )
    )
