"""Revenue reports by period, geography and product.

Order lines are aggregated as early as possible. All window functions run over these aggregates, whose
size depends on the date range and the product catalog rather than on the number of orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import iso_week, week_start
from ordermill.reports.dimensions import with_product_group, with_province


def sales_aggregates() -> list[Column]:
    """Return exact ``quantity`` and ``revenue`` sum expressions for raw or pre-aggregated order lines."""
    return [
        F.expr("CAST(sum(quantity) AS decimal(20,2)) AS quantity"),
        F.expr("CAST(sum(line_total) AS decimal(25,2)) AS revenue"),
    ]


def aggregate_sales_by_order(
    order_line: DataFrame, sales_order: DataFrame, product: DataFrame
) -> DataFrame:
    """Return each order that has lines for known products, with those lines' count, quantity and total."""
    order_totals = (
        order_line.join(product, "product_code", "left_semi")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(quantity) AS quantity"),
            F.expr("sum(line_total) AS line_total"),
        )
    )
    return order_totals.join(sales_order, "order_id")


def monthly_revenue(
    order_line: DataFrame, sales_order: DataFrame, product: DataFrame
) -> DataFrame:
    """Return monthly sales metrics with month-over-month and year-over-year revenue comparisons."""

    def lagged_revenue_sql(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"max(revenue) OVER (ORDER BY fiscal_year * 12 + fiscal_month {frame})"

    return (
        aggregate_sales_by_order(order_line, sales_order, product)
        .groupBy("fiscal_year", "fiscal_month")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count(DISTINCT customer_code) AS dealers"),
            F.expr("sum(lines) AS lines"),
            *sales_aggregates(),
        )
        .selectExpr(
            "*",
            f"{lagged_revenue_sql(1)} AS previous_revenue",
            f"{lagged_revenue_sql(12)} AS year_ago_revenue",
        )
        .selectExpr(
            "*",
            "try_divide(double(revenue - previous_revenue), previous_revenue) AS growth",
        )
    )


def revenue_by_geography(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    dealer: DataFrame,
    province: DataFrame,
) -> DataFrame:
    """Return quarterly sales per province, with regional subtotals and a national total."""
    quarter_cols = ["fiscal_year", "fiscal_quarter"]
    geo_cols = ["region", "province_id", "province_name"]
    dealer_totals = (
        aggregate_sales_by_order(order_line, sales_order, product)
        .groupBy(*quarter_cols, "customer_code")
        .agg(F.expr("count(*) AS orders"), F.expr("sum(line_total) AS revenue"))
    )
    # Each dealer belongs to one province, so dealer and order counts are additive without a distinct count.
    return (
        with_province(dealer_totals, dealer, province)
        .groupingSets(
            [quarter_cols + geo_cols, quarter_cols + ["region"], quarter_cols],
            *quarter_cols,
            *geo_cols,
        )
        .agg(
            _rollup_level({"region": "TOTAL", "province_id": "REGION"}, "PROVINCE"),
            F.expr("sum(orders) AS orders"),
            F.expr("count(customer_code) AS dealers"),
            F.expr("CAST(sum(revenue) AS decimal(25,2)) AS revenue"),
        )
        .selectExpr(*quarter_cols, "level", *geo_cols, "orders", "dealers", "revenue")
    )


def revenue_by_product_hierarchy(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    product_line: DataFrame,
) -> DataFrame:
    """Roll up active product sales by group, line and product, with each row's share of parent revenue."""
    hierarchy_cols = ["group_code", "line_id_fk", "product_code"]
    level = _rollup_level(
        {"group_code": "TOTAL", "line_id_fk": "GROUP", "product_code": "LINE"},
        "PRODUCT",
    )
    active_products = product.filter("is_active")
    lines = order_line.join(sales_order, "order_id", "left_semi")
    # Only the distinct count needs every order line at every level. Amounts roll up from product totals.
    order_counts = (
        with_product_group(lines, active_products, product_line)
        .rollup(*hierarchy_cols)
        .agg(level, F.expr("count(DISTINCT order_id) AS orders"))
    )
    product_totals = lines.groupBy("product_code").agg(
        F.expr("sum(quantity) AS quantity"), F.expr("sum(line_total) AS line_total")
    )
    amounts = (
        with_product_group(product_totals, active_products, product_line)
        .rollup(*hierarchy_cols)
        .agg(level, *sales_aggregates())
    )
    parent_keys = "level, if(level = 'GROUP', NULL, group_code), if(level = 'PRODUCT', line_id_fk, NULL)"
    share_sql = (
        f"try_divide(double(revenue), sum(revenue) OVER (PARTITION BY {parent_keys}))"
    )
    return (
        order_counts.unionByName(amounts, allowMissingColumns=True)
        .groupBy("level", *hierarchy_cols)
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("orders", "quantity", "revenue")
            )
        )
        .selectExpr(
            "level",
            *hierarchy_cols,
            "orders",
            "quantity",
            "revenue",
            f"if(level = 'TOTAL', NULL, {share_sql}) AS share_of_parent",
        )
    )


def weekly_group_sales(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    product_line: DataFrame,
) -> DataFrame:
    """Return gap-filled weekly sales per product group, with a trailing four-week revenue total."""
    lines_with_week = order_line.join(
        sales_order.withColumn("week", week_start("order_date")), "order_id"
    )
    weekly_sales = (
        with_product_group(lines_with_week, product, product_line)
        .groupBy(F.expr("nvl(group_code, '') AS group_code"), "week")
        .agg(*sales_aggregates())
    )
    # Fill gaps by expanding each week with sales to cover the empty weeks before the group's next sale.
    group_window = "OVER (PARTITION BY group_code ORDER BY week)"
    week_ranges = weekly_sales.selectExpr(
        "*",
        f"if(lag(week) {group_window} IS NULL, min(week) OVER (), week) AS first_week",
        f"nvl(date_sub(lead(week) {group_window}, 7), max(week) OVER ()) AS last_week",
    )
    trailing_window = (
        "OVER (PARTITION BY group_code ORDER BY week_start ROWS 3 PRECEDING)"
    )
    return (
        week_ranges.selectExpr(
            "*",
            "explode(sequence(unix_date(first_week), unix_date(last_week), 7)) AS day",
        )
        .selectExpr(
            "group_code",
            "date_from_unix_date(day) AS week_start",
            "if(day = unix_date(week), quantity, 0) AS quantity",
            "if(day = unix_date(week), revenue, 0) AS revenue",
        )
        .withColumn("week_of_year", iso_week("week_start"))
        .selectExpr(
            "group_code",
            "week_start",
            "extract(YEAROFWEEK FROM week_start) AS iso_year",
            "week_of_year",
            "quantity",
            "revenue",
            f"CAST(sum(revenue) {trailing_window} AS decimal(25,2)) AS revenue_4_weeks",
        )
    )


def top_products_by_region(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    dealer: DataFrame,
    province: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` active products by revenue for each region and month."""
    partition_cols = ["fiscal_year", "fiscal_month", "region"]
    orders = with_province(sales_order, dealer, province).fillna({"region": ""})
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY revenue DESC, product_code)"
    return (
        order_line.join(orders, "order_id")
        .groupBy(*partition_cols, "product_code")
        .agg(*sales_aggregates())
        .join(product.filter("is_active"), "product_code")
        .selectExpr(
            *partition_cols,
            f"{rank_sql} AS position",
            "product_code",
            "product_name",
            "quantity",
            "revenue",
        )
        .filter(f"position <= {top_n}")
    )


def _rollup_level(levels_by_column: dict[str, str], detail_level: str) -> Column:
    """Label a row's ``level`` by its first rolled-up column, defaulting to ``detail_level``."""
    cases = " ".join(
        f"WHEN grouping({column}) = 1 THEN '{level}'"
        for column, level in levels_by_column.items()
    )
    return F.expr(f"CASE {cases} ELSE '{detail_level}' END AS level")
