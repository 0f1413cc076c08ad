"""Dealer reports: ABC classification, cohort retention and distinct buyers per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import with_row_number
from ordermill.reports.revenue import aggregate_sales_by_order

# A dealer gets the first class whose limit exceeds the cumulative revenue share (%) of higher-ranked dealers.
_CLASS_LIMITS = {"A": 80, "B": 95}
# 2^13 HyperLogLog registers give a standard error of about 1.1%.
_SKETCH_BITS = 13


def dealer_value_ranking(
    order_line: DataFrame, sales_order: DataFrame, product: DataFrame
) -> DataFrame:
    """Rank dealers with positive revenue from highest to lowest and assign ABC classes."""
    dealers = (
        aggregate_sales_by_order(
            order_line, sales_order.filter("customer_code IS NOT NULL"), product
        )
        .groupBy("customer_code")
        .agg(
            F.expr("CAST(sum(line_total) AS decimal(25,2)) AS revenue"),
            F.expr("count(*) AS orders"),
            F.expr("max(order_date) AS last_date"),
        )
        .filter("revenue > 0")
    )
    ranked = with_row_number(
        dealers,
        [F.desc("revenue"), "customer_code"],
        "position",
        running_totals={"so_far": "revenue"},
    )
    class_cases = " ".join(
        f"WHEN (so_far - revenue) * 100 < total * {limit} THEN '{name}'"
        for name, limit in _CLASS_LIMITS.items()
    )
    return ranked.withColumn(
        "total", ranked.selectExpr("sum(revenue)").scalar()
    ).selectExpr(
        "* EXCEPT (so_far, total)",
        "double(so_far) / total AS cumulative_share",
        f"CASE {class_cases} ELSE 'C' END AS value_class",
    )


def dealer_cohort_retention(sales_order: DataFrame) -> DataFrame:
    """Compute monthly dealer retention, with cohorts defined by first order month."""
    return (
        sales_order.filter("customer_code IS NOT NULL")
        .groupBy("customer_code", F.expr("trunc(order_date, 'month') AS month"))
        .agg(F.expr("sum(total_amount) AS amount"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_code) AS cohort_month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.expr("count(*) AS active_dealers"), F.expr("sum(amount) AS amount"))
        # Every dealer is active in the cohort's first month, so the maximum count is the cohort size.
        .selectExpr(
            "cohort_month",
            "months_since",
            "max(active_dealers) OVER (PARTITION BY cohort_month) AS cohort_dealers",
            "active_dealers",
            "CAST(amount AS decimal(25,2)) AS amount",
        )
        .selectExpr("*", "active_dealers / cohort_dealers AS retention")
    )


def approx_active_dealers(order_line: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Estimate the distinct buyer count of each product, per quarter and overall (``ALL``).

    Order lines are scanned once: the overall estimate is computed by merging the quarterly sketches.
    """
    orders = sales_order.filter("customer_code IS NOT NULL").selectExpr(
        "order_id",
        "xxhash64(customer_code) AS buyer",
        "concat(fiscal_year, '-Q', fiscal_quarter) AS quarter",
    )
    return (
        order_line.filter("product_code <> ''")
        .join(orders, "order_id")
        .groupBy("product_code", "quarter")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"hll_sketch_agg(buyer, {_SKETCH_BITS}) AS buyers"),
        )
        .selectExpr("*", "explode(array(quarter, 'ALL')) AS period")
        .groupBy("product_code", "period")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS dealers"),
        )
    )
