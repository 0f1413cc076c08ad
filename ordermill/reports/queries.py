"""Query entry points that run each report against a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports import baskets, dealers, mail, revenue
from ordermill.sources.tables import read_table, read_tables

_SALES_TABLES = ("order_line", "sales_order", "product")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with month-over-month and year-over-year comparisons."""
    return revenue.monthly_revenue(*read_tables(spark, data_dir, *_SALES_TABLES))


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales by province, region and country."""
    return revenue.revenue_by_geography(
        *read_tables(spark, data_dir, *_SALES_TABLES, "dealer", "province")
    )


def revenue_by_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of active products by group, line and product."""
    return revenue.revenue_by_product_hierarchy(
        *read_tables(spark, data_dir, *_SALES_TABLES, "product_line")
    )


def weekly_group_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly sales series per product group."""
    return revenue.weekly_group_sales(
        *read_tables(spark, data_dir, *_SALES_TABLES, "product_line")
    )


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten active products by revenue for each region and month."""
    return revenue.top_products_by_region(
        *read_tables(spark, data_dir, *_SALES_TABLES, "dealer", "province")
    )


def dealer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all dealers by revenue and classify them as A, B or C."""
    return dealers.dealer_value_ranking(*read_tables(spark, data_dir, *_SALES_TABLES))


def dealer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly cohort of new dealers."""
    return dealers.dealer_cohort_retention(read_table(spark, data_dir, "sales_order"))


def approx_active_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct dealers buying each product, per quarter and overall."""
    return dealers.approx_active_dealers(
        *read_tables(spark, data_dir, "order_line", "sales_order")
    )


def approx_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles and the maximum of the delay from email receipt to processing."""
    return mail.approx_processing_delay(read_table(spark, data_dir, "email_log"))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders accounting for at least 1% of the emails that failed or needed review."""
    return mail.heavy_senders(read_table(spark, data_dir, "email_log"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "order_line"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of products ordered together, as candidates for bundles."""
    return baskets.frequent_product_sets(read_table(spark, data_dir, "order_line"))
