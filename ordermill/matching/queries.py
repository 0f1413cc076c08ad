"""Query entry points that run the matching jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.matching import dealers, orders, products, registry
from ordermill.rules import RUN_AT
from ordermill.sources.tables import read_table, read_tables


def match_new_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the staged batch's unknown tax codes to existing dealers by name similarity."""
    return dealers.match_new_dealers(
        *read_tables(spark, data_dir, "stage_so", "dealer")
    )


def verify_tax_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged batch's new dealers against the tax registry."""
    tables = read_tables(spark, data_dir, "stage_so", "dealer", "tax_registry")
    return registry.verify_tax_codes(*tables, RUN_AT.date())


def dealer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealer records of the same business, linked by shared tax codes or addresses."""
    return dealers.dealer_identity_clusters(read_table(spark, data_dir, "dealer"))


def repair_garbled_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected spellings for the staged batch's font-damaged product names."""
    return products.repair_garbled_product_names(
        *read_tables(spark, data_dir, "stage_ol", "product")
    )


def double_booked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored orders that are likely duplicates booked under different numbers."""
    return orders.double_booked_orders(
        *read_tables(spark, data_dir, "sales_order", "order_line")
    )
