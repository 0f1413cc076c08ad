"""Predefined data quality queries for the orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.names import is_garbled_name, is_seller_name
from ordermill.operators.rows import filter_without_pushdown, repartition_small_scan
from ordermill.quality import outcomes, outputs, validation
from ordermill.sources.masters import Masters
from ordermill.sources.tables import read_table, read_tables


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all arithmetic and sign issues in the staged order lines."""
    return validation.validate_lines(read_table(spark, data_dir, "stage_ol"))


def validate_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged order has lines, that all are valid and that they sum to its total."""
    return validation.check_order_validity(
        *read_tables(spark, data_dir, "stage_so", "stage_ol")
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation issues in the staged orders, with messages for staff correcting the export."""
    return validation.validate_orders(
        *read_tables(spark, data_dir, "stage_so", "stage_ol")
    )


def flag_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names in the dealer master that are garbled by font issues or match the seller's name."""
    return read_table(spark, data_dir, "dealer").select(
        "customer_code",
        is_garbled_name("customer_name").alias("is_garbled"),
        is_seller_name("customer_name").alias("is_seller"),
    )


def collect_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order's review flags and whether a hard flag rejects it."""
    return filter_without_pushdown(
        _compute_outcomes(spark, data_dir), "failure IS NULL"
    ).selectExpr(
        "path",
        "so_number",
        "array_join(flags, ';') AS review_flags",
        "NOT accepted AS hard_reject",
    )


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log, with one status and message per decoded email."""
    return outputs.email_log(_compute_outcomes(spark, data_dir))


def accepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of all parsed, valid orders with no hard flags."""
    return outputs.accepted_orders(_read_checked_orders(spark, data_dir))


def flatten_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all accepted orders."""
    return outputs.flatten_order_lines(_read_checked_orders(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that need manual review, with their flags and suggested actions."""
    return outputs.review_queue(_compute_outcomes(spark, data_dir))


def _read_checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.check_orders(
        repartition_small_scan(read_table(spark, data_dir, "order_docs"))
    )


def _compute_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    masters = Masters.of(*read_tables(spark, data_dir, "dealer", "product"))
    return outcomes.classify_status(_read_checked_orders(spark, data_dir), masters)
