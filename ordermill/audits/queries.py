"""Predefined queries that run the audits and worklists on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.audits import documents, integrity, mail_log, staged, worklists
from ordermill.operators.rows import repartition_small_scan
from ordermill.sources.tables import read_table, read_tables


def body_format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email body layouts used by each sender domain, including unrecognised ones."""
    return documents.body_format_coverage(read_table(spark, data_dir, "order_docs"))


def customer_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails whose body and document have different tax codes."""
    return documents.customer_source_conflicts(
        *read_tables(spark, data_dir, "order_docs", "dealer")
    )


def printed_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose printed total indicates missing order lines."""
    return documents.printed_total_check(
        repartition_small_scan(read_table(spark, data_dir, "order_docs"))
    )


def reconcile_log_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders accepted but not stored, stored without an accepted email, or accepted twice."""
    return mail_log.reconcile_log_and_orders(
        *read_tables(spark, data_dir, "email_log", "sales_order")
    )


def rejection_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each rejected order took to be resent and accepted, and which are unresolved."""
    return mail_log.rejection_recovery(read_table(spark, data_dir, "email_log"))


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the warehouse's order numbers, and count the missing numbers in the email log."""
    return mail_log.order_number_gaps(
        *read_tables(spark, data_dir, "sales_order", "email_log")
    )


def changed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List resent orders that a load would skip, and flag those whose lines have changed."""
    tables = read_tables(
        spark, data_dir, "stage_so", "stage_ol", "sales_order", "order_line"
    )
    return staged.changed_resends(*tables)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines whose price is far from the product's historical median."""
    return staged.price_outliers(
        *read_tables(spark, data_dir, "stage_ol", "order_line")
    )


def dealer_onboarding_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged batch's unknown tax codes, ranked by total order amount."""
    return worklists.dealer_onboarding_worklist(
        *read_tables(spark, data_dir, "stage_so", "dealer")
    )


def unknown_product_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged batch's unknown product codes, with suggested matches from the product master."""
    return worklists.unknown_product_worklist(
        *read_tables(spark, data_dir, "stage_ol", "product")
    )


def pending_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unverified dealers and products created by loads, with their revenue."""
    tables = read_tables(
        spark, data_dir, "dealer", "product", "sales_order", "order_line"
    )
    return worklists.pending_master_records(*tables)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the warehouse, with the affected row count for each."""
    return integrity.find_orphaned_foreign_keys(
        lambda name: read_table(spark, data_dir, name)
    )
