"""Predefined queries that run the end-to-end jobs on a data directory.

Outputs are written to scratch directories, and loads target an isolated copy of the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.rows import repartition_small_scan
from ordermill.plans import load, process
from ordermill.rules import CLOSING_MONTH, REVIEW_REQUIRED, RUN_AT, VALIDATION_ERROR
from ordermill.schemas import (
    DOCUMENT_AMOUNTS,
    FISCAL_PERIOD,
    LINE_AMOUNTS,
    ORDER_TOTALS,
    TABLES,
)
from ordermill.sources.csv_files import read_csv
from ordermill.sources.masters import Masters
from ordermill.sources.tables import read_table, read_tables
from ordermill.storage import create_scratch_folder
from ordermill.warehouse.store import WarehouseCopy


def process_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all emails against both master tables and return the audit log with its findings."""
    has_findings = f"processing_status IN ('{VALIDATION_ERROR}', '{REVIEW_REQUIRED}')"
    return _process_with_masters(spark, data_dir).email_log.selectExpr(
        "*", f"if({has_findings}, error_message, NULL) AS findings"
    )


def process_orders_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all emails without master data and return the order lines read back from the CSV export."""
    out_dir = create_scratch_folder(spark).path
    process.process_orders(
        spark, read_table(spark, data_dir, "source_files"), out_dir, run_at=RUN_AT
    )
    return read_csv(spark, out_dir, "order_line", TABLES["stage_ol"] | DOCUMENT_AMOUNTS)


def process_first_files(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Process the first ``limit`` emails by file name and return their statuses in that order."""
    email_log = (
        _process_with_masters(spark, data_dir, limit)
        .email_log.orderBy("path")
        .limit(limit)
    )
    return email_log.selectExpr(
        "path",
        "row_number() OVER (ORDER BY path) AS position",
        "message_id",
        "so_number",
        "processing_status",
    )


def process_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw emails, load the warehouse and return the closing month's sales facts."""
    warehouse = WarehouseCopy.in_scratch(spark, data_dir)
    files = read_table(spark, data_dir, "source_files")
    out_dir = create_scratch_folder(spark).path
    load.process_and_load(
        warehouse, files, out_dir, fact_months=[CLOSING_MONTH], run_at=RUN_AT
    )
    return warehouse.read("fact_sales").selectExpr(
        "so_number",
        "order_date",
        "week_of_year",
        "customer_code",
        "customer_name",
        "province_name",
        "region",
        "product_code",
        "product_name",
        "line_name",
        "group_code",
        *LINE_AMOUNTS,
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted orders from decoded emails and return the inserted order headers."""
    warehouse = WarehouseCopy.in_scratch(spark, data_dir)
    docs = repartition_small_scan(read_table(spark, data_dir, "order_docs"))
    load.load_warehouse(warehouse, docs, fact_months=[CLOSING_MONTH], run_at=RUN_AT)
    return warehouse.read_written("sales_order").selectExpr(
        "so_number",
        "order_id",
        "order_date",
        "customer_code",
        *ORDER_TOTALS,
        *FISCAL_PERIOD,
    )


def _process_with_masters(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> process.ProcessedMails:
    files, dealer, product = read_tables(
        spark, data_dir, "source_files", "dealer", "product"
    )
    masters = Masters.of(dealer, product)
    out_dir = create_scratch_folder(spark).path
    return process.process_orders(
        spark, files, out_dir, masters, limit=limit, run_at=RUN_AT
    )
