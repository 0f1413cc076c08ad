"""Predefined queries that run each extraction step on the decoded emails in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.extraction import customer, orders
from ordermill.extraction.header import header_columns
from ordermill.extraction.lines import line_columns
from ordermill.operators.rows import repartition_small_scan
from ordermill.schemas import ORDER_TOTALS
from ordermill.sources.tables import read_table


def extract_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order number, its source and the order date from each document."""
    headers_df = _read_order_documents(spark, data_dir).withColumns(header_columns())
    return headers_df.select("path", *header_columns())


def extract_document_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dealer's name, tax code and address as printed on each document."""
    extracted_df = _read_order_documents(spark, data_dir).withColumns(
        customer.document_columns()
    )
    return extracted_df.selectExpr(
        "path",
        "document_name AS customer_name",
        "document_tax_code AS customer_tax_code",
        "document_address AS customer_address",
    )


def extract_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per line item in each document's product tables."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "order_docs").select("path", "doc_tables")
    )
    return (
        docs.withColumns(line_columns())
        .selectExpr("path", "posexplode_outer(lines) AS (index, line)")
        .filter("index IS NOT NULL")
        .selectExpr("path", "index + 1 AS position", "line.*")
    )


def assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's order header and totals, or its first parse error."""
    fields = ("so_number", "order_date", *ORDER_TOTALS)
    return orders.assemble_orders(
        repartition_small_scan(_read_order_documents(spark, data_dir))
    ).selectExpr(
        "path",
        *(f"if(parse_error IS NULL, {name}, NULL) AS {name}" for name in fields),
        "parse_error",
    )


def extract_body_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dealer's name and the matched field label from each email body."""
    extracted_df = read_table(spark, data_dir, "order_docs").withColumns(
        customer.body_columns()
    )
    return extracted_df.selectExpr(
        "path", "body_label AS label", "body_name AS customer_name"
    )


def extract_body_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dealer's tax code, address and phone number from each email body."""
    extracted_df = read_table(spark, data_dir, "order_docs").withColumns(
        customer.body_columns()
    )
    return extracted_df.selectExpr(
        "path",
        "body_tax_code AS tax_code",
        "body_address AS address",
        "body_phone AS phone",
    )


def override_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's resolved customer fields and their sources (email body or document)."""
    return customer.override_customer(_read_order_documents(spark, data_dir)).select(
        "path",
        "customer_name",
        "name_source",
        "customer_tax_code",
        "tax_source",
        "customer_address",
        "address_source",
    )


def _read_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_docs").filter("doc_text IS NOT NULL")
