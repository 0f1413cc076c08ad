"""Predefined queries over the raw files and exports in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.rules import RUN_AT
from ordermill.schemas import TABLES
from ordermill.session import get_max_partition_bytes
from ordermill.sources.csv_files import (
    STAGING_TABLES,
    read_csv,
    write_csv,
    write_csv_outputs,
)
from ordermill.sources.tables import read_table
from ordermill.storage import create_scratch_folder


def staged_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the staged batch through CSV and return each order header with its line and log counts."""
    export_dir = create_scratch_folder(spark).path
    exports = {
        name: read_table(spark, data_dir, table)
        for name, table in STAGING_TABLES.items()
    }
    write_csv_outputs(spark, exports, export_dir)
    orders, lines, log = (
        read_csv(spark, export_dir, name, TABLES[table])
        for name, table in STAGING_TABLES.items()
    )
    counts = (
        lines.selectExpr("so_number", "line_total", "true AS is_line")
        .union(log.selectExpr("so_number", "NULL", "false"))
        .groupBy("so_number")
        .agg(
            F.expr("count_if(is_line) AS line_rows"),
            F.expr("sum(line_total) AS line_sum"),
            F.expr("count_if(NOT is_line) AS log_rows"),
        )
    )
    return lookup_join(orders, counts, "so_number").fillna(
        0, ["line_rows", "line_sum", "log_rows"]
    )


def read_export_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged order headers as CSV and read them back in byte ranges, with multiple tasks per file."""
    export_dir = create_scratch_folder(spark)
    write_csv(
        read_table(spark, data_dir, "stage_so"),
        export_dir.path,
        "sales_order",
        keep_empty_text=True,
    )
    max_file_bytes = max((export_dir / "sales_order.csv").file_sizes().values())
    options = {
        "keep_empty_text": True,
        "range_bytes": min(max_file_bytes // 8 + 1, get_max_partition_bytes(spark)),
    }
    return read_csv(
        spark, export_dir.path, "sales_order", TABLES["stage_so"], **options
    )
