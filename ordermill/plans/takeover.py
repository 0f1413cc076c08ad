"""Migrate historical data from a SQL warehouse using CSV exports of its tables."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import TABLES, Schema
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import read_csv
from ordermill.storage import Location, materialize, short_lived_folder
from ordermill.warehouse.facts import rebuild_facts
from ordermill.warehouse.store import BASE_TABLES, Warehouse

log = logging.getLogger(__name__)

# The SQL warehouse stores group names in a separate table. Each table's first column is its primary key.
EXPORT_SCHEMAS: dict[str, Schema] = {
    name: TABLES[name] for name in (*BASE_TABLES, "product_group")
} | {
    "product_line": {
        name: dtype
        for name, dtype in TABLES["product_line"].items()
        if name != "group_name"
    }
}
_AMOUNT_COLUMNS = {
    "sales_order": "total_amount",
    "order_line": "line_total",
    "fact_sales": "line_total",
}
_IMPORT_STARTED_MARKER = "_IMPORTED"


def import_history(spark: SparkSession, export_dir: str, root: str) -> Warehouse:
    """Initialize a warehouse in ``root`` from the eight ``<table>.csv`` exports and build all facts.

    Values are imported as is, including stale totals and orphaned foreign keys. An unquoted empty
    field is null and ``""`` is an empty string. A missing export, a malformed record, or a null or
    duplicate key fails the import before anything is written to ``root``. After an interrupted import,
    the warehouse rejects loads until a rerun completes it. Rerunning a successful import is a no-op.
    Any other tables already in ``root`` cause an error.
    """
    warehouse = Warehouse(spark, root)
    if not (warehouse.root / _IMPORT_STARTED_MARKER).exists():
        warehouse.require_empty()
    elif warehouse.is_writable():
        log.info("%s has been imported already", root)
        return warehouse
    if not warehouse.layout():
        _import_tables(warehouse, export_dir)
    rebuild_facts(warehouse)
    warehouse.open_for_writing()
    return warehouse


def compute_import_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for reconciliation with the source warehouse.

    Returns one row per exported table and one per product group in the fact table, each with the
    ``row_count``, the ``null_cells`` in the exported columns and the ``amount``.
    """

    def compute_totals(name: str, schema: Schema, *group_cols: str) -> DataFrame:
        null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in schema)
        return (
            warehouse.read(name)
            .groupBy(*group_cols)
            .agg(
                F.lit(name).alias("table_name"),
                F.expr("count(*) AS row_count"),
                F.expr(f"{null_count_expr} AS null_cells"),
                F.expr(
                    f"CAST(sum({_AMOUNT_COLUMNS.get(name, 'NULL')}) AS decimal(25,2)) AS amount"
                ),
            )
        )

    totals = [compute_totals(name, schema) for name, schema in EXPORT_SCHEMAS.items()]
    totals.append(
        compute_totals("fact_sales", TABLES["fact_sales"], "group_code", "group_name")
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), totals
    )
    return combined.select(
        "table_name", "group_code", "group_name", "row_count", "null_cells", "amount"
    )


def _import_tables(warehouse: Warehouse, export_dir: str) -> None:
    spark = warehouse.spark
    if missing := [
        name
        for name in EXPORT_SCHEMAS
        if not Location(spark, f"{export_dir}/{name}.csv").exists()
    ]:
        raise FileNotFoundError(f"{export_dir} has no export of {', '.join(missing)}")
    with short_lived_folder(spark) as work_dir:
        read_tasks = (
            partial(_read_validated_export, export_dir, name, work_dir)
            for name in EXPORT_SCHEMAS
        )
        tables = dict(
            zip(EXPORT_SCHEMAS, run_concurrently(spark, *read_tasks), strict=True)
        )
        tables["product_line"] = tables["product_line"].join(
            tables["product_group"], "group_code", "left"
        )
        (warehouse.root / _IMPORT_STARTED_MARKER).touch()
        warehouse.lay_out(tables)


def _read_validated_export(export_dir: str, name: str, work: Location) -> DataFrame:
    """Parse one export in full, materialize it under ``work`` and check that its key is unique."""
    key = next(iter(EXPORT_SCHEMAS[name]))
    csv_df = read_csv(
        work.spark, export_dir, name, EXPORT_SCHEMAS[name], [key], keep_empty_text=True
    )
    df = materialize(csv_df, work / name)
    if duplicate := df.groupBy(key).count().filter("count > 1").first():
        raise ValueError(f"{name}.csv has the {key} {duplicate[key]!r} more than once")
    return df
