"""Test helpers for building small DataFrames and comparing results with DuckDB."""

import csv
import shutil
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.schemas import TABLES, to_ddl
from ordermill.warehouse.store import Warehouse

# Defaults for non-nullable columns that a test does not set.
_COLUMN_DEFAULTS = {
    "order_date": date(2026, 3, 10),
    "total_amount": 0,
    "total_quantity": 0,
    "line_count": 0,
    "line_no": 1,
    "unit": "Chiếc",
    "quantity": 1,
    "unit_price": 100,
    "line_total": 100,
    "processing_status": "OK",
    "received_at": datetime(2026, 3, 10, tzinfo=UTC),
    "modified_at": datetime(2026, 3, 10, tzinfo=UTC),
}


def table(spark: SparkSession, name: str, columns: str = "", *rows: tuple) -> DataFrame:
    """Build a DataFrame with the named table's schema from values for the space-separated ``columns``.

    Fiscal columns are derived from the order date. Unless provided, IDs are sequential from 1
    and the remaining columns get a default value or null.
    """
    schema = StructType.fromDDL(to_ddl(TABLES[name]))
    records = []
    for row_number, row in enumerate(rows, start=1):
        record = _COLUMN_DEFAULTS | dict.fromkeys(("order_id", "log_id"), row_number)
        if name == "order_line":
            record["line_id"] = row_number
        record |= dict(zip(columns.split(), row, strict=True))
        order_date = record["order_date"]
        record |= {
            "fiscal_year": order_date.year,
            "fiscal_quarter": (order_date.month + 2) // 3,
            "fiscal_month": order_date.month,
        }
        for column, data_type in TABLES[name].items():
            if data_type.startswith("decimal"):
                record[column] = Decimal(str(record[column]))
        records.append(record)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, columns: str = "") -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    selected_df = df.select(*columns.split()) if columns else df
    rows = zip(
        *(column.to_pylist() for column in selected_df.toArrow().columns), strict=True
    )
    return sorted(
        rows,
        key=lambda row: [
            (value is None, _normalize_for_comparison(value)) for value in row
        ],
    )


def read_csv_records(export_dir: Path) -> list[dict[str, str]]:
    """Read all part files of a CSV export with the standard library's CSV reader."""
    records = []
    for part_file in export_dir.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def get_table_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    """Return ``get_file_mtimes`` for a warehouse, excluding files staged under ``_changes``."""
    return {
        file: mtime
        for file, mtime in get_file_mtimes(warehouse.root.path).items()
        if "_changes" not in file.parts
    }


def copy_warehouse(
    spark: SparkSession, source_root: str, parent_dir: Path
) -> Warehouse:
    return Warehouse(spark, shutil.copytree(source_root, parent_dir / "warehouse"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each known table found in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return conn


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""
    if isinstance(actual, DataFrame):
        actual = zip(
            *(column.to_pylist() for column in actual.toArrow().columns), strict=True
        )
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_for_comparison, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = conn.sql(sql)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_for_comparison(value):
    if isinstance(value, float):
        return float(f"{value * (1 + 1e-13):.10g}")
    return repr(value) if isinstance(value, list | dict) else value
