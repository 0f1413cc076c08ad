"""Control totals and load metrics for validating a warehouse after loads."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.warehouse.loader import LoadStats
from ordermill.warehouse.store import Warehouse

# Maps each loaded table to its unique key column and the amount column to sum, if any.
_CONTROL_TOTAL_COLUMNS = {
    "dealer": ("customer_code", None),
    "product": ("product_code", None),
    "sales_order": ("so_number", "total_amount"),
    "order_line": ("line_id", "line_total"),
    "email_log": ("message_id", None),
    "fact_sales": ("line_id", "line_total"),
}


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each table's ``row_count``, ``key_count`` and ``amount``. The two counts should be equal."""
    totals = (
        warehouse.read(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key_column}) AS key_count",
            f"CAST({f'sum({amount_column})' if amount_column else 'NULL'} AS decimal(25,2)) AS amount",
        )
        for table_name, (key_column, amount_column) in _CONTROL_TOTAL_COLUMNS.items()
    )
    return reduce(DataFrame.union, totals)


def build_load_history(spark: SparkSession, loads: Sequence[LoadStats]) -> DataFrame:
    """Build a DataFrame of counters for one or more loads, with a 1-based ``run`` number."""
    counters = pa.Table.from_pylist([stats.counters() for stats in loads])
    run_numbers = pa.array(range(1, len(loads) + 1), pa.int32())
    return spark.createDataFrame(counters.add_column(0, "run", run_numbers))
