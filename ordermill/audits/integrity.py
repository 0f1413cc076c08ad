"""Referential integrity checks, since Parquet tables can't enforce foreign keys."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each entry is (child table, foreign key column, parent table).
_FOREIGN_KEYS = (
    ("order_line", "order_id", "sales_order"),
    ("order_line", "product_code", "product"),
    ("sales_order", "customer_code", "dealer"),
    ("dealer", "province_id", "province"),
    ("product", "line_id", "product_line"),
)


def find_orphaned_foreign_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each foreign key value with no parent row, including null, and its affected row count.

    Orphaned order lines are missing from the fact table; other orphans leave fact rows incomplete.
    """
    orphan_dfs = (
        read_table(child_table)
        .groupBy(column)
        .agg(F.expr("count(*) AS affected_rows"))
        .join(read_table(parent_table), column, "left_anti")
        .selectExpr(
            f"'{child_table}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS missing_value",
            "affected_rows",
        )
        for child_table, column, parent_table in _FOREIGN_KEYS
    )
    return reduce(DataFrame.union, orphan_dfs)
