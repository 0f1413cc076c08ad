"""Read and write warehouse tables in a SQL database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import TABLES, cast_expressions

# The numeric column used to range-partition each large table for parallel reads.
_PARTITION_COLUMNS = {
    "sales_order": "order_id",
    "order_line": "line_id",
    "email_log": "log_id",
}
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC database. Its driver JAR must be on Spark's classpath.

    ``table_names`` maps the library's table names to the database's where they differ, as in
    ``{"dealer": "sales.customer"}``. ``options``, including credentials, are passed to Spark's JDBC source.
    If ``product_line`` has no ``group_name`` column, it is joined in from ``product_group``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(self, name: str) -> DataFrame:
        """Read a table and cast it to the library's schema. Filters and projections are pushed down."""
        properties = {"fetchsize": _JDBC_BATCH_SIZE, **self.options}
        df = self.spark.read.jdbc(self.url, self._table(name), properties=properties)
        if partition_col := _PARTITION_COLUMNS.get(name):
            lower_bound, upper_bound = df.selectExpr(
                f"nvl(min({partition_col}), 0)", f"nvl(max({partition_col}), 0)"
            ).first()
            df = self.spark.read.jdbc(
                self.url,
                self._table(name),
                column=partition_col,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.max_connections,
                properties=properties,
            )
        if name == "product_line" and "group_name" not in map(str.lower, df.columns):
            df = df.join(self.read("product_group"), "group_code", "left")
        return df.selectExpr(*cast_expressions(TABLES[name]))

    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows in batches, using at most ``max_connections`` connections."""
        write_options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self.max_connections),
        }
        df.selectExpr(*cast_expressions(TABLES[name])).write.jdbc(
            self.url,
            self._table(name),
            mode="append",
            properties={**write_options, **self.options},
        )

    def _table(self, name: str) -> str:
        return self.table_names.get(name, name)
