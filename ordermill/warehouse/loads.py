"""Warehouse load history, used by staff to identify a load to withdraw.

All metrics come from each load's staged data rather than the warehouse tables, so they do not change
when rows are later corrected or withdrawn. Loads whose journal entries were pruned are not listed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import TABLES, to_ddl
from ordermill.sources.tables import table_path
from ordermill.storage import escape_glob, eager_checkpoint
from ordermill.warehouse.changes import CHANGES_FOLDER, PLAN_FILE, Change
from ordermill.warehouse.store import Warehouse
from ordermill.warehouse.withdrawal import WITHDRAWAL_NOTE_PREFIX

_PLAN_SCHEMA = "append array<string>, lines_after bigint, run_at timestamp"
# Maps each table that a load appends to onto its row count column in the report.
_COUNT_COLUMNS = {
    "dealer": "dealers",
    "product": "products",
    "sales_order": "orders",
    "order_line": "lines",
    "email_log": "log_rows",
    "set_aside": "set_aside",
}
_ORDER_AGGREGATES = {
    "amount": "sum(total_amount)",
    "first_order_date": "min(order_date)",
    "last_order_date": "max(order_date)",
}


class LoadJournal:
    """Read-only view of the loads that were committed when the journal was opened."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._changes = eager_checkpoint(
            self._json_files(PLAN_FILE).withColumn("load_number", _change_number())
        )
        self._loads = self._changes.filter("lines_after IS NOT NULL")
        self._appended_to = dict(self._loads.select("load_number", "append").collect())

    def loads(self) -> DataFrame:
        """Return one row per ``load_number`` with its run timestamp, row counts, order amount and date range.

        ``state`` is LOADED, WITHDRAWN, or STOPPED if the next writer has yet to complete the load.
        """
        latest_load = Change(self._warehouse, max(self._appended_to, default=0))
        is_stopped = (F.col("load_number") == latest_load.number) & F.lit(
            not latest_load.is_complete()
        )
        state = (
            F.when(is_stopped, "STOPPED")
            .when(F.isnull("withdrawn_by"), "LOADED")
            .otherwise("WITHDRAWN")
        )
        summary = self._loads.join(
            self._withdrawals(), "load_number", "left"
        ).withColumn("state", state)
        for table_name, count_column in _COUNT_COLUMNS.items():
            metrics = {count_column: "count(*)"} | (
                _ORDER_AGGREGATES if table_name == "sales_order" else {}
            )
            agg_exprs = (F.expr(sql).alias(column) for column, sql in metrics.items())
            summary = summary.join(
                self.added(table_name).groupBy("load_number").agg(*agg_exprs),
                "load_number",
                "left",
            )
        output_columns = (
            "load_number",
            "state",
            "withdrawn_by",
            "run_at",
            *_COUNT_COLUMNS.values(),
            *_ORDER_AGGREGATES,
        )
        return summary.select(*output_columns).fillna(
            0, [*_COUNT_COLUMNS.values(), "amount"]
        )

    def loads_of_order(self, so_number: str) -> DataFrame:
        """Return the ``loads`` that inserted an order. There are several if it was withdrawn and reloaded."""
        matching_orders = self.added("sales_order").filter(
            F.col("so_number") == so_number
        )
        return self.loads().join(matching_orders, "load_number", "left_semi")

    def added(self, table_name: str) -> DataFrame:
        """Return the rows that loads appended to a table, as originally staged, with their ``load_number``."""
        loads = (
            Change(self._warehouse, number)
            for number, tables in self._appended_to.items()
            if table_name in tables
        )
        folders = (
            escape_glob(table_path(load.folder.path, table_name)) for load in loads
        )
        staged_rows = self._warehouse.spark.read.schema(
            to_ddl(TABLES[table_name])
        ).parquet(*folders)
        return staged_rows.withColumn("load_number", _change_number())

    def _withdrawals(self) -> DataFrame:
        """Return each withdrawn load with the number of the change that withdrew it.

        A withdrawal writes its note to the load's folder before committing, so uncommitted notes are ignored.
        """
        withdrawn_by = (
            F.regexp_substr("_metadata.file_name", F.lit("[0-9]+"))
            .cast("bigint")
            .alias("withdrawn_by")
        )
        notes = self._json_files(f"{WITHDRAWAL_NOTE_PREFIX}*.json").select(
            _change_number(), withdrawn_by
        )
        return notes.join(
            self._changes.selectExpr("load_number AS withdrawn_by"),
            "withdrawn_by",
            "semi",
        )

    def _json_files(self, pattern: str) -> DataFrame:
        paths = (self._warehouse.root / CHANGES_FOLDER).matching(f"[0-9]*/{pattern}")
        return self._warehouse.spark.read.schema(_PLAN_SCHEMA).json(paths)


def _change_number() -> Column:
    relative_path = F.substring_index("_metadata.file_path", f"/{CHANGES_FOLDER}/", -1)
    return F.substring_index(relative_path, "/", 1).cast("bigint").alias("load_number")
