"""Parquet table storage for the warehouse. Its root is a regular data folder, so any report can run on it."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import in_months
from ordermill.rules import Month
from ordermill.schemas import FISCAL_MONTH_COLUMNS, TABLES, cast_expressions
from ordermill.session import run_concurrently, with_session_settings
from ordermill.sources.database import Database
from ordermill.sources.tables import empty_table, read_table, table_path
from ordermill.storage import COMPRESSION, Location, create_scratch_folder
from ordermill.warehouse.buckets import BucketedTable, estimate_bucket_count
from ordermill.warehouse.key_filters import KeyFilters

# Tables written when a warehouse is created; loads add fact_sales and set_aside.
BASE_TABLES = (
    "dealer",
    "province",
    "product",
    "product_line",
    "sales_order",
    "order_line",
    "email_log",
)
ROW_ID_COLUMNS = {
    "sales_order": "order_id",
    "order_line": "line_id",
    "email_log": "log_id",
}
# Deduplication keys that a load uses to detect previously loaded records.
BATCH_KEY_COLUMNS = {"sales_order": "so_number", "email_log": "message_id"}
_MONTH_PARTITIONED_TABLES = ("sales_order", "fact_sales")
_CREATED_MARKER = "_WAREHOUSE"
_LAYOUT_FILE = "_layout.json"
_REPLACE_MONTH_MARKER = "_REPLACES_MONTH"
# Each open file writer uses task memory. Beyond this many months, remaining rows are sorted before writing.
_OPEN_MONTHS = 25


class Warehouse:
    """Tables stored under one root folder. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        read: Callable[[str], DataFrame],
        line_buckets: int | None = None,
    ) -> "Warehouse":
        """Create a warehouse from the tables that ``read`` returns. Raises if any table already exists."""
        warehouse = cls(spark, root)
        warehouse.require_empty()
        warehouse.lay_out({name: read(name) for name in BASE_TABLES}, line_buckets)
        warehouse.open_for_writing()
        return warehouse

    def require_empty(self) -> None:
        if existing := [
            name
            for name in (*BASE_TABLES, "product_group", "fact_sales")
            if self.has(name)
        ]:
            raise FileExistsError(
                f"{self.root.path} already holds {', '.join(existing)}"
            )

    def lay_out(
        self, tables: Mapping[str, DataFrame], line_buckets: int | None = None
    ) -> None:
        """Write the initial tables: partition orders by month, bucket lines by order, and build key filters.

        ``line_buckets`` cannot be changed later. By default it is estimated from the given order lines.
        """
        num_buckets = line_buckets or estimate_bucket_count(tables["order_line"])
        last_ids = {}

        def write_table(name: str) -> None:
            self._overwrite(name, tables[name], num_buckets)
            self.index_keys([name])
            if name in ROW_ID_COLUMNS:
                last_ids[name] = (
                    self.read(name)
                    .selectExpr(f"greatest(max({ROW_ID_COLUMNS[name]}), 0)")
                    .first()[0]
                )

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))
        (self.root / _LAYOUT_FILE).write_json(
            {"line_buckets": num_buckets, "last_ids": last_ids}
        )

    def layout(self) -> dict:
        """Return the ``line_buckets`` and ``last_ids`` saved by ``lay_out``; empty until it has completed."""
        layout_file = self.root / _LAYOUT_FILE
        return layout_file.read_json() if layout_file.exists() else {}

    def open_for_writing(self) -> None:
        (self.root / _CREATED_MARKER).touch()

    def is_writable(self) -> bool:
        """Return False for tables not initialized by ``create``, since appending to those could hide rows."""
        return (self.root / _CREATED_MARKER).exists()

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Rows written later are not visible in the result."""
        if table := self.bucketed(name):
            return table.read()
        return self._read_own(name, may_be_absent=name not in BASE_TABLES)

    def bucketed(self, name: str) -> BucketedTable | None:
        """Return the table as a ``BucketedTable``, or None if it is not bucketed."""
        num_buckets = name == "order_line" and self.layout().get("line_buckets")
        return self._bucketed_lines(num_buckets) if num_buckets else None

    def read_keys(self, name: str, batch: DataFrame) -> DataFrame:
        """Return stored values of the table's ``BATCH_KEY_COLUMNS`` key that may occur in the batch.

        Includes every match plus a few false positives, or all stored values if there are no key filters.
        """
        filters = self._key_filters(name)
        return (
            filters.candidates(batch)
            if filters
            else self.read(name).select(BATCH_KEY_COLUMNS[name])
        )

    def index_keys(self, names: Iterable[str] = BATCH_KEY_COLUMNS) -> None:
        """Index files written to these tables since the last update, so that ``read_keys`` can skip them."""
        indexes = [self._key_filters(name) for name in BATCH_KEY_COLUMNS.keys() & names]
        run_concurrently(
            self.spark, *(filters.update for filters in indexes if filters)
        )

    def fingerprint(self, names: Iterable[str]) -> str | None:
        """Return a digest that changes with any write to these tables, or None if writes can't be detected."""
        files = (
            name + file.rpartition(f"/{name}.parquet")[2]
            for name in filter(self.has, names)
            for file in read_table(self.spark, self.root.path, name).inputFiles()
        )
        return sha256("\n".join(sorted(files)).encode()).hexdigest()

    def months(self, name: str) -> list[Month]:
        """List the fiscal months that have a partition folder in a month-partitioned table."""
        folder = self._folder(name)
        years = folder.names("fiscal_year=[0-9]*")
        pairs = (
            (year, month)
            for year in years
            for month in (folder / year).names("fiscal_month=[0-9]*")
        )
        return [
            Month(*(int(part.partition("=")[2]) for part in pair)) for pair in pairs
        ]

    def month_bytes(self, name: str, month: Month) -> int:
        return sum(self._month_folder(name, month).file_sizes().values())

    def has(self, name: str) -> bool:
        """Return whether an optional table has been written."""
        return self._folder(name).exists()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Jobs do this through a ``Change``, which makes it safe to restart.

        Fact rows are written without a shuffle, so the caller should repartition small inputs.
        """
        typed_df = (
            _cast_to_schema(name, df)
            if name == "fact_sales"
            else _repartition_for_write(name, df)
        )
        self._save(name, typed_df, "append")

    def can_replace(self, name: str) -> bool:
        """Return whether the table supports ``replace``."""
        return True

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from that table."""
        self._overwrite(name, df, self.layout().get("line_buckets"))

    def replace_months(
        self, name: str, df: DataFrame, months: Collection[Month]
    ) -> int:
        """Overwrite the partitions for ``months`` with ``df``, leaving other partitions untouched.

        Returns the number of rows written.
        """
        write_metrics = Observation()
        # With a single month every task writes one file anyway, so no repartitioning is needed.
        typed_df = (
            _cast_to_schema(name, df)
            if len(months) == 1
            else _repartition_for_write(name, df)
        )
        observed_df = typed_df.observe(
            write_metrics,
            F.expr("count(*) AS rows"),
            F.expr("collect_set(concat(fiscal_year, '-', fiscal_month)) AS months"),
        )
        self._save(name, observed_df, "overwrite", overwrite_scope="dynamic")
        # Dynamic partition overwrite only replaces months that receive rows, so clear the others explicitly.
        written_months = write_metrics.get["months"]
        for year, month in months:
            if f"{year}-{month}" not in written_months:
                empty_df = empty_table(self.spark, TABLES[name]).drop(
                    *FISCAL_MONTH_COLUMNS
                )
                empty_df.write.mode("overwrite").parquet(
                    self._month_folder(name, Month(year, month)).path
                )
        return write_metrics.get["rows"]

    def _folder(self, name: str) -> Location:
        return Location(self.spark, table_path(self.root.path, name))

    def _month_folder(self, name: str, month: Month) -> Location:
        return (
            self._folder(name)
            / f"fiscal_year={month.year}"
            / f"fiscal_month={month.month}"
        )

    def _key_filters(self, name: str) -> KeyFilters | None:
        return KeyFilters(
            self._folder(name),
            BATCH_KEY_COLUMNS[name],
            self.root / "_key_filters" / name,
        )

    def _bucketed_lines(self, num_buckets: int) -> BucketedTable:
        return BucketedTable(
            self._folder("order_line"), TABLES["order_line"], "order_id", num_buckets
        )

    def _overwrite(self, name: str, df: DataFrame, line_buckets: int | None) -> None:
        if name == "order_line" and line_buckets:
            self._bucketed_lines(line_buckets).replace(_cast_to_schema(name, df))
        else:
            self._save(name, _repartition_for_write(name, df), "overwrite")

    def _read_own(self, name: str, *, may_be_absent: bool) -> DataFrame:
        if may_be_absent and not self.has(name):
            return empty_table(self.spark, TABLES[name])
        df = read_table(self.spark, self.root.path, name)
        return df.selectExpr(*TABLES[name]) if name in _MONTH_PARTITIONED_TABLES else df

    def _save(
        self, name: str, df: DataFrame, mode: str, overwrite_scope: str = "static"
    ) -> None:
        writer = df.write.options(
            partitionOverwriteMode=overwrite_scope, compression=COMPRESSION
        )
        partition_columns = (
            list(FISCAL_MONTH_COLUMNS) if name in _MONTH_PARTITIONED_TABLES else None
        )
        writer.parquet(
            self._folder(name).path, mode=mode, partitionBy=partition_columns
        )


class WarehouseCopy(Warehouse):
    """A private, writable overlay on the tables in ``base_dir``, for trial runs of jobs.

    Nothing is copied up front and the base is read-only: reads return the base rows plus the rows
    appended here, until the table or month partition is overwritten. The copy starts without a fact table,
    and is too short-lived to benefit from bucketing or key filters.
    """

    def __init__(self, spark: SparkSession, root: str, base_dir: str):
        super().__init__(spark, root)
        self.base_dir = base_dir

    @classmethod
    def in_scratch(cls, spark: SparkSession, base_dir: str) -> "WarehouseCopy":
        """Create a copy in a scratch folder that exists for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark).path, base_dir)

    def is_writable(self) -> bool:
        return True

    def read(self, name: str) -> DataFrame:
        written_df = self.read_written(name)
        if name not in BASE_TABLES or self._replaced_marker(name).exists():
            return written_df
        markers = self._folder(name).names(f"{_REPLACE_MONTH_MARKER}_*")
        replaced_months = [
            Month(*map(int, marker.split("_")[-2:])) for marker in markers
        ]
        return written_df.unionByName(
            read_table(self.spark, self.base_dir, name).filter(
                ~in_months(replaced_months)
            )
        )

    def read_written(self, name: str) -> DataFrame:
        """Return only the rows written to this copy."""
        return self._read_own(name, may_be_absent=True)

    def replace(self, name: str, df: DataFrame) -> None:
        super().replace(name, df)
        self._replaced_marker(name).touch()

    def replace_months(
        self, name: str, df: DataFrame, months: Collection[Month]
    ) -> int:
        row_count = super().replace_months(name, df, months)
        for year, month in months if name in BASE_TABLES else ():
            (self._folder(name) / f"{_REPLACE_MONTH_MARKER}_{year}_{month}").touch()
        return row_count

    def _key_filters(self, name: str) -> None:
        return None

    def _replaced_marker(self, name: str) -> Location:
        return self._folder(name) / "_REPLACES_BASE"


class DatabaseWarehouse(Warehouse):
    """A warehouse that stores its base tables in a SQL database and everything else under ``root``.

    The fact table stays under ``root`` because JDBC writes can't overwrite a single month.
    """

    def __init__(self, database: Database, root: str):
        super().__init__(database.spark, root)
        self.database = database

    def is_writable(self) -> bool:
        return True

    def read(self, name: str) -> DataFrame:
        return self.database.read(name) if name in BASE_TABLES else super().read(name)

    def append(self, name: str, df: DataFrame) -> None:
        if name in BASE_TABLES:
            self.database.append(name, df)
        else:
            super().append(name, df)

    def can_replace(self, name: str) -> bool:
        return name not in BASE_TABLES

    def fingerprint(self, names: Iterable[str]) -> None:
        return None

    def _key_filters(self, name: str) -> None:
        return None


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers, so each task keeps a file open per month instead of sorting by month."""
    return with_session_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_MONTHS)}
    )


def _cast_to_schema(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(*cast_expressions(TABLES[name]))


def _repartition_for_write(name: str, df: DataFrame) -> DataFrame:
    """Cast to the table schema and rebalance orders by month to avoid a small file per task and month.

    Fact rows keep their partitioning and produce one file per task and month. They repeat dealer and product
    names, which only Parquet encodes compactly: shuffling them would move several times the table's size.
    """
    typed_df = _cast_to_schema(name, df)
    if name == "fact_sales":
        return with_concurrent_writers(typed_df)
    return (
        typed_df.hint("rebalance", *FISCAL_MONTH_COLUMNS)
        if name in _MONTH_PARTITIONED_TABLES
        else typed_df
    )
