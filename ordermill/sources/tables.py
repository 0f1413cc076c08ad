"""Parquet tables in a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import TABLES, Schema, to_ddl
from ordermill.storage import escape_glob


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table from Parquet files arriving in ``folder`` or any of its subfolders."""
    return spark.readStream.schema(to_ddl(TABLES[name])).parquet(
        escape_glob(folder), recursiveFileLookup=True
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
