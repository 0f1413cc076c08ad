"""Parquet tables bucketed by a key, so that joins on that key avoid a shuffle.

Loads append unbucketed files alongside the bucketed ones, since a small batch would otherwise create a
small file in every bucket. Only the unbucketed rows are shuffled on read, until the next full rewrite.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import Schema, to_ddl
from ordermill.session import with_session_settings
from ordermill.storage import COMPRESSION, Location

# Spark puts the bucket ID in the file name, e.g. part-00003-<uuid>_00017.c000.snappy.parquet for bucket 17.
_BUCKET_FILE_PATTERN = r"\Apart-[-0-9a-f]+_[0-9]{5,}\.c[0-9]+\."
_ROWS_PER_BUCKET = 4_000_000
_MIN_ROWS_PER_BUCKET = 250_000
_MIN_BUCKETS = 8
_WRITE_SETTINGS = {
    # Force a bucketed scan. Unless a join needs one, Spark assigns files to tasks by size, splitting buckets.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.parquet.compression.codec": COMPRESSION,
}


@dataclass(frozen=True)
class BucketedTable:
    """A table in ``folder``, hashed by ``key`` into ``buckets`` buckets and still readable as plain Parquet."""

    folder: Location
    schema: Schema
    key: str
    buckets: int

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with one file per bucket, sorted by the key.

        No shuffle is needed if the input is read from a table with the same bucketing.
        """
        df = with_session_settings(df, _WRITE_SETTINGS)
        with self._in_catalog(df.sparkSession) as table_name:
            df.repartition(self.buckets, self.key).write.insertInto(
                table_name, overwrite=True
            )

    def read(self) -> DataFrame:
        """Read all rows into a DataFrame that Spark knows is hash-partitioned by the key."""
        spark = self.folder.spark
        is_bucketed = F.col("_metadata.file_name").rlike(_BUCKET_FILE_PATTERN)
        with self._in_catalog(spark) as table_name:
            df = spark.table(table_name)
        # Spark evaluates the file name filter for every row, so skip it when all files are bucketed.
        if all(
            re.match(_BUCKET_FILE_PATTERN, file_name)
            for file_name in self.folder.names("[!_.]*")
        ):
            return df.select(*self.schema)
        bucketed = df.filter(is_bucketed).select(*self.schema)
        unbucketed = (
            spark.read.schema(to_ddl(self.schema))
            .parquet(self.folder.escaped_path())
            .filter(~is_bucketed)
        )
        # A union preserves the partitioning shared by its inputs, unless the catalog table comes first.
        return (
            unbucketed.select(*self.schema)
            .repartition(self.buckets, self.key)
            .union(bucketed)
        )

    @contextmanager
    def _in_catalog(self, spark: SparkSession) -> Iterator[str]:
        """Temporarily register the folder as an external table and yield its name.

        Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        """
        table_name = f"ordermill_{uuid.uuid4().hex}"
        location = re.sub(r"['\\]", r"\\\g<0>", self.folder.qualified_path())
        spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(self.schema)}) USING parquet OPTIONS ('__globPaths__' = 'false')
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS
            LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count that sizes each bucket for a single task.

    Jobs on the table run one task per bucket, so the count is rounded up to a multiple of the core count,
    as far as the minimum bucket size allows.
    """
    spark, row_count = df.sparkSession, df.count()
    min_buckets = max(_MIN_BUCKETS, -(-row_count // _ROWS_PER_BUCKET))
    cores = spark.sparkContext.defaultParallelism
    target_buckets = min(
        -(-min_buckets // cores) * cores, row_count // _MIN_ROWS_PER_BUCKET
    )
    return min(
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        max(min_buckets, target_buckets),
    )
