"""Exactly-once upserts of streaming micro-batches into a Parquet table of aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import Schema, cast_expressions, to_ddl
from ordermill.sources.tables import empty_table
from ordermill.storage import Location, eager_checkpoint


@dataclass(frozen=True)
class MergeTableSpec:
    """Defines a table's schema, merge key, partitioning and aggregations.

    ``partition`` is an integer SQL expression over the key. A batch rewrites only the affected
    partitions. ``combine`` holds the SQL aggregate expressions that merge rows with the same key.
    """

    schema: Schema
    key: Sequence[str]
    partition: str
    combine: Sequence[str]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` as of the last merged batch. It is empty before the first merge."""
        return self._read_partitioned(Location(spark, path) / "table").drop("part")

    def merge(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        """Upsert ``batch_df``, which must have the table's columns, into the aggregates at ``path``.

        Merged partitions are staged before they overwrite the existing ones. A replayed batch
        reuses the staged data and only repeats the overwrite, so it is never double-counted.
        """
        table_dir, staging_dir = (
            Location(batch_df.sparkSession, path) / name
            for name in ("table", "pending")
        )
        batch_marker = staging_dir / f"_batch_{batch_id}"
        if not batch_marker.exists():
            self._merged(batch_df, table_dir).write.mode("overwrite").parquet(
                staging_dir.path
            )
            batch_marker.touch()
        staged_df = self._read_partitioned(staging_dir).hint("rebalance", "part")
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(table_dir.path, mode="overwrite", partitionBy="part")

    def _merged(self, batch_df: DataFrame, table_dir: Location) -> DataFrame:
        if not table_dir.exists():
            return self._combined(batch_df)
        observation = Observation()
        updates = eager_checkpoint(
            self._combined(batch_df).observe(
                observation, F.expr("collect_set(part) AS parts")
            )
        )
        existing_df = self._read_partitioned(table_dir).filter(
            F.col("part").isin(observation.get["parts"])
        )
        return self._combined(existing_df.unionByName(updates))

    def _combined(self, df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*self.key).agg(*map(F.expr, self.combine))
        return aggregated_df.selectExpr(
            *cast_expressions(self.schema), f"int({self.partition}) AS part"
        )

    def _read_partitioned(self, folder: Location) -> DataFrame:
        schema = self.schema | {"part": "int"}
        if not folder.exists():
            return empty_table(folder.spark, schema)
        return folder.spark.read.schema(to_ddl(schema)).parquet(folder.escaped_path())
