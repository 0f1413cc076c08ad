"""Deduplication, filtering and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_TASKS_PER_SPLIT = 16


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the SQL expressions in ``order_by`` (ascending, nulls last).

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = ", ".join(name for name in df.columns if name != key)
    sort_key = ", ".join(f"({expr}) IS NULL, {expr}" for expr in order_by)
    first_row = F.expr(f"min_by(struct({value_cols}), struct({sort_key})) AS first")
    return df.groupBy(key).agg(first_row).selectExpr(key, "first.*")


def mode_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the most frequent value per key, breaking ties by the smallest value."""
    return deduplicate_by_key(
        df.groupBy(key, value).count(), key, ["-count", value]
    ).drop("count")


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Catalyst pushes a plain filter below a projection by inlining the expressions it references,
    which would parse every document several times. Generators are not pushed down.
    """
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return df.withColumn(
        "_kept", F.explode(F.when(predicate, F.expr("array(true)")))
    ).drop("_kept")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits to increase parallelism. Large scans aren't shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, splits * _MAX_TASKS_PER_SPLIT))
        if 0 < splits <= cores
        else df
    )
