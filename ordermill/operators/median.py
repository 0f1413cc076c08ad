"""Exact per-key medians, computed without shuffling all of a key's values to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, materialize_and_broadcast_if_small

# Each bin is 1/10,000 wide on a log scale, which bounds the number of bins per key.
_BINS_PER_LOG_UNIT = 10_000


def lower_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the ``count`` and ``median`` (at rank ceil(n / 2)) of each key's positive values.

    The first pass builds a fine-grained histogram to find the bin containing the median. The second
    considers only the distinct values in that bin.
    """
    binned = df.filter(f"{value} > 0").selectExpr(
        key, f"{value} AS value", f"floor(ln({value}) * {_BINS_PER_LOG_UNIT}) AS band"
    )
    median_bins = materialize_and_broadcast_if_small(
        _with_preceding_row_count(
            binned.groupBy(key, "band").agg(F.expr("count(*) AS rows")), key, "band"
        )
        .selectExpr("*", f"sum(rows) OVER (PARTITION BY {key}) AS count")
        .selectExpr(key, "band", "count", "rows", "(count + 1) DIV 2 - before AS place")
        .filter("place BETWEEN 1 AND rows")
        .drop("rows")
    )
    value_counts = (
        lookup_join(binned, median_bins, [key, "band"], "inner")
        .groupBy(key, "count", "place", "value")
        .agg(F.expr("count(*) AS rows"))
    )
    return (
        _with_preceding_row_count(value_counts, key, "value")
        .filter("place - before BETWEEN 1 AND rows")
        .selectExpr(key, "count", "value AS median")
    )


def _with_preceding_row_count(counts: DataFrame, key: str, order_by: str) -> DataFrame:
    running_count = f"sum(rows) OVER (PARTITION BY {key} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return counts.selectExpr("*", f"{running_count} - rows AS before")
