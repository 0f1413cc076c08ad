"""Global row numbers and running totals.

A window without ``partitionBy`` would move the whole table to one task. Instead, the table is sorted
into range partitions; each is processed independently and then offset by the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.storage import eager_checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    after: Column | int = 0,
    running_totals: dict[str, str] | None = None,
) -> DataFrame:
    """Add a bigint row number as ``output_col``, starting at ``after + 1`` in the given sort order.

    ``order_by`` should be unique per row, because tied rows are sorted by the same task.
    ``running_totals`` maps new column names to the non-null columns they accumulate. The sort is
    checkpointed eagerly, so row numbers are stable across actions.
    """
    running_totals = running_totals or {}
    sorted_df = eager_checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _run",
            f"(monotonically_increasing_id() & {_ROW_INDEX_MASK}) + 1 AS _row",
        )
    )
    row_offset, *total_offsets = _build_offset_expressions(
        sorted_df, ["1", *running_totals.values()]
    )
    new_columns = {output_col: F.expr(f"_row + {row_offset}") + after}
    for (total_col, value_col), offset in zip(
        running_totals.items(), total_offsets, strict=True
    ):
        new_columns[total_col] = F.expr(
            f"sum({value_col}) OVER (PARTITION BY _run ORDER BY _row) + {offset}"
        )
    return sorted_df.withColumns(new_columns).drop("_run", "_row")


def make_ids_consecutive(
    materialized_df: DataFrame, id_col: str, after: int
) -> DataFrame:
    """Remap materialized ``monotonically_increasing_id()`` values to consecutive IDs from ``after + 1``.

    This avoids sorting or rewriting the rows. Collects one row per partition to the driver.
    """
    partition_expr = f"int({id_col} div {_ROW_INDEX_MASK + 1})"
    counts = dict(materialized_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=after + 1
    )
    start_ids = ", ".join(f"{offset}L" for offset in offsets)
    return materialized_df.withColumn(
        id_col,
        F.expr(
            f"array({start_ids})[{partition_expr}] + ({id_col} & {_ROW_INDEX_MASK})"
        ),
    )


def _build_offset_expressions(sorted_df: DataFrame, values: list[str]) -> list[str]:
    """Build SQL for each value's sum over all preceding partitions. Collects one row per partition."""
    num_partitions = sorted_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return ["0"] * len(values)
    totals = sorted_df.groupBy("_run").agg(
        *(F.expr(f"sum({value})") for value in values)
    )
    sums_by_partition = {partition: sums for partition, *sums in totals.collect()}
    ordered_sums = [
        sums_by_partition.get(partition, [0] * len(values))
        for partition in range(num_partitions)
    ]
    offsets = (accumulate(sums, initial=0) for sums in zip(*ordered_sums, strict=True))
    return [f"array({', '.join(map(str, offset))})[_run]" for offset in offsets]
