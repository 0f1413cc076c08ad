"""A forward as-of lookup within a key, without sorting all of a key's rows in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_next_value(
    df: DataFrame, key: str, position_col: str, value_col: str, *, block_size: int
) -> DataFrame:
    """Add ``next_position`` and ``next_value`` from the key's next row with a non-null value.

    ``df`` has one row per key and integer position. Both columns are null where no later row
    has a value. Positions are bucketed into blocks of ``block_size``; one window searches within a block
    and a second, over a single row per block, searches later blocks. A window partition therefore holds
    at most ``block_size`` rows of a key, or one row for each of its blocks.
    """

    def next_non_null_sql(column: str, partition_by: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({column}) IGNORE NULLS OVER (PARTITION BY {partition_by} ORDER BY {order_by} DESC {frame})"

    bucketed = df.selectExpr(
        "*",
        f"{position_col} DIV {block_size} AS _block",
        f"if({value_col} IS NULL, NULL, {position_col}) AS _at",
    )
    next_block_values = (
        bucketed.groupBy(key, "_block")
        .agg(F.expr("min(_at) AS _at"), F.expr(f"min_by({value_col}, _at) AS _value"))
        .selectExpr(
            key,
            "_block",
            f"{next_non_null_sql('_at', key, '_block')} AS _at_beyond",
            f"{next_non_null_sql('_value', key, '_block')} AS _value_beyond",
        )
    )
    block_partition = f"{key}, _block"
    return bucketed.join(next_block_values, [key, "_block"]).selectExpr(
        *df.columns,
        f"coalesce({next_non_null_sql('_at', block_partition, position_col)}, _at_beyond) AS next_position",
        f"coalesce({next_non_null_sql(value_col, block_partition, position_col)}, _value_beyond) AS next_value",
    )
