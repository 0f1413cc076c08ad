"""Join helpers for skewed keys and for joining small batches to a large history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.storage import pin_counted

_MAX_BROADCAST_ROWS = 200_000
_MAX_IN_FILTER_KEYS = 1_000
_NOOP_COALESCE_PARTITIONS = 1 << 24


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise, adaptive query execution splits a skewed
    key across tasks, but only if the join has its own shuffles: it skips the split when the join
    shares its partitioning with an aggregation just before or after it. Hiding the partitioning
    of the table and of the result keeps the skew join optimisation available.
    """
    return _hide_partitioning(df.join(_hide_partitioning(table), on, how))


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of short keys if ``row_count`` is within the broadcast limit."""
    return F.broadcast(keys) if row_count <= _MAX_BROADCAST_ROWS else keys


def materialize_and_broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a table of short keys and add a broadcast hint if it is small.

    Spark estimates anything derived from a large table to be large. It would learn the actual size only
    after shuffling the other side of the join, which is the cost this avoids.
    """
    return broadcast_if_small(*pin_counted(keys))


def flag_known_keys(
    df: DataFrame, key: str, known_keys: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``key`` is in the single-column ``known_keys``."""
    key_flags = known_keys.toDF(key).distinct().selectExpr(key, f"true AS {name}")
    return lookup_join(df, key_flags, key).fillna({name: False})


def filter_to_key_range(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Filter ``history`` to the batch's min-max ``key`` range, using a predicate pushed down to the scan.

    If keys increase over time, a batch of recent keys lets the scan skip nearly all files.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def find_existing_keys(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the keys of ``batch`` that already exist in ``history``, once per matching history row.

    Only the batch's key range is read, then semi-joined to the batch's keys, so the history is not
    shuffled as long as those keys can be broadcast. A plain anti join would always shuffle it.
    """
    candidates = filter_to_key_range(batch, history.select(key), key)
    return lookup_join(candidates, batch.select(key).distinct(), key, "left_semi")


def filter_by_keys(history: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``history`` whose ``key`` appears in ``keys``.

    A small key set becomes an IN filter, so the scan can skip row groups whose dictionary has none of the keys.
    """
    key_values = [value for (value,) in keys.select(key).take(_MAX_IN_FILTER_KEYS + 1)]
    if len(key_values) > _MAX_IN_FILTER_KEYS:
        return lookup_join(history, keys.select(key), key, "left_semi")
    return history.filter(F.col(key).isin(key_values))


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning from the planner. ``coalesce`` never adds partitions, so nothing is moved or merged."""
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)
