"""Spark session setup, with helpers for configuration, concurrent actions and expression caching."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Email files are small. At the default open cost of 4 MB per file, a task would get only 32 of them.
    "spark.sql.files.openCostInBytes": "128k",
    # Streaming checkpoints intermediate results in every micro-batch; let Spark clean up the old ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unmatched files can stay in state for a long time. Keep state off-heap and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load generates more classes than the default codegen cache holds, and streaming repeats the load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName("ordermill")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``, for readers that deal out files themselves."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def with_session_settings(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Return ``df`` bound to a copy of its session, so that ``settings`` don't affect concurrent jobs."""
    spark = df.sparkSession
    view_name = f"ordermill_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        # Filesystem settings aren't registered with Spark, and its static ones already apply app-wide.
        if not key.startswith("spark.") or new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in input order. If one action fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds column expressions, keyed by SparkContext and arguments.

    Building a large expression from Python costs far more than adding it to a plan.
    """

    @lru_cache(maxsize=8)
    def build_for_context(_context: SparkContext, *args, **kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> T:
        return build_for_context(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
