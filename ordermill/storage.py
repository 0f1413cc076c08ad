"""Shared storage utilities for Hadoop file system paths and intermediate results.

Intermediate results are written to ``spark.checkpoint.dir``, never to an executor's
local disk, so they survive executor loss.
"""

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_parent: ContextVar["Location | None"] = ContextVar(
    "scratch_parent", default=None
)
# Per-session stack of previous shuffle cleanup settings, one for each write in progress.
_settings_to_restore: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


class Location:
    """A file or folder path with the metadata operations that the DataFrame API doesn't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def qualified_path(self) -> str:
        """Return the absolute path, qualified with its file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for non-Hadoop file system clients."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def escaped_path(self) -> str:
        return escape_glob(self.path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this folder that match a glob pattern. A missing folder is treated as empty."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        statuses = self._file_system.listStatus(self._hadoop_path, glob_filter)
        return [status.getPath().getName() for status in statuses]

    def matching(self, pattern: str) -> list[str]:
        """Return reader input paths for a glob pattern in this folder, or an empty list if nothing matches."""
        path = f"{self.escaped_path()}/{pattern}"
        return (
            [path]
            if self._file_system.globStatus(Location(self.spark, path)._hadoop_path)
            else []
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of this file or each file in this folder, skipping those Spark treats as hidden."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def touch(self) -> None:
        """Create an empty marker file."""
        self._file_system.create(self._hadoop_path).close()

    def move_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_json(self, value: Any) -> None:
        """Write a small JSON file atomically."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder for intermediate results. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = _delete_on_exit(
            Location(spark, tempfile.mkdtemp(prefix="ordermill-"))
        ).path
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder in shared storage that is deleted when the application or ``scratch_scope`` exits."""
    folder = (
        _scratch_parent.get() or get_shared_folder(spark)
    ) / f"ordermill-{uuid.uuid4().hex}"
    folder._file_system.mkdirs(folder._hadoop_path)
    return _delete_on_exit(folder)


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary folder in shared storage and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)
        folder._file_system.cancelDeleteOnExit(folder._hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside this context."""
    with short_lived_folder(spark) as parent:
        token = _scratch_parent.set(parent)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that every downstream action sees the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def pin_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Eagerly checkpoint ``df`` and count its rows in the same pass."""
    observation = Observation()
    return (
        eager_checkpoint(df.observe(observation, F.expr("count(*) AS rows"))),
        observation.get["rows"],
    )


def materialize(df: DataFrame, location: Location) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Prefer this to ``eager_checkpoint`` for wide tables whose consumers benefit from column pruning.
    """
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.escaped_path())


def materialize_and_clean_shuffle(
    df: DataFrame, location: Location | None = None, **options: Any
) -> DataFrame:
    """Materialize one phase of a long job as Parquet and delete that phase's shuffle files.

    Peak disk usage is then that of the largest phase rather than the sum of all phases. The result is
    written to a scratch folder unless ``location`` is given. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    location = location or create_scratch_folder(spark) / "rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.options(compression=COMPRESSION, **options).parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.escaped_path())


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so only the last concurrent write to finish restores the original value.
    """
    with _settings_lock:
        _settings_to_restore.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _settings_to_restore[spark].pop())
            if not _settings_to_restore[spark]:
                del _settings_to_restore[spark]


def _delete_on_exit(new_folder: Location) -> Location:
    new_folder._file_system.deleteOnExit(new_folder._hadoop_path)
    return new_folder
