"""Compact a source folder's small files into a Parquet archive so that later runs needn't list them.

Spark reads batches of thousands of rows regardless of row size, but a batch never spans row groups. Row
groups are therefore limited by byte size to keep memory usage low when reading an archive of large emails.
"""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import TABLES, Schema, to_ddl
from ordermill.sources.contents import open_files
from ordermill.sources.folder import SourceFolder
from ordermill.storage import Location, pin_counted

log = logging.getLogger(__name__)

_FILE_SCHEMA: Schema = {"root": "string"} | TABLES["source_files"]
_ARCHIVE_MARKER = "_ARCHIVE"
# By default Parquet first checks a row group's size after 100 rows, and then as rarely as every 10,000.
_PAGE_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


class ArchiveStats(NamedTuple):
    """Counts of files and bytes archived in one run, and of listed files that couldn't be read."""

    files: int = 0
    byte_count: int = 0
    unreadable: int = 0


def pack_archive(
    source: SourceFolder, archive_dir: str, *, row_group_bytes: int = 16 << 20
) -> ArchiveStats:
    """Append new files from the source's mail and sidecar folders to the archive, including empty files.

    Each path is archived once and never reread, even if the file changes. Inaccessible or missing files
    are retried on the next run. Each run commits atomically, so an interrupted run adds nothing. Only one
    writer at a time is supported. The source is not modified.
    """
    archive = Location(source.spark, archive_dir)
    (archive / _ARCHIVE_MARKER).touch()
    archived_paths = read_archive(source.spark, archive_dir).select("path")
    new_files, file_count = pin_counted(
        source.all_files().join(archived_paths, "path", "left_anti")
    )
    if not file_count:
        return ArchiveStats()
    temp_dir = archive / f"_{uuid.uuid4().hex}"
    observation = Observation()
    metrics = F.expr("count(*) AS files"), F.expr(
        "nvl(sum(length(content)), 0) AS byte_count"
    )
    contents = (
        open_files(new_files)
        .filter("content IS NOT NULL")
        .select(*_FILE_SCHEMA)
        .observe(observation, *metrics)
    )
    contents.write.options(**_PAGE_SIZE_CHECK_OPTIONS).option(
        "parquet.block.size", row_group_bytes
    ).parquet(temp_dir.path)
    temp_dir.move_to(
        archive / f"{max(map(int, archive.names('[0-9]*')), default=0) + 1:08d}"
    )
    stats = ArchiveStats(
        **observation.get, unreadable=file_count - observation.get["files"]
    )
    if stats.unreadable:
        log.warning(
            "%d files couldn't be opened and aren't in %s yet",
            stats.unreadable,
            archive.path,
        )
    return stats


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive as a DataFrame of files, which ``process_orders`` accepts in place of the folder."""
    archive = Location(spark, archive_dir)
    if not (archive / _ARCHIVE_MARKER).exists():
        raise FileNotFoundError(f"No archive has been packed in {archive.path}")
    return spark.read.schema(to_ddl(_FILE_SCHEMA)).parquet(
        archive.escaped_path(), recursiveFileLookup=True
    )
