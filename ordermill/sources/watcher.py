"""Poll a source folder and expose its new files as a stream."""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.schemas import Schema, to_ddl
from ordermill.sources.contents import batches_for
from ordermill.sources.folder import SourceFolder
from ordermill.sources.tables import empty_table
from ordermill.storage import Location, eager_checkpoint

_ARRIVAL_SCHEMA: Schema = {
    "root": "string",
    "path": "string",
    "modified_at": "timestamp",
    "byte_count": "bigint",
}
# first_entry is the earliest ledger entry that can contain a root's files. checksum covers its last listed paths.
_PROGRESS_SCHEMA: Schema = {
    "root": "string",
    "first_entry": "bigint",
    "checksum": "bigint",
    "finished": "boolean",
}
_PROGRESS_FOLDER = "_progress/roots"


class MailWatcher:
    """Records new mails from a source folder in an append-only ledger, which ``stream`` reads.

    Each mail is recorded exactly once, regardless of name, size or timestamp. A ledger entry is committed
    atomically and holds one poll's new files plus every root's progress. A finished root is listed one
    last time and then skipped, so polling cost depends on the unfinished roots, not on the full history.
    """

    def __init__(self, source: SourceFolder, ledger_dir: str):
        self._source = source
        self._spark = source.spark
        self._ledger = Location(source.spark, ledger_dir)
        (self._ledger / "_LEDGER").touch()

    def poll(self, files_per_batch: int | None = None) -> int:
        """Record the mails that have arrived since the last poll and return their count.

        A backlog is split into micro-batches based on cluster capacity and file sizes. If set,
        ``files_per_batch`` is an approximate upper bound on the number of files in each.
        """
        entry_ids = self._entries()
        progress = self.progress()
        # Check for completion before listing, so a mail that arrives between the two steps isn't missed.
        roots = self._source.find_roots(skipping=progress.filter("finished"))
        listed_mails = self._source.mails(roots)
        changed_roots = eager_checkpoint(
            _find_changed_roots(
                roots, listed_mails, progress, max(entry_ids, default=0) + 1
            )
        )
        if (min_entry_id := changed_roots.agg(F.min("first_entry")).first()[0]) is None:
            return 0
        recorded_files = self._noted(
            [entry_id for entry_id in entry_ids if entry_id >= min_entry_id]
        )
        new_mails = listed_mails.join(changed_roots, "root", "left_semi").join(
            recorded_files, "path", "left_anti"
        )
        progress = progress.join(changed_roots, "root", "left_anti").unionByName(
            changed_roots
        )
        return self._note(new_mails, progress, files_per_batch)

    def poll_sidecars(
        self, pending_mails: DataFrame, files_per_batch: int | None = None
    ) -> int:
        """Record the sidecars that now exist for ``pending_mails`` and return their count.

        Sidecars are looked up by name, including in finished roots. Sidecar folders are never listed.
        """
        sidecars = self._source.sidecars_of(pending_mails)
        return (
            0
            if sidecars.isEmpty()
            else self._note(sidecars, self.progress(), files_per_batch)
        )

    def progress(self) -> DataFrame:
        """Return each ``root`` polled so far and whether it is ``finished``."""
        if not (entry_ids := self._entries()):
            return empty_table(self._spark, _PROGRESS_SCHEMA)
        progress_dir = self._entry(max(entry_ids)) / _PROGRESS_FOLDER
        return self._spark.read.schema(to_ddl(_PROGRESS_SCHEMA)).parquet(
            progress_dir.escaped_path()
        )

    def stream(self) -> DataFrame:
        """Return a streaming listing of the files recorded in the ledger."""
        reader = self._spark.readStream.schema(to_ddl(_ARRIVAL_SCHEMA)).option(
            "maxFilesPerTrigger", 1
        )
        return self._source.addressed(
            reader.parquet(self._ledger.escaped_path(), recursiveFileLookup=True)
        )

    def _note(
        self, files: DataFrame, progress: DataFrame, files_per_batch: int | None
    ) -> int:
        # Readers ignore the underscore-prefixed staging folder, so an interrupted poll commits nothing.
        staging_dir = self._ledger / f"_{uuid.uuid4().hex}"
        observation = Observation()
        metrics = ("count(*) AS count", "nvl(sum(byte_count), 0) AS size")
        files = eager_checkpoint(
            files.select(*_ARRIVAL_SCHEMA).observe(observation, *map(F.expr, metrics))
        )
        if file_count := observation.get["count"]:
            num_batches = max(
                -(-file_count // (files_per_batch or file_count)),
                batches_for(files, **observation.get),
            )
            files.repartition(num_batches).write.parquet(staging_dir.path)
        progress.hint("rebalance").write.parquet((staging_dir / _PROGRESS_FOLDER).path)
        staging_dir.move_to(self._entry(max(self._entries(), default=0) + 1))
        return file_count

    def _entries(self) -> list[int]:
        return [int(name) for name in self._ledger.names("[0-9]*")]

    def _entry(self, entry_id: int) -> Location:
        return self._ledger / f"{entry_id:08d}"

    def _noted(self, entry_ids: list[int]) -> DataFrame:
        folders = (self._entry(entry_id).escaped_path() for entry_id in entry_ids)
        return self._spark.read.schema(to_ddl(_ARRIVAL_SCHEMA)).parquet(*folders)


def _find_changed_roots(
    roots: DataFrame, listed_mails: DataFrame, progress: DataFrame, next_entry_id: int
) -> DataFrame:
    """Return updated ``_PROGRESS_SCHEMA`` rows for roots that are new, have a changed listing, or have finished."""
    checksums = listed_mails.groupBy("root").agg(
        F.expr("bit_xor(xxhash64(path)) AS checksum")
    )
    return (
        roots.join(checksums, "root", "left")
        .join(
            progress.selectExpr("root", "first_entry", "checksum AS before"),
            "root",
            "left",
        )
        .filter("finished OR checksum IS DISTINCT FROM before")
        .fillna({"first_entry": next_entry_id})
        .select(*_PROGRESS_SCHEMA)
    )
