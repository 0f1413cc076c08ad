"""List, stat and open files inside Spark tasks.

Spark's built-in file source lists on a single machine, skips names starting with ``_`` or ``.`` and returns
no row for an empty file. Mail ingestion needs every file, so tasks use Arrow file systems instead. Paths
are relative to a base URI. This module is shipped with the job and must not import the package.
"""

import io
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
SUCCESS_MARKER = "_SUCCESS"
MANIFEST_FILE = "_MANIFEST"

# ``kind`` is File, Directory or NotFound.
ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "byte_count": pa.int64(),
        "kind": pa.string(),
    }
)

_NAMES_PER_BATCH = 10_000


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def list_folders(base_uri: str, folders: Batches) -> Batches:
    """Return an ``ENTRY_SCHEMA`` row per direct child of each ``path``. Missing folders are treated as empty."""
    filesystem, base = file_system(base_uri)
    folder_rows = _rows(folders, "root", "path")
    return _entries(
        base,
        (
            (root, info)
            for root, path in folder_rows
            for info in _iter_folder_entries(filesystem, base, path)
        ),
    )


def stat_files(base_uri: str, files: Batches) -> Batches:
    """Return an ``ENTRY_SCHEMA`` row for each ``path`` without listing its parent folder."""
    filesystem, base = file_system(base_uri)
    file_rows = _rows(files, "root", "path")
    return _entries(
        base,
        (
            (root, filesystem.get_file_info(f"{base}/{path}"))
            for root, path in file_rows
        ),
    )


def describe_roots(base_uri: str, roots: Batches) -> Batches:
    """Yield the ``finished`` and ``has_manifest`` flags for each ``root``. Both require a success marker."""
    filesystem, base = file_system(base_uri)
    for (root,) in _rows(roots, "root"):
        finished = filesystem.get_file_info(f"{base}/{root}{SUCCESS_MARKER}").is_file
        has_manifest = (
            finished
            and filesystem.get_file_info(f"{base}/{root}{MANIFEST_FILE}").is_file
        )
        yield pa.record_batch(
            {"root": [root], "finished": [finished], "has_manifest": [has_manifest]}
        )


def read_manifests(base_uri: str, roots: Batches) -> Batches:
    """Yield the ``root`` and ``path`` for every line in each root's manifest."""
    filesystem, base = file_system(base_uri)
    for (root,) in _rows(roots, "root"):
        with filesystem.open_input_file(f"{base}/{root}{MANIFEST_FILE}") as manifest:
            for lines in batched(
                io.TextIOWrapper(manifest, "utf-8-sig"), _NAMES_PER_BATCH
            ):
                paths = [
                    root + line.removesuffix("\n").removeprefix("./") for line in lines
                ]
                yield pa.record_batch({"root": [root] * len(paths), "path": paths})


def read_files(files: Batches) -> Batches:
    """Replace ``base_uri`` with the ``content`` of ``path``, or null if the file is missing or access is denied.

    A batch is flushed once it reaches ``BATCH_BYTES``, based on the bytes read rather than the listed file sizes.
    """
    cached_file_system = cache(file_system)

    def read_content(base_uri: str, path: str) -> bytes | None:
        filesystem, base = cached_file_system(base_uri)
        with suppress(FileNotFoundError, PermissionError), filesystem.open_input_file(
            f"{base}/{path}"
        ) as file:
            return file.read()
        return None

    for batch in files:
        contents, buffered_bytes = [], 0
        for rows_read, file_row in enumerate(
            _rows([batch], "base_uri", "path"), start=1
        ):
            contents.append(read_content(*file_row))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or rows_read == len(batch):
                output_batch = batch.slice(
                    rows_read - len(contents), len(contents)
                ).drop_columns("base_uri")
                yield output_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def iter_open_files(files: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row with a file handle for its ``uri``. The handle is closed when the iterator advances."""
    for row in (row for batch in files for row in batch.to_pylist()):
        filesystem, path = file_system(row["uri"])
        with filesystem.open_input_file(path) as file:
            yield row, file


def _iter_folder_entries(
    filesystem: fs.FileSystem, base: str, path: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Arrow lists eagerly, so local folders are streamed with ``os.scandir`` instead."""
    folder = f"{base}/{path}".rstrip("/")
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            folder
        ) as children:
            yield from (filesystem.get_file_info(child.path) for child in children)
    else:
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )


def _entries(base: str, file_infos: Iterable[tuple[str, fs.FileInfo]]) -> Batches:
    rows = (
        (
            root,
            info.path.removeprefix(f"{base}/"),
            info.mtime,
            info.size or 0,
            info.type.name,
        )
        for root, info in file_infos
    )
    for chunk in batched(rows, _NAMES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=ENTRY_SCHEMA)


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))
