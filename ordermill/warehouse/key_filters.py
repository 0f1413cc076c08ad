"""File pruning for key lookups against a large table.

A batch's min and max keys prune poorly, since one resent old order makes them span the whole history.
Each file's keys are therefore sorted into blocks, and an index table stores a key range and a Bloom
filter per block. The index is only used to exclude files: unindexed files are always read. Results stay
correct even if the index is deleted, or is stale after a crash or an external write.
"""

from collections.abc import Collection

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import get_max_partition_bytes, run_concurrently
from ordermill.storage import Location
from ordermill.warehouse import bloom
from ordermill.warehouse.key_probes import probing_for

cloudpickle.register_pickle_by_value(bloom)

_BLOCK_SCHEMA = "file bigint, least binary, greatest binary, bits binary"
# Filter size for about 16 million keys. Below this, scanning the keys is faster than slicing a large batch.
_BYTES_WORTH_SLICING = 64 << 20
_SPARE_PARTS = 64


class KeyFilters:
    """Range and Bloom filter index on the string column ``key`` of the Parquet table at ``table``.

    Generations are stored in numbered subfolders of ``folder``. Only the latest is used; older ones may be deleted.
    """

    def __init__(self, table: Location, key: str, folder: Location):
        self._spark = table.spark
        self._table = table
        self._key = key
        self._folder = folder

    def update(self) -> None:
        """Build filters for unindexed files without reading those already indexed."""
        keys = self._scan(without=_collect_file_ids(self._blocks())).select(
            "file", *self._probe_columns()
        )
        sorted_keys = (
            keys.dropna().repartition("file").sortWithinPartitions("file", "key")
        )
        latest_generation = self._generation()
        _append(
            sorted_keys.mapInArrow(bloom.build_blocks, _BLOCK_SCHEMA), latest_generation
        )
        part_sizes = latest_generation.file_sizes()
        target_parts = (
            sum(part_sizes.values()) // get_max_partition_bytes(self._spark) + 1
        )
        if len(part_sizes) > _SPARE_PARTS + 4 * target_parts:
            self._compact(target_parts)

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Return the table's keys, skipping files that cannot contain any key in ``batch``."""
        return self._scan(
            without=self._ruled_out(batch) if self._folder.exists() else ()
        ).select(self._key)

    def _compact(self, parts: int) -> None:
        """Compact the small part files left by updates and drop entries for deleted data files."""
        files = self._spark.read.format("binaryFile").load(self._table.escaped_path())
        live_blocks = self._blocks().join(
            files.select(self._file_id().alias("file")), "file", "left_semi"
        )
        _append(
            live_blocks.repartitionByRange(parts, "file").sortWithinPartitions("file"),
            self._generation(1),
        )

    def _ruled_out(self, batch: DataFrame) -> set[int]:
        """Return the IDs of indexed files that cannot contain any key in ``batch``.

        Key ranges are checked first, so Bloom filters are read only for the remaining files.
        """
        batch_keys = (
            batch.select(self._key).dropna().distinct().select(*self._probe_columns())
        )
        blocks = self._blocks()
        filter_bytes = sum(self._generation().file_sizes().values())

        def find_candidate_ids() -> set[int]:
            with probing_for(
                batch_keys, may_slice=filter_bytes >= _BYTES_WORTH_SLICING
            ) as probe:
                in_range_ids = _collect_file_ids(probe(blocks.drop("bits")))
                return in_range_ids and _collect_file_ids(
                    probe(blocks.filter(_file_id_predicate(in_range_ids)))
                )

        indexed_ids, candidate_ids = run_concurrently(
            self._spark, lambda: _collect_file_ids(blocks), find_candidate_ids
        )
        return indexed_ids - candidate_ids

    def _scan(self, without: Collection[int]) -> DataFrame:
        """Read keys and file IDs, excluding the files in ``without``.

        Spark pushes file metadata predicates down to the listing, so excluded files are never opened.
        """
        keys = self._spark.read.schema(f"{self._key} string").parquet(
            self._table.escaped_path()
        )
        return keys.withColumn("file", self._file_id()).filter(
            ~_file_id_predicate(without)
        )

    def _file_id(self) -> Column:
        """Build a file ID that changes when the file is rewritten, but not when the whole table is moved."""
        table_name = self._table.path.rpartition("/")[2]
        relative_path = F.substring_index("_metadata.file_path", f"/{table_name}", -1)
        modified_ms = F.unix_millis("_metadata.file_modification_time")
        return F.xxhash64(relative_path, "_metadata.file_size", modified_ms)

    def _probe_columns(self) -> list[Column]:
        return [
            F.col(self._key).cast("binary").alias("key"),
            F.xxhash64(self._key).alias("hash"),
        ]

    def _blocks(self) -> DataFrame:
        generation = self._generation()
        return self._spark.read.schema(_BLOCK_SCHEMA).parquet(
            *([generation.escaped_path()] if generation.exists() else [])
        )

    def _generation(self, offset: int = 0) -> Location:
        latest_number = max(map(int, self._folder.names("[0-9]*")), default=1)
        return self._folder / f"{latest_number + offset:08d}"


def _append(blocks: DataFrame, folder: Location) -> None:
    """Append each data file's blocks to one part file, so an interrupted write cannot leave it partly indexed."""
    blocks.write.option("maxRecordsPerFile", 0).parquet(folder.path, mode="append")


def _collect_file_ids(blocks: DataFrame) -> set[int]:
    """Collect distinct file IDs to the driver. They take less memory than Spark's own file listing."""
    return {file_id for (file_id,) in blocks.select("file").distinct().collect()}


def _file_id_predicate(file_ids: Collection[int]) -> Column:
    return F.expr(
        f"file IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        if file_ids
        else "false"
    )
