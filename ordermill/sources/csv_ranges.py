"""Split large CSV files across tasks, even when their fields contain line breaks.

A line feed ends a record if and only if it is outside quotes. The first pass computes each byte range's
quote state transition (see ``csv_bytes``), a prefix scan derives each range's initial state, and a second
pass splits the ranges into records. A file with malformed quoting, such as ``"26" wheel``, isn't split.
"""

import logging
import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import get_max_partition_bytes
from ordermill.sources import csv_bytes, file_access
from ordermill.sources.file_access import Batches
from ordermill.storage import Location, eager_checkpoint

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(csv_bytes)
cloudpickle.register_pickle_by_value(file_access)

_MIN_RANGE_BYTES = 4 << 20
# Files that don't match may be compressed, or have names that Spark and Arrow encode differently.
_PLAIN_FILENAME_PATTERN = re.compile(r"[\w.-]+\.csv", re.ASCII)
_RANGE_SCHEMA = "name string, uri string, task bigint, start bigint, stop bigint"


def split_large_files(
    export: Location, columns: Sequence[str], range_bytes: int | None = None
) -> tuple[list[str], DataFrame | None]:
    """Split an export's large files; return their names and a DataFrame with one ``record`` per row.

    Only files larger than two ranges are split. The range size defaults to Spark's own split size.
    """
    sizes = export.file_sizes()
    bytes_per_core = sum(sizes.values()) // export.spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or min(
        get_max_partition_bytes(export.spark), max(_MIN_RANGE_BYTES, bytes_per_core)
    )
    plain_files = {
        name: size
        for name, size in sizes.items()
        if _PLAIN_FILENAME_PATTERN.fullmatch(name)
    }
    large_files = {
        name: size for name, size in plain_files.items() if size > 2 * range_bytes
    }
    if not large_files or not (uris := _resolve_arrow_uris(export, list(large_files))):
        return [], None
    ranges = eager_checkpoint(
        _with_quote_state(
            _ranges(export, large_files, uris, range_bytes), list(columns)
        )
    )
    split_files = [
        row.name
        for row in ranges.filter("is_regular AND start = 0").select("name").collect()
    ]
    for name in sorted(large_files.keys() - split_files):
        log.warning(
            "One task reads %s of %s: its header, quotes or line ends are odd",
            name,
            export.path,
        )
    num_tasks = sum(-(-size // range_bytes) for size in large_files.values())
    return split_files, _read_range_records(
        _repartition_by_task(ranges.filter("is_regular"), num_tasks)
    )


def _resolve_arrow_uris(export: Location, names: list[str]) -> list[str]:
    """Return URIs that tasks can open with Arrow, or an empty list if only Spark can read the files."""
    uri = export.uri()
    try:
        fs, path = file_access.file_system(uri)
        file_type = fs.get_file_info(path).type.name
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "Each file of %s is read by one task, since Arrow can't open it: %s",
            export.path,
            error,
        )
        return []
    return {"File": [uri], "Directory": [f"{uri}/{name}" for name in names]}.get(
        file_type, []
    )


def _ranges(
    export: Location, sizes: dict[str, int], uris: list[str], range_bytes: int
) -> DataFrame:
    *first_task_ids, num_tasks = accumulate(
        (-(-size // range_bytes) for size in sizes.values()), initial=0
    )
    files = {
        "name": list(sizes),
        "uri": uris,
        "size": list(sizes.values()),
        "first": first_task_ids,
    }
    starts_sql = f"posexplode(sequence(0L, size - 1, {range_bytes}L)) AS (index, start)"
    ranges = export.spark.createDataFrame(pa.table(files)).selectExpr("*", starts_sql)
    bounds = "start", f"least(start + {range_bytes}, size) AS stop"
    return _repartition_by_task(
        ranges.selectExpr("name", "uri", "first + index AS task", *bounds), num_tasks
    )


def _with_quote_state(ranges: DataFrame, columns: list[str]) -> DataFrame:
    """Add flags for whether each range starts ``inside`` quotes and whether its whole file ``is_regular``.

    A range whose final state is independent of its initial state starts a new segment (``stretch``).
    Within a segment, the state is the parity of the running toggle count.
    """

    def scan_ranges(batches: Batches) -> Batches:
        for byte_range, file in file_access.iter_open_files(batches):
            scan = csv_bytes.scan_range(
                file, byte_range["start"], byte_range["stop"], columns
            )
            yield pa.RecordBatch.from_pylist([byte_range | scan._asdict()])

    file_window = "PARTITION BY name ORDER BY start"
    segment_id = f"count_if(ends_inside[0] = ends_inside[1]) OVER ({file_window})"
    ends_in_quotes = "count_if(ends_inside[0]) OVER (PARTITION BY name, stretch ORDER BY start) % 2 = 1"
    all_regular = "every(is_regular[int(inside)]) OVER (PARTITION BY name)"
    all_quotes_closed = "NOT max_by(is_open, start) OVER (PARTITION BY name)"
    return (
        ranges.mapInArrow(
            scan_ranges,
            f"{_RANGE_SCHEMA}, ends_inside array<boolean>, is_regular array<boolean>",
        )
        .withColumn("stretch", F.expr(segment_id))
        .withColumn("is_open", F.expr(ends_in_quotes))
        .withColumn("inside", F.expr(f"lag(is_open, 1, false) OVER ({file_window})"))
        .withColumn("is_regular", F.expr(f"{all_regular} AND {all_quotes_closed}"))
    )


def _read_range_records(ranges: DataFrame) -> DataFrame:
    def read_ranges(batches: Batches) -> Batches:
        for byte_range, file in file_access.iter_open_files(batches):
            for records in csv_bytes.read_records(
                file, byte_range["start"], byte_range["stop"], byte_range["inside"]
            ):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return ranges.mapInArrow(read_ranges, "record binary").selectExpr(
        "string(record) AS record"
    )


def _repartition_by_task(ranges: DataFrame, num_tasks: int) -> DataFrame:
    return ranges.repartitionById(num_tasks, F.col("task").cast("int"))
