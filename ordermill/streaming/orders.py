"""Process and load orders as a stream, reusing the batch jobs' logic."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordermill.operators.rows import repartition_small_scan
from ordermill.plans.load import load_warehouse
from ordermill.plans.process import assess_mails
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.session import run_concurrently
from ordermill.sources.documents import DocumentReader, json_reader
from ordermill.sources.folder import SourceFolder, scan_emails, sidecars_in
from ordermill.sources.mail import read_order_docs
from ordermill.sources.masters import Masters
from ordermill.storage import escape_glob, short_lived_folder
from ordermill.warehouse.store import Warehouse


def process_order_stream(
    files: DataFrame,
    read_sidecars: Callable[[], SourceFolder | DataFrame],
    out_dir: str,
    read_masters: Callable[[], Masters] = Masters,
    *,
    run_at: datetime | None = None,
    reader: DocumentReader = json_reader,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Process the mails in a stream of files, appending to the four outputs as Parquet.

    Sidecars (from a source folder or a DataFrame of files) and master data are reloaded for every
    batch, so a long-running stream picks up changes. A mail whose sidecar hasn't arrived yet is
    logged as NO_ATTACHMENT; use ``late_orders`` to wait for the sidecar instead.
    """

    def process_batch(mails: DataFrame, batch_id: int) -> None:
        sidecars = sidecars_in(read_sidecars(), rules)
        with short_lived_folder(mails.sparkSession) as work_dir:
            docs = read_order_docs(
                mails, sidecars, run_at or datetime.now(UTC), work_dir, reader
            )
            append_outputs(
                assess_mails(docs, read_masters(), work_dir, rules).tables(),
                out_dir,
                batch_id,
            )

    writer = scan_emails(files, rules).writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{out_dir}/_progress")


def append_outputs(
    tables: Mapping[str, DataFrame], out_dir: str, batch_id: int
) -> None:
    """Write the batch to its own partition of each output, so a replay overwrites only its own rows."""

    def write_output(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, *(partial(write_output, *table) for table in tables.items())
    )


def read_stream_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one output of a mail stream, including each row's mail ``path`` and ``batch``."""
    return spark.read.parquet(escape_glob(f"{out_dir}/{name}"))


def load_order_stream(
    docs: DataFrame,
    warehouse: Warehouse,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Load a stream of decoded mails into the warehouse, updating the facts for every month with new orders.

    Orders are deduplicated by order number, keeping the first, so batch boundaries don't affect the result.
    A month is rebuilt the first time it is affected, unless it is known to be up to date. Later batches
    append only their own facts.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_warehouse(
            warehouse,
            repartition_small_scan(batch_df),
            first_copy_wins=True,
            run_at=run_at,
            rules=rules,
        )

    checkpoint_dir = warehouse.root / "_progress"
    return docs.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
