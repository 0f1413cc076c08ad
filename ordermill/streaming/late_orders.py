"""Process mails as they arrive, buffering those without a PDF until their sidecar arrives.

Mails and sidecars are matched in Spark's state store, keyed by sidecar path. Whichever arrives first is
buffered as decoded text, never as raw bytes, and the state is removed in the batch that completes the pair.
Each batch therefore accesses only its own files' keys, and the state holds only unmatched records.
"""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordermill.functions.dates import seconds_between
from ordermill.plans.process import assess_mails
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.schemas import TABLES, Schema, to_ddl
from ordermill.sources import mail
from ordermill.sources.documents import DOCUMENT, DocumentReader, json_reader
from ordermill.sources.folder import scan_emails, scan_sidecar_pdfs, sidecar_path
from ordermill.sources.masters import Masters
from ordermill.sources.tables import empty_table
from ordermill.storage import Location, materialize, short_lived_folder
from ordermill.streaming.orders import append_outputs

_SIDECAR_SCHEMA: Schema = {
    "modified_at": "timestamp",
    "attachment_name": "string",
    "document": DOCUMENT,
}
_PENDING_MAIL_SCHEMA: Schema = {
    name: TABLES["order_docs"][name] for name in ("path", *mail.MAIL_FIELDS)
} | {"modified_at": "timestamp"}
_MAIL_SCHEMA: Schema = (
    _PENDING_MAIL_SCHEMA | _SIDECAR_SCHEMA | {"origin": "string", "error": "string"}
)
_PAIR_SCHEMA = "mail string, sidecar string"
# Mails that need no sidecar pass through the stateful operator in this many buckets, so each is decoded only once.
_NUM_STATE_BUCKETS = 256


def recover_late_orders(
    files: DataFrame,
    out_dir: str,
    read_masters: Callable[[], Masters] = Masters,
    *,
    patience: timedelta | None = None,
    run_at: datetime | None = None,
    reader: DocumentReader = json_reader,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Process a stream of mails and sidecars, appending to the four outputs as Parquet.

    A readable mail without a PDF attachment is processed as soon as both it and its sidecar have arrived,
    regardless of the delay between them. Until then it is visible only through ``read_pending_mails``.
    A fifth output, ``recovered``, records the ``path`` and ``wait_seconds`` of each such mail (0 if its sidecar
    arrived first). All other mails are processed immediately.

    ``patience`` is a TTL that prevents unbounded state growth. It is measured from when the stream saw a
    file, not from the file's timestamp, and expiry is only detected when a later file arrives. An expired
    mail is logged as NO_ATTACHMENT and an unmatched sidecar is evicted. The TTL can't be enabled or
    disabled once ``out_dir`` has a checkpoint.
    """
    if patience is not None and patience < timedelta(seconds=1):
        raise ValueError("The patience must be a second or more")
    decoded_mails = mail.decode_emails(
        scan_emails(files, rules), run_at or F.current_timestamp(), ["modified_at"]
    )
    needs_sidecar = F.expr(mail.NEEDS_SIDECAR)
    mails = mail.describe_attachments(decoded_mails, reader).select(
        F.when(needs_sidecar, sidecar_path(rules)).otherwise("").alias("awaited"),
        F.when(needs_sidecar, 0)
        .otherwise(F.pmod(F.hash("path"), F.lit(_NUM_STATE_BUCKETS)))
        .alias("lane"),
        _serialize_to_json(_MAIL_SCHEMA).alias("mail"),
    )
    sidecars = mail.describe_sidecars(scan_sidecar_pdfs(files, rules), reader).select(
        F.col("path").alias("awaited"),
        F.lit(0).alias("lane"),
        _serialize_to_json(_SIDECAR_SCHEMA).alias("sidecar"),
    )

    def process_batch(pairs: DataFrame, batch_id: int) -> None:
        with short_lived_folder(pairs.sparkSession) as work_dir:
            complete_mails = materialize(
                _merge_sidecar_fields(pairs), work_dir / "complete_mails"
            )
            tables = assess_mails(
                mail.as_order_docs(complete_mails), read_masters(), work_dir, rules
            ).tables()
            tables["recovered"] = complete_mails.where("origin = 'SIDECAR'").select(
                "path", "wait_seconds"
            )
            append_outputs(tables, out_dir, batch_id)

    pairs = _match_mails_to_sidecars(
        mails.unionByName(sidecars, allowMissingColumns=True), patience
    )
    return pairs.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{out_dir}/_progress"
    )


def read_pending_mails(spark: SparkSession, out_dir: str) -> DataFrame:
    """Query the state store for decoded mails still missing their sidecar as of the last batch."""
    checkpoint_dir = Location(spark, out_dir) / "_progress"
    if not (checkpoint_dir / "commits").names("[0-9]*"):
        return empty_table(spark, _PENDING_MAIL_SCHEMA)
    pending_mails = (
        spark.read.format("statestore")
        .load(checkpoint_dir.path)
        .select("value.groupState.mail")
        .dropna()
    )
    return _deserialize_from_json(pending_mails, "mail", _PENDING_MAIL_SCHEMA).select(
        "mail.*"
    )


def _match_mails_to_sidecars(
    arrivals: DataFrame, patience: timedelta | None
) -> DataFrame:
    """Emit each ``mail`` once it is complete or has timed out, with its matching ``sidecar``, if any."""

    def update_pair_state(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        columns, (sidecar_key, _) = ["mail", "sidecar"], key
        if not sidecar_key:
            yield from (frame[columns] for frame in frames)
            return
        pair = state.get if state.exists else (None, None)
        for frame in frames:
            pair = tuple(
                buffered or min(frame[col].dropna(), default=None)
                for buffered, col in zip(pair, columns)
            )
        if all(pair) or state.hasTimedOut:
            state.remove()
            if pair[0]:
                yield pd.DataFrame([pair], columns=columns)
        else:
            state.update(pair)
            if patience:
                state.setTimeoutTimestamp(int(frame["seen_millis"].max()))

    timeout = GroupStateTimeout.NoTimeout
    if patience:
        # Watermark on the batch timestamp rather than the file timestamps, so no file is dropped as late data.
        batch_time_cols = {
            "seen_at": F.current_timestamp(),
            "seen_millis": F.unix_millis(F.current_timestamp()),
        }
        arrivals = arrivals.withColumns(batch_time_cols).withWatermark(
            "seen_at", f"{patience.total_seconds()} seconds"
        )
        timeout = GroupStateTimeout.EventTimeTimeout
    return arrivals.groupBy("awaited", "lane").applyInPandasWithState(
        update_pair_state, _PAIR_SCHEMA, _PAIR_SCHEMA, "append", timeout
    )


def _merge_sidecar_fields(pairs: DataFrame) -> DataFrame:
    parsed_pairs = _deserialize_from_json(
        _deserialize_from_json(pairs, "mail", _MAIL_SCHEMA), "sidecar", _SIDECAR_SCHEMA
    ).select("mail.*", "sidecar")
    merged_cols = {
        "origin": F.expr("if(sidecar IS NULL, origin, 'SIDECAR')"),
        "attachment_name": F.expr("nvl(sidecar.attachment_name, attachment_name)"),
        "document": F.expr("nvl(sidecar.document, document)"),
        "wait_seconds": F.greatest(
            seconds_between("modified_at", "sidecar.modified_at"), F.lit(0)
        ),
    }
    return parsed_pairs.withColumns(merged_cols).drop("sidecar")


def _serialize_to_json(schema: Schema) -> Column:
    """Serialize columns to a JSON string that passes through pandas unchanged.

    Timestamps are encoded as epoch microseconds to preserve precision.
    """
    timestamp_cols = {
        name: F.unix_micros(name).alias(name)
        for name, dtype in schema.items()
        if dtype == "timestamp"
    }
    return F.to_json(F.struct(*(timestamp_cols.get(name, name) for name in schema)))


def _deserialize_from_json(df: DataFrame, column: str, schema: Schema) -> DataFrame:
    timestamp_fields = [name for name, dtype in schema.items() if dtype == "timestamp"]
    json_options = {"maxStringLen": str(2**31 - 1)}
    parsed = F.from_json(
        column, to_ddl(schema | dict.fromkeys(timestamp_fields, "bigint")), json_options
    )
    struct_col = F.col(column)
    for name in timestamp_fields:
        struct_col = struct_col.withField(name, F.timestamp_micros(F.col(column)[name]))
    return df.withColumn(column, parsed).withColumn(column, struct_col)
