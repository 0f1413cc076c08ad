"""Match mails to sidecar PDFs that arrive separately."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.dates import seconds_between
from ordermill.functions.text import file_stem
from ordermill.operators.rows import deduplicate_by_key
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.schemas import Schema, to_ddl
from ordermill.sources.contents import file_size
from ordermill.sources.folder import scan_emails, scan_sidecar_pdfs, sidecar_path
from ordermill.sources.tables import empty_table
from ordermill.storage import Location
from ordermill.streaming.orders import append_outputs

_PAIR_SCHEMA: Schema = {
    "path": "string",
    "mail_landed": "timestamp",
    "sidecar_landed": "timestamp",
    "sidecar_bytes": "bigint",
    "batch": "bigint",
}


def match_sidecars(
    files: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    patience: timedelta | None = None,
) -> DataStreamWriter:
    """Append a row for ``read_sidecar_pairs`` whenever a mail and its sidecar have both arrived.

    They may arrive in either order. Spark's state store keeps file timestamps and sizes, never contents,
    so late-arriving files are still matched and each batch writes only its own pairs. If a file is
    delivered twice, the earliest arrival is used.

    ``patience`` is a TTL that prevents unbounded state growth. Files that the stream sees within that
    interval of each other always match, regardless of their timestamps. At the latest, a file is evicted
    when another arrives twice that interval after it. The TTL can't be changed, enabled or disabled once
    ``out_dir`` has a checkpoint.
    """
    mails = scan_emails(files, rules).select(
        sidecar_path(rules).alias("path"), F.col("modified_at").alias("mail_landed")
    )
    sidecars = scan_sidecar_pdfs(files, rules).select(
        "path",
        F.col("modified_at").alias("sidecar_landed"),
        file_size(files).alias("sidecar_bytes"),
    )
    pairs = (
        _group_by_path(mails.unionByName(sidecars, allowMissingColumns=True), patience)
        .agg(
            F.expr("min(mail_landed) AS mail_landed"),
            F.expr("min(sidecar_landed) AS sidecar_landed"),
            F.expr("min_by(sidecar_bytes, sidecar_landed) AS sidecar_bytes"),
        )
        .dropna(subset=["mail_landed", "sidecar_landed"])
        .drop("window")
    )
    writer = pairs.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out_dir}/_progress"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: append_outputs(
            {"pairs": batch_df}, out_dir, batch_id
        )
    )


def read_sidecar_pairs(
    spark: SparkSession, out_dir: str, max_lag_hours: int = 24
) -> DataFrame:
    """Read the mails and sidecars matched by file stem so far that arrived within ``max_lag_hours`` of each other."""
    pairs_dir = Location(spark, out_dir) / "pairs"
    stored_pairs = empty_table(spark, _PAIR_SCHEMA)
    if pairs_dir.exists():
        stored_pairs = spark.read.schema(to_ddl(_PAIR_SCHEMA)).parquet(
            pairs_dir.escaped_path()
        )
    abs_lag_micros = "abs(unix_micros(sidecar_landed) - unix_micros(mail_landed))"
    earliest_pairs = deduplicate_by_key(
        stored_pairs, "path", ["mail_landed", "sidecar_landed", "-batch"]
    )
    pairs = earliest_pairs.filter(
        f"{abs_lag_micros} <= {max_lag_hours * 3_600_000_000:d}"
    )
    lag_seconds = seconds_between("mail_landed", "sidecar_landed").alias("lag_seconds")
    stem = file_stem("path").alias("stem")
    return pairs.select(
        stem, "mail_landed", "sidecar_landed", lag_seconds, "sidecar_bytes"
    )


def _group_by_path(arrivals: DataFrame, patience: timedelta | None) -> GroupedData:
    """Group by path, and also by sliding window if ``patience`` is set.

    Each file then falls into two overlapping windows, whose state Spark evicts once they close.
    """
    if patience is None:
        return arrivals.groupBy("path")
    if patience < timedelta(seconds=1):
        raise ValueError("The patience must be a second or more")
    # Watermark on the batch timestamp rather than the file timestamps, so no file is dropped as late data.
    watermarked_df = arrivals.withColumn(
        "seen_at", F.current_timestamp()
    ).withWatermark("seen_at", "0 seconds")
    ttl_seconds = patience.total_seconds()
    return watermarked_df.groupBy(
        "path",
        F.window("seen_at", f"{2 * ttl_seconds} seconds", f"{ttl_seconds} seconds"),
    )
