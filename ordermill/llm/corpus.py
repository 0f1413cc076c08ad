"""Reader for the documents table, plus column expressions and helpers shared by all operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_if_small
from ordermill.storage import Location, materialize_and_clean_shuffle, pin_counted

# A word is a run of characters other than ASCII whitespace, consistent with bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_BYTES = 16

_SLICE_BYTES = 2 << 20


def read_documents(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the documents table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(
        (Location(spark, data_dir) / f"{name}.parquet").escaped_path()
    )


def doc_id() -> Column:
    return F.expr("CAST(doc_id AS bigint) AS doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def split_words(text: Column | str) -> Column:
    """Split text into ``WORD_PATTERN`` words. A single-character split is faster than regex matching."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def doc_key() -> Column:
    """Build a non-null, 16-byte document key that sorts in ``doc_id`` order.

    Rows with the same id but different text get different keys, which keeps joins unambiguous.
    """
    sortable_id = F.expr("coalesce(CAST(doc_id AS bigint) ^ shiftleft(1L, 63), -1L)")
    content_hash = F.xxhash64(text_or_empty(), F.isnull("doc_id"))
    hex_parts = (
        F.lpad(F.hex(part), KEY_BYTES, "0") for part in (sortable_id, content_hash)
    )
    return F.unhex(F.concat(*hex_parts)).alias("doc_key")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions. Unpack it with ``row.*``."""
    return F.expr("struct(*) AS row")


def deduplicate_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one ``row_struct`` per key. ``keys`` is a narrow DataFrame with each row's key columns.

    Only rows with duplicate keys are shuffled for ranking. Ties are broken by their non-text columns.
    """
    duplicate_keys, count = pin_counted(
        keys.groupBy(keys.columns).count().filter("count > 1").drop("count")
    )
    if not count:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, count)
    window = Window.partitionBy(keys.columns).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    ranked_df = df.join(duplicate_keys, keys.columns, "left_semi").withColumn(
        "place", F.row_number().over(window)
    )
    return df.join(duplicate_keys, keys.columns, "left_anti").union(
        ranked_df.filter("place = 1").drop("place")
    )


def filter_kept_documents(documents: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one document row, with all its columns, per ``doc_key`` marked ``kept`` in ``flags_df``."""
    flags_df = materialize_and_clean_shuffle(flags_df.select("doc_key", "kept"))
    dropped_keys = (
        flags_df.groupBy("doc_key")
        .agg(F.expr("any(kept) AS kept"))
        .filter("NOT kept")
        .drop("kept")
    )
    retained_df = documents.select(doc_key(), row_struct()).join(
        materialize_and_clean_shuffle(dropped_keys), "doc_key", "left_anti"
    )
    return deduplicate_rows(retained_df, flags_df.select("doc_key")).select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MB of ``column`` data each, to bound task memory usage."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
