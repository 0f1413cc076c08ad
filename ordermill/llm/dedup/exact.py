"""Exact deduplication that avoids data skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: per batch, per salt, and globally. The digest is used only
for partitioning; each stage compares the full texts. After each stage, only a group's representative
row retains its text and the duplicates are reduced to ids, so a hot text is shuffled to its final
task only once per salt.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    doc_id,
    doc_key,
    filter_kept_documents,
    get_shuffle_partitions,
    text_bytes,
)

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    *,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns for every row, including duplicates: ``doc_id``, ``keep_id`` (the id of the kept row),
    ``group_size``, ``kept``, the text's ``digest`` and the row's ``doc_key``. ``salts`` is the maximum
    number of tasks that process one text's duplicates; it defaults to the number of shuffle partitions.

    Null text is treated as empty, and null ids have the lowest priority. Exactly one row per group is
    kept, even if rows are identical. Other columns are ignored, and empty input produces empty output.
    """
    partial_df = documents.select(doc_id(), doc_key(), text_bytes()).mapInArrow(
        _combine_batches, "text binary, ids array<bigint>, keys array<binary>"
    )
    salt = F.spark_partition_id() % (salts or get_shuffle_partitions(documents))
    salted_df = partial_df.withColumns({"digest": digest(F.col("text")), "salt": salt})
    return _propagate_outcomes(_combine_globally(_combine_within_salts(salted_df)))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_text = pa.table(batch).group_by("text", use_threads=False)
        combined = by_text.aggregate([("doc_id", "list"), ("doc_key", "list")])
        yield from combined.rename_columns(
            {"doc_id_list": "ids", "doc_key_list": "keys"}
        ).to_batches(1024)


def _combine_within_salts(salted_df: DataFrame) -> DataFrame:
    """Aggregate by text and salt, then explode to one row per document. Only representatives retain text."""
    window_spec = "PARTITION BY digest, salt, text ORDER BY array_max(ids) DESC"
    ranked_df = salted_df.selectExpr(
        "*",
        f"max(array_max(ids)) OVER ({window_spec} {_UNBOUNDED_FRAME}) AS salt_winner",
        f"sum(size(ids)) OVER ({window_spec} {_UNBOUNDED_FRAME}) AS salt_size",
        f"row_number() OVER ({window_spec}) AS place",
    )
    exploded_df = ranked_df.selectExpr(
        "*", "posexplode(sort_array(arrays_zip(ids, keys), false)) AS (nth, member)"
    )
    return exploded_df.selectExpr(
        "member.ids AS doc_id",
        "member.keys AS doc_key",
        "digest",
        "salt",
        "salt_winner",
        "salt_size",
        "if(place = 1 AND nth = 0, text, NULL) AS text",
    )


def _combine_globally(df: DataFrame) -> DataFrame:
    """Aggregate representatives across salts. Other rows pass through ungrouped, with a null ``outcome``."""
    window_spec = "PARTITION BY digest, bystander, text ORDER BY doc_id DESC, salt"
    keep_id = f"max(doc_id) OVER ({window_spec} {_UNBOUNDED_FRAME})"
    group_size = f"sum(salt_size) OVER ({window_spec} {_UNBOUNDED_FRAME})"
    return df.selectExpr(
        "*", "if(text IS NULL, xxhash64(doc_key, salt), NULL) AS bystander"
    ).selectExpr(
        *(name for name in df.columns if name != "text"),
        f"if(text IS NULL, NULL, struct({keep_id} AS keep_id, {group_size} AS group_size)) AS outcome",
        f"text IS NOT NULL AND row_number() OVER ({window_spec}) = 1 AS kept",
    )


def _propagate_outcomes(df: DataFrame) -> DataFrame:
    """Propagate ``outcome`` from each salt's representative row to its duplicates."""
    propagated_df = df.withColumn(
        "outcome", F.expr("max(outcome) OVER (PARTITION BY digest, salt, salt_winner)")
    )
    return propagated_df.select("doc_id", "outcome.*", "kept", "digest", "doc_key")
