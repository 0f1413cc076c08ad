"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

Each line is shuffled as a hash, a document key and a position. The full texts are shuffled only once,
to join them with the line positions to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    doc_id,
    doc_key,
    get_shuffle_partitions,
    row_struct,
    text_or_empty,
)
from ordermill.operators.rows import filter_without_pushdown
from ordermill.storage import materialize_and_clean_shuffle

_HASH_BYTES = 16


def remove_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    min_length: int = 20,
    salts: int | None = None,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents, except from the one with the largest id.

    Texts are split on line feeds. Lines are compared by 128 bits of their SHA-256 after trimming ASCII
    whitespace and lowercasing A-Z; trimmed lines shorter than ``min_length`` code points are always kept.
    ``salts`` is the maximum number of tasks that process one line; it defaults to the number of shuffle
    partitions.

    Returns for every row ``doc_id``, ``n_lines``, ``n_dropped``, the zero-based ``dropped`` positions and
    the remaining ``text``. Null or empty text counts as one empty line, and long texts are never truncated.
    A line counts once per document, however often it occurs there. Duplicate rows count as one document
    but are all returned. Rows that tie for the largest id all keep the line, and null ids have the lowest
    priority. Other columns are ignored, and empty input produces empty output.
    """
    return _strip_common_lines(documents, min_documents, min_length, salts).drop("row")


def drop_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    min_length: int = 20,
    salts: int | None = None,
) -> DataFrame:
    """Return all rows and columns, with ``text`` replaced by the output of ``remove_common_lines``.

    Text with no lines removed is unchanged, so nulls are preserved. Text with all lines removed becomes
    empty. If an ``n_chars`` column exists, it is updated to match the new text.
    """
    stripped_df = _strip_common_lines(documents, min_documents, min_length, salts)
    cleaned_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_dropped") > 0, cleaned_row).otherwise(F.col("row"))
    return stripped_df.select(row.alias("row")).select("row.*")


def _strip_common_lines(
    documents: DataFrame, min_documents: int, min_length: int, salts: int | None
) -> DataFrame:
    if min_documents < 2:
        raise ValueError("A line is common only if at least two documents hold it")
    texts_df = documents.select(doc_id(), doc_key(), text_or_empty(), row_struct())
    salt = F.pmod(F.hash("doc_key"), F.lit(salts or get_shuffle_partitions(documents)))
    lines_df = materialize_and_clean_shuffle(
        _hash_lines(texts_df, min_length)
    ).withColumn("salt", salt)
    drop_positions_df = (
        lines_df.join(
            _find_common_lines(lines_df, min_documents), ["line_hash", "salt"]
        )
        .filter("doc_id IS DISTINCT FROM keeper")
        .groupBy("doc_key")
        .agg(F.expr("sort_array(collect_set(position)) AS dropped"))
    )
    return _reassemble_texts(texts_df.join(drop_positions_df, "doc_key", "left"))


def _hash_lines(texts_df: DataFrame, min_length: int) -> DataFrame:
    lines_df = texts_df.selectExpr(
        "doc_id", "doc_key", r"posexplode(split(text, '\n')) AS (position, line)"
    )
    trimmed_df = lines_df.withColumn("line", _trim_line(F.col("line")))
    digest = F.unhex(
        F.substring(F.sha2(_ascii_lower(F.col("line")), 256), 1, 2 * _HASH_BYTES)
    )
    hashed_df = trimmed_df.withColumn(
        "line_hash", F.when(F.length("line") >= min_length, digest)
    ).drop("line")
    return filter_without_pushdown(hashed_df, "line_hash IS NOT NULL")


def _trim_line(line: Column) -> Column:
    """Trim ASCII whitespace, skipping ``btrim`` where possible because it indexes every input character."""
    first_byte, last_byte = (
        F.substring(line.cast("binary"), position, 1) for position in (1, -1)
    )
    return F.when(F.least(first_byte, last_byte) > b" ", line).otherwise(
        F.btrim(line, F.lit(string.whitespace))
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but changes other letters, so use it on ASCII lines only."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )


def _find_common_lines(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return each common line's ``keeper`` (largest ``doc_id``), once per salt in which the line occurs.

    Each document maps to a single salt, so the per-salt distinct document counts can be summed.
    """
    per_salt_df = lines_df.groupBy("line_hash", "salt").agg(
        F.expr("count(DISTINCT doc_key) AS holders"), F.expr("max(doc_id) AS keeper")
    )
    totals_df = per_salt_df.groupBy("line_hash").agg(
        F.expr("sum(holders) AS holders"),
        F.expr("max(keeper) AS keeper"),
        F.expr("collect_list(salt) AS salts"),
    )
    common_df = totals_df.filter(F.col("holders") >= min_documents)
    return common_df.selectExpr("line_hash", "explode(salts) AS salt", "keeper")


def _reassemble_texts(texts_df: DataFrame) -> DataFrame:
    split_df = texts_df.withColumns(
        {"lines": F.split("text", "\n"), "dropped": F.expr("nvl(dropped, array())")}
    )
    retained_positions = "array_except(sequence(0, size(lines) - 1), dropped)"
    return split_df.selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "dropped",
        rf"array_join(transform({retained_positions}, position -> lines[position]), '\n') AS text",
        "row",
    )
