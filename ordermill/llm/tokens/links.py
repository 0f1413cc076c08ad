"""Vocabulary-level and per-document link statistics, computed from the groups of ``align_tokens``.

A link is an A token and a B token that end at the same byte, so each group has exactly one: the last
token of each side. One linked token is always a suffix of the other. The number of distinct id pairs is
therefore bounded by the vocabularies' size in bytes, not by the corpus, so their counts can be broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import split_batches
from ordermill.llm.tokens.chunks import TOKEN_ID, pack, unpack

_ID_BITS = 32
# Delimiter after a token, indexed by 2 * side, plus one if the next token is on the other side.
_DELIMITERS = pa.array([",", "|", ",", ";"])


def count_links(alignments: DataFrame) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` pair with its ``n_links`` count across all documents.

    ``is_best`` flags the most frequent pairs for each B id, including ties. These pairs map B's
    vocabulary to A's. Alignments without tokens are ignored.
    """

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "groups"):
            pairs, _ = _encode_links(batch["groups"])
            yield pa.record_batch(
                pc.value_counts(pairs).flatten(), names=["pair", "n_links"]
            )

    partial_counts = alignments.select("groups").mapInArrow(
        count_partition_links, "pair bigint, n_links bigint"
    )
    link_counts = partial_counts.groupBy("pair").agg(F.expr("sum(n_links) AS n_links"))
    id_exprs = (
        f"shiftright(pair, {_ID_BITS}) AS a_id",
        f"pair & {(1 << _ID_BITS) - 1} AS b_id",
    )
    is_best = F.expr("n_links = max(n_links) OVER (PARTITION BY b_id)")
    return link_counts.selectExpr(*id_exprs, "n_links").withColumn("is_best", is_best)


def score_links(alignments: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Score each document's links by their frequency in the ``count_links`` output for any corpus.

    Adds ``n_links``, ``n_best`` (links whose pair is flagged ``is_best``) and ``count_sum`` (the sum of
    the links' pair counts, 0 for an unknown pair). Formats ``groups`` as ``a1,a2|b1;a3|b2,b3``, or as
    an empty string if there are no tokens.
    """
    pair_key = F.expr(f"shiftleft(a_id, {_ID_BITS}) | b_id AS pair")
    lookup = (
        link_counts.select(pair_key, "n_links", F.col("is_best").cast("bigint"))
        .toArrow()
        .sort_by("pair")
    )
    # Unknown pairs resolve to a sentinel row that sorts after all real pairs.
    sentinel_row = np.iinfo(np.int64).max, 0, 0
    columns = [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(lookup.columns, sentinel_row)
    ]
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(columns)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_pairs, n_links, is_best = broadcast_lookup.value
        for batch in split_batches(batches, "groups"):
            pairs, offsets = _encode_links(batch["groups"])
            distinct_pairs, indices = _factorize(pairs)
            insertion_points = np.searchsorted(known_pairs, distinct_pairs)
            lookup_indices = np.where(
                known_pairs[insertion_points] == distinct_pairs, insertion_points, -1
            )[indices]
            scores = {
                "n_links": np.diff(offsets),
                "n_best": _segment_sums(is_best[lookup_indices], offsets),
                "count_sum": _segment_sums(n_links[lookup_indices], offsets),
                "groups": _format_groups(batch["groups"]),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | scores
            )

    passthrough_cols = "doc_id", "n_a", "n_b", "n_groups"
    numeric_ddl = ", ".join(
        f"{name} bigint"
        for name in (*passthrough_cols, "n_links", "n_best", "count_sum")
    )
    return alignments.select(*passthrough_cols, "groups").mapInArrow(
        score_partition, f"{numeric_ddl}, groups string"
    )


def _side_end_mask(codes: np.ndarray) -> np.ndarray:
    """Flag the last token of each side in each group. Flagged tokens alternate between A and B."""
    return np.diff((codes & 1).astype(bool), append=False)


def _encode_links(groups: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into one int64, and each document's offset into the links."""
    codes, offsets = unpack(groups, TOKEN_ID)
    side_end_indices = np.flatnonzero(_side_end_mask(codes))
    ids = (codes[side_end_indices] >> 1).astype(np.int64)
    return (ids[0::2] << _ID_BITS) | ids[1::2], np.searchsorted(
        side_end_indices, offsets
    ) // 2


def _format_groups(groups: pa.Array) -> pa.Array:
    codes, offsets = unpack(groups, TOKEN_ID)
    uniques, indices = _factorize(2 * codes + _side_end_mask(codes))
    formatted_ids = pc.binary_join_element_wise(
        pc.cast(uniques >> 2, pa.string()), _DELIMITERS.take(uniques & 3), ""
    )
    text, byte_offsets = unpack(formatted_ids.take(indices))
    return pc.ascii_rtrim(pack(text, byte_offsets[offsets]).view(pa.string()), ";")


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])
