"""Align the output of two tokenizers on the same text, as needed for cross-tokenizer distillation.

Texts are split into byte ranges, each range yields a fragment (see ``fragments``), and a tree reduction
in Spark composes the fragments. Single-range texts are aligned without a shuffle. The ranges of longer
texts are distributed across tasks to parallelize both tokenization and alignment.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from ordermill.llm.corpus import (
    doc_id,
    get_shuffle_partitions,
    split_batches,
    text_or_empty,
)
from ordermill.llm.tokens.chunks import load_once_per_worker
from ordermill.llm.tokens.encoders import OffsetEncoder, load_encoder
from ordermill.llm.tokens.fragments import (
    FRAGMENT_TYPE,
    compose_all,
    fragment_of,
    finalize_alignment,
)
from ordermill.storage import materialize_and_clean_shuffle

Encoders = list[Callable[[], OffsetEncoder]]

# A range is excerpt[start:stop]. The excerpt extends to the nearest boundaries that no token can cross.
_RANGE_COLUMNS = ("excerpt", "start", "stop")


def align_tokens(
    documents: DataFrame,
    path_a: str,
    path_b: str,
    *,
    range_bytes: int = 32 << 10,
    fan_in: int = 8,
) -> DataFrame:
    """Split each text's tokens from tokenizers A and B into groups at their shared end byte offsets.

    Each tokenizer is a byte-level ``.json`` file or a SentencePiece model. Both encode the text with one
    leading space and no special tokens; special-token strings are treated as plain text. ``range_bytes``
    and ``fan_in`` (fragments composed per step) only affect how the work is distributed.

    For every row, returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and the packed ``groups`` read by the
    ``links`` module. Text that is null, empty or doesn't round-trip byte for byte through both tokenizers
    has no tokens. Long texts are never truncated. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError(
            "A range needs at least one byte, and a step of the tree two fragments"
        )
    encoders = [
        load_once_per_worker(documents.sparkSession, path, load_encoder)
        for path in (path_a, path_b)
    ]
    texts = documents.select(doc_id(), text_or_empty()).selectExpr(
        "doc_id", "binary(if(text = '', '', concat(' ', text))) AS excerpt"
    )
    is_short = F.length("excerpt") <= range_bytes
    short_ranges = texts.where(is_short).selectExpr(
        "*", "0 AS start", "length(excerpt) AS stop"
    )
    long_ranges = materialize_and_clean_shuffle(
        _ranges(texts.where(~is_short), encoders, range_bytes)
    )
    repartitioned = long_ranges.repartition(
        get_shuffle_partitions(documents), "row", "place"
    )
    long_fragments = _tree_reduce(
        materialize_and_clean_shuffle(_build_fragments(repartitioned, encoders)), fan_in
    )
    all_fragments = _build_fragments(short_ranges, encoders).unionByName(
        long_fragments.select("doc_id", "fragment")
    )
    return all_fragments.select("doc_id", *finalize_alignment(F.col("fragment")))


def _ranges(texts: DataFrame, encoders: Encoders, range_bytes: int) -> DataFrame:
    """Explode texts into ranges with an index (``place``) and count (``parts``). ``row`` separates duplicates."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, text in enumerate(batch["excerpt"]):
                excerpts, starts, stops = zip(
                    *_split_into_ranges(text.as_py(), encoders, range_bytes)
                )
                n_parts = len(excerpts)
                id_columns = {
                    name: pa.repeat(batch[name][index], n_parts)
                    for name in ("doc_id", "row")
                }
                positions = {"place": range(n_parts), "parts": [n_parts] * n_parts}
                yield pa.record_batch(
                    id_columns
                    | positions
                    | dict(zip(_RANGE_COLUMNS, (excerpts, starts, stops)))
                )

    schema = "doc_id long, row long, place long, parts long, excerpt binary, start long, stop long"
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        split_texts, schema
    )


def _split_into_ranges(
    text: bytes, encoders: Encoders, range_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Split a text at multiples of ``range_bytes``, even inside a token or a character.

    A span that must be tokenized as a unit gets at most one split point, so it is sent at most twice.
    """
    data = np.frombuffer(text, np.uint8)
    is_safe = np.logical_and(*(encoder().cut_rule(data) for encoder in encoders))
    bounds = np.concatenate([[0], np.flatnonzero(is_safe), [len(text)]])
    ends = np.arange(range_bytes, len(text), range_bytes)
    _, first_indices = np.unique(
        np.searchsorted(bounds, ends, "right"), return_index=True
    )
    for start, stop in pairwise([0, *ends[first_indices], len(text)]):
        lower = bounds[np.searchsorted(bounds, start, "right") - 1]
        upper = bounds[np.searchsorted(bounds, stop)]
        yield text[lower:upper], int(start - lower), int(stop - lower)


def _build_fragments(ranges: DataFrame, encoders: Encoders) -> DataFrame:
    """Replace each range with its alignment ``fragment``."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "excerpt"):
            encodings = (encoder().encode(batch["excerpt"]) for encoder in encoders)
            fragments = map(
                fragment_of,
                *encodings,
                batch["start"].to_pylist(),
                batch["stop"].to_pylist(),
            )
            yield batch.drop_columns(list(_RANGE_COLUMNS)).append_column(
                "fragment", pa.array(fragments, FRAGMENT_TYPE)
            )

    passthrough = [field for field in ranges.schema if field.name not in _RANGE_COLUMNS]
    return ranges.mapInArrow(
        align_partition,
        StructType(
            [*passthrough, StructField("fragment", from_arrow_type(FRAGMENT_TYPE))]
        ),
    )


def _tree_reduce(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Reduce each text's fragments to one, using only as many tree levels as its length requires."""
    max_parts = fragments.agg(F.max("parts")).first()[0] or 1

    def reduce_to(n_parts: int) -> DataFrame:
        level_inputs = fragments.where(
            F.col("parts").between(n_parts // fan_in + 1, n_parts)
        )
        if n_parts >= max_parts:
            return level_inputs
        return _compose_neighbours(reduce_to(n_parts * fan_in), fan_in).unionByName(
            level_inputs
        )

    return reduce_to(1)


def _compose_neighbours(fragments: DataFrame, fan_in: int) -> DataFrame:
    neighbours = fragments.groupBy(
        "doc_id", "row", "parts", F.expr(f"place DIV {fan_in:d} AS parent")
    ).agg(
        F.expr("sort_array(collect_list(struct(place, fragment))).fragment AS in_order")
    )
    composed = compose_all(F.col("in_order")).alias("fragment")
    return neighbours.select(
        "doc_id", "row", "parts", F.col("parent").alias("place"), composed
    )
