"""License notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. The join
orders words by ascending document frequency and applies the prefix, length and positional filters of
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import doc_id, doc_key, split_batches, text_bytes
from ordermill.llm.notices import TEMPLATES, Template
from ordermill.operators.joins import broadcast_if_small, lookup_join
from ordermill.storage import materialize_and_clean_shuffle

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_OOV_TOKEN = -1
_MIN_STRIDE = 8
_INDEX_ENTRY_SCHEMA = """stride long, token long, template_position long, template_tokens array<long>, needed long,
    label string, is_phrase boolean, is_base boolean, wording array<long>, needs array<long>,
    unless array<long>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect the licenses mentioned in each document.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Each template is
    compared against sliding blocks with 50% overlap, whose stride is the template's length rounded up to
    a power of two. A notice therefore fits entirely in one block, and templates are matched independently.

    Returns these columns:

    - ``doc_id`` and ``n_words``;
    - ``n_base``: the number of base phrase occurrences;
    - ``first_word`` and ``last_word``: their minimum and maximum start offsets (0-based, null if none);
    - ``base_labels``: the labels of those base phrases;
    - ``labels``: the base labels plus those of other templates that match a block at or above
      ``threshold``, deduplicated, sorted and comma-separated;
    - ``score``: the highest containment among these matches, or 0.

    Null or empty text has no words and no labels. Duplicate rows and rows with null ids are preserved,
    other columns are ignored, and empty input gives an empty result. No text is shuffled.
    """
    template_words = [_tokenize(template.wording.encode()) for template in templates]
    if not template_words or not all(template_words) or not 0 < threshold <= 1:
        raise ValueError(
            "Give at least one template, each with words, and a threshold in (0, 1]"
        )
    constraint_words = (
        _tokenize(f"{template.needs} {template.unless}".encode())
        for template in templates
    )
    vocabulary = frozenset().union(*template_words, *constraint_words)
    profiles = materialize_and_clean_shuffle(_profile_documents(documents, vocabulary))
    ranks = _rank_by_document_frequency(profiles, vocabulary)
    exact_threshold = Fraction(str(threshold))
    entries = [
        entry
        for template in templates
        for entry in _build_prefix_entries(template, ranks, exact_threshold)
    ]
    index = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(entries), _INDEX_ENTRY_SCHEMA
    )
    matches = _match_templates(
        _blocks(documents, ranks, entries), broadcast_if_small(index, len(entries))
    )
    return _summarize_matches(profiles, matches)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _profile_documents(documents: DataFrame, vocabulary: frozenset[bytes]) -> DataFrame:
    """Return each document's word count and the vocabulary words it contains."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenized = map(_tokenize, batch["text"].to_pylist())
            counts, matched = zip(
                *(
                    (len(words), list(vocabulary.intersection(words)))
                    for words in tokenized
                )
            )
            profiled = batch.drop_columns("text").append_column(
                "n_words", pa.array(counts)
            )
            yield profiled.append_column(
                "template_words", pa.array(matched, pa.list_(pa.binary()))
            )

    return documents.select(doc_id(), doc_key(), text_bytes()).mapInArrow(
        profile_batches,
        "doc_id bigint, doc_key binary, n_words bigint, template_words array<binary>",
    )


def _rank_by_document_frequency(
    profiles: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, int]:
    """Rank the vocabulary by ascending document frequency. Collects one row per word to the driver."""
    counts = (
        profiles.select(F.explode("template_words").alias("word"))
        .groupBy("word")
        .count()
    )
    doc_frequency = {bytes(word): count for word, count in counts.collect()}
    rarest_first = sorted(
        vocabulary, key=lambda word: (doc_frequency.get(word, 0), word)
    )
    return {word: rank for rank, word in enumerate(rarest_first)}


def _build_prefix_entries(
    template: Template, ranks: dict[bytes, int], threshold: Fraction
) -> Iterator[dict]:
    """Yield index entries for a template's prefix: its rarest tokens, one of which any match must contain."""
    texts = template.wording, template.needs, template.unless
    sequence, required, excluded = (
        [ranks[word] for word in _tokenize(text.encode())] for text in texts
    )
    tokens = sorted(set(sequence))
    min_overlap = len(tokens) if template.phrase else math.ceil(threshold * len(tokens))
    for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
        yield {
            "stride": max(_MIN_STRIDE, 1 << (len(sequence) - 1).bit_length()),
            "token": token,
            "template_position": position,
            "template_tokens": tokens,
            "needed": min_overlap,
            "label": template.label,
            "is_phrase": template.phrase,
            "is_base": template.phrase and template.base,
            "wording": sequence,
            "needs": required,
            "unless": excluded,
        }


def _blocks(
    documents: DataFrame, ranks: dict[bytes, int], entries: list[dict]
) -> DataFrame:
    """Return the blocks that contain a prefix token indexed for their stride, with words encoded as ranks."""
    masks_by_stride = defaultdict(lambda: np.zeros(len(ranks) + 1, bool))
    for entry in entries:
        masks_by_stride[entry["stride"]][entry["token"]] = True
    prefix_masks = list(masks_by_stride.items())

    def extract_blocks(key: bytes, text: bytes) -> Iterator[tuple]:
        tokens = np.fromiter(
            map(ranks.get, _tokenize(text), repeat(_OOV_TOKEN)), np.int64
        )
        for stride, is_indexed in prefix_masks:
            hit_segments = set((is_indexed[tokens].nonzero()[0] // stride).tolist())
            for block_index in hit_segments | {
                segment - 1 for segment in hit_segments if segment
            }:
                yield key, stride, block_index * stride, tokens[
                    block_index * stride : (block_index + 2) * stride
                ]

    def build_block_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = zip(batch["doc_key"].to_pylist(), batch["text"].to_pylist())
            if blocks := [
                block for key, text in texts for block in extract_blocks(key, text)
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*blocks))),
                    ["doc_key", "stride", "start", "words"],
                )

    schema = "doc_key binary, stride bigint, start bigint, words array<bigint>"
    return documents.select(doc_key(), text_bytes()).mapInArrow(
        build_block_batches, schema
    )


def _match_templates(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per matching (block, template) pair, with the start offsets of any phrase matches."""
    candidates = (
        blocks.selectExpr(
            "*",
            f"sort_array(array_distinct(array_remove(words, {_OOV_TOKEN}))) AS tokens",
        )
        .selectExpr("*", "posexplode(tokens) AS (position, token)")
        .join(index, ["stride", "token"])
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - position, size(template_tokens) - template_position) >= needed"
        )
    )
    # The join emits a pair once per shared prefix token. Verify only the first to avoid duplicates.
    verified = candidates.selectExpr(
        "*", "array_intersect(tokens, template_tokens) AS shared"
    ).filter(
        """token = array_min(shared) AND size(shared) >= needed AND size(array_except(needs, tokens)) = 0
        AND (is_phrase OR NOT arrays_overlap(unless, tokens))"""
    )
    # Blocks overlap, so each one reports only the occurrences that start in its first half.
    phrase_offsets = f"""
        filter(sequence(start, start + stride - 1),
            (place, i) -> is_phrase AND slice(words, i + 1, size(wording)) = wording
                AND NOT array_contains(unless, nvl(get(words, i + size(wording)), {_OOV_TOKEN}))) AS places
    """
    containment = "size(shared) / size(template_tokens) AS containment"
    matches = verified.selectExpr(
        "doc_key", "label", "is_phrase", "is_base", containment, phrase_offsets
    )
    return matches.filter("NOT is_phrase OR size(places) > 0")


def _summarize_matches(profiles: DataFrame, matches: DataFrame) -> DataFrame:
    match_summary = (
        matches.withColumn(
            "place", F.explode_outer(F.expr("if(is_base, places, NULL)"))
        )
        .groupBy("doc_key")
        .agg(
            F.expr("count(DISTINCT place, label) AS n_base"),
            F.expr("min(place) AS first_word"),
            F.expr("max(place) AS last_word"),
            F.expr("collect_set(if(is_base, label, NULL)) AS base_labels"),
            F.expr("collect_set(label) AS labels"),
            F.expr("max(containment) AS score"),
        )
    )
    return lookup_join(profiles, match_summary, "doc_key").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0) AS score",
    )
