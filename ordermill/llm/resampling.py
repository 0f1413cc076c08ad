"""Sample documents that resemble a target dataset, using importance resampling on hashed n-grams.

The corpus and target are each reduced to counts over a fixed number of hash buckets. Their log ratios form
a small array that tasks use to weight documents. Adding Gumbel noise and taking the top k scores then
samples without replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Text is scanned twice but never shuffled, and only the sampled documents are sorted.
"""

import math
import string
from collections.abc import Iterator
from fractions import Fraction
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    doc_id,
    doc_key,
    filter_kept_documents,
    split_batches,
    text_bytes,
)
from ordermill.llm.selection import select_kth_smallest
from ordermill.operators.ranking import with_row_number
from ordermill.storage import materialize_and_clean_shuffle

# Weights and scores are fixed-point natural logs (integer thousandths), so sums and ties are exact.
_SCALE = 1000

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    share: float = 0.25,
    min_words: int = 20,
    max_run: int = 2,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample from the documents with at least ``min_words`` words, favouring those similar to ``target``.

    ``share`` is the sampling fraction; the sample size is rounded down. A word is a sequence of digits,
    letters and non-ASCII characters, with A-Z lowercased. Features are all n-grams of up to ``max_run``
    words, regardless of text length. ``target`` only needs a ``text`` column.

    For every row, returns ``doc_id``, ``n_features``, ``weight`` (the mean feature log ratio, rounded down),
    ``score`` (the weight plus noise determined by ``seed`` and the id), ``rank`` (1-based; null if not
    sampled), ``n_words`` and ``doc_key``. Text that is null or has no words gets no features and weight 0.
    Ties are broken by ascending id, nulls last. Duplicate rows are separate candidates with consecutive
    ranks, so the cutoff may fall between them. Other columns are ignored. Empty input returns no rows, and
    an empty target favours features that are rare in the corpus.
    """
    if not 0 <= share <= 1 or max_run < 1 or buckets < 1:
        raise ValueError(
            "The share must be in [0, 1], and there must be features and buckets"
        )
    log_ratios = compute_bucket_weights(
        *(count_features(texts, max_run, buckets) for texts in (documents, target))
    )
    weighted = _score_documents(documents, log_ratios, max_run).withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    scored = materialize_and_clean_shuffle(
        weighted.withColumn("row", F.monotonically_increasing_id())
    )
    keyed = scored.withColumn(
        "key", F.when(F.col("n_words") >= min_words, _sampling_sort_key())
    )
    n_candidates = scored.filter(F.col("n_words") >= min_words).count()
    ranked = _rank_top_k(
        keyed, math.floor(Fraction(share).limit_denominator(1_000_000) * n_candidates)
    )
    return ranked.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words", "doc_key"
    )


def sample_documents(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows sampled by ``importance_resample``, deduplicated and with all columns unchanged."""
    ranked = importance_resample(documents, target, **options)
    return filter_kept_documents(
        documents, ranked.withColumn("kept", F.isnotnull("rank"))
    )


def count_features(texts: DataFrame, max_run: int, buckets: int) -> list[int]:
    """Count features per hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_batches(batches):
            features = [
                _hash_ngrams(_tokenize(text), max_run, buckets)
                for text in batch["text"].to_pylist()
            ]
            counts += np.bincount(np.concatenate(features), minlength=buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    partial_counts = texts.select(text_bytes()).mapInArrow(
        count_partition, "bucket bigint, features bigint"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("features").collect())
    return [totals.get(bucket, 0) for bucket in range(buckets)]


def compute_bucket_weights(corpus: list[int], target: list[int]) -> np.ndarray:
    """Compute each bucket's scaled log ratio of target to corpus probability, with add-one smoothing."""
    corpus_size, target_size = (
        float(sum(counts) + len(counts)) for counts in (corpus, target)
    )
    ratios = (
        (t + 1) * corpus_size / ((s + 1) * target_size)
        for s, t in zip(corpus, target, strict=True)
    )
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_ngrams(words: list[bytes], max_run: int, buckets: int) -> np.ndarray:
    """Hash each n-gram to a bucket, computing its CRC-32 incrementally from its (n-1)-gram prefix."""
    hashes = list(map(crc32, words))
    checksums = [np.array(hashes, np.int64)]
    for prefix_length in range(1, max_run):
        hashes = list(
            map(crc32, words[prefix_length:], map(crc32, repeat(b" "), hashes))
        )
        checksums.append(np.array(hashes, np.int64))
    return np.concatenate(checksums) % buckets


def _score_documents(
    documents: DataFrame, log_ratios: np.ndarray, max_run: int
) -> DataFrame:
    def score_text(text: bytes) -> tuple[int, int, int]:
        words = _tokenize(text)
        features = _hash_ngrams(words, max_run, len(log_ratios))
        return (
            len(words),
            len(features),
            int(log_ratios[features].sum()) // max(len(features), 1),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            n_words, n_features, weights = zip(
                *map(score_text, batch["text"].to_pylist())
            )
            id_columns = {name: batch[name] for name in ("doc_id", "doc_key")}
            yield pa.record_batch(
                id_columns
                | {"n_words": n_words, "n_features": n_features, "weight": weights}
            )

    schema = "doc_id bigint, doc_key binary, n_words bigint, n_features bigint, weight bigint"
    return documents.select(doc_id(), doc_key(), text_bytes()).mapInArrow(
        score_partition, schema
    )


def _gumbel_noise(seed: int) -> Column:
    digest = f"sha2(concat('{seed:d}:', nvl(string(doc_id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {1 << 32}D"
    return F.expr(f"floor(-{_SCALE}D * ln(-ln({uniform})))")


def _sampling_sort_key() -> Column:
    """Build a unique binary key that sorts by descending score, then by id with nulls last."""
    parts = "~score", "nvl(doc_id, ~shiftleft(1L, 63))", "bigint(doc_id IS NULL)", "row"
    hex_parts = ", ".join(
        f"lpad(hex(({part}) ^ shiftleft(1L, 63)), 16, '0')" for part in parts
    )
    return F.expr(f"unhex(concat({hex_parts}))")


def _rank_top_k(keyed: DataFrame, k: int) -> DataFrame:
    """Assign a ``rank`` to the rows with the ``k`` smallest keys, and null to the rest."""
    unranked = keyed.withColumn("rank", F.expr("bigint(NULL)"))
    if not k:
        return unranked
    is_top_k = F.coalesce(
        F.col("key") <= F.lit(select_kth_smallest(keyed.select("key"), k)), F.lit(False)
    )
    return with_row_number(keyed.filter(is_top_k), ["key"], "rank").unionByName(
        unranked.filter(~is_top_k)
    )
