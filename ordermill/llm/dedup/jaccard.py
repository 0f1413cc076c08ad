"""An exact Jaccard similarity join on word n-grams, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose gives all pairwise overlaps.
This module builds the rows of A and groups linked documents into connected components; the
``product`` module performs the multiplication.

Length and prefix filtering prune the candidates: a pair can reach the threshold only if the set sizes
are close and it shares one of the rarest few shingles of each document (Bayardo et al., "Scaling Up
All Pairs Similarity Search", 2007). Most documents are pruned early because those shingles are unique.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.llm.corpus import filter_kept_documents
from ordermill.llm.dedup.product import BlockedProduct
from ordermill.llm.dedup.tally import Tally, map_with_repeated_fingerprints
from ordermill.llm.hashing import find_run_starts, rolling_hashes, word_hashes
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup_join
from ordermill.storage import materialize_and_clean_shuffle


def find_near_duplicates(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words with A-Z lowercased, identified by a 64-bit hash; a
    shorter text is one shingle. Returns for every row ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in its connected component), ``n_links`` (the number of other rows linked to it
    directly), ``kept`` (whether it has the smallest key in its component) and its ``doc_key``.

    The cost of counting links is proportional to the number of links between distinct sets. With
    ``count_links=False``, ``n_links`` is omitted and large groups need only enough links to connect them.

    A text that is null or has no words is never linked, even to its duplicates. Other duplicate rows
    are linked to each other. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    matrix_df = materialize_and_clean_shuffle(
        _build_incidence_matrix(documents, words, min_similarity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Deduplicate identical shingle sets before multiplying, using the smallest row id as the node id.
    sets_df = matrix_df.groupBy("digest").agg(
        F.expr("min(row) AS node"), F.expr("count(*) AS copies")
    )
    sets_df = materialize_and_clean_shuffle(sets_df.filter("digest IS NOT NULL"))
    nodes_df = (
        matrix_df.filter("size(prefix) > 0")
        .withColumnRenamed("row", "node")
        .join(sets_df.drop("digest"), "node")
    )
    product = BlockedProduct(nodes_df, min_similarity, block_shingles)
    if count_links:
        return _assign_components(matrix_df, sets_df, product.all_links())
    return _assign_components(matrix_df, sets_df, product.connecting_links()).drop(
        "n_links"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the row with the smallest id per ``find_near_duplicates`` component, with columns unchanged."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, count_links=False, **options)
    )


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the hashes of a text's distinct shingles in ascending order."""
    tokens = text.lower().split()
    if 0 < len(tokens) < words:
        return word_hashes([b" ".join(tokens)])
    shingles = np.sort(rolling_hashes(word_hashes(tokens), words))
    return shingles[find_run_starts(shingles)]


def _build_incidence_matrix(
    documents: DataFrame, words: int, min_similarity: Fraction
) -> DataFrame:
    """Build the incidence matrix rows, omitting shingles that occur in only one document.

    ``prefix`` lists the shared shingles among a document's rarest; any match must contain one of them.
    A match of equal or greater size must contain one of the first ``n_leading``.
    """
    min_overlap_ratios = min_similarity, 2 * min_similarity / (1 + min_similarity)

    def compute_fingerprints(shard: pa.Table) -> tuple[np.ndarray, None]:
        return (
            np.concatenate(
                [shingle_set(text, words) for text in shard["text"].to_pylist()]
            ),
            None,
        )

    def build_matrix_row(text: bytes, shingle_counts: Tally) -> tuple:
        shingles = shingle_set(text, words)
        is_shared, indices = shingle_counts.find(shingles)
        size = len(shingles)
        shared = shingles[is_shared].view(np.int64)
        n_prefix, n_leading = (
            len(shared) - math.ceil(ratio * size) + 1 for ratio in min_overlap_ratios
        )
        prefix = shared[
            np.argsort(shingle_counts.counts[indices], kind="stable")[
                : max(n_prefix, 0)
            ]
        ]
        digest = xxh3_128_digest(shingles.tobytes()) if size else None
        return (
            size,
            digest,
            prefix,
            n_leading,
            shared.tobytes() if len(prefix) else None,
        )

    def build_matrix_rows(shard: pa.Table, shingle_counts: Tally) -> pa.Table:
        rows = [
            build_matrix_row(text, shingle_counts) for text in shard["text"].to_pylist()
        ]
        sizes, digests, prefixes, n_leading, columns = zip(*rows)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "doc_key": shard["doc_key"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "n_leading": n_leading,
                "columns": pa.array(columns, pa.binary()),
            }
        )

    schema = """doc_id bigint, doc_key binary, size bigint, digest binary,
        prefix array<bigint>, n_leading bigint, columns binary"""
    return map_with_repeated_fingerprints(
        documents, compute_fingerprints, build_matrix_rows, schema
    )


def _assign_components(
    matrix_df: DataFrame, sets_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    degrees_df = links_df.groupBy("node").agg(F.expr("sum(n_links) AS n_links"))
    roots_df = connected_components(links_df.select("node", "root"))
    nodes_df = sets_df.join(degrees_df, "node", "left").join(roots_df, "node", "left")
    members_df = lookup_join(matrix_df, nodes_df, "digest").selectExpr(
        "doc_id",
        "doc_key",
        "size AS n_shingles",
        "coalesce(root, node, row) AS root",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
    )
    members_df = materialize_and_clean_shuffle(members_df)
    components_df = members_df.groupBy("root").agg(
        F.expr("min(doc_id) AS component_id"), F.expr("min(doc_key) AS first")
    )
    return lookup_join(members_df, components_df, "root", "inner").selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
        "doc_key = first AS kept",
        "doc_key",
    )
