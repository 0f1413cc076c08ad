"""Queries that run each operator on a data directory's full ``documents`` table, hashing large outputs.

Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.corpus import read_documents
from ordermill.llm.dedup.exact import find_exact_duplicates
from ordermill.llm.dedup.jaccard import find_near_duplicates
from ordermill.llm.dedup.lines import remove_common_lines
from ordermill.llm.dedup.substrings import remove_repeated_words
from ordermill.llm.dedup.suffix_arrays import remove_repeated_bytes
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.mixing import plan_mix, assign_round_robin_weights
from ordermill.llm.quality import assess_quality
from ordermill.llm.resampling import importance_resample
from ordermill.llm.tokens.alignment import align_tokens
from ordermill.llm.tokens.bpe import encode_documents
from ordermill.llm.tokens.chunks import resolve_tokenizer_path
from ordermill.llm.tokens.counts import count_tokens
from ordermill.llm.tokens.links import count_links, score_links
from ordermill.llm.tokens.shards import write_token_shards
from ordermill.operators.rows import repartition_small_scan
from ordermill.storage import materialize_and_clean_shuffle, create_scratch_folder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    clusters = find_near_duplicates(
        read_documents(spark, data_dir), words=4, threshold=0.85, count_links=False
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, length and checksum."""
    documents = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    shards = write_token_shards(
        documents, create_scratch_folder(spark).path, tokenizer_path, end_id=2
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each document."""
    return assess_quality(repartition_small_scan(read_documents(spark, data_dir)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    documents = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    return encode_documents(documents, tokenizer_path, decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4096-token context window."""
    return count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model"),
        limit=4096,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the row retained from its group of exact duplicates."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a mix with source weights 1, 2, 3, 1, ..."""
    documents = read_documents(spark, data_dir)
    mix = plan_mix(
        documents,
        assign_round_robin_weights(documents, (1, 2, 3)),
        share=1.0,
        max_epochs=3,
    )
    return mix.usage(mix.blocks())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and summarize the result for each document."""
    deduplicated = remove_repeated_words(
        read_documents(spark, data_dir), window=20, keep_layout=False
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result for each document."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines of 20+ characters shared by 3+ documents and summarize the result for each document."""
    deduplicated = remove_common_lines(
        read_documents(spark, data_dir), min_documents=3, min_length=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how typical its links are."""
    tokenizer_paths = resolve_tokenizer_path(
        "byte_bpe_50k.json"
    ), resolve_tokenizer_path("piece_bpe_32k.model")
    alignments = materialize_and_clean_shuffle(
        align_tokens(read_documents(spark, data_dir), *tokenizer_paths)
    )
    return score_links(alignments, count_links(alignments)).selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the ``benchmark`` texts and rank a 25% sample of the corpus."""
    documents = read_documents(spark, data_dir)
    target = read_documents(spark, data_dir, "benchmark")
    return importance_resample(
        documents, target, share=0.25, min_words=20, seed=7
    ).drop("n_words", "doc_key")
