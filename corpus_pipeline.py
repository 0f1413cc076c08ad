"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All but
the last preserve their input columns, including extra ones. Every stage handles nulls in any column,
duplicate rows and empty input, and processes texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.corpus import read_documents
from ordermill.llm.dedup.exact import drop_exact_duplicates
from ordermill.llm.dedup.jaccard import drop_near_duplicates
from ordermill.llm.mixing import plan_mix, assign_round_robin_weights
from ordermill.llm.quality import filter_quality
from ordermill.llm.tokens.bpe import encode_documents
from ordermill.llm.tokens.chunks import resolve_tokenizer_path
from ordermill.operators.rows import repartition_small_scan
from ordermill.storage import (
    Location,
    materialize_and_clean_shuffle,
    create_scratch_folder,
    scratch_scope,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or non-prose documents. Null and empty texts count as too short."""
    return filter_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully identical rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Texts without words are retained."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight sources, treating null as a source. Each row is a full document or a contiguous span."""
    return plan_mix(
        docs, assign_round_robin_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    ).mixed_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, packed ``ids`` and the decoded text."""
    return encode_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), decode=True
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's documents, materializing each result to shared storage."""
    documents = repartition_small_scan(read_documents(spark, sf_dir))

    def run_stages(stages: list, output_dir: Location) -> DataFrame:
        # A stage's input and intermediate tables are deleted as soon as its output is written.
        *upstream_stages, (name, stage) = stages
        with scratch_scope(spark):
            docs = (
                run_stages(upstream_stages, create_scratch_folder(spark))
                if upstream_stages
                else documents
            )
            return materialize_and_clean_shuffle(
                stage(spark, docs, sf_dir), output_dir / name
            )

    return run_stages(STAGES, create_scratch_folder(spark))
