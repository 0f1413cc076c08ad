"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and packed into blocks. Every output shard samples how many
blocks to take from each source. Those slots are mapped through a per-epoch pseudorandom permutation of
the source's block indexes, then joined to the blocks by index. Planning uses only document sizes; text
is shuffled only when the mix's blocks or documents are requested.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    doc_key,
    get_shuffle_partitions,
    split_words,
    row_struct,
    text_or_empty,
    deduplicate_rows,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_number
from ordermill.storage import materialize_and_clean_shuffle

_SHUFFLE_ROUNDS = 48
_TICKETS_PER_ROW = 1 << 10


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``documents``.

    ``sizes`` has one row per document, numbered by ``doc_no``. ``excerpts`` has one row per document
    span in a sampled block: the block's shard, position, slot and epoch, and the span's doc_no,
    first_word and n_words.
    """

    documents: DataFrame
    sizes: DataFrame
    excerpts: DataFrame

    def usage(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return each document's doc_id, size and words ``taken``, with its source's source_size and target.

        ``taken`` counts the planned words or, if some or all ``blocks`` are given, the words packed in them.
        ``first_shard`` is the first shard containing the document, or null if there is none.
        """
        spans = (
            self.excerpts
            if blocks is None
            else blocks.selectExpr("shard", "inline(pieces)")
        )
        doc_usage = spans.groupBy("doc_no").agg(
            F.expr("sum(n_words) AS taken"), F.expr("min(shard) AS shard")
        )
        return self.sizes.join(doc_usage, "doc_no", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "shard AS first_shard",
        )

    def mixed_documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per epoch and contiguous sampled document span.

        A fully sampled document is unchanged. Otherwise ``text`` holds the span's words, each with its
        trailing whitespace, and ``n_chars``, if present, is updated to match. Rows are partitioned by
        shard and sorted by the position of the first block they appear in.
        """
        window_spec = "PARTITION BY doc_no, epoch ORDER BY first_word"
        skipped = F.expr(f"first_word + n_words - sum(n_words) OVER ({window_spec})")
        spans = (
            self.excerpts.withColumn("skipped", skipped)
            .groupBy("doc_no", "epoch", "skipped")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("shard", "position", "first_word")
                ),
                F.expr("int(sum(n_words)) AS n_words"),
            )
        )
        excerpt_row = F.col("row").withField("text", F.col("excerpt"))
        if n_chars_type := dict(self.documents.dtypes).get("n_chars"):
            length = F.when(
                F.expr("n_words < size"), F.length("excerpt").cast(n_chars_type)
            )
            excerpt_row = excerpt_row.withField(
                "n_chars", F.coalesce(length, "row.n_chars")
            )
        mixed = self._cut(spans).select("shard", "position", excerpt_row.alias("row"))
        return (
            mixed.repartition("shard")
            .sortWithinPartitions("position")
            .select(F.inline(F.array("row")))
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: shard, global position, source, slot within the source, and pieces.

        Each piece is a span of one document: doc_no, doc_id, first_word, n_words and text.
        """
        piece_fields = "doc_no, row.doc_id, first_word, n_words, excerpt AS text"
        pieces = F.expr(f"sort_array(collect_list(struct({piece_fields}))) AS pieces")
        return (
            self._cut(self.excerpts)
            .groupBy("shard", "position", "origin.source", "slot")
            .agg(pieces)
        )

    def _cut(self, spans: DataFrame) -> DataFrame:
        """Add the document ``row`` and ``excerpt`` text to each span, tokenizing each text at most once."""
        spans_by_doc = spans.groupBy("doc_no").agg(
            F.collect_list(F.struct(*spans.drop("doc_no").columns)).alias("uses")
        )
        keyed_spans = spans_by_doc.join(
            self.sizes.select("doc_no", "doc_key", "origin", "size"), "doc_no"
        )
        join_keys = ["doc_key", "origin"]
        rows = self.documents.select(doc_key(), _source_join_key(), row_struct())
        joined = _disable_broadcast(keyed_spans).join(
            deduplicate_rows(rows, self.sizes.select(join_keys)), join_keys
        )
        words = F.regexp_extract_all("row.text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
        tokenized = joined.withColumn(
            "words", F.when(F.expr("array_min(uses.n_words) < size"), words)
        )
        excerpt = "if(n_words = size, row.text, array_join(slice(words, first_word + 1, n_words), ''))"
        return tokenized.selectExpr("*", "inline(uses)").withColumn(
            "excerpt", F.expr(excerpt)
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others
    by weight. Every source meets its target to the nearest word, and every shard but the last has exactly
    ``shard_blocks`` blocks. Only the last block of an epoch or of a source's quota can be partial. The mix
    is deterministic for the same rows and seed, regardless of partitioning; seeded hashes break ties.

    A null source is treated like any other. A source without a positive weight has a target of 0, and
    the weights of a source listed more than once are summed. Null or empty text has size 0 and is never
    sampled, and very long text spans multiple blocks. Duplicate rows and rows without an id each count as
    a document. Other columns, whatever their names, are only passed through by ``mixed_documents``.
    Empty input gives an empty mix.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "Epochs, block and shard sizes must be positive, and the share not negative"
        )
    size = F.size(split_words(text_or_empty())).cast("bigint")
    sizes = materialize_and_clean_shuffle(
        documents.select(doc_id(), doc_key(), _source_join_key(), size.alias("size"))
    )
    sources = _compute_quotas(
        _compute_source_targets(sizes, weights, share, max_epochs), block_words
    )
    ordered_docs = with_row_number(
        lookup_join(sizes, sources, "origin", "inner"),
        ["source_no", F.xxhash64("doc_key", F.lit(seed)), "doc_key"],
        "doc_no",
        running_totals={"words_through": "size"},
    )
    slots = _assign_blocks_to_slots(
        _assign_slots_to_shards(sources, shard_blocks, seed), block_words, seed
    )
    return MixPlan(
        documents, ordered_docs, _build_excerpts(ordered_docs, slots, block_words)
    )


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights from ``weight_cycle`` to sources round-robin, in code point order with nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.lit([float(weight) for weight in weight_cycle])[
        F.expr(f"int((rank - 1) % {len(weight_cycle)})")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Build a null-safe join key for the source. Unlike bare nulls, structs containing null compare equal."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets a common level times its weight, up to its cap.

    The capped sources form a prefix when sorted by size-to-weight ratio. Capping any more or fewer would
    give a lower level, so the correct level is the maximum over all prefixes.
    """
    weighted = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    sources = sizes.groupBy("origin").agg(F.expr("sum(size) AS source_size"))
    ranked = with_row_number(
        sources.join(weighted, "origin", "left").fillna({"weight": 0.0}),
        [F.expr("try_divide(source_size, weight)").asc_nulls_last(), "origin"],
        "rank",
        running_totals={"size_through": "source_size", "weight_through": "weight"},
    )
    total_words, total_weight = ranked.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_words = share * (total_words or 0) - max_epochs * F.expr(
        "size_through - source_size"
    )
    remaining_weight = (total_weight or 0.0) - F.col("weight_through") + F.col("weight")
    level = (
        ranked.filter("weight > 0")
        .agg(F.max(F.try_divide(remaining_words, remaining_weight)))
        .first()[0]
        or 0.0
    )
    target = F.least(max_epochs * F.col("source_size"), level * F.col("weight"))
    return ranked.select("origin", "source_size", target.alias("target"))


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Number the sources and compute how many words (``quota``) and blocks (``n_slots``) each contributes."""

    def block_count_sql(word_count: str) -> str:
        return f"({word_count} + {block_words - 1}) div {block_words}"

    n_slots = (
        f"(quota div source_size) * n_blocks + {block_count_sql('quota % source_size')}"
    )
    quotas = targets.selectExpr(
        "*",
        "floor(target + 0.5) AS quota",
        f"{block_count_sql('source_size')} AS n_blocks",
    ).selectExpr("*", f"if(quota = 0, 0, {n_slots}) AS n_slots")
    totals = {"source_end": "source_size", "slots_through": "n_slots"}
    return with_row_number(quotas, ["origin"], "source_no", running_totals=totals)


def _assign_slots_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each source's slots, numbered from 0, to output shards.

    Each slot contributes one ``ticket``, and each shard samples ``shard_blocks`` of them without
    replacement. Per-source counts are therefore multinomial, conditioned on each source's total matching
    its quota. Independent sampling would miss a small source's target by a wide margin. Each shard then
    takes the sampled number of consecutive slots from each source.
    """
    sources = sources.filter("n_slots > 0")
    total_slots = sources.agg(F.sum("n_slots")).first()[0] or 1
    chunk_starts = (
        f"sequence(slots_through - n_slots, slots_through - 1, {_TICKETS_PER_ROW})"
    )
    chunk_range = (
        f"sequence(first, least(first + {_TICKETS_PER_ROW}, slots_through) - 1)"
    )
    positions = (
        sources.selectExpr(
            "source_no", "slots_through", f"explode({chunk_starts}) AS first"
        )
        .repartition(get_shuffle_partitions(sources), "first")
        .selectExpr("source_no", f"explode({chunk_range}) AS ticket")
        .selectExpr(
            "source_no",
            f"{_permutation_sql('ticket', f'{total_slots}L', str(seed))} AS position",
        )
    )
    numbered = with_row_number(
        materialize_and_clean_shuffle(positions),
        ["source_no", "position"],
        "turn",
        after=-1,
    )
    return lookup_join(numbered, sources, "source_no", "inner").selectExpr(
        "* EXCEPT (turn)",
        "turn - (slots_through - n_slots) AS slot",
        f"position div {shard_blocks} AS shard",
    )


def _permutation_sql(index: str, size: str, key: str) -> str:
    """Build a SQL expression for a keyed permutation of the integers in ``[0, size)``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and
    works for any domain size.
    """
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - x, {size})"
    return f"""
        aggregate(sequence(1, {_SHUFFLE_ROUNDS}), {index},
            (x, step) -> if(xxhash64({key}, step, greatest(x, {partner})) < 0, {partner}, x))
    """


def _assign_blocks_to_slots(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot an ``epoch``, a ``block`` and a word limit (``room``) within its source's quota.

    An epoch's partial block is not permuted and stays last.
    """
    epoch_slots = slots.selectExpr(
        "*",
        "slot div n_blocks AS epoch",
        "slot % n_blocks AS turn",
        f"source_size div {block_words} AS n_full",
    ).selectExpr("*", f"xxhash64(origin, epoch, {seed}) AS key")
    return epoch_slots.selectExpr(
        "shard",
        "position",
        "source_no",
        "slot",
        "epoch",
        f"if(turn < n_full, {_permutation_sql('turn', 'n_full', 'key')}, turn) AS block",
        f"least({block_words}, quota - epoch * source_size - turn * {block_words}) AS room",
    )


def _build_excerpts(
    ordered_docs: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join slots to the documents in their blocks. Word offsets are 0-based within each source."""
    doc_spans = ordered_docs.filter("size > 0").selectExpr(
        "doc_no",
        "source_no",
        "size",
        "words_through - size - (source_end - source_size) AS start",
    )
    doc_blocks = doc_spans.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block",
    )
    span_start = f"greatest(start, block * {block_words})"
    span_end = f"least(start + size, block * {block_words} + room)"
    span_exprs = (
        f"int({span_start} - start) AS first_word",
        f"int({span_end} - {span_start}) AS n_words",
    )
    joined = doc_blocks.join(_disable_broadcast(slots), ["source_no", "block"])
    return joined.selectExpr(
        "shard", "position", "slot", "epoch", "doc_no", *span_exprs
    ).filter("n_words > 0")


def _disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark's estimates ignore explode fan-out, so it might broadcast billions of rows."""
    return exploded.hint("merge")
