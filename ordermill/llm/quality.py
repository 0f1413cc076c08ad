"""Quality filters that reject documents that are too short, repetitive, or unlike prose in any language.

A single pass of column expressions computes counts and histograms per document. These are aggregated
into language references, against which distances are computed. No Python UDFs are used and no text is
shuffled. The cost per document is dominated by sorting its words.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    split_words,
    row_struct,
    text_or_empty,
)
from ordermill.llm.languages import (
    CHARACTER_CLASSES,
    REFERENCES,
    UNTAGGED,
    TRAILING_PUNCTUATION,
    LanguageReference,
    build_common_word_lists,
    language_tag,
    estimate_references,
)
from ordermill.operators.rows import filter_without_pushdown
from ordermill.storage import materialize_and_clean_shuffle

References = Mapping[str, LanguageReference]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    Each guard is a minimum sample size, below which the distance check is skipped. Otherwise the
    threshold is adjusted for expected sampling noise, so short documents aren't penalized.
    If ``references`` is omitted, they are estimated from the documents that pass the base rules. English,
    German, French and Spanish fall back to built-in references when there is too little data.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.27
    character_guard: int = 200
    word_guard: int = 50
    references: References | None = None


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each document. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: whether the document has too few words or too many repeated words;
    - ``kept``: whether it passes the base rules and both distances are within their thresholds;
    - ``character_distance`` and ``word_distance``: distances from its character-class and common-word
      histograms to the nearest reference; null if it has no characters or no words, respectively.

    Because the nearest reference is used, it doesn't matter which supported language ``lang`` names, and
    case and region are ignored. The word distance check is skipped for languages without common words. It
    still applies when ``lang`` is null, empty or missing, so prose unlike every reference must be tagged.
    Null or empty text has no words and fails. Thresholds are inclusive. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    return _apply_quality_rules(documents, doc_id(), rules)


def filter_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    return filter_without_pushdown(
        _apply_quality_rules(documents, row_struct(), rules), "kept"
    ).select("row.*")


def build_corpus_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> References:
    """Build this corpus's language references, so later batches can be assessed consistently in one pass."""
    return _compute_metrics(documents, doc_id(), rules)[1]


def jensen_shannon_distance(
    counts: Column, probabilities: Column | list[float]
) -> Column:
    """Compute the distance between an array of counts and a distribution; null if all counts are zero."""

    def bin_divergence(observed: Column, expected: Column) -> Column:
        mixture = (observed + expected) / 2
        return sum(
            F.when(p == 0, 0).otherwise(p * F.log2(p / mixture))
            for p in (observed, expected)
        )

    def distance(histogram: Column) -> Column:
        observed = _let(
            _array_sum(histogram),
            lambda total: F.transform(histogram, lambda n: F.try_divide(n, total)),
        )
        return F.sqrt(
            F.abs(
                _array_sum(F.zip_with(observed, F.lit(probabilities), bin_divergence))
            )
            / 2
        )

    return _let(counts, distance)


def _apply_quality_rules(
    documents: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics, references = _compute_metrics(documents, passthrough, rules)
    word_references = {
        tag: reference
        for tag, reference in references.items()
        if reference.common_words
    }
    distances = {
        "character_distance": _character_distance(references.values()),
        "word_distance": _word_distance(word_references.values()),
    }
    output_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    with_distances = metrics.withColumns(distances)
    return with_distances.select(
        metrics.columns[0], *output_columns, _kept(rules, word_references), *distances
    )


def _compute_metrics(
    documents: DataFrame, passthrough: Column, rules: QualityRules
) -> tuple[DataFrame, References]:
    if rules.references is not None:
        words = set().union(
            *(reference.common_words for reference in rules.references.values())
        )
        return (
            _compute_histograms(documents, passthrough, words, rules),
            rules.references,
        )
    word_lists = build_common_word_lists(documents)
    histograms = materialize_and_clean_shuffle(
        _compute_histograms(
            documents, passthrough, set().union(*word_lists.values()), rules
        )
    )
    return histograms, REFERENCES | estimate_references(
        histograms.filter("NOT base_failed"), word_lists
    )


def _compute_histograms(
    documents: DataFrame,
    passthrough: Column,
    common_words: set[str],
    rules: QualityRules,
) -> DataFrame:
    """Compute each document's counts, ``class_counts``, ``word_counts`` and ``base_failed``."""
    if not common_words:
        raise ValueError("At least one reference must have common words")
    rows = documents.select(
        passthrough, text_or_empty(), language_tag(documents).alias("language")
    )
    tokenized = rows.withColumns(
        {
            "words": split_words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Most text is a-z and whitespace; strip those so later regexes scan only the remainder.
            "unusual": F.regexp_replace("text", r"[a-z\s]+", ""),
        }
    ).withColumn("word_chars", F.length(F.array_join("words", "")))
    counts = {
        "n_characters": F.length("text"),
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metric_exprs = {name: count.cast("bigint") for name, count in counts.items()}
    metric_exprs |= {
        "class_counts": _count_character_classes(),
        "word_counts": _count_common_words(common_words),
    }
    failure_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = tokenized.withColumns(metric_exprs)
    return metrics.select(
        rows.columns[0],
        "language",
        *metric_exprs,
        F.expr(failure_condition).alias("base_failed"),
    )


def _kept(rules: QualityRules, word_references: References) -> Column:
    def exceeds_threshold(
        distance_col: str, threshold: float, bins: int, count_col: str, min_count: int
    ) -> Column:
        # A sample of size n from the reference has an expected divergence of about (bins - 1) / (8 n ln 2).
        adjusted_threshold = f"sqrt({threshold**2}D + try_divide({(bins - 1) / (8 * math.log(2))}D, {count_col}))"
        return F.expr(
            f"{count_col} >= {min_count} AND coalesce({distance_col} > {adjusted_threshold}, false)"
        )

    class_bins = len(CHARACTER_CLASSES)
    word_bins = (
        max(len(reference.common_words) for reference in word_references.values()) + 1
    )
    is_character_outlier = exceeds_threshold(
        "character_distance",
        rules.max_character_distance,
        class_bins,
        "n_characters",
        rules.character_guard,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, word_bins, "n_words", rules.word_guard
    )
    has_reference = F.col("language").isin(UNTAGGED, *word_references)
    return (
        ~(
            F.col("base_failed")
            | is_character_outlier
            | (has_reference & is_word_outlier)
        )
    ).alias("kept")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is packed into a 32-bit hash
    and a 32-bit start index. Only trigrams with matching hashes are then compared as strings.
    """

    def pack_trigrams(hashes: Column) -> Column:
        def pack_trigram(start: Column) -> Column:
            first, second, third = (
                F.shiftright(hashes[start + offset], 16 * offset) for offset in range(3)
            )
            return F.shiftleft(
                first.bitwiseXOR(second).bitwiseXOR(third), 32
            ).bitwiseOR(start)

        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), pack_trigram)

    def build_trigram(start: Column) -> Column:
        content = F.concat_ws(" ", *(words[start + offset] for offset in range(3)))
        return F.struct(content.alias("content"), start.alias("start"))

    packed = _let(F.transform(words, lambda word: F.xxhash64(word)), pack_trigrams)
    candidates = _duplicate_key_starts(
        packed, lambda x: F.shiftright(x, 32), lambda x: x.bitwiseAND((1 << 32) - 1)
    )
    starts = _duplicate_key_starts(
        F.transform(candidates, build_trigram),
        itemgetter("content"),
        itemgetter("start"),
    )
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return _null_to_zero(
        F.when(F.size(words) > 3, F.array_size(F.array_distinct(covered)))
    )


def _duplicate_key_starts(
    windows: Column, key: Callable[[Column], Column], start: Callable[[Column], Column]
) -> Column:
    """Return the distinct start indices of windows with duplicate keys; null for fewer than two windows."""

    def find_starts(ordered: Column) -> Column:
        indices = F.when(F.size(ordered) > 1, F.sequence(F.lit(1), F.size(ordered) - 1))
        duplicate_indices = F.filter(
            indices, lambda i: key(ordered[i]) == key(ordered[i - 1])
        )
        pairs = F.transform(
            duplicate_indices,
            lambda i: F.array(start(ordered[i - 1]), start(ordered[i])),
        )
        return F.array_distinct(F.flatten(pairs))

    return _let(F.sort_array(windows), find_starts)


def _count_character_classes() -> Column:
    counts = {
        name: F.regexp_count("unusual", F.lit(pattern))
        for name, pattern in CHARACTER_CLASSES.items()
    }
    counts["lower"] += F.col("word_chars") - F.length("unusual")
    counts["space"] += F.length("text") - F.col("word_chars")
    return F.array(*counts.values())


def _count_common_words(common_words: set[str]) -> Column:
    """Map each common word to its count, allowing an initial capital and one trailing punctuation mark."""
    case_variants = {
        variant for word in common_words for variant in (word, word.capitalize())
    }
    forms = sorted(
        variant + suffix
        for variant in case_variants
        for suffix in ("", *TRAILING_PUNCTUATION)
    )
    literals = ", ".join(f"string(X'{form.encode().hex()}')" for form in forms)
    joined = F.array_join(F.expr(f"filter(words, word -> word IN ({literals}))"), " ")
    matches = F.split(
        F.regexp_replace(F.lower(joined), f"[{TRAILING_PUNCTUATION}]", ""), " "
    )
    return _let(F.sort_array(matches), _run_lengths)


def _character_distance(references: Collection[LanguageReference]) -> Column:
    """Compute the distance to the nearest reference, with one bin per character class plus an "other" bin."""
    profiles = [
        [float(reference.character_classes[name]) for name in CHARACTER_CLASSES]
        for reference in references
    ]
    histogram = F.col("class_counts"), F.col("n_characters")
    return F.array_min(
        F.transform(
            F.lit(profiles),
            lambda profile: _distance_with_other_bin(*histogram, profile),
        )
    )


def _word_distance(references: Collection[LanguageReference]) -> Column:
    """Compute the distance to the nearest reference, with one bin per common word plus an "other" bin."""

    def distance(profile: Column) -> Column:
        counts = F.transform(
            F.map_keys(profile), lambda word: _null_to_zero(F.col("word_counts")[word])
        )
        return _distance_with_other_bin(counts, F.col("n_words"), F.map_values(profile))

    profiles = json.dumps([dict(reference.common_words) for reference in references])
    return F.array_min(
        F.transform(
            F.from_json(F.lit(profiles), "array<map<string, double>>"), distance
        )
    )


def _run_lengths(ordered: Column) -> Column:
    """Map each value of a sorted array to its number of occurrences."""

    def is_run_end(position: Column) -> Column:
        return ~ordered[position - 1].eqNullSafe(F.get(ordered, position))

    def to_lengths(ends: Column) -> Column:
        return F.transform(ends, lambda end, i: end - _null_to_zero(F.get(ends, i - 1)))

    ends = F.filter(F.sequence(F.lit(1), F.size(ordered)), is_run_end)
    return F.map_from_arrays(F.array_distinct(ordered), _let(ends, to_lengths))


def _distance_with_other_bin(
    counts: Column, total: Column, probabilities: Column
) -> Column:
    histogram = _let(
        counts,
        lambda bin_counts: F.concat(
            bin_counts, F.array(total - _array_sum(bin_counts))
        ),
    )
    other_probability = F.greatest(1 - _array_sum(probabilities), F.lit(0.0))
    return jensen_shannon_distance(
        histogram, F.concat(probabilities, F.array(other_probability))
    )


def _null_to_zero(number: Column) -> Column:
    return F.coalesce(number, F.lit(0))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
