"""Per-language reference distributions of character classes and common words in ordinary prose."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import split_words, text_or_empty

# Regular expression for each character class. Symbols don't belong to any class.
CHARACTER_CLASSES = {
    "lower": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"[\x20\x09-\x0D\p{Z}]",
    "upper": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "punctuation": r"""[.,;:!?'"¡¿…。、，\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}]""",
}

# A common word may be followed by one of these characters.
TRAILING_PUNCTUATION = ".,;:!?"
UNTAGGED = ""

_COMMON_WORDS_PER_LANGUAGE = 20
_MIN_DOCUMENTS = 50
# Common words are short in every language. Only the first letter may be uppercase.
_MAX_LETTERS = 6
_SHORT_WORD_PATTERN = rf"\A(\p{{L}}[\p{{Ll}}\p{{Lo}}\p{{M}}]{{0,{_MAX_LETTERS - 1}}})[{TRAILING_PUNCTUATION}]?\z"

# Approximate character class distribution of Latin-script prose.
PROSE_CLASS_DISTRIBUTION = {
    "lower": 0.775,
    "space": 0.16,
    "upper": 0.025,
    "digit": 0.005,
    "punctuation": 0.032,
}

# The top 20 words in each language's written prose, in descending order of frequency.
_COMMON_WORDS = {
    "en": "the of and to a in is that for it was on with as he be at by i this",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des à en un du une que est il pour qui dans par au pas",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of common words (among all words) and character classes (among all characters)."""

    common_words: Mapping[str, float]
    character_classes: Mapping[str, float]

    def __post_init__(self):
        if not all(word and " " not in word for word in self.common_words):
            raise ValueError("No common word may be empty or hold a space")
        if set(self.character_classes) != set(CHARACTER_CLASSES):
            raise ValueError(
                f"A reference needs a share for each of {list(CHARACTER_CLASSES)}"
            )

    @classmethod
    def from_ranking(cls, words: str, coverage: float = 0.3) -> "LanguageReference":
        """Build a reference from lowercase words listed in descending order of frequency.

        The word frequencies follow Zipf's law and sum to ``coverage``.
        """
        weights = {word: 1 / rank for rank, word in enumerate(words.split(), start=2)}
        scale = coverage / sum(weights.values())
        return cls(
            {word: weight * scale for word, weight in weights.items()},
            PROSE_CLASS_DISTRIBUTION,
        )


# Fallbacks for when a corpus has too few documents in these languages to estimate a reference.
REFERENCES = {
    language: LanguageReference.from_ranking(words)
    for language, words in _COMMON_WORDS.items()
}


def language_tag(documents: DataFrame) -> Column:
    """Normalize ``lang`` to a language code (``EN`` and ``en-US`` to ``en``), or ``UNTAGGED`` if it has none."""
    tag = (
        F.lower(F.col("lang").cast("string"))
        if "lang" in documents.columns
        else F.lit(UNTAGGED)
    )
    return F.coalesce(
        F.regexp_extract(tag, r"\A\s*(?!und)([a-z]{2,3})(?![a-z])", 1), F.lit(UNTAGGED)
    )


def build_common_word_lists(documents: DataFrame) -> dict[str, list[str]]:
    """Return each language's common words, inferring them from the corpus if there is no built-in list.

    An inferred list holds the top 20 short words, ranked by the document frequency of their most common
    variant. That variant must occur in more than half of the language's documents. No list is inferred
    for a language with too few documents.
    """
    texts = documents.select(language_tag(documents).alias("language"), text_or_empty())
    doc_counts = (
        texts.groupBy("language").count().filter(F.col("count") >= _MIN_DOCUMENTS)
    )
    to_infer = {
        language: count
        for language, count in doc_counts.collect()
        if language not in REFERENCES
    }
    inferred = (
        _find_common_words(texts.filter(F.col("language").isin(*to_infer)), to_infer)
        if to_infer
        else {}
    )
    return {
        language: list(reference.common_words)
        for language, reference in REFERENCES.items()
    } | inferred


def estimate_references(
    histograms: DataFrame, word_lists: Mapping[str, list[str]]
) -> dict[str, LanguageReference]:
    """Estimate a reference from the document histograms of each ``language`` with enough documents.

    A character class's frequency is the median across documents, computed in thousandths, so it is robust
    to junk making up as much as a third of the corpus. The data collected to the driver is bounded by the
    number of possible language tags and listed words.
    """
    class_ratios = (
        F.col("class_counts")[i] / F.col("n_characters")
        for i in range(len(CHARACTER_CLASSES))
    )
    median_exprs = (F.median(F.floor(1000 * ratio + 0.5)) for ratio in class_ratios)
    by_language = histograms.filter("n_words > 0").groupBy("language")
    stats = by_language.agg(
        F.count("*").alias("documents"), F.sum("n_words"), *median_exprs
    )
    has_word_list = F.col("language").isin(*word_lists)
    word_counts = histograms.filter(has_word_list).select(
        "language", F.explode("word_counts")
    )
    totals = {
        (language, word): n
        for language, word, n in word_counts.groupBy("language", "key").sum().collect()
    }
    references = {}
    for language, _, n_words, *medians in stats.filter(
        F.col("documents") >= _MIN_DOCUMENTS
    ).collect():
        references[language] = LanguageReference(
            {
                word: totals.get((language, word), 0) / n_words
                for word in word_lists.get(language, ())
            },
            {
                name: median / max(1000, sum(medians))
                for name, median in zip(CHARACTER_CLASSES, medians)
            },
        )
    return references


def _find_common_words(
    texts: DataFrame, doc_counts: dict[str, int]
) -> dict[str, list[str]]:
    variants = texts.select(
        "language", F.explode(F.array_distinct(split_words("text"))).alias("spelling")
    )
    variant_counts = (
        variants.filter(F.length("spelling") <= _MAX_LETTERS + 1)
        .groupBy(variants.columns)
        .count()
    )
    word = F.lower(F.regexp_extract("spelling", _SHORT_WORD_PATTERN, 1)).alias("word")
    words = (
        variant_counts.groupBy("language", word)
        .agg(F.expr("max(count) AS holders"))
        .filter("word <> ''")
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY language ORDER BY holders DESC, word)"
    )
    ranked = words.withColumn("place", rank)
    word_lists = defaultdict(list)
    for row in sorted(
        ranked.filter(F.col("place") <= _COMMON_WORDS_PER_LANGUAGE).collect()
    ):
        if 2 * row.holders > doc_counts[row.language]:
            word_lists[row.language].append(row.word)
    return word_lists
