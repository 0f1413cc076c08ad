"""Predicates and match keys for customer and product names.

Some dealers' PDFs embed a font without a Unicode map. Text extracted from them is garbled: every
character above U+00FF is replaced by ``n`` or ``■``. The library calls this font damage.
"""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.functions.text import WORD_CHARACTER, clean_text, literal_pattern
from ordermill.rules import DEFAULT_RULES, Rules

# The black square character and the garbled forms of words that are common in company names.
_GARBLED_TEXT_PATTERNS = (
    "■",
    "thnng",
    "nhnt",
    rf"hnng(?!{WORD_CHARACTER})",
    rf"(?<!{WORD_CHARACTER})nnp(?!{WORD_CHARACTER})",
    r"cn\s*ph[ae]n",
)
_NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"


def is_garbled_name(name: ColumnOrName) -> Column:
    """Check whether a customer name matches a known garbled pattern. Returns false for null."""
    return _contains_any(name, _GARBLED_TEXT_PATTERNS)


def is_seller_name(name: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a name contains the seller name, with all accents or none. Returns false for null."""
    spellings = (rules.seller_name, _remove_accents(rules.seller_name))
    return _contains_any(
        name,
        tuple(
            r"\s*".join(map(literal_pattern, spelling.split()))
            for spelling in spellings
        ),
    )


def is_clean_name(name: ColumnOrName) -> Column:
    """Check whether a name is known to be intact: it has a non-Latin-1 character and no black square."""
    return F.regexp_like(name, F.lit(_NON_LATIN_1_PATTERN)) & ~F.contains(
        name, F.lit("■")
    )


def damage_mask(name: ColumnOrName) -> Column:
    """Replace non-Latin-1 characters with ``n`` so that clean and garbled spellings share a match key."""
    return F.regexp_replace(name, _NON_LATIN_1_PATTERN, "n")


def fold_name(name: ColumnOrName) -> Column:
    """Lowercase the name, strip accents and collapse whitespace."""

    # Spark has no Unicode normalization, so use Arrow's vectorized kernel for that step.
    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    unaccented = F.regexp_replace(decompose(F.lower(name)), r"\p{M}", "")
    return clean_text(F.translate(unaccented, "đ", "d"))


def normalize_lower_nfc(text: ColumnOrName) -> Column:
    """Lowercase the text, normalize it to NFC and collapse whitespace. Accents are preserved."""

    @F.arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        composed = (
            text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
        )
        return pa.array(composed, pa.string())

    return clean_text(compose(F.lower(text)))


def _contains_any(name: ColumnOrName, patterns: tuple[str, ...]) -> Column:
    return F.coalesce(
        F.regexp_like(name, F.lit("(?iU)" + "|".join(patterns))), F.lit(False)
    )


def _remove_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower().replace("đ", "d"))
    return "".join(char for char in decomposed if not unicodedata.combining(char))
