"""Text cleaning expressions. Whitespace always means Unicode whitespace, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName

# Java regex fragments. INDENT_PATTERN excludes newlines, so runs of blank lines are scanned in linear time.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
INDENT_PATTERN = r"^[^\S\n]*+"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` removes only plain spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def clean_text(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))


def words(text: ColumnOrName) -> Column:
    """Split the text into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regex."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
