"""Extract the order number and date from a document's text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.functions.text import regexp_extract_or_null, file_stem
from ordermill.session import built_once

# Patterns for an order number such as BH26.0935, a dd/mm/yyyy date, and a labelled date.
_ORDER_NUMBER_PATTERN = r"(BH[0-9]{2}\.[0-9]{4,})"
_DATE_PATTERN = r"([0-9]{2}/[0-9]{2}/[0-9]{4})"
_LABELLED_DATE_PATTERN = rf"(?U)Ngày[:\s]++{_DATE_PATTERN}"


def extract_order_number(text: ColumnOrName) -> Column:
    """Extract the first order number in the text, or null if there is none."""
    return regexp_extract_or_null(text, _ORDER_NUMBER_PATTERN)


def order_number_hint(path: ColumnOrName) -> Column:
    """Infer the order number from the file name, e.g. ``BH26_0935.eml`` gives ``BH26.0935``."""
    stem = regexp_extract_or_null(file_stem(path), r"(?s)\A(BH.*_.*)")
    return F.regexp_replace(stem, r"\A([^_]*)_", "$1.")


def extract_order_date(text: ColumnOrName) -> Column:
    """Parse the labelled date, or else the first date. An invalid date gives null, with no fallback."""
    raw_date = F.coalesce(
        regexp_extract_or_null(text, _LABELLED_DATE_PATTERN),
        regexp_extract_or_null(text, _DATE_PATTERN),
    )
    # Spark accepts year 0, so leave those dates in day-first format for the cast to reject.
    iso_date = F.regexp_replace(raw_date, r"(..)/(..)/(?!0000)(....)", "$3-$2-$1")
    return iso_date.try_cast("date")


@built_once
def header_columns() -> dict[str, Column]:
    """Build ``so_number``, ``number_source`` and ``order_date`` from ``doc_text`` and ``path``."""
    number_from_text = extract_order_number("doc_text")
    number_from_path = order_number_hint("path")
    return {
        "so_number": F.coalesce(number_from_text, number_from_path),
        "number_source": F.when(number_from_text.isNotNull(), "TEXT").when(
            number_from_path.isNotNull(), "FILE_NAME"
        ),
        "order_date": extract_order_date("doc_text"),
    }
