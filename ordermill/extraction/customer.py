"""Extract dealer details from the document and the email body, and merge the two sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.functions.text import (
    INDENT_PATTERN,
    WORD_CHARACTER,
    regexp_extract_or_null,
    clean_text,
    empty_to_null,
    literal_pattern,
    trim,
)
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.session import built_once

UNKNOWN_NAME = "UNKNOWN"

# Document labels. Documents are generated from a template, so the spelling is fixed.
_DOCUMENT_NAME_PATTERN = r"(?U)Đại lý[:\s]++([^\n]+?)(?:\n|\sMST[:\s])"
_DOCUMENT_TAX_CODE_PATTERN = r"(?U)MST[:\s]++([0-9]{8,15})"
_DOCUMENT_ADDRESS_PATTERN = (
    r"(?sU)Địa chỉ[:\s]++(.+?)(?:\n(?:STT|Mã hàng|[0-9]++\s)|\z)"
)
# Prefixes of registered business names.
_BUSINESS_ENTITY_TYPES = ("CÔNG TY", "CỬA HÀNG", "HỘ KINH DOANH", "DOANH NGHIỆP")

# Email body labels, which dealers type with or without diacritics. Name labels are in priority order.
NAME_LABELS = {
    "KHACH_HANG": r"Kh[áa]ch\s*h[àa]ng",
    "DAI_LY": r"Đ[ạa]i\s*l[ýy]",
    "TEN": r"T[êe]n(?:\s*đại\s*lý)?",
    "DON_VI": r"Đ[ơo]n\s*v[ịi]",
}
_ADDRESS_LABEL_PATTERN = r"Đ[ịi]a\s*ch[ỉi]"
_PHONE_LABEL_PATTERN = r"Tel|S[ĐD]T|Li[êe]n\s*h[ệe]|Đi[ệe]n\s*tho[ạa]i"
_COLON_PATTERN = r"\s*+[:：]\s*+"
_PHONE_NUMBER_PATTERN = r"[0-9.+()\-[\s&&[^\n]]]++$"
_BODY_TAX_CODE_PATTERN = (
    rf"(?iU)MST(?<!{WORD_CHARACTER}MST){_COLON_PATTERN}([0-9]{{8,15}})"
)

# Maps each resolved field to the column that records its source.
_FIELD_SOURCE_COLUMNS = {
    "name": "name_source",
    "tax_code": "tax_source",
    "address": "address_source",
}


def extract_document_name(text: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the labelled name, or the first non-seller business if font issues garbled the label."""
    exclude_seller_pattern = rf"(?![^\n]*(?i:{literal_pattern(rules.seller_name)}))"
    business_pattern = rf"(?mdU){INDENT_PATTERN}(?={'|'.join(_BUSINESS_ENTITY_TYPES)}){exclude_seller_pattern}([^\n]+)"
    name = F.coalesce(
        regexp_extract_or_null(text, _DOCUMENT_NAME_PATTERN),
        regexp_extract_or_null(text, business_pattern),
    )
    return F.coalesce(trim(name), F.lit(UNKNOWN_NAME))


def extract_document_tax(text: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the first tax code other than the seller's, which appears in the letterhead."""
    tax_codes = F.regexp_extract_all(text, F.lit(_DOCUMENT_TAX_CODE_PATTERN))
    return F.get(F.array_remove(tax_codes, rules.seller_tax_code), 0)


def extract_document_address(text: ColumnOrName) -> Column:
    """Extract the labelled address, which may span multiple lines up to the line item table."""
    return clean_text(regexp_extract_or_null(text, _DOCUMENT_ADDRESS_PATTERN))


@built_once
def document_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Build ``document_name``, ``document_tax_code`` and ``document_address`` from ``doc_text``."""
    return {
        "document_name": extract_document_name("doc_text", rules),
        "document_tax_code": extract_document_tax("doc_text", rules),
        "document_address": extract_document_address("doc_text"),
    }


@built_once
def body_columns() -> dict[str, Column]:
    """Build ``body_label``, ``body_name``, ``body_tax_code``, ``body_address`` and ``body_phone``."""
    names_by_label = {
        code: _extract_labelled_value(pattern) for code, pattern in NAME_LABELS.items()
    }
    name = clean_text(F.coalesce(*names_by_label.values()))
    return {
        "body_label": F.coalesce(
            *(
                F.when(F.isnotnull(names_by_label[code]), code)
                for code in names_by_label
            )
        ),
        # A bare "Đại lý:" heading captures the whole next line, so strip that line's label.
        "body_name": F.regexp_replace(
            name, rf"(?iU)\A{NAME_LABELS['TEN']}{_COLON_PATTERN}", ""
        ),
        "body_tax_code": regexp_extract_or_null("body_text", _BODY_TAX_CODE_PATTERN),
        "body_address": clean_text(_extract_labelled_value(_ADDRESS_LABEL_PATTERN)),
        "body_phone": clean_text(
            _extract_labelled_value(_PHONE_LABEL_PATTERN, _PHONE_NUMBER_PATTERN)
        ),
    }


def override_customer(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``customer_name``, ``customer_tax_code``, ``customer_address`` and their sources.

    For each field the body takes precedence, because font issues often garble the document text.
    """
    source_exprs = (
        f"CASE WHEN body_{field} <> '' THEN 'BODY' WHEN customer_{field} IS NOT NULL THEN 'DOCUMENT'"
        f" END AS {source_column}"
        for field, source_column in _FIELD_SOURCE_COLUMNS.items()
    )
    return (
        docs.withColumns(body_columns())
        .withColumns(_resolve_customer_columns(rules))
        .selectExpr("*", *source_exprs)
    )


@built_once
def _resolve_customer_columns(rules: Rules) -> dict[str, Column]:
    """Resolve each customer field, searching the document only if the body has no value."""
    document_exprs = document_columns(rules)
    return {
        f"customer_{field}": F.coalesce(
            empty_to_null(f"body_{field}"), document_exprs[f"document_{field}"]
        )
        for field in _FIELD_SOURCE_COLUMNS
    }


def _extract_labelled_value(
    label_pattern: str, value_pattern: str = r"[^\n]+"
) -> Column:
    """Extract the value after the first ``label:`` that starts a body line, even from a later line."""
    return regexp_extract_or_null(
        "body_text",
        rf"(?imdU){INDENT_PATTERN}(?:{label_pattern}){_COLON_PATTERN}({value_pattern})",
    )
