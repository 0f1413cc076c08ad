"""Determine the processing outcome of each decoded email.

``check_orders`` runs the checks that need only the email itself, including whether its order is
accepted. ``classify_status`` then adds the checks that need master data. This split keeps order lines
out of the master data joins: exports and loads read them from the checked orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.extraction.customer import override_customer
from ordermill.extraction.orders import assemble_orders
from ordermill.functions.names import is_garbled_name, is_seller_name
from ordermill.operators.joins import lookup_join, flag_known_keys
from ordermill.quality.validation import nested_line_issues
from ordermill.rules import (
    DEFAULT_RULES,
    GARBLED_CUSTOMER_NAME,
    NEW_MST,
    NO_ATTACHMENT,
    OK,
    PARSE_ERROR,
    REVIEW_REQUIRED,
    SELLER_AS_CUSTOMER,
    UNKNOWN_PRODUCT,
    VALIDATION_ERROR,
    Rules,
)
from ordermill.schemas import ORDER_TOTALS
from ordermill.session import built_once
from ordermill.sources.masters import Masters

_MAX_INLINED_CODES = 10_000

# Email failure rules as (condition, status, message). The first matching rule applies.
_FAILURE_RULES = (
    ("read_error IS NOT NULL", PARSE_ERROR, "read_error"),
    ("doc_text IS NULL", NO_ATTACHMENT, "'Email has no PDF attachment'"),
    ("parse_error IS NOT NULL", PARSE_ERROR, "parse_error"),
    ("array_size(issues) > 0", VALIDATION_ERROR, "array_join(issues, '; ')"),
)


def check_orders(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse and validate every decoded email in a single pass, without a shuffle.

    Each row contains the email's audit log fields, the order's header, totals and ``lines``, plus:

    * ``failure`` and ``failure_message``: null for a valid order;
    * ``hard_flags``: customer name issues that reject the order;
    * ``accepted``: true if the order is valid and has no hard flags.
    """
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'" for condition, status, _ in _FAILURE_RULES
    )
    message_cases = " ".join(
        f"WHEN {condition} THEN {message}" for condition, _, message in _FAILURE_RULES
    )
    is_parsed = "read_error IS NULL AND doc_text IS NOT NULL AND parse_error IS NULL"
    return (
        override_customer(assemble_orders(docs, rules), rules)
        .withColumns(
            {"issues": nested_line_issues(rules), "hard_flags": _hard_flags(rules)}
        )
        .selectExpr(
            "path",
            "message_id",
            "from_address",
            "received_at",
            "attachment_name",
            f"if({is_parsed}, so_number, NULL) AS so_number",
            "order_date",
            "customer_tax_code",
            "customer_name",
            "customer_address",
            *ORDER_TOTALS,
            "lines",
            "product_codes",
            f"CASE {status_cases} END AS failure",
            f"CASE {message_cases} END AS failure_message",
            "hard_flags",
        )
        .selectExpr("*", "failure IS NULL AND array_size(hard_flags) = 0 AS accepted")
    )


def flag_new_customers(checked: DataFrame, tax_codes: DataFrame | None) -> DataFrame:
    """Add ``is_new_customer``: true if the order has a tax code that is not in the master data."""
    if tax_codes is None:
        return checked.selectExpr("*", "false AS is_new_customer")
    flagged = flag_known_keys(checked, "customer_tax_code", tax_codes, "_known")
    return flagged.selectExpr(
        "* EXCEPT (_known)",
        "customer_tax_code IS NOT NULL AND NOT _known AS is_new_customer",
    )


def count_unknown_products(checked: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Count distinct codes missing from the product master per ``path``, omitting paths with none."""
    # With a plain explode, Spark would evaluate the codes again to filter out empty arrays early.
    codes = checked.selectExpr("path", "explode_outer(product_codes) AS product_code")
    unknown_codes = lookup_join(
        codes.dropna(), product_codes, "product_code", "left_anti"
    )
    return unknown_codes.groupBy("path").agg(F.expr("count(*) AS unknown_products"))


def flag_unknown_products(
    checked: DataFrame,
    product_codes: DataFrame | None,
    max_inlined: int = _MAX_INLINED_CODES,
) -> DataFrame:
    """Replace each order's lines and codes with an ``unknown_products`` count (null instead of zero).

    A product master of up to ``max_inlined`` codes is inlined as a set lookup evaluated during parsing.
    A larger one is joined, which gives the same result but scans the emails twice.
    """
    orders = checked.drop("lines", "product_codes")
    if product_codes is None:
        return orders.selectExpr("*", "bigint(NULL) AS unknown_products")
    known_codes = product_codes.dropna().take(max_inlined + 1)
    if len(known_codes) > max_inlined:
        return orders.join(
            count_unknown_products(checked, product_codes), "path", "left"
        )
    literals = ", ".join(f"X'{code.encode().hex()}'" for (code,) in known_codes)
    is_unknown = (
        f"binary(code) NOT IN ({literals})" if known_codes else "code IS NOT NULL"
    )
    unknown_count = F.expr(
        f"nullifzero(bigint(array_size(filter(product_codes, code -> {is_unknown}))))"
    )
    return checked.select(*orders.columns, unknown_count.alias("unknown_products"))


def collect_review_flags(checked: DataFrame, masters: Masters) -> DataFrame:
    """Add ``flags``: hard flags followed by soft flags for valid orders, empty for failed emails."""
    flagged = flag_new_customers(
        flag_unknown_products(checked, masters.product_codes), masters.tax_codes
    )
    soft_flags = f"""
        array_compact(array(
            if(is_new_customer, '{NEW_MST}', NULL),
            concat('{UNKNOWN_PRODUCT}(', unknown_products, ')')
        ))
    """
    return flagged.selectExpr(
        "* EXCEPT (is_new_customer, unknown_products)",
        f"if(failure IS NULL, concat(hard_flags, {soft_flags}), array()) AS flags",
    )


def classify_status(checked: DataFrame, masters: Masters) -> DataFrame:
    """Derive ``flags``, ``processing_status`` and ``error_message`` for each email."""
    status = f"if(array_size(flags) > 0, '{REVIEW_REQUIRED}', '{OK}')"
    return collect_review_flags(checked, masters).selectExpr(
        "* EXCEPT (failure_message)",
        f"coalesce(failure, {status}) AS processing_status",
        "coalesce(failure_message, nullif(array_join(flags, '; '), '')) AS error_message",
    )


@built_once
def _hard_flags(rules: Rules) -> Column:
    garbled_flag = F.when(is_garbled_name("customer_name"), GARBLED_CUSTOMER_NAME)
    seller_flag = F.when(is_seller_name("customer_name", rules), SELLER_AS_CUSTOMER)
    return F.array_compact(F.array(garbled_flag, seller_flag))
