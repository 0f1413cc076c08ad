"""Audits of decoded emails for data that the extraction rules may drop or misattribute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.extraction.customer import body_columns, document_columns
from ordermill.extraction.lines import line_columns, order_totals, printed_total
from ordermill.functions.amounts import within_tolerance
from ordermill.operators.joins import flag_known_keys
from ordermill.operators.rows import filter_without_pushdown
from ordermill.rules import DEFAULT_RULES, Rules


def body_format_coverage(docs: DataFrame) -> DataFrame:
    """Count emails by sender domain and name label. The label NONE marks unrecognised layouts."""
    domain_expr = "if(contains(from_address, '@'), lower(substring_index(from_address, '@', -1)), '')"
    return (
        docs.withColumns(body_columns())
        .groupBy(
            F.expr(f"{domain_expr} AS domain"),
            F.expr("nvl(body_label, 'NONE') AS label"),
        )
        .agg(
            F.expr("count(*) AS mails"), F.expr("count(body_tax_code) AS with_tax_code")
        )
        .selectExpr("*", "mails / sum(mails) OVER (PARTITION BY domain) AS share")
    )


def customer_source_conflicts(
    docs: DataFrame, dealer: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find emails whose body overrides the document's tax code, assigning the order to another dealer."""
    tax_codes = docs.withColumns(body_columns() | document_columns(rules)).select(
        "path", "body_tax_code", "document_tax_code"
    )
    conflicts = filter_without_pushdown(tax_codes, "body_tax_code <> document_tax_code")
    known_tax_codes = dealer.select("tax_code")
    conflicts = flag_known_keys(
        conflicts, "body_tax_code", known_tax_codes, "body_known"
    )
    conflicts = flag_known_keys(
        conflicts, "document_tax_code", known_tax_codes, "document_known"
    )
    master_match_expr = """
        CASE
            WHEN body_known AND document_known THEN 'BOTH_KNOWN'
            WHEN body_known THEN 'BODY_KNOWN'
            WHEN document_known THEN 'DOCUMENT_KNOWN'
            ELSE 'NEITHER_KNOWN'
        END
    """
    verdict = F.when(F.col("body_tax_code") == rules.seller_tax_code, "SELLER_IN_BODY")
    return conflicts.withColumn(
        "verdict", verdict.otherwise(F.expr(master_match_expr))
    ).selectExpr(*tax_codes.columns, "body_known", "document_known", "verdict")


def printed_total_check(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find documents whose printed total differs from the sum of their extracted lines.

    Order totals are computed from the lines, so this is the only check that detects silently
    dropped lines, such as those on a continuation page without a header.
    """
    totals = (
        docs.withColumns(
            line_columns(rules) | {"printed_total": printed_total("doc_tables")}
        )
        .withColumns(order_totals())
        .selectExpr(
            "path",
            "printed_total",
            "total_amount AS line_sum",
            "line_count",
            "printed_total - total_amount AS difference",
        )
    )
    return filter_without_pushdown(
        totals, ~within_tolerance("difference", "printed_total", rules)
    )
