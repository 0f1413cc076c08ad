"""Assemble complete orders from parsed documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.extraction.header import header_columns
from ordermill.extraction.lines import line_columns, order_totals
from ordermill.rules import DEFAULT_RULES, Rules

_HAS_INVALID_NUMBER_SQL = "line -> line.quantity IS NULL OR line.unit_price IS NULL OR line.line_total IS NULL"
_PARSE_ERROR_SQL = f"""
    CASE
        WHEN so_number IS NULL THEN 'Order number not found'
        WHEN order_date IS NULL THEN 'Order date missing or invalid'
        WHEN exists(lines, {_HAS_INVALID_NUMBER_SQL}) THEN concat_ws(
            ' ', 'Row', filter(lines, {_HAS_INVALID_NUMBER_SQL})[0].line_no, 'could not be parsed'
        )
        WHEN array_size(lines) = 0 THEN 'Order has no lines'
    END
"""


def assemble_orders(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each document's header, ``lines`` and totals, and the first ``parse_error`` if any.

    Totals are computed from the lines; the total printed on the document is not used. A document
    with an error retains any fields that were parsed successfully.
    """
    parsed_df = docs.withColumns(header_columns() | line_columns(rules))
    return parsed_df.withColumns(
        order_totals() | {"parse_error": F.expr(_PARSE_ERROR_SQL)}
    )
