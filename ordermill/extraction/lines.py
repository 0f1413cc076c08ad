"""Extract order lines from a document's tables.

Lines are kept as an array column on the document's row, so totals and checks can use array
functions and no step needs a shuffle to regroup lines by order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.functions.amounts import locale_decimal
from ordermill.functions.text import blank_to_null, trim
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.schemas import DOCUMENT_QUANTITY, DOCUMENT_TOTAL
from ordermill.session import built_once

# Column indexes of a line item table, and the pattern that identifies its header row.
_ROW_NUMBER, _CODE, _NAME, _UNIT, _QUANTITY, _PRICE, _AMOUNT = range(7)
_LINE_TABLE_HEADER_PATTERN = r"(?isu)\A(?=.*stt)(?=.*mã hàng)"


def select_line_tables(tables: ColumnOrName) -> Column:
    """Select tables that start with a line item header. Headerless continuation tables are dropped."""

    def has_header(table: Column) -> Column:
        header = F.get(table, 0)
        return _has_all_columns(header) & F.array_join(header, " ", "").rlike(
            _LINE_TABLE_HEADER_PATTERN
        )

    return F.filter(tables, has_header)


@built_once
def line_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Build ``lines`` and distinct ``product_codes`` from ``doc_tables``. Invalid numbers become null.

    The codes don't depend on ``lines``, so checks that only need the codes skip numeric parsing.
    """

    def parse_line(row: Column) -> Column:
        return F.struct(
            trim(row[_ROW_NUMBER]).try_cast("int").alias("line_no"),
            _get_cell_text(row, _CODE).alias("product_code"),
            _get_cell_text(row, _NAME).alias("product_name"),
            F.coalesce(blank_to_null(row[_UNIT]), F.lit(rules.default_unit)).alias(
                "unit"
            ),
            locale_decimal(row[_QUANTITY], DOCUMENT_QUANTITY).alias("quantity"),
            locale_decimal(row[_PRICE]).alias("unit_price"),
            locale_decimal(row[_AMOUNT]).alias("line_total"),
        )

    rows_per_table = F.transform(
        select_line_tables("doc_tables"), lambda table: F.filter(table, _is_order_line)
    )
    rows = F.coalesce(F.flatten(rows_per_table), F.array())
    return {
        "lines": F.transform(rows, parse_line),
        "product_codes": F.array_distinct(
            F.transform(rows, lambda row: _get_cell_text(row, _CODE))
        ),
    }


def order_totals() -> dict[str, Column]:
    """Compute the order header totals from ``lines``, truncating each quantity to an integer first."""
    # Line amounts have 18 integer digits and the sum has 28, so it can't overflow.
    add_amount = f"(total, amount) -> CAST(total + nvl(amount, 0) AS {DOCUMENT_TOTAL})"
    add_quantity = "(total, quantity) -> total + nvl(bigint(quantity), 0)"
    return {
        "total_amount": F.expr(
            f"aggregate(lines.line_total, CAST(0 AS {DOCUMENT_TOTAL}), {add_amount})"
        ),
        "total_quantity": F.expr(f"aggregate(lines.quantity, 0L, {add_quantity})"),
        "line_count": F.expr("array_size(lines)"),
    }


def printed_total(tables: ColumnOrName) -> Column:
    """Extract the last total amount across all tables. A total row has all columns but no row number."""
    rows = F.flatten(F.array_compact(tables))
    total_rows = F.filter(
        rows,
        lambda row: _has_all_columns(row) & (_get_cell_text(row, _ROW_NUMBER) == ""),
    )
    amounts = F.transform(total_rows, lambda row: locale_decimal(row[_AMOUNT]))
    return F.try_element_at(F.array_compact(amounts), F.lit(-1))


def _is_order_line(row: Column, index: Column) -> Column:
    is_numbered = F.get(row, _ROW_NUMBER).rlike(r"(?U)\A\s*+[0-9]++\s*+\z")
    return (index > 0) & _has_all_columns(row) & is_numbered


def _has_all_columns(row: Column) -> Column:
    return F.array_size(row) > _AMOUNT


def _get_cell_text(row: Column, column_index: int) -> Column:
    return F.coalesce(trim(F.get(row, column_index)), F.lit(""))
