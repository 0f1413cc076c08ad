"""Arithmetic and sign checks for nested order lines and flat order line tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import within_tolerance
from ordermill.operators.joins import lookup_join
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.session import built_once

_FLAT_LINE_STRUCT = "struct(line_no, product_code, quantity, unit_price, line_total)"


def line_issues(line: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each issue code to a message column for the line struct, null where the check passes.

    Amounts are compared in whole đồng, rounded half to even. A zero unit price is valid.
    """
    quantity = line["quantity"]
    price = line["unit_price"]
    total = line["line_total"]
    expected = F.bround(quantity * price)
    actual = F.bround(total)

    def format_message(template: str, *values: Column) -> Column:
        format_args = (
            F.concat_ws("", value.cast("string"))
            for value in (line["line_no"], *values)
        )
        return F.format_string(template, *format_args)

    mismatch_message = format_message(
        "Line %s (%s): qty × price = %s ≠ line_total %s",
        line["product_code"],
        expected,
        actual,
    )
    return {
        "MISMATCH": F.when(
            ~within_tolerance(expected - actual, total, rules), mismatch_message
        ),
        "QUANTITY": F.when(quantity <= 0, format_message("Line %s: quantity ≤ 0")),
        "PRICE": F.when(price < 0, format_message("Line %s: unit_price < 0")),
    }


@built_once
def nested_line_issues(rules: Rules = DEFAULT_RULES) -> Column:
    """Return an array of issue messages for an order's ``lines``, in line order."""

    def build_messages(line: Column) -> Column:
        return F.array(*line_issues(line, rules).values())

    return F.array_compact(F.flatten(F.transform("lines", build_messages)))


def validate_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per failed check on each line, with its ``issue`` code and ``message``."""
    issues = _flat_line_issues(rules)
    return (
        lines.withColumns(issues)
        .filter(f"coalesce({', '.join(issues)}) IS NOT NULL")
        .unpivot(
            ["so_number", "line_no", "product_code"], list(issues), "issue", "message"
        )
        .filter("message IS NOT NULL")
        .withColumn("issue", F.expr("substring_index(issue, '_', 1)"))
    )


def check_order_validity(
    orders: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that each order header has lines, that all are valid and that they sum to its total."""
    issues = _flat_line_issues(rules)
    line_stats = (
        lines.withColumns(issues)
        .groupBy("so_number")
        .agg(
            F.expr("count(*) AS line_rows"),
            F.expr("sum(line_total) AS line_sum"),
            F.expr(
                " + ".join(f"count({issue})" for issue in issues) + " AS line_issues"
            ),
        )
    )
    totals_match = within_tolerance(
        F.expr("line_sum - total_amount"), "total_amount", rules
    )
    return (
        lookup_join(orders.select("so_number", "total_amount"), line_stats, "so_number")
        .withColumn("total_mismatch", ~totals_match)
        .fillna(
            {"line_rows": 0, "line_sum": 0, "line_issues": 0, "total_mismatch": False}
        )
        .selectExpr(
            "*", "line_rows > 0 AND line_issues = 0 AND NOT total_mismatch AS is_valid"
        )
    )


def validate_orders(
    orders: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per header or line ``issue`` in the invalid orders, with a readable message."""
    template = "Sum line_total (%s) ≠ total_amount header (%s)"
    mismatch_message = f"format_string('{template}', line_sum, total_amount)"
    invalid_headers = check_order_validity(orders, lines, rules).filter(
        "line_rows = 0 OR total_mismatch"
    )
    header_issues_df = invalid_headers.selectExpr(
        "so_number",
        "if(total_mismatch, 'TOTAL', 'NO_LINES') AS issue",
        f"if(total_mismatch, {mismatch_message}, 'Order has no lines') AS message",
    )
    so_numbers = orders.select("so_number").distinct()
    line_issues_df = lookup_join(
        validate_lines(lines, rules), so_numbers, "so_number", "left_semi"
    )
    return header_issues_df.union(line_issues_df.select(*header_issues_df.columns))


@built_once
def _flat_line_issues(rules: Rules) -> dict[str, Column]:
    """Build the ``<ISSUE>_message`` columns for a table with one order line per row."""
    issues = line_issues(F.expr(_FLAT_LINE_STRUCT), rules)
    return {f"{issue}_message": message for issue, message in issues.items()}
