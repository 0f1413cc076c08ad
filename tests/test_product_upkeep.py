"""Test applying staff decisions to placeholder products. The products and garbled names are synthetic."""

from ordermill.warehouse.facts import rebuild_facts, find_stale_fact_months
from ordermill.warehouse.products import activate_products
from tests.support import collect_sorted_rows, table, get_table_file_mtimes


def test_valid_decisions_update_facts_idempotently_and_invalid_ones_are_rejected(
    spark, warehouse
):
    placeholders = [(code, "Xe ■ạp", "đỏ", False) for code in "ABCD"]
    columns = "product_code product_name color is_active"
    warehouse.append("product", table(spark, "product", columns, *placeholders))
    warehouse.append(
        "product_line", table(spark, "product_line", "line_id line_name", (1, "Đua"))
    )
    warehouse.append(
        "order_line",
        table(spark, "order_line", "order_id product_code", (5, "A"), (7, "B")),
    )
    rebuild_facts(warehouse)
    march_mtimes = {
        file: mtime
        for file, mtime in get_table_file_mtimes(warehouse).items()
        if "fiscal_month=3" in file.parts
    }
    decision_rows = [
        ("A", "Xe đạp", 1),
        *[("B", "b", 1)] * 2,
        ("C", "c", 2),
        ("D", "d", None),
        (None, "?", 1),
    ]
    decisions = table(
        spark, "product_decision", "product_code product_name line_id", *decision_rows
    )

    outcomes = collect_sorted_rows(activate_products(warehouse, decisions))
    reasons = ["REPEATED_PRODUCT"] * 2 + ["UNKNOWN_LINE"] * 2
    assert outcomes == [
        ("A", "Xe đạp", 1, True, 1, 100, None),
        *(
            (code, "Xe ■ạp", None, False, 0, 0, reason)
            for code, reason in zip("BBCD", reasons)
        ),
        (None, None, None, None, 0, 0, "UNKNOWN_PRODUCT"),
    ]
    decisions_with_reasons = [
        (*decision, outcome[-1]) for decision, outcome in zip(decision_rows, outcomes)
    ]
    assert (
        collect_sorted_rows(warehouse.read("refused_decision"))
        == decisions_with_reasons[1:]
    )
    updated_fact = collect_sorted_rows(
        warehouse.read("fact_sales"), "product_code product_name color line_name"
    )[0]
    assert (
        updated_fact == ("A", "Xe đạp", "đỏ", "Đua")
        and find_stale_fact_months(warehouse).isEmpty()
    )

    mtimes_after = get_table_file_mtimes(warehouse)
    assert march_mtimes and march_mtimes.items() <= mtimes_after.items()
    assert (
        collect_sorted_rows(activate_products(warehouse, decisions)) == outcomes
        and get_table_file_mtimes(warehouse) == mtimes_after
    )
