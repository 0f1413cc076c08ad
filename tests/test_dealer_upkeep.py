"""Tests for dealer deduplication and province backfill. All names and addresses are synthetic."""

import unicodedata
from datetime import date
from itertools import repeat

from ordermill.matching.provinces import match_address_provinces
from ordermill.rules import RUN_AT
from ordermill.warehouse.dealers import (
    backfill_dealer_provinces,
    merge_duplicate_dealers,
)
from ordermill.warehouse.facts import rebuild_facts, find_stale_fact_months
from ordermill.warehouse.loader import load_batch
from tests.samples import make_single_line_orders
from tests.support import collect_sorted_rows, table, get_table_file_mtimes

DEALER = "customer_code customer_name tax_code address province_id"


def test_merges_duplicate_dealers_into_lowest_code_and_reassigns_sales(
    spark, warehouse
):
    dealers = [("KH-00001", " ", "1", "", None), ("KH-00002", None, " 1", "Phố Gió", 4)]
    dealers += [
        ("KH-00003", " Sao ", "3", "phố  gió", 5),
        ("KH-00004", "Alone", "4", None, None),
    ]
    warehouse.replace("dealer", table(spark, "dealer", DEALER, *dealers))
    orders = [(8, date(2026, 1, 9), "KH-00003"), (9, date(2026, 1, 9), None)]
    warehouse.append(
        "sales_order",
        table(spark, "sales_order", "order_id order_date customer_code", *orders),
    )
    warehouse.append(
        "order_line",
        table(spark, "order_line", "order_id product_code", (8, "P1"), (8, "?")),
    )
    rebuild_facts(warehouse)
    march_mtimes = {
        file: mtime
        for file, mtime in get_table_file_mtimes(warehouse).items()
        if "fiscal_month=3" in file.parts
    }

    merged_df = merge_duplicate_dealers(warehouse)
    assert collect_sorted_rows(merged_df) == [
        ("KH-00001", " Sao ", "1", "Phố Gió", 4, 2, 1, 2, 2, 200)
    ]
    assert collect_sorted_rows(warehouse.read("dealer"), "customer_code") == [
        ("KH-00001",),
        ("KH-00004",),
    ]
    assert collect_sorted_rows(warehouse.read("merged_dealer")) == [
        (*row, "KH-00001") for row in dealers[1:3]
    ]
    order_customers = collect_sorted_rows(
        warehouse.read("sales_order"), "order_id customer_code"
    )
    assert order_customers == [(5, "KH-00001"), (7, "?"), (8, "KH-00001"), (9, None)]
    assert find_stale_fact_months(warehouse).isEmpty()

    mtimes_after = get_table_file_mtimes(warehouse)
    assert march_mtimes and march_mtimes.items() <= mtimes_after.items()
    assert (
        merge_duplicate_dealers(warehouse).isEmpty()
        and get_table_file_mtimes(warehouse) == mtimes_after
    )


def load_orders_and_get_dealers(warehouse, *tax_codes: str) -> list[str]:
    """Load one order per tax code and return the customer code assigned to each."""
    order_numbers = [f"order {tax_code}" for tax_code in tax_codes]
    load_batch(
        warehouse,
        make_single_line_orders(
            warehouse.spark, *zip(order_numbers, tax_codes, repeat("P1"))
        ),
        RUN_AT,
    )
    return list(
        map(
            dict(
                collect_sorted_rows(
                    warehouse.read("fact_sales"), "so_number customer_code"
                )
            ).get,
            order_numbers,
        )
    )


def test_load_resolves_merges_transitively_without_reusing_codes(spark, warehouse):
    columns = "customer_code tax_code address"
    dealers = [("KH-00005", "5", "Phố Gió"), ("KH-NEW-00009", "9", "Phố Gió")]
    warehouse.replace("dealer", table(spark, "dealer", columns, *dealers))
    merge_duplicate_dealers(warehouse)
    warehouse.append(
        "dealer", table(spark, "dealer", columns, ("KH-00001", "1", "phố gió"))
    )
    merge_duplicate_dealers(warehouse)
    assert collect_sorted_rows(warehouse.read("merged_dealer"), "survivor_code") == [
        ("KH-00001",),
        ("KH-00005",),
    ]

    assert load_orders_and_get_dealers(warehouse, "9", "5", "1", "new") == [
        *["KH-00001"] * 3,
        "KH-NEW-00010",
    ]
    assert collect_sorted_rows(warehouse.read("dealer"), "tax_code") == [
        ("1",),
        ("new",),
    ]


def test_manually_replaced_code_is_not_reused_and_dealer_takes_precedence_over_alias(
    spark, warehouse
):
    assert load_orders_and_get_dealers(warehouse, "first") == ["KH-NEW-100000"]
    verified_df = table(
        spark, "dealer", "customer_code tax_code", ("KH-1", "a"), ("KH-2", "b")
    )
    warehouse.replace("dealer", verified_df)
    alias_df = table(
        spark,
        "dealer_alias",
        "customer_code tax_code survivor_code",
        ("KH-3", "a", "KH-2"),
    )
    warehouse.replace("dealer_alias", alias_df)
    assert load_orders_and_get_dealers(warehouse, "a", "second") == [
        "KH-1",
        "KH-NEW-100001",
    ]


def test_province_match_picks_whole_name_ending_last_in_address(spark):
    provinces = [
        (1, "An"),
        (2, "Long  An"),
        (3, "Hà Mây"),
        (4, "HÀ MÂY"),
        (5, "(T.P) Gió"),
        (6, " "),
        (7, None),
    ]
    addresses = {
        "phố Hà Mây, Long An": 2,
        "Long An, hà\N{NO-BREAK SPACE}mây.": 3,
        unicodedata.normalize("NFD", "An, HÀ MÂY"): 3,
        "Hà Mây, An, Hà Mây2": 1,
        "x (t.p) gió": 5,
        "x (tip) gió": None,
        "Ha May, Lan, Anh": None,
        "": None,
    }
    dealers_df = table(
        spark,
        "dealer",
        "customer_code address",
        *zip(addresses, addresses),
        ("none", None),
    )
    matches_df = match_address_provinces(
        dealers_df, table(spark, "province", "province_id province_name", *provinces)
    )
    assert dict(collect_sorted_rows(matches_df)) == {
        address: province_id
        for address, province_id in addresses.items()
        if province_id
    }


def test_province_backfill_updates_facts_and_preserves_existing_values(
    spark, warehouse
):
    dealers = [
        ("KH-00001", "A", "1", "Hà Mây", None),
        ("KH-00002", "B", "2", "Hà Mây", 99),
    ]
    warehouse.replace(
        "dealer",
        table(spark, "dealer", DEALER, *dealers, ("?", "C", "3", "far away", None)),
    )
    warehouse.append(
        "province", table(spark, "province", "province_id province_name", (3, "Hà Mây"))
    )
    rebuild_facts(warehouse)
    unmatched_row = ("?", None, None, None, 0, 0)
    matched_row = ("KH-00001", 3, "Hà Mây", None, 1, 100)
    assert collect_sorted_rows(backfill_dealer_provinces(warehouse)) == [
        unmatched_row,
        matched_row,
    ]
    assert collect_sorted_rows(warehouse.read("dealer"), "province_id") == [
        (3,),
        (99,),
        (None,),
    ]
    assert find_stale_fact_months(warehouse).isEmpty()

    mtimes_after = get_table_file_mtimes(warehouse)
    assert (
        collect_sorted_rows(backfill_dealer_provinces(warehouse)) == [unmatched_row]
        and get_table_file_mtimes(warehouse) == mtimes_after
    )
