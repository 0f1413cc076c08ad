"""Test the matching jobs against brute-force results. Hand-written names, including garbled ones, are synthetic."""

import random
import unicodedata
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

from ordermill.definitions import load_sql_definition
from ordermill.matching import queries
from ordermill.matching.dealers import dealer_identity_clusters, match_new_dealers
from ordermill.matching.orders import (
    _find_candidate_pairs,
    _build_signatures,
    double_booked_orders,
)
from ordermill.matching.products import (
    find_nearest_product_codes,
    repair_garbled_product_names,
)
from ordermill.matching.registry import verify_tax_codes
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, collect_sorted_rows, table


def fold(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", (name or "").lower().replace("đ", "d"))
    return " ".join(
        "".join(c for c in decomposed if not unicodedata.combining(c)).split()
    )


def test_sample_dealer_matches_agree_with_brute_force(spark, data_dir, duck):
    dealers = duck.sql("SELECT customer_name, customer_code FROM dealer").fetchall()
    known_dealers = [(fold(name), code) for name, code in dealers]
    staged = duck.sql(
        f"SELECT tax_code, customer_name FROM ({load_sql_definition('unknown_dealer_orders')})"
    )
    expected = []
    for tax_code, name in {
        (tax, fold(name)) for tax, name in staged.fetchall() if fold(name)
    }:
        distances = [
            (edit_distance(name, known_name), code)
            for known_name, code in known_dealers
            if known_name
        ]
        distance, code = min(distances)
        match = (code, distance, sum(d == distance for d, _ in distances))
        expected.append(
            (tax_code, name, *(match if distance <= 2 else (None, None, 0)))
        )
    assert any(row[2] for row in expected)
    assert_same_rows(queries.match_new_dealers(spark, data_dir), expected)


def test_dealer_match_counts_ties_and_picks_lowest_code(spark):
    dealers = [("K3", "Đức Hòa", "1"), ("K2", "DUC  HOA", "2"), ("K4", "duc hoe", None)]
    dealers += [("K1", "duc h", ""), ("K0", " ", "")]
    staged = [
        (" 9 ", "Duc Hoi"),
        ("9", "ĐỨC HỘI"),
        ("8", "x"),
        ("7", None),
        ("1", "known"),
        ("", "none"),
    ]
    matched = match_new_dealers(
        table(spark, "stage_so", "customer_tax_code customer_name", *staged),
        table(spark, "dealer", "customer_code customer_name tax_code", *dealers),
    )
    assert collect_sorted_rows(matched) == [
        ("8", "x", None, None, 0),
        ("9", "duc hoi", "K2", 1, 3),
    ]


def test_clusters_are_transitive_and_ignore_blank_values(spark):
    dealers = [
        ("D", "1", "x"),
        ("B", " 1", "Xã  AN"),
        ("C", "2", "xã an "),
        ("A", "2", None),
    ]
    dealers += [("E", "", " "), ("F", "x", "")]
    clusters = dealer_identity_clusters(
        table(spark, "dealer", "customer_code tax_code address", *dealers)
    )
    assert collect_sorted_rows(clusters) == [
        *((code, "A", 4, 2) for code in "ABCD"),
        ("E", "E", 1, 0),
        ("F", "F", 1, 1),
    ]


def test_mistyped_code_matches_nearest_master_code_with_lowest_as_tiebreaker(spark):
    master = table(spark, "product", "product_code", *zip(["AB-1", "AB-2", "Đ9"]))
    mistyped = table(
        spark,
        "product",
        "product_code",
        *zip(["ab-2", "AB-3", "AB1", "AB-22", "BA-1", "D9"]),
    )
    assert dict(collect_sorted_rows(find_nearest_product_codes(mistyped, master))) == {
        "ab-2": "AB-2",
        "AB-3": "AB-1",
        "AB1": "AB-1",
        "AB-22": "AB-2",
        "D9": "Đ9",
    }


def test_garbled_words_are_replaced_by_most_frequent_word_with_same_mask(spark):
    products = [("Xe đạp", True), ("Xe đạp đẹp", True), ("Lốp", False)]
    names = ["Xe  nnp ■■p Lnp", "Xe đẹp", " ", None, "Xe đẹp"]
    repaired = repair_garbled_product_names(
        table(spark, "stage_ol", "product_name", *zip(names)),
        table(spark, "product", "product_name is_active", *products),
    )
    assert collect_sorted_rows(repaired) == [
        (" ", "", 0, 0),
        (names[0], "Xe đạp đạp Lnp", 2, 1),
        ("Xe đẹp", "Xe đẹp", 0, 0),
    ]


def test_double_booked_orders_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(2)
    item_pool = [(code, quantity) for code in "ABCDEFGH" for quantity in (1, 2)]
    base_baskets = [rng.sample(item_pool, size) for size in (2, 3, 5, 9, 14)]
    orders = {}
    for order_id in range(1, 301):
        items = [item for item in rng.choice(base_baskets) if rng.random() < 0.93]
        items += rng.sample(item_pool, rng.randrange(2))
        day = date(2026, 3, 1) + timedelta(rng.randrange(12))
        orders[order_id] = (rng.choice(["hot", "hot", "other", None]), day, items)

    expected = []
    for (a, (dealer, day, items_a)), (
        b,
        (other_dealer, other_day, items_b),
    ) in combinations(orders.items(), 2):
        overlap = len({*items_a} & {*items_b})
        union_size = len({*items_a, *items_b})
        days_apart = abs((day - other_day).days)
        if (
            dealer
            and dealer == other_dealer
            and days_apart <= 3
            and overlap >= 3
            and 5 * overlap >= 4 * union_size
        ):
            expected.append((a, b, dealer, days_apart, overlap, overlap / union_size))
    lines = [
        (i, *item)
        for i, order in orders.items()
        for item in [*order[2], ("", 1), (None, 1)]
    ]
    actual = double_booked_orders(
        table(
            spark,
            "sales_order",
            "customer_code order_date",
            *(order[:2] for order in orders.values()),
        ),
        table(spark, "order_line", "order_id product_code quantity", *lines),
    )
    assert {0.8, 1.0} <= {pair[-1] for pair in expected}
    assert_same_rows(actual, expected)


def test_matches_orders_with_many_lines(spark):
    item_ranges = [range(1_200), range(960), range(959), range(5_000)]
    lines = [
        (order_id, f"P{item}")
        for order_id, items in enumerate(item_ranges, start=1)
        for item in items
    ]
    actual = double_booked_orders(
        table(spark, "sales_order", "customer_code", *[("A",)] * len(item_ranges)),
        table(spark, "order_line", "order_id product_code", *lines),
    )
    assert collect_sorted_rows(actual, "order_a order_b shared_items") == [
        (1, 2, 960),
        (2, 3, 959),
    ]


def test_large_orders_from_one_dealer_avoid_skew_and_all_pairs_comparison(
    spark, as_on_a_cluster
):
    """Every order has the same 500 popular items, plus 1,000 shared with exactly one other order."""
    items = [(order, item) for order in range(20) for item in range(1_500)]
    lines = [
        (order + 1, f"P{item}" if item < 500 else f"{order // 2}-{item}")
        for order, item in items
    ]
    order_line = table(spark, "order_line", "order_id product_code", *lines)
    sales_order = table(spark, "sales_order", "customer_code", *[("A",)] * 20)
    duplicate_pairs = [(order_id, order_id + 1) for order_id in range(1, 20, 2)]
    assert (
        collect_sorted_rows(
            double_booked_orders(sales_order, order_line), "order_a order_b"
        )
        == duplicate_pairs
    )

    orders = sales_order.selectExpr("order_id", "customer_code", "0 AS day")
    threshold = Fraction(4, 5)
    signatures = _build_signatures(
        orders, order_line.select("order_id", "product_code", "quantity"), threshold
    )
    assert (
        collect_sorted_rows(
            _find_candidate_pairs(signatures, 3, threshold), "order_a order_b"
        )
        == duplicate_pairs
    )
    partition_ids = signatures.repartition("customer_code", "signature").selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_task = [
        count for _, count in partition_ids.groupBy("task").count().collect()
    ]
    assert (
        sum(rows_per_task) < len(lines) and max(rows_per_task) < sum(rows_per_task) / 5
    )


def test_matches_at_similarity_threshold_across_order_sizes(spark):
    """Each dealer's second order omits a fifth of the first order's items; the omitted items are the rarest."""
    sizes = [*range(4, 60), 79, 80, 99, 100, 160, 199, 200]
    item_ranges = [
        (size, range(length)) for size in sizes for length in (size, size - size // 5)
    ]
    lines = [
        (i, f"{size}-{item}")
        for i, (size, items) in enumerate(item_ranges, start=1)
        for item in items
    ]
    actual = double_booked_orders(
        table(
            spark,
            "sales_order",
            "customer_code",
            *((str(size),) for size, _ in item_ranges),
        ),
        table(spark, "order_line", "order_id product_code", *lines),
    )
    assert collect_sorted_rows(actual, "order_a order_b") == [
        (i, i + 1) for i in range(1, len(item_ranges), 2)
    ]


def test_new_tax_codes_are_verified_against_effective_registry_entry(spark):
    codes = [f"000000000{digit}" for digit in range(8)]
    staged = [
        *[
            (codes[0], "Cua hang Gio"),
            (f" {codes[0]}", "Cua hang Gio"),
            (codes[0], "A"),
            (codes[0], None),
        ],
        *((code, "Sao Mai") for code in codes[1:6]),
        *[(codes[6], None), (codes[7], "known already"), ("12345678", "Sao Mai")],
    ]
    past = date(2020, 1, 1)
    today = date(2026, 4, 15)
    tomorrow = date(2026, 4, 16)
    entries = [
        *[
            (9, f"{codes[0]} ", "CỬA HÀNG GIÓ", True, today),
            (10, codes[0], "Tên cũ", False, past),
        ],
        *[(1, codes[1], "Sao Mai", True, past), (2, codes[1], "Sao Mai", False, past)],
        *[
            (3, codes[2], "Sao Mai", True, past),
            (4, codes[2], "Sông Xanh", True, today),
        ],
        *[(5, codes[3], "Sao Mai", True, tomorrow), (6, codes[5], " ", True, past)],
        *[(7, codes[6], "Sao Mai", True, past), (8, None, "Sao Mai", True, past)],
    ]
    verdicts = verify_tax_codes(
        table(spark, "stage_so", "customer_tax_code customer_name", *staged),
        table(spark, "dealer", "tax_code", (codes[7],)),
        table(
            spark,
            "tax_registry",
            "entry_id tax_code registered_name is_trading effective_date",
            *entries,
        ),
        today,
    )
    assert [
        verdict for _, verdict in collect_sorted_rows(verdicts, "tax_code verdict")
    ] == [
        "CONFIRMED",
        "CLOSED",
        "NAME_DIFFERS",
        "NOT_REGISTERED",
        "NOT_REGISTERED",
        "NAME_MISSING",
        "NAME_MISSING",
        "MALFORMED",
    ]


def test_every_new_sample_dealer_gets_one_verdict(spark, data_dir, duck):
    verdicts = collect_sorted_rows(
        queries.verify_tax_codes(spark, data_dir), "tax_code verdict"
    )
    new_tax_codes = duck.sql(
        f"SELECT DISTINCT tax_code FROM ({load_sql_definition('unknown_dealer_orders')})"
    )
    assert_same_rows([row[:1] for row in verdicts], new_tax_codes.fetchall())
    assert {verdict for _, verdict in verdicts} > {"CONFIRMED"}
