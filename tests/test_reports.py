"""Tests for the error bounds of approximate reports and for edge cases missing from the sample data."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import combinations

import pytest

from ordermill.reports import queries, revenue
from ordermill.reports.baskets import (
    explode_with_suffix,
    frequent_product_sets,
    products_bought_together,
)
from ordermill.reports.dealers import approx_active_dealers, dealer_value_ranking
from ordermill.reports.mail import approx_processing_delay
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows, table


def sales(spark, *orders: tuple):
    """Build line, order and product DataFrames from single-line orders given as (dealer, date, product, amount)."""
    return (
        table(
            spark,
            "order_line",
            "product_code line_total",
            *(order[2:] for order in orders)
        ),
        table(
            spark,
            "sales_order",
            "customer_code order_date",
            *(order[:2] for order in orders)
        ),
        table(
            spark,
            "product",
            "product_code line_id is_active",
            ("P", 1, True),
            ("Q", None, True),
        ),
    )


def test_approx_dealer_counts_are_within_tolerance(spark, large_data_dir):
    exact_rows = connect_duckdb(large_data_dir).sql("""
        SELECT product_code, coalesce(period, 'ALL'), count(*), count(DISTINCT customer_code)
        FROM order_line JOIN (FROM sales_order SELECT *, fiscal_year || '-Q' || fiscal_quarter AS period)
            USING (order_id)
        WHERE product_code <> '' AND customer_code IS NOT NULL
        GROUP BY product_code, ROLLUP (period) ORDER BY 1, 2
    """).fetchall()
    approx_rows = collect_sorted_rows(
        queries.approx_active_dealers(spark, large_data_dir)
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, large_data_dir):
    exact_rows = connect_duckdb(large_data_dir).sql("""
        SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE, processing_status,
            list_sort(list(trunc((epoch_us(processed_at) - epoch_us(received_at)) / 1e6)::BIGINT))
        FROM email_log WHERE received_at IS NOT NULL AND processed_at IS NOT NULL
        GROUP BY ALL ORDER BY 1, 2
    """).fetchall()
    approx_rows = collect_sorted_rows(
        queries.approx_processing_delay(spark, large_data_dir)
    )
    for (*key, count, p50, p90, p99, max_delay), (*exact_key, delays) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (key, count, max_delay) == (exact_key, len(delays), delays[-1])
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def test_approx_dealer_counts_exclude_lines_missing_product_dealer_or_order(spark):
    orders_df = table(spark, "sales_order", "customer_code", ("A",), ("",), (None,))
    lines = [(1, "P"), (1, "P"), (2, "P"), (3, "P"), (9, "P"), (1, ""), (1, None)]
    estimates_df = approx_active_dealers(
        table(spark, "order_line", "order_id product_code", *lines), orders_df
    )
    assert collect_sorted_rows(estimates_df) == [
        ("P", "2026-Q1", 3, 2),
        ("P", "ALL", 3, 2),
    ]


def test_delays_are_truncated_toward_zero_and_may_be_negative(spark):
    midnight = datetime(2026, 3, 1, tzinfo=UTC)
    log_rows = [
        (midnight, midnight + timedelta(seconds=delay)) for delay in (-5.9, -1.9, 7.9)
    ]
    log_df = table(
        spark,
        "email_log",
        "received_at processed_at",
        *log_rows,
        (midnight, None),
        (None, midnight)
    )
    assert collect_sorted_rows(approx_processing_delay(log_df)) == [
        (date(2026, 3, 1), "OK", 3, -1, 7, 7, 7)
    ]


def test_monthly_revenue_lags_by_calendar_month_not_by_row(spark):
    months = [(2025, 1, 5), (2025, 11, 0), (2025, 12, 10), (2026, 1, 15)]
    report_df = revenue.monthly_revenue(
        *sales(spark, *((None, date(y, m, 1), "P", v) for y, m, v in months))
    )
    assert collect_sorted_rows(
        report_df,
        "fiscal_year fiscal_month dealers previous_revenue year_ago_revenue growth",
    ) == [
        (2025, 1, 0, None, None, None),
        (2025, 11, 0, None, None, None),
        (2025, 12, 0, 0, None, None),
        (2026, 1, 0, 10, 5, 0.5),
    ]


def test_weekly_sales_zero_fills_leading_trailing_and_interior_gaps(spark):
    orders = [
        ("A", date(2025, 12, 28), "Q", 1),
        ("A", date(2026, 1, 1), "P", 2),
        ("A", date(2026, 1, 19), "Q", 4),
    ]
    product_line_df = table(spark, "product_line", "line_id group_code", (1, "G"))
    weekly_df = revenue.weekly_group_sales(*sales(spark, *orders), product_line_df)
    series = collect_sorted_rows(
        weekly_df, "group_code iso_year week_of_year revenue revenue_4_weeks"
    )
    assert [row[1:3] for row in series] == [
        (2025, 52),
        (2026, 1),
        (2026, 2),
        (2026, 3),
        (2026, 4),
    ] * 2
    assert [row[3] for row in series] == [1, 0, 0, 0, 4, 0, 2, 0, 0, 0]
    assert [row[4] for row in series] == [1, 1, 1, 1, 4, 0, 2, 2, 2, 2]


def test_value_class_thresholds_are_inclusive(spark, as_on_a_cluster):
    amounts = {"A": 80, "B": 15, "D": 2.5, "C": 2.5, "refunded": -1, None: 500}
    orders = [
        (dealer, date(2026, 1, 1), "P", amount) for dealer, amount in amounts.items()
    ]
    ranking_df = dealer_value_ranking(*sales(spark, *orders))
    assert collect_sorted_rows(
        ranking_df, "position customer_code cumulative_share value_class"
    ) == [
        (1, "A", 0.8, "A"),
        (2, "B", 0.95, "B"),
        (3, "C", 0.975, "C"),
        (4, "D", 1.0, "C"),
    ]


@pytest.fixture(scope="module")
def baskets() -> list[list]:
    rng = random.Random(3)
    random_baskets = [
        rng.choices("ABCDEFGHIJKL", k=rng.randrange(1, 7)) for _ in range(80)
    ]
    return [
        *random_baskets,
        *[list("ABCDE")] * 10,
        *[list("ABCDEFGHIJKLMN")] * 4,
        list("MN"),
        ["", None],
    ]


def count_itemsets(baskets: list[list], size: int) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted({*basket} - {"", None}), size)
    )


def make_basket_lines(spark, baskets: list[list]):
    lines = (
        (order_id, code) for order_id, basket in enumerate(baskets) for code in basket
    )
    return table(spark, "order_line", "order_id product_code", *lines)


def test_pair_counts_include_largest_baskets(spark, baskets):
    item_counts = count_itemsets(baskets, 1)
    nonempty_count = len(baskets) - 1
    expected = [
        (
            a,
            b,
            n,
            item_counts[a,],
            item_counts[b,],
            n * nonempty_count / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= 5
    ]
    assert ("M", "N", 5) in [row[:3] for row in expected]
    assert_same_rows(
        products_bought_together(make_basket_lines(spark, baskets)), expected
    )


@pytest.mark.parametrize("orders", [1, 20])
def test_pair_generation_for_large_baskets_avoids_partition_skew(spark, orders):
    baskets_df = spark.range(orders, numPartitions=1).selectExpr(
        "id AS order_id", "sequence(1, 2000) AS rest"
    )
    exploded_df = explode_with_suffix(baskets_df).selectExpr(
        "spark_partition_id() AS task", "size(rest) AS pairs"
    )
    pairs_per_task = [
        pair_count
        for _, pair_count in exploded_df.groupBy("task").sum("pairs").collect()
    ]
    assert (
        sum(pairs_per_task) == orders * 2000 * 1999 // 2
        and max(pairs_per_task) < sum(pairs_per_task) / 3
    )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    expected = [
        ("|".join(codes), size, n, n / (len(baskets) - 1))
        for size in range(2, 15)
        for codes, n in count_itemsets(baskets, size).items()
        if n >= 10
    ]
    assert max(row[1] for row in expected) == 5
    assert_same_rows(frequent_product_sets(make_basket_lines(spark, baskets)), expected)


def test_basket_reports_are_empty_without_valid_baskets(spark):
    lines_df = make_basket_lines(spark, [[None]])
    assert (
        frequent_product_sets(lines_df).isEmpty()
        and products_bought_together(lines_df).isEmpty()
    )
