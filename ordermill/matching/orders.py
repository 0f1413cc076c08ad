"""Detect duplicate orders booked under different order numbers.

This is an exact set-similarity join with the 2-prefix filter of Wang et al., "Can We Beat
the Prefix Filtering?" (SIGMOD 2012). With items sorted by ascending frequency, two orders that share
most of their items must share two items in their prefixes. The join key is such a pair of rare
items, the dealer and a date bucket, which avoids an all-pairs comparison even for the busiest dealer.

Items are hashed into buckets (``class``) of about five, and only pairs within a bucket are signatures.
With c buckets the prefix is made long enough to share c + 1 items, two of which must fall in one
bucket. An order of any length thus has about as many signatures as items.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from ordermill.storage import eager_checkpoint

_ITEM_COLUMNS = ["product_code", "quantity"]
_ORDER_COLUMNS = ["order_id", "customer_code", "day", "size"]


def double_booked_orders(
    sales_order: DataFrame,
    order_line: DataFrame,
    *,
    max_days: int = 3,
    min_items: int = 3,
    min_similarity: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Return all pairs of orders from the same dealer with close dates and nearly the same items.

    An item is a (product, quantity) pair; ``similarity`` is the Jaccard similarity of the item sets.
    """
    if min_items * min_similarity <= 1:
        raise ValueError("The settings must require at least two shared items")
    lines = order_line.filter("product_code <> ''").select("order_id", *_ITEM_COLUMNS)
    orders = sales_order.filter("customer_code IS NOT NULL").selectExpr(
        "order_id", "customer_code", "unix_date(order_date) AS day"
    )
    signatures = _build_signatures(orders, lines, min_similarity).filter(
        f"size >= {min_items}"
    )
    candidates = materialize_and_broadcast_if_small(
        _find_candidate_pairs(signatures, max_days, min_similarity)
    )
    numerator, denominator = min_similarity.as_integer_ratio()
    return (
        _with_shared_items(candidates, lines)
        .filter(
            f"shared_items * {denominator} >= (both_sizes - shared_items) * {numerator}"
        )
        .selectExpr(
            "* EXCEPT (both_sizes)",
            "shared_items / (both_sizes - shared_items) AS similarity",
        )
    )


def _build_signatures(
    orders: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each order's ``size`` and signatures. Similar orders always share at least one signature."""
    numerator, denominator = threshold.as_integer_ratio()

    def scale_sql(size: str) -> str:
        """Return SQL for log2 of the bucket count, given the size of the larger order in a pair."""
        return (
            f"length(bin(greatest({size} * {numerator} DIV {4 * denominator}, 1))) - 1"
        )

    frequency_window = (
        f"PARTITION BY order_id ORDER BY count, {', '.join(_ITEM_COLUMNS)}"
    )
    ranked = lookup_join(
        lines.distinct(),
        materialize_and_broadcast_if_small(lines.groupBy(*_ITEM_COLUMNS).count()),
        _ITEM_COLUMNS,
        "inner",
    ).selectExpr(
        "order_id",
        f"xxhash64({', '.join(_ITEM_COLUMNS)}) AS item",
        f"row_number() OVER ({frequency_window}) AS rank",
        "count(*) OVER (PARTITION BY order_id) AS size",
    )
    scale_range_sql = f"sequence({scale_sql('size')}, {scale_sql(f'(size * {denominator} DIV {numerator})')})"
    item_buckets = eager_checkpoint(
        ranked.selectExpr("*", f"explode({scale_range_sql}) AS scale")
        .filter(
            f"rank <= size * {denominator - numerator} DIV {denominator} + shiftleft(1, scale) + 1"
        )
        .groupBy(
            "order_id",
            "size",
            "scale",
            F.expr("pmod(item, shiftleft(1, scale)) AS class"),
        )
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .join(orders, "order_id")
    )
    return (
        item_buckets.selectExpr("*", "posexplode(items) AS (place, first)")
        .selectExpr(
            "*", "explode(slice(items, place + 2, array_size(items))) AS second"
        )
        .selectExpr(*_ORDER_COLUMNS, "xxhash64(scale, first, second) AS signature")
    )


def _find_candidate_pairs(
    signatures: DataFrame, max_days: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct order pairs that share a signature and are close enough in date and size."""
    numerator, denominator = threshold.as_integer_ratio()

    def period_sql(day: str) -> str:
        return f"floor(({day}) / {max_days + 1})"

    explode_periods_sql = f"explode(sequence({period_sql('day')}, {period_sql(f'day + {max_days}')})) AS period"
    earlier = signatures.selectExpr("*", explode_periods_sql).alias("a")
    later = signatures.selectExpr("*", f"{period_sql('day')} AS period").alias("b")
    return (
        earlier.join(later, ["customer_code", "period", "signature"])
        .filter(f"a.order_id <> b.order_id AND b.day - a.day BETWEEN 0 AND {max_days}")
        .filter(
            f"least(a.size, b.size) * {denominator} >= greatest(a.size, b.size) * {numerator}"
        )
        .selectExpr(
            "least(a.order_id, b.order_id) AS order_a",
            "greatest(a.order_id, b.order_id) AS order_b",
            "customer_code",
            "b.day - a.day AS days_apart",
            "a.size + b.size AS both_sizes",
        )
        .distinct()
    )


def _with_shared_items(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``shared_items``: the number of items that appear in both orders of a candidate pair."""
    pair_columns = candidates.columns
    pair_orders = candidates.selectExpr(
        "*", "explode(array(order_a, order_b)) AS order_id"
    )
    return (
        lookup_join(lines, pair_orders, "order_id", "inner")
        .groupBy(*pair_columns, *_ITEM_COLUMNS)
        .agg(F.expr("min(order_id) < max(order_id) AS is_shared"))
        .groupBy(*pair_columns)
        .agg(F.expr("int(count_if(is_shared)) AS shared_items"))
    )
