"""Market basket analysis of dealer orders. An order's basket is the set of its product codes.

Basket size is bounded by the number of products, regardless of line count. Candidate itemsets are
generated only from products that can still meet the support threshold and are partially aggregated
before the shuffle, so they are never stored or joined as rows. A basket's pairs are distributed
across tasks by their first product, so no single task has to expand a large basket.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_and_broadcast_if_small,
)
from ordermill.storage import eager_checkpoint, pin_counted

_BASKET_COUNT = "count(DISTINCT order_id)"
_FIRST_PRODUCTS_PER_CHUNK = 32


def products_bought_together(order_line: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return the product pairs that occur in at least ``min_orders`` baskets, with their ``lift``."""
    items = _select_basket_items(order_line)
    products, baskets = _frequent_products_and_baskets(items, min_orders)
    pairs = (
        explode_with_suffix(baskets)
        .selectExpr("item AS product_a", "explode(rest) AS product_b")
        .groupBy("product_a", "product_b")
        .agg(F.expr("count(*) AS together"))
        .filter(f"together >= {min_orders}")
    )
    return (
        pairs.join(products.toDF("product_a", "orders_a"), "product_a")
        .join(products.toDF("product_b", "orders_b"), "product_b")
        .withColumn("baskets", items.selectExpr(_BASKET_COUNT).scalar())
        .selectExpr(
            "product_a",
            "product_b",
            "together",
            "orders_a",
            "orders_b",
            "double(together) * baskets / (double(orders_a) * orders_b) AS lift",
        )
    )


def frequent_product_sets(
    order_line: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_orders`` and ``min_support``.

    Each pass extends itemsets by one product, in product code order. A projected basket holds a
    frequent ``prefix`` and, in ``rest``, the basket's remaining products that are frequent with it.
    """
    items = _select_basket_items(order_line)
    basket_count = items.selectExpr(_BASKET_COUNT).first()[0]
    threshold = max(min_orders, ceil(basket_count * min_support))
    _, baskets = _frequent_products_and_baskets(items, threshold)
    projected_baskets = baskets.groupBy("rest").agg(
        F.expr("min(order_id) AS order_id"),
        F.expr("count(*) AS copies"),
        F.expr("CAST(array() AS array<string>) AS prefix"),
    )
    itemsets_by_level = []
    while True:
        candidates = explode_with_suffix(projected_baskets).selectExpr(
            "order_id",
            "copies",
            "array_append(prefix, item) AS prefix",
            "explode(rest) AS item",
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.expr("sum(copies) AS orders")
        )
        frequent, itemset_count = pin_counted(
            support_counts.filter(f"orders >= {threshold}")
        )
        itemsets_by_level.append(frequent)
        # Apriori property: an itemset of size n + 1 needs all n + 1 of its size-n subsets to be frequent.
        if itemset_count < len(itemsets_by_level) + 2:
            break
        pruned = lookup_join(
            candidates,
            broadcast_if_small(frequent, itemset_count),
            ["prefix", "item"],
            "left_semi",
        )
        projected_baskets = eager_checkpoint(
            _collect_baskets(pruned, "order_id", "copies", "prefix")
        )
    return reduce(DataFrame.union, itemsets_by_level).selectExpr(
        "concat_ws('|', prefix, item) AS products",
        "array_size(prefix) + 1 AS set_size",
        "orders",
        f"try_divide(orders, {basket_count}) AS support",
    )


def explode_with_suffix(baskets: DataFrame) -> DataFrame:
    """Explode ``rest`` into one row per ``item``, keeping only the subsequent items in ``rest``."""
    chunk_size = _FIRST_PRODUCTS_PER_CHUNK
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        baskets.selectExpr(
            "*", f"explode(sequence(1, array_size(rest) - 1, {chunk_size})) AS first"
        )
        .repartition(num_partitions, "order_id", "first")
        .selectExpr(
            "*", f"posexplode(slice(rest, first, {chunk_size})) AS (place, item)"
        )
        .withColumn("rest", F.expr("slice(rest, first + place + 1, array_size(rest))"))
        .drop("first", "place")
    )


def _select_basket_items(order_line: DataFrame) -> DataFrame:
    return order_line.filter("product_code <> ''").selectExpr(
        "order_id", "product_code AS item"
    )


def _frequent_products_and_baskets(
    items: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the products in at least ``threshold`` baskets, and the baskets pruned to those products."""
    support = items.groupBy("item").agg(F.expr(f"{_BASKET_COUNT} AS orders"))
    products = materialize_and_broadcast_if_small(
        support.filter(f"orders >= {threshold}")
    )
    return products, eager_checkpoint(
        _collect_baskets(lookup_join(items, products, "item", "left_semi"), "order_id")
    )


def _collect_baskets(items: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's sorted distinct items into ``rest``, dropping groups with fewer than two."""
    baskets = items.groupBy(*keys).agg(F.expr("sort_array(collect_set(item)) AS rest"))
    return baskets.filter("array_size(rest) >= 2")
