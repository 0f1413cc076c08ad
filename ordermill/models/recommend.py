"""Recommend products that a dealer hasn't purchased yet.

The model assumes a dealer first picks a product line, from its own purchase distribution smoothed
toward the global one, and then a product in that line, by popularity. A product's score is the
probability that it is on the dealer's next order line.

To avoid a dealer-product cross join, each product is ranked by popularity in two categories
(``shelf``): its product line and overall. Within a category, scores decrease with rank, so the top
unpurchased products of each category a dealer has bought from always include its best-scoring ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from ordermill.session import get_max_partition_bytes
from ordermill.storage import pin_counted

# Weight of the global prior, as an equivalent number of the dealer's own order lines.
_PRIOR_LINES = 10
# Estimated size of two codes and a score.
_BYTES_PER_CANDIDATE = 32


def recommend_products(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    cut_off: date,
    top: int = 10,
) -> DataFrame:
    """Return each dealer's ``top`` unpurchased active products, based on orders before ``cut_off``."""
    orders = sales_order.filter(
        f"customer_code IS NOT NULL AND order_date < DATE '{cut_off}'"
    )
    active_products = product.filter("is_active").select("product_code", "line_id")
    purchases, purchase_count = pin_counted(
        order_line.filter("quantity > 0")
        .join(orders, "order_id")
        .groupBy("customer_code", "product_code")
        .agg(F.expr("count(*) AS lines"))
    )
    rankings = materialize_and_broadcast_if_small(
        _rank_products_by_category(purchases, active_products)
    )
    unpurchased_ranks_sql = f"slice(array_except(sequence(1, array_size(bought) + {top}), bought), 1, {top})"
    candidates = (
        lookup_join(purchases, rankings, "product_code", "inner")
        # A dealer has at most two rows per product from here on, so one shuffle serves all steps.
        .repartition(
            _estimate_ranking_partitions(purchases.sparkSession, purchase_count, top),
            "customer_code",
        )
        .groupBy("customer_code", "shelf")
        .agg(F.expr("sum(lines) AS lines"), F.expr("collect_list(place) AS bought"))
        .selectExpr("*", "max(lines) OVER (PARTITION BY customer_code) AS all_lines")
        .selectExpr("* EXCEPT (bought)", f"explode({unpurchased_ranks_sql}) AS place")
    )
    dealer_affinity_sql = "if(shelf = 'overall', 0, lines * shelf_share)"
    score_sql = f"({dealer_affinity_sql} + {_PRIOR_LINES} * overall_share) / (all_lines + {_PRIOR_LINES})"
    rank_sql = "row_number() OVER (PARTITION BY customer_code ORDER BY score DESC, product_code)"
    return (
        candidates.join(rankings, ["shelf", "place"])
        .groupBy("customer_code", "product_code")
        .agg(F.expr(f"max({score_sql}) AS score"))
        .selectExpr("customer_code", f"{rank_sql} AS position", "product_code", "score")
        .filter(f"position <= {top}")
    )


def _estimate_ranking_partitions(
    spark: SparkSession, purchase_count: int, top: int
) -> int:
    """Estimate the partition count, given up to ``top`` candidates in each of a purchase's two categories.

    Spark would size partitions from the shuffled purchases, before they are exploded into candidates.
    """
    max_bytes = 2 * top * purchase_count * _BYTES_PER_CANDIDATE
    return max(
        spark.sparkContext.defaultParallelism,
        -(-max_bytes // get_max_partition_bytes(spark)),
    )


def _rank_products_by_category(
    purchases: DataFrame, active_products: DataFrame
) -> DataFrame:
    """Return each active product's rank (``place``) and share, per line and overall. Unsold ones rank last."""
    popularity = purchases.groupBy("product_code").agg(F.expr("sum(lines) AS sold"))
    return (
        active_products.join(popularity, "product_code", "left")
        .selectExpr(
            "product_code",
            "nvl(sold, 0) + 1 AS weight",
            "explode(array('overall', concat_ws(' ', 'line', line_id))) AS shelf",
        )
        .selectExpr(
            "product_code",
            "shelf",
            "row_number() OVER (PARTITION BY shelf ORDER BY weight DESC, product_code) AS place",
            "weight / sum(weight) OVER (PARTITION BY shelf) AS shelf_share",
        )
        .selectExpr(
            "*", "min(shelf_share) OVER (PARTITION BY product_code) AS overall_share"
        )
    )
