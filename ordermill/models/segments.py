"""Segment dealers by product mix with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_if_small
from ordermill.reports.dimensions import with_product_group
from ordermill.storage import eager_checkpoint

_SEED = 7


def segment_dealers(
    order_line: DataFrame,
    sales_order: DataFrame,
    product: DataFrame,
    product_line: DataFrame,
    num_segments: int = 5,
) -> DataFrame:
    """Return each dealer's ``segment`` and the ``distance`` from its profile to the segment centroid.

    A profile is the share of the dealer's order lines in each product group.
    """
    group_codes = sorted(
        row[0]
        for row in product_line.select("group_code").dropna().distinct().collect()
    )
    shares = (
        F.avg((F.col("group_code") == code).cast("double")) for code in group_codes
    )
    profile_stats = Observation()
    lines = order_line.join(sales_order.filter("customer_code IS NOT NULL"), "order_id")
    profiles = eager_checkpoint(
        with_product_group(lines, product, product_line)
        .filter("group_code IS NOT NULL")
        .groupBy("customer_code")
        .agg(
            F.expr("count(*) AS lines"),
            F.array(*shares).cast("array<double>").alias("profile"),
        )
        .observe(profile_stats, F.expr("min(profile) <> max(profile) AS differ"))
    )
    if not profile_stats.get["differ"]:
        return profiles.selectExpr(
            "customer_code", "lines", "1 AS segment", "0D AS distance"
        )

    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    assignments = (
        KMeans(k=num_segments, seed=_SEED, tol=1e-3).fit(features).transform(features)
    )
    # Recompute the centroids, since the model's lag one iteration behind its assignments.
    coordinates_sql = ", ".join(f"avg(profile[{i}])" for i in range(len(group_codes)))
    centroids = assignments.groupBy("prediction").agg(
        F.expr(f"array({coordinates_sql}) AS mean")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in range(len(group_codes))
    )
    return assignments.join(
        broadcast_if_small(centroids, num_segments), "prediction"
    ).selectExpr(
        "customer_code",
        "lines",
        "prediction + 1 AS segment",
        f"sqrt({squared_distance_sql}) AS distance",
    )
