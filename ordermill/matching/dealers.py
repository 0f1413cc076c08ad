"""Entity resolution for dealers recorded under different tax codes, spellings or customer codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.names import fold_name
from ordermill.functions.text import blank_to_null, clean_text, trim
from ordermill.operators.components import connected_components
from ordermill.operators.edit_distance import edit_distance_join
from ordermill.operators.joins import lookup_join
from ordermill.session import run_concurrently
from ordermill.storage import eager_checkpoint


def filter_unknown_dealer_orders(
    staged_orders: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Return staged orders whose trimmed ``tax_code`` is non-empty and missing from the dealer master."""
    orders_with_tax_code = staged_orders.withColumn(
        "tax_code", trim("customer_tax_code")
    ).filter("tax_code <> ''")
    return lookup_join(
        orders_with_tax_code,
        dealers.select("tax_code").distinct(),
        "tax_code",
        "left_anti",
    )


def match_new_dealers(
    staged_orders: DataFrame, dealers: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unknown tax code and name to the closest existing dealer by name edit distance, if any.

    A mistyped tax code would otherwise create a duplicate record for a known dealer. Name matching
    ignores case and accents. ``candidates`` counts the dealers tied at the minimum distance.
    """
    new_names = filter_unknown_dealer_orders(staged_orders, dealers).select(
        "tax_code", "customer_name"
    )
    folded_name = fold_name("customer_name").alias("folded_name")
    new_dealers, existing_dealers = (
        df.filter("folded_name <> ''")
        for df in run_concurrently(
            dealers.sparkSession,
            lambda: eager_checkpoint(
                new_names.distinct().select("tax_code", folded_name).distinct()
            ),
            lambda: eager_checkpoint(
                dealers.select("customer_code", folded_name)
                .groupBy("folded_name")
                .agg(
                    F.expr("min(customer_code) AS code"), F.expr("count(*) AS dealers")
                )
            ),
        )
    )
    candidate_pairs = edit_distance_join(
        new_dealers.select("folded_name").distinct(),
        existing_dealers.select("folded_name"),
        max_edits,
    )
    counts_by_distance_sql = ", ".join(
        f"sum(dealers) FILTER (WHERE distance = {distance})"
        for distance in range(max_edits + 1)
    )
    best_matches = (
        candidate_pairs.join(
            existing_dealers.withColumnRenamed("folded_name", "target"), "target"
        )
        .groupBy(F.expr("probe AS folded_name"))
        .agg(
            F.expr("min_by(code, struct(distance, code)) AS customer_code"),
            F.expr("min(distance) AS distance"),
            F.expr(f"coalesce({counts_by_distance_sql}) AS candidates"),
        )
    )
    return lookup_join(new_dealers, best_matches, "folded_name").selectExpr(
        "tax_code",
        "folded_name",
        "customer_code",
        "distance",
        "nvl(candidates, 0) AS candidates",
    )


def dealer_identity_clusters(dealers: DataFrame) -> DataFrame:
    """Cluster records of the same business, linked transitively by shared tax codes or addresses."""
    normalized_dealers = dealers.select(
        "customer_code",
        blank_to_null("tax_code").alias("tax_code"),
        clean_text(F.lower("address")).alias("address"),
    )
    match_keys = normalized_dealers.unpivot(
        "customer_code", ["tax_code", "address"], "kind", "value"
    )
    match_keys = match_keys.filter("value <> ''")
    # Link dealers that share a key to their minimum customer code, to avoid generating all pairs.
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(
            F.expr("min(customer_code) AS first_holder"), F.expr("count(*) AS holders")
        )
        .filter("holders > 1")
    )
    edges = lookup_join(match_keys, shared_keys, ["kind", "value"], "inner").select(
        "customer_code", "first_holder"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_code")
    members = normalized_dealers.join(components, "customer_code", "left").selectExpr(
        "customer_code", "tax_code", "nvl(root, customer_code) AS cluster_code"
    )
    cluster_stats = members.groupBy("cluster_code").agg(
        F.expr("count(*) AS cluster_size"),
        F.expr("count(DISTINCT tax_code) AS tax_codes"),
    )
    return lookup_join(members, cluster_stats, "cluster_code").selectExpr(
        "customer_code", "cluster_code", "cluster_size", "tax_codes"
    )
