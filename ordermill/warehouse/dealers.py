"""Maintenance jobs for the dealer master and the orders and facts that depend on it.

Each job runs as a single ``Change``: it is crash-safe and idempotent, and rewrites only the
affected months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import in_months
from ordermill.functions.text import blank_to_null
from ordermill.matching.dealers import dealer_identity_clusters
from ordermill.matching.provinces import match_address_provinces
from ordermill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from ordermill.schemas import DEALER
from ordermill.storage import eager_checkpoint
from ordermill.warehouse.aliases import merge_aliases
from ordermill.warehouse.changes import Change, ChangePlan
from ordermill.warehouse.facts import get_order_months
from ordermill.warehouse.store import Warehouse


def merge_duplicate_dealers(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate dealers into the record with the lowest customer code and reassign their sales to it.

    Each null or blank field of the survivor is filled from the lowest-coded duplicate that has a value.
    Duplicates are removed from the master and archived in ``merged_dealer``. Later loads assign orders
    with their tax codes to the survivor and never reuse their customer codes. Returns each updated survivor
    with ``merged_dealers``, ``moved_orders``, and its ``orders``, ``fact_rows`` and ``revenue``.
    """
    change = Change.begin(warehouse)
    dealers = warehouse.read("dealer")
    orders = warehouse.read("sales_order")
    clusters = dealer_identity_clusters(dealers).filter("cluster_size > 1")
    survivor_mapping = materialize_and_broadcast_if_small(
        clusters.selectExpr("customer_code", "cluster_code AS survivor_code")
    )
    duplicates = survivor_mapping.filter("customer_code <> survivor_code")
    merge_stats = materialize_and_broadcast_if_small(
        duplicates.join(
            _aggregate_by_dealer(orders, duplicates, "count(*) AS orders"),
            "customer_code",
            "left",
        )
        .groupBy(F.expr("survivor_code AS customer_code"))
        .agg(
            F.expr("count(*) AS merged_dealers"),
            F.expr("nvl(sum(orders), 0) AS moved_orders"),
        )
    )
    if change.stage("merged_dealer", dealers.join(duplicates, "customer_code")):
        survivors = (
            dealers.join(survivor_mapping, "customer_code")
            .groupBy("survivor_code")
            .agg(*map(_first_non_empty, DEALER))
        )
        unaffected_dealers = dealers.join(
            survivor_mapping, "customer_code", "left_anti"
        )
        change.stage(
            "dealer", unaffected_dealers.unionByName(survivors.drop("survivor_code"))
        )
        aliases = merge_aliases(
            warehouse.read("dealer_alias"), change.staged("merged_dealer")
        )
        change.stage("dealer_alias", aliases)

        order_months = get_order_months(
            lookup_join(orders, duplicates, "customer_code", "left_semi")
        )
        orders_to_rewrite = lookup_join(
            orders.filter(in_months(order_months)), survivor_mapping, "customer_code"
        )
        updated_orders = orders_to_rewrite.withColumn(
            "customer_code", F.nvl("survivor_code", "customer_code")
        )
        change.stage("sales_order", updated_orders)

        fact_months = get_order_months(
            lookup_join(orders, survivor_mapping, "customer_code", "left_semi")
        )
        tables_to_replace = ["dealer", "dealer_alias"]
        change.commit(
            ChangePlan(
                ["merged_dealer"],
                tables_to_replace,
                order_months,
                fact_months,
                covers_facts=True,
            )
        )

    order_counts = _aggregate_by_dealer(
        warehouse.read("sales_order"), merge_stats, "count(*) AS orders"
    )
    agg_exprs = "count(*) AS fact_rows", "sum(line_total) AS revenue"
    return (
        warehouse.read("dealer")
        .join(merge_stats, "customer_code")
        .join(order_counts, "customer_code", "left")
        .join(
            _aggregate_by_dealer(warehouse.read("fact_sales"), merge_stats, *agg_exprs),
            "customer_code",
            "left",
        )
        .fillna(0, ["orders", "fact_rows", "revenue"])
    )


def backfill_dealer_provinces(warehouse: Warehouse) -> DataFrame:
    """Backfill missing dealer provinces from their addresses and update the affected facts.

    Returns each dealer that was missing a province, with its new province, if any, and the count and
    revenue of its fact rows that have a province (``placed_rows``, ``placed_revenue``).
    """
    change = Change.begin(warehouse)
    dealers = warehouse.read("dealer")
    provinces = warehouse.read("province")
    dealers_without_province = eager_checkpoint(
        dealers.filter("province_id IS NULL").select("customer_code", "address")
    )
    matches = materialize_and_broadcast_if_small(
        match_address_provinces(dealers_without_province, provinces).withColumnRenamed(
            "province_id", "named"
        )
    )
    if not matches.isEmpty():
        enriched_dealers = dealers.join(matches, "customer_code", "left")
        change.stage(
            "dealer",
            enriched_dealers.withColumn("province_id", F.nvl("province_id", "named")),
        )
        fact_months = get_order_months(
            lookup_join(
                warehouse.read("sales_order"), matches, "customer_code", "left_semi"
            )
        )
        change.commit(
            ChangePlan(replace=["dealer"], fact_months=fact_months, covers_facts=True)
        )

    facts = warehouse.read("fact_sales").filter("province_id IS NOT NULL")
    backfill_stats = _aggregate_by_dealer(
        facts, matches, "count(*) AS placed_rows", "sum(line_total) AS placed_revenue"
    )
    return (
        warehouse.read("dealer")
        .join(dealers_without_province, "customer_code", "left_semi")
        .join(provinces, "province_id", "left")
        .join(backfill_stats, "customer_code", "left")
        .select("customer_code", *provinces.columns, "placed_rows", "placed_revenue")
        .fillna(0, ["placed_rows", "placed_revenue"])
    )


def _first_non_empty(name: str) -> Column:
    """Return the first non-null, non-blank value in customer code order, falling back to the first record's value."""
    is_missing = blank_to_null(F.col(name).cast("string")).isNull()
    return F.min_by(name, F.struct(is_missing, "customer_code")).alias(name)


def _aggregate_by_dealer(
    df: DataFrame, dealers: DataFrame, *agg_exprs: str
) -> DataFrame:
    matched_rows = lookup_join(
        df, dealers.select("customer_code"), "customer_code", "left_semi"
    )
    return matched_rows.groupBy("customer_code").agg(*map(F.expr, agg_exprs))
