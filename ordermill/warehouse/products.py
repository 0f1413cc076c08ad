"""Activate the placeholder products created by loads, based on staff decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_if_small, lookup_join, flag_known_keys
from ordermill.schemas import TABLES, cast_expressions
from ordermill.storage import pin_counted
from ordermill.warehouse.changes import Change, ChangePlan
from ordermill.warehouse.facts import find_months_with_products
from ordermill.warehouse.store import Warehouse

# Rejection reasons, in evaluation order.
UNKNOWN_PRODUCT = "UNKNOWN_PRODUCT"
REPEATED_PRODUCT = "REPEATED_PRODUCT"
UNKNOWN_LINE = "UNKNOWN_LINE"


def validate_decisions(
    decisions: DataFrame, product: DataFrame, product_line: DataFrame
) -> DataFrame:
    """Return each decision with its rejection ``reason``, which is null for valid decisions.

    Decisions that share a product code are all rejected, since there is no way to tell which is correct.
    """
    typed_decisions = decisions.selectExpr(
        *cast_expressions(TABLES["product_decision"])
    )
    with_counts = lookup_join(
        typed_decisions, typed_decisions.groupBy("product_code").count(), "product_code"
    )
    with_flags = flag_known_keys(
        with_counts, "product_code", product.select("product_code"), "has_product"
    )
    reason = (
        F.when(~F.col("has_product"), UNKNOWN_PRODUCT)
        .when(F.col("count") > 1, REPEATED_PRODUCT)
        .when(~F.col("has_line"), UNKNOWN_LINE)
    )
    with_flags = flag_known_keys(
        with_flags, "line_id", product_line.select("line_id"), "has_line"
    )
    return with_flags.select(*TABLES["product_decision"], reason.alias("reason"))


def activate_products(warehouse: Warehouse, decisions: DataFrame) -> DataFrame:
    """Apply each decision's ``product_name`` and ``line_id`` to its product, and restate the product's facts.

    The product becomes active; its colour and unit are unchanged. A rejected decision updates nothing, not
    even the name, and is recorded in ``refused_decision``. Reapplying the same decisions changes no table.

    Returns one row per decision: the current product record, the count and revenue of fact rows with the
    decision's name and product line (``restated_rows``, ``restated_revenue``), and any rejection ``reason``.
    """
    change = Change.begin(warehouse)
    product = warehouse.read("product")
    validated, decision_count = pin_counted(
        validate_decisions(decisions, product, warehouse.read("product_line"))
    )
    accepted = broadcast_if_small(
        validated.filter("reason IS NULL").selectExpr(
            "product_code",
            "struct(product_name, line_id, true AS is_active) AS decided",
        ),
        decision_count,
    )
    new_rejections = validated.filter("reason IS NOT NULL").exceptAll(
        warehouse.read("refused_decision")
    )
    append_tables = (
        ["refused_decision"] if change.stage("refused_decision", new_rejections) else []
    )

    with_decisions = product.join(accepted, "product_code", "left")
    changed_products = with_decisions.filter(
        "decided <> struct(product_name, line_id, is_active)"
    ).select("product_code")
    if not changed_products.isEmpty():
        columns = "product_name", "line_id", "is_active"
        column_updates = {
            column: F.expr(f"if(decided IS NULL, {column}, decided.{column})")
            for column in columns
        }
        change.stage("product", with_decisions.withColumns(column_updates))
        months = find_months_with_products(warehouse, changed_products)
        change.commit(
            ChangePlan(
                append_tables, ["product"], fact_months=months, covers_facts=True
            )
        )
    elif append_tables:
        change.commit(ChangePlan(append_tables, covers_facts=True))
    return _build_activation_report(warehouse, validated, accepted)


def _build_activation_report(
    warehouse: Warehouse, validated: DataFrame, accepted: DataFrame
) -> DataFrame:
    restated_totals = (
        lookup_join(warehouse.read("fact_sales"), accepted, "product_code", "inner")
        .filter(
            "product_name <=> decided.product_name AND line_id_fk = decided.line_id"
        )
        .groupBy("product_code")
        .agg(
            F.expr("count(*) AS restated_rows"),
            F.expr("sum(line_total) AS restated_revenue"),
        )
    )
    products_with_totals = warehouse.read("product").join(
        restated_totals, "product_code", "left"
    )
    metric_columns = ["restated_rows", "restated_revenue"]
    return (
        lookup_join(
            validated.select("product_code", "reason"),
            products_with_totals,
            "product_code",
        )
        .select(
            "product_code",
            "product_name",
            "line_id",
            "is_active",
            *metric_columns,
            "reason",
        )
        .fillna(0, metric_columns)
    )
