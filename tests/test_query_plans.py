"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from pyspark.sql import DataFrame

from ordermill.operators.joins import find_existing_keys
from ordermill.quality.outcomes import (
    check_orders,
    count_unknown_products,
    flag_unknown_products,
)
from ordermill.quality.outputs import accepted_orders, flatten_order_lines
from ordermill.quality.queries import classify_status
from ordermill.rules import CLOSING_MONTH
from ordermill.sources.tables import read_table, read_tables
from ordermill.warehouse.facts import refresh_fact_months
from ordermill.warehouse.store import Warehouse
from tests.support import get_final_plan, collect_sorted_rows, table


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_documents_are_parsed_once_without_python_udfs_or_shuffle(spark, data_dir):
    checked_df = check_orders(read_table(spark, data_dir, "order_docs"))
    for transform in (accepted_orders, flatten_order_lines):
        plan = get_formatted_plan(transform(checked_df))
        assert plan.count("(?=.*stt)") == 1
        assert "Exchange" not in plan and "Python" not in plan


def test_product_check_prunes_columns_and_skips_decimal_parsing(spark, data_dir):
    docs_df, product_df = read_tables(spark, data_dir, "order_docs", "product")
    plan = get_formatted_plan(
        count_unknown_products(check_orders(docs_df), product_df.select("product_code"))
    )
    assert (
        "ReadSchema: struct<path:string,doc_tables:array<array<array<string>>>>" in plan
    )
    assert "decimal" not in plan


def test_status_classification_scans_emails_once(spark, data_dir, as_on_a_cluster):
    plan = get_formatted_plan(classify_status(spark, data_dir))
    assert plan.count("order_docs.parquet") == 1 and "hashpartitioning(path" not in plan


def test_product_lookup_above_inline_limit_uses_join_with_same_counts(spark, data_dir):
    docs_df, product_df = read_tables(spark, data_dir, "order_docs", "product")
    inlined_df, joined_df = (
        flag_unknown_products(
            check_orders(docs_df), product_df.select("product_code"), inline_limit
        )
        for inline_limit in (product_df.count(), product_df.count() - 1)
    )
    assert "Join" in get_formatted_plan(joined_df) and "Join" not in get_formatted_plan(
        inlined_df
    )
    counts = collect_sorted_rows(inlined_df, "path unknown_products")
    assert counts == collect_sorted_rows(joined_df, "path unknown_products") and any(
        count for _, count in counts
    )


def test_existing_key_lookup_pushes_down_batch_key_range(spark, warehouse):
    batch_df = table(spark, "stage_so", "so_number", ("BH26.9002",), ("BH26.9500",))
    existing_df = find_existing_keys(
        batch_df, warehouse.read("sales_order"), "so_number"
    )
    assert (
        "GreaterThanOrEqual(so_number,BH26.9002), LessThanOrEqual(so_number,BH26.9500)"
        in get_formatted_plan(existing_df)
    )
    assert collect_sorted_rows(existing_df) == [("BH26.9002",)]


def test_small_batch_uses_broadcast_join_against_large_history(spark):
    history_df = spark.range(10_000_000).selectExpr("id * 2 AS key")
    plan = get_final_plan(
        find_existing_keys(spark.range(10).toDF("key"), history_df, "key")
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_month_refresh_prunes_partitions_and_pushes_down_order_id_range(
    spark, warehouse
):
    plans = []

    class PlanRecordingWarehouse(Warehouse):
        def replace_months(self, name, df, months):
            plans.append(get_formatted_plan(df))
            return super().replace_months(name, df, months)

    refresh_fact_months(
        PlanRecordingWarehouse(spark, warehouse.root.path), [CLOSING_MONTH]
    )
    assert re.search(r"PartitionFilters: .*fiscal_month#\d+ = 3", plans[0])
    assert "GreaterThanOrEqual(order_id,7), LessThanOrEqual(order_id,7)" in plans[0]
