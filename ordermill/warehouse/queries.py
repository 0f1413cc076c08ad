"""Predefined warehouse queries over a data directory. Queries that write use a scratch copy."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.joins import flag_known_keys, find_existing_keys
from ordermill.operators.rows import repartition_small_scan
from ordermill.quality.outcomes import check_orders
from ordermill.rules import RUN_AT
from ordermill.schemas import TABLES
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import STAGING_TABLES
from ordermill.sources.tables import read_table, table_path
from ordermill.storage import (
    Location,
    materialize,
    eager_checkpoint,
    create_scratch_folder,
)
from ordermill.warehouse import additions, batch, facts, maintenance
from ordermill.warehouse.key_filters import KeyFilters
from ordermill.warehouse.screening import (
    filter_loadable_orders,
    screen_orders,
    build_screening_report,
)
from ordermill.warehouse.store import BATCH_KEY_COLUMNS, WarehouseCopy

_NEW_DEALER_COLUMNS = ("tax_code", "customer_code", "customer_name", "address")


def screen_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged orders already exist, which would fail a load and which are loadable."""
    return build_screening_report(
        _read_screened_orders(spark, data_dir), _read_staged_lines(spark, data_dir)
    )


def stored_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order numbers and message IDs that already exist, using key filters to prune files."""

    def find_stored_keys(table_name: str) -> DataFrame:
        key = BATCH_KEY_COLUMNS[table_name]
        staged_rows = read_table(spark, data_dir, STAGING_TABLES[table_name])
        filters = KeyFilters(
            Location(spark, table_path(data_dir, table_name)),
            key,
            create_scratch_folder(spark) / table_name,
        )
        filters.update()
        existing_keys = find_existing_keys(
            staged_rows, filters.candidates(staged_rows), key
        ).distinct()
        return existing_keys.selectExpr(
            f"'{table_name}' AS table_name", f"{key} AS stored_key"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(
                partial(find_stored_keys, table_name)
                for table_name in BATCH_KEY_COLUMNS
            ),
        ),
    )


def set_aside_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted orders from decoded emails that a load would quarantine, with the reason."""
    checked_orders = materialize(
        _read_checked_orders(spark, data_dir),
        create_scratch_folder(spark) / "checked_orders",
    )
    existing_orders = read_table(spark, data_dir, "sales_order")
    screened_orders = screen_orders(
        batch.prepare_mail_orders(checked_orders),
        existing_orders,
        batch.prepare_mail_lines(checked_orders),
    )
    return additions.get_quarantined_orders(screened_orders)


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealers to create for new orders in decoded emails, each named from its first order."""
    orders = eager_checkpoint(
        batch.prepare_mail_orders(_read_checked_orders(spark, data_dir))
    )
    new_orders = filter_loadable_orders(
        screen_orders(orders, read_table(spark, data_dir, "sales_order"))
    )
    dealer = read_table(spark, data_dir, "dealer")
    return additions.build_new_customers(
        new_orders, dealer, batch.DEALER_ARRIVAL_ORDER
    ).select(*_NEW_DEALER_COLUMNS)


def staged_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealers that loading the staged batch would create, each with the name that sorts first."""
    new_orders = filter_loadable_orders(_read_screened_orders(spark, data_dir))
    dealer = read_table(spark, data_dir, "dealer")
    return additions.build_new_customers(
        new_orders, dealer, batch.DEALER_CONTENT_ORDER
    ).select(*_NEW_DEALER_COLUMNS)


def placeholder_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inactive placeholder products that loading the staged batch would create."""
    new_orders = filter_loadable_orders(_read_screened_orders(spark, data_dir))
    lines = additions.filter_lines_by_orders(
        new_orders, _read_staged_lines(spark, data_dir)
    )
    return additions.build_placeholder_products(
        lines, read_table(spark, data_dir, "product")
    )


def resolve_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each loadable staged order to an existing or new dealer."""
    new_orders = eager_checkpoint(
        filter_loadable_orders(_read_screened_orders(spark, data_dir))
    )
    dealer = read_table(spark, data_dir, "dealer")
    new_dealers = additions.build_new_customers(
        new_orders, dealer, batch.DEALER_CONTENT_ORDER
    )
    resolved_orders = additions.resolve_customer_codes(new_orders, dealer, new_dealers)
    return resolved_orders.select(
        "so_number", "tax_code", "customer_code", "master_matches"
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged batch's loadable lines with the line and order IDs they would be assigned."""
    new_orders = eager_checkpoint(
        filter_loadable_orders(_read_screened_orders(spark, data_dir)).select(
            "order_key", "so_number"
        )
    )
    new_lines = additions.filter_lines_by_orders(
        new_orders, _read_staged_lines(spark, data_dir)
    )
    last_order_id = additions.max_id_subquery(
        read_table(spark, data_dir, "sales_order"), "order_id"
    )
    last_line_id = additions.max_id_subquery(
        read_table(spark, data_dir, "order_line"), "line_id"
    )
    lines, orders = run_concurrently(
        spark,
        lambda: additions.assign_line_ids(new_lines, last_line_id),
        lambda: additions.assign_order_ids(new_orders, last_order_id),
    )
    return additions.resolve_order_ids(lines, orders).select(*TABLES["order_line"])


def append_email_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged email log into the stored log; return the inserted rows."""
    warehouse = WarehouseCopy.in_scratch(spark, data_dir)
    maintenance.append_email_log(
        warehouse, read_table(spark, data_dir, "stage_log"), RUN_AT
    )
    return warehouse.read_written("email_log")


def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored header totals; return the orders that had drifted, with old and new values."""
    return maintenance.recompute_order_totals(WarehouseCopy.in_scratch(spark, data_dir))


def update_placeholder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename placeholder products from the staged lines; return the updated product master."""
    warehouse = WarehouseCopy.in_scratch(spark, data_dir)
    updated_codes = maintenance.update_placeholder_names(
        warehouse, read_table(spark, data_dir, "stage_ol")
    )
    return flag_known_keys(
        warehouse.read("product"), "product_code", updated_codes, "updated"
    )


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table for the full history, partitioned by month; return the written table."""
    warehouse = WarehouseCopy.in_scratch(spark, data_dir)
    facts.rebuild_facts(warehouse)
    return warehouse.read("fact_sales")


def _read_checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_orders(
        repartition_small_scan(read_table(spark, data_dir, "order_docs"))
    )


def _read_screened_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = batch.prepare_staged_orders(read_table(spark, data_dir, "stage_so"))
    return screen_orders(orders, read_table(spark, data_dir, "sales_order"))


def _read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.prepare_staged_lines(read_table(spark, data_dir, "stage_ol"))
