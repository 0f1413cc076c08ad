"""Idempotent, append-only batch load. It can be rerun or restarted without duplicating or losing rows."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, filter_by_keys
from ordermill.rules import DEFAULT_RULES, Month, Rules
from ordermill.session import run_concurrently
from ordermill.storage import eager_checkpoint
from ordermill.warehouse import additions
from ordermill.warehouse.aliases import build_dealer_lookup
from ordermill.warehouse.batch import Batch
from ordermill.warehouse.changes import Change, ChangePlan
from ordermill.warehouse.facts import get_order_months, find_months_with_products
from ordermill.warehouse.screening import (
    LOADABLE,
    SKIPPED_VERDICTS,
    UNLOADABLE_VERDICTS,
    filter_loadable_orders,
    screen_orders,
)
from ordermill.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class UnloadableBatchError(ValueError):
    """Raised when a batch contains unloadable orders. No rows from the batch are written."""


@dataclass(frozen=True)
class LoadStats:
    """Metrics for load ``number``. The ``inserted`` fields count rows that were actually written."""

    number: int
    customers_inserted: int
    products_inserted: int
    orders_inserted: int
    orders_skipped: int
    orders_dropped: int
    lines_inserted: int
    email_logs_inserted: int
    email_logs_skipped: int
    fact_rows_inserted: int
    orders_by_verdict: dict[str, int]

    def counters(self) -> dict[str, int]:
        """Return the counters by name, excluding the load number and the breakdown by verdict."""
        excluded_fields = "number", "orders_by_verdict"
        return {
            name: value
            for name, value in vars(self).items()
            if name not in excluded_fields
        }


def load_batch(
    warehouse: Warehouse,
    batch: Batch,
    run_at: datetime,
    *,
    fact_months: Collection[Month] | None = None,
    set_aside: bool = False,
    first_copy_wins: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> LoadStats:
    """Append a batch's new orders, lines and log rows, creating any missing dealers and products.

    Args:
        run_at: recorded as the log rows' ``processed_at``.
        fact_months: the months of the fact table to rebuild, even if there are no new rows. By default,
            all months affected by the load are refreshed, by appending where possible.
        set_aside: quarantine unloadable orders in the ``set_aside`` table and load the rest, instead of
            rejecting the batch with ``UnloadableBatchError``.
        first_copy_wins: see ``screen_orders``.
    """
    change = Change.begin(warehouse)
    prefix = rules.new_dealer_prefix
    (screened_orders, verdict_counts), last_ids, last_code, log_row_count = (
        run_concurrently(
            warehouse.spark,
            lambda: _screen_batch(batch, warehouse, first_copy_wins),
            change.last_ids,
            lambda: change.last_code(prefix),
            batch.log.count,
        )
    )
    unloadable_counts = {
        verdict: verdict_counts[verdict]
        for verdict in UNLOADABLE_VERDICTS
        if verdict_counts[verdict]
    }
    if unloadable_counts and not set_aside:
        raise UnloadableBatchError(f"Some orders can't be loaded: {unloadable_counts}")

    orders = filter_loadable_orders(screened_orders)
    staging = _Staging(change, batch, last_ids, last_code, rules)
    steps = [lambda: staging.stage_log(run_at)]
    if verdict_counts[LOADABLE]:
        steps += [
            lambda: staging.stage_orders(orders),
            lambda: staging.stage_products(orders),
        ]
    if unloadable_counts:
        steps += [lambda: staging.stage_set_aside(screened_orders)]
    run_concurrently(warehouse.spark, *steps)

    staged_counts = staging.rows
    high_water_marks = {
        table_name: last_id + staged_counts[table_name]
        for table_name, last_id in last_ids.items()
    }
    plan = ChangePlan(
        append=[
            table_name for table_name, row_count in staged_counts.items() if row_count
        ],
        fact_months=(
            staging.months_completed() if fact_months is None else list(fact_months)
        ),
        grown_months=staging.months_grown() if fact_months is None else [],
        covers_facts=fact_months is None,
        orders_after=last_ids["sales_order"],
        lines_after=last_ids["order_line"],
        last_ids=high_water_marks | {prefix: last_code + staged_counts["dealer"]},
        run_at=run_at.astimezone(UTC).isoformat(),
    )
    fact_row_count = change.commit(plan)
    stats = LoadStats(
        number=change.number,
        customers_inserted=staged_counts["dealer"],
        products_inserted=staged_counts["product"],
        orders_inserted=staged_counts["sales_order"],
        orders_skipped=sum(verdict_counts[verdict] for verdict in SKIPPED_VERDICTS),
        orders_dropped=sum(unloadable_counts.values()),
        lines_inserted=staged_counts["order_line"],
        email_logs_inserted=staged_counts["email_log"],
        email_logs_skipped=log_row_count - staged_counts["email_log"],
        fact_rows_inserted=fact_row_count,
        orders_by_verdict=verdict_counts,
    )
    log.info("Load finished: %s", stats)
    return stats


class _Staging:
    """Computes a load's new rows, stages them in its change and tracks row counts per table."""

    def __init__(
        self,
        change: Change,
        batch: Batch,
        last_ids: dict[str, int],
        last_code: int,
        rules: Rules,
    ):
        self.change = change
        self.warehouse = change.warehouse
        self.batch = batch
        self.last_ids = last_ids
        self.last_code = last_code
        self.rules = rules
        self.rows: Counter[str] = Counter()

    def stage_orders(self, orders: DataFrame) -> None:
        """Stage new dealers, order headers and order lines, resolving the foreign keys between them."""
        dealer_lookup = build_dealer_lookup(self.warehouse)
        precedence = self.batch.dealer_precedence
        new_dealers, headers = run_concurrently(
            self.warehouse.spark,
            lambda: additions.build_new_customers(
                orders, dealer_lookup, precedence, self.rules, self.last_code
            ),
            lambda: additions.assign_order_ids(orders, self.last_ids["sales_order"]),
        )
        resolved_headers = additions.resolve_customer_codes(
            headers, dealer_lookup, new_dealers
        )
        lines = additions.resolve_order_ids(self.batch.lines, headers)
        sorted_lines = lines.sortWithinPartitions("order_id", "line_no")
        lines_with_ids = sorted_lines.withColumn(
            "line_id", F.monotonically_increasing_id()
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self._stage(
                "sales_order", additions.build_order_headers(resolved_headers)
            ),
            lambda: self._stage("order_line", lines_with_ids),
            lambda: self._stage("dealer", new_dealers),
        )

    def stage_products(self, orders: DataFrame) -> None:
        """Stage placeholder products for unknown product codes.

        Lines for existing products are filtered out first, so few names are shuffled in the join with orders.
        """
        existing_products = self.warehouse.read("product")
        unmatched_lines = lookup_join(
            self.batch.lines,
            existing_products.select("product_code"),
            "product_code",
            "left_anti",
        )
        lines = additions.filter_lines_by_orders(orders, unmatched_lines)
        self._stage(
            "product",
            additions.build_placeholder_products(lines, existing_products, self.rules),
        )

    def stage_log(self, run_at: datetime) -> None:
        new_logs = additions.build_new_email_logs(
            self.batch.log,
            self.warehouse.read_keys("email_log", self.batch.log),
            self.batch.log_precedence,
            run_at,
            self.last_ids["email_log"],
        )
        self._stage("email_log", new_logs)

    def stage_set_aside(self, screened_orders: DataFrame) -> None:
        already_quarantined = self.warehouse.read("set_aside")
        self._stage(
            "set_aside",
            additions.get_quarantined_orders(screened_orders).exceptAll(
                already_quarantined
            ),
        )

    def months_grown(self) -> list[Month]:
        return (
            get_order_months(self.change.staged("sales_order"))
            if self.rows["sales_order"]
            else []
        )

    def months_completed(self) -> list[Month]:
        """Return the months whose existing rows reference a late-arriving dealer or product from this load."""
        months = set()
        if self.rows["dealer"]:
            orders = self.warehouse.read("sales_order")
            months.update(
                get_order_months(
                    filter_by_keys(
                        orders, self.change.staged("dealer"), "customer_code"
                    )
                )
            )
        if self.rows["product"]:
            months.update(
                find_months_with_products(self.warehouse, self.change.staged("product"))
            )
        return sorted(months)

    def _stage(self, table_name: str, df: DataFrame) -> None:
        self.rows[table_name] = self.change.stage(table_name, df)


def _screen_batch(
    batch: Batch, warehouse: Warehouse, first_copy_wins: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Screen and checkpoint the batch's orders; return them with the count for each verdict."""
    screened_orders = screen_orders(
        batch.orders,
        warehouse.read_keys("sales_order", batch.orders),
        batch.lines,
        first_copy_wins=first_copy_wins,
        own_totals_suffice=batch.own_totals_suffice,
    )
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if(verdict = '{v}') AS {v}")
        for v in (LOADABLE, *SKIPPED_VERDICTS, *UNLOADABLE_VERDICTS)
    )
    overflow_expr = F.expr(
        f"count_if(verdict = '{LOADABLE}' AND overflow) AS overflows"
    )
    checkpointed = eager_checkpoint(
        screened_orders.observe(observation, *count_exprs, overflow_expr)
    )
    verdict_counts = observation.get
    if overflow_count := verdict_counts.pop("overflows"):
        log.warning(
            "%d orders keep their stated totals: the sums of their lines are too large",
            overflow_count,
        )
    return checkpointed, verdict_counts
