"""Warehouse load jobs for raw emails, decoded emails and CSV exports.

Each job quarantines unloadable orders with a rejection reason and loads the rest. ``fact_months``
selects the fact table months to rebuild; by default, every month affected by the load is updated.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ordermill.plans.process import assess_mails, process_orders
from ordermill.rules import DEFAULT_RULES, Month, Rules
from ordermill.sources.csv_files import read_staged_csv
from ordermill.sources.documents import DocumentReader, json_reader
from ordermill.sources.folder import SourceFolder
from ordermill.sources.masters import Masters, read_master_keys
from ordermill.storage import short_lived_folder
from ordermill.warehouse.batch import Batch
from ordermill.warehouse.changes import Change
from ordermill.warehouse.loader import LoadStats, load_batch
from ordermill.warehouse.store import Warehouse


def process_and_load(
    warehouse: Warehouse,
    source: str | SourceFolder | DataFrame,
    out_dir: str,
    *,
    fact_months: Collection[Month] | None = None,
    limit: int | None = None,
    run_at: datetime | None = None,
    reader: DocumentReader = json_reader,
    rules: Rules = DEFAULT_RULES,
) -> LoadStats:
    """Run ``process_orders`` on a source folder, then load the accepted orders.

    The CSV outputs serve as the audit trail: their flags reflect the master data before the load.
    """
    if warehouse is None:
        raise ValueError("Loading needs a warehouse")
    run_at = run_at or datetime.now(UTC)
    processed = process_orders(
        warehouse.spark,
        source,
        out_dir,
        _read_current_masters(warehouse),
        limit=limit,
        run_at=run_at,
        reader=reader,
        rules=rules,
    )
    batch = Batch.from_mails(processed.checked, processed.email_log)
    return load_batch(
        warehouse, batch, run_at, fact_months=fact_months, set_aside=True, rules=rules
    )


def load_warehouse(
    warehouse: Warehouse,
    docs: DataFrame,
    *,
    fact_months: Collection[Month] | None = None,
    first_copy_wins: bool = False,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LoadStats:
    """Validate decoded emails (``order_docs`` rows) and load the accepted orders and full audit log."""
    with short_lived_folder(warehouse.spark) as work_dir:
        processed = assess_mails(
            docs, _read_current_masters(warehouse), work_dir, rules
        )
        return load_batch(
            warehouse,
            Batch.from_mails(processed.checked, processed.email_log),
            run_at or datetime.now(UTC),
            fact_months=fact_months,
            set_aside=True,
            first_copy_wins=first_copy_wins,
            rules=rules,
        )


def load_staged(
    warehouse: Warehouse,
    export_dir: str,
    *,
    fact_months: Collection[Month] | None = None,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LoadStats:
    """Load the CSV outputs of an earlier run, which staff may have corrected manually.

    A malformed record fails the load before any write. Arithmetic checks are not rerun. An order
    whose line sums would overflow the header columns keeps its exported totals, with a warning.
    """
    batch = Batch.from_exports(*read_staged_csv(warehouse.spark, export_dir))
    run_at = run_at or datetime.now(UTC)
    return load_batch(
        warehouse, batch, run_at, fact_months=fact_months, set_aside=True, rules=rules
    )


def _read_current_masters(warehouse: Warehouse) -> Masters:
    """Complete any interrupted load, then read the master data keys."""
    Change.complete_latest(warehouse)
    return read_master_keys(warehouse.read)
