"""Track which fact table months match a full rebuild, so that loads can append to them incrementally.

The status is keyed by a fingerprint of the files in the fact table and all its source tables. Any write
that doesn't record a new status, such as one from a crashed job or an external writer, invalidates it.
"""

from ordermill.rules import Month
from ordermill.storage import Location
from ordermill.warehouse.store import BASE_TABLES, Warehouse

_TRACKED_TABLES = (
    *(name for name in BASE_TABLES if name != "email_log"),
    "product_group",
    "fact_sales",
)


def read_fresh_months(warehouse: Warehouse) -> dict[Month, int]:
    """Return the months known to be up to date, mapped to their append count since the last rebuild."""
    status_file = _note(warehouse)
    entries = status_file.read_json() if status_file and status_file.exists() else []
    return {Month(year, month): append_count for year, month, append_count in entries}


def record_fresh_months(warehouse: Warehouse, months: dict[Month, int]) -> None:
    """Record ``months`` as up to date until the files of any tracked table change."""
    if months and (status_file := _note(warehouse)) and not status_file.exists():
        status_file.write_json(
            [[*month, append_count] for month, append_count in sorted(months.items())]
        )


def _note(warehouse: Warehouse) -> Location | None:
    fingerprint = warehouse.fingerprint(_TRACKED_TABLES)
    return (
        warehouse.root / "_fact_status" / f"{fingerprint}.json" if fingerprint else None
    )
