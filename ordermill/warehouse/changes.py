"""Multi-table changes with crash recovery.

Parquet has no transactions, so each change is first staged in full under ``_changes/<n>``, which fixes
its IDs, and only then applied to the tables. A change interrupted before its plan file exists has no
effect. One interrupted later is resumed by the next writer. Readers may see a partially applied change.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.operators.joins import find_existing_keys
from ordermill.operators.ranking import make_ids_consecutive
from ordermill.rules import Month
from ordermill.schemas import TABLES, cast_expressions
from ordermill.session import run_concurrently
from ordermill.sources.tables import empty_table, read_table, table_path
from ordermill.storage import COMPRESSION, Location
from ordermill.warehouse.additions import get_max_code_number
from ordermill.warehouse.aliases import get_issued_customer_codes
from ordermill.warehouse.buckets import BucketedTable
from ordermill.warehouse.fact_status import read_fresh_months
from ordermill.warehouse.facts import update_facts
from ordermill.warehouse.store import ROW_ID_COLUMNS, Warehouse

log = logging.getLogger(__name__)

CHANGES_FOLDER = "_changes"
PLAN_FILE = "plan.json"

# Keys used to skip already written rows when resuming a change. Other tables are compared on all columns.
_ROW_KEYS = {"dealer": "customer_code", "product": "product_code", **ROW_ID_COLUMNS}
# Appended after all other tables, in this order, to preserve referential integrity.
_DEPENDENT_TABLES = ("sales_order", "order_line")


@dataclass(frozen=True)
class ChangePlan:
    """Describes how to apply a change's staged tables.

    The staged ``sales_order`` rows overwrite ``order_months``, if any. For a load, order IDs start after
    ``orders_after`` and line IDs are assigned starting after ``lines_after``. ``last_ids`` holds the
    high-water marks after the change, per table with generated IDs and per dealer code prefix.

    ``fact_months`` are rebuilt, while ``grown_months`` only receive new orders. ``covers_facts`` means
    that facts in all other months are unaffected. ``run_at`` is the load timestamp in ISO format.
    """

    append: Collection[str] = ()
    replace: Collection[str] = ()
    order_months: Collection[Month] = ()
    fact_months: Collection[Month] = ()
    grown_months: Collection[Month] = ()
    covers_facts: bool = False
    orders_after: int = 0
    lines_after: int | None = None
    last_ids: Mapping[str, int] = field(default_factory=dict)
    run_at: str | None = None

    @property
    def is_load(self) -> bool:
        return self.lines_after is not None

    @property
    def rewritten(self) -> list[str]:
        """The tables with deleted or updated rows, each listed before the tables it references."""
        names = {*self.replace, *(["sales_order"] if self.order_months else [])}
        return sorted(
            names, key=lambda name: (name != "order_line", name != "sales_order", name)
        )


class Change:
    """A numbered change to a warehouse. Call ``begin``, then ``stage`` for each table, then ``commit``."""

    def __init__(self, warehouse: Warehouse, number: int):
        self.warehouse = warehouse
        self.number = number
        self.folder = warehouse.root / CHANGES_FOLDER / f"{number:08d}"
        self._plan_file = self.folder / PLAN_FILE
        self._done_marker = self.folder / "done"

    @classmethod
    def begin(cls, warehouse: Warehouse) -> "Change":
        """Start a new change, first completing the previous one if needed."""
        if not warehouse.is_writable():
            raise FileNotFoundError(
                f"No warehouse has been created in {warehouse.root.path}"
            )
        return cls(warehouse, cls.complete_latest(warehouse) + 1)

    @classmethod
    def complete_latest(cls, warehouse: Warehouse) -> int:
        """Resume the latest change if it is committed but incomplete. Return its number, or 0 if none exists."""
        numbers = [
            int(name) for name in (warehouse.root / CHANGES_FOLDER).names("[0-9]*")
        ]
        latest = cls(warehouse, max(numbers, default=0))
        if latest.is_committed() and not latest.is_complete():
            log.warning(
                "Completing change %d, which was stopped part-way", latest.number
            )
            latest._apply(latest.plan(), resuming=True)
        return latest.number

    def is_committed(self) -> bool:
        return self._plan_file.exists()

    def is_complete(self) -> bool:
        return self._done_marker.exists()

    def plan(self) -> ChangePlan:
        """Read the plan of a committed change."""
        plan_data = self._plan_file.read_json()
        for name in ("order_months", "fact_months", "grown_months"):
            plan_data[name] = [Month(*pair) for pair in plan_data.get(name, ())]
        return ChangePlan(**plan_data)

    def last_ids(self) -> dict[str, int]:
        """Return the high-water mark before this change for each table with generated IDs, or 0 if none.

        Each change records these marks, so the next one only scans for higher IDs added by other writers.
        That filter is pushed down, which avoids a full scan of the largest tables.
        """
        high_water_marks = self._high_water_marks()

        def get_max_id(name: str) -> int:
            id_col = F.col(_ROW_KEYS[name])
            last_id = high_water_marks.get(name, 0)
            return (
                self.warehouse.read(name)
                .filter(id_col > last_id)
                .agg(F.max(id_col))
                .first()[0]
                or last_id
            )

        scans = (partial(get_max_id, name) for name in ROW_ID_COLUMNS)
        return dict(
            zip(
                ROW_ID_COLUMNS,
                run_concurrently(self.warehouse.spark, *scans),
                strict=True,
            )
        )

    def last_code(self, prefix: str) -> int:
        """Return the highest dealer code number ever issued with this prefix, including removed dealers."""
        stored_max = get_max_code_number(
            get_issued_customer_codes(self.warehouse), prefix
        ).first()[0]
        return max(stored_max, self._high_water_marks().get(prefix, 0))

    def stage(self, name: str, df: DataFrame) -> int:
        """Write one table's rows to the staging folder and return the row count."""
        observation = Observation()
        typed_df = df.selectExpr(*cast_expressions(TABLES[name]))
        typed_df.observe(observation, F.expr("count(*) AS rows")).write.parquet(
            table_path(self.folder.path, name), compression=COMPRESSION
        )
        return observation.get["rows"]

    def stage_replacement(self, name: str, df: DataFrame) -> None:
        """Stage rows that will overwrite existing ones, preserving any bucketing to avoid a shuffle."""
        if bucketed_table := self._staged_buckets(name):
            bucketed_table.replace(df.selectExpr(*cast_expressions(TABLES[name])))
        else:
            self.stage(name, df)

    def staged(self, name: str) -> DataFrame:
        return read_table(self.warehouse.spark, self.folder.path, name)

    def appended(self, name: str) -> DataFrame:
        """Return the rows that a committed change appended to a table, as they were staged."""
        empty_df = empty_table(self.warehouse.spark, TABLES[name])
        return self.staged(name) if name in self.plan().append else empty_df

    def commit(self, plan: ChangePlan) -> int:
        """Persist the plan, apply the change and return the number of fact rows written."""
        if not all(map(self.warehouse.can_replace, plan.rewritten)):
            raise ValueError(
                f"This warehouse can't replace {', '.join(plan.rewritten)}"
            )
        plan = replace(plan, last_ids={**self._high_water_marks(), **plan.last_ids})
        self._plan_file.write_json(asdict(plan))
        return self._apply(plan, resuming=False)

    def _staged_buckets(self, name: str) -> BucketedTable | None:
        folder = Location(self.warehouse.spark, table_path(self.folder.path, name))
        target_table = self.warehouse.bucketed(name)
        return target_table and replace(target_table, folder=folder)

    def _high_water_marks(self) -> Mapping[str, int]:
        previous_changes = (
            Change(self.warehouse, number) for number in range(self.number - 1, 0, -1)
        )
        latest = next(filter(Change.is_committed, previous_changes), None)
        return (
            latest.plan().last_ids
            if latest
            else self.warehouse.layout().get("last_ids", {})
        )

    def _apply(self, plan: ChangePlan, *, resuming: bool) -> int:
        fresh_months = (
            read_fresh_months(self.warehouse)
            if plan.covers_facts and not resuming
            else {}
        )
        for name in plan.rewritten:
            if name in plan.replace:
                bucketed_table = self._staged_buckets(name)
                self.warehouse.replace(
                    name, bucketed_table.read() if bucketed_table else self.staged(name)
                )
            else:
                self.warehouse.replace_months(
                    name, self.staged(name), plan.order_months
                )
        appends = {
            name: partial(self._append, name, plan, resuming) for name in plan.append
        }
        dependent_appends = [
            appends.pop(name) for name in _DEPENDENT_TABLES if name in appends
        ]
        run_concurrently(self.warehouse.spark, *appends.values())
        for append in dependent_appends:
            append()
        if resuming and plan.grown_months:
            self._publish_leftovers("fact_sales")
        months = plan.fact_months, plan.grown_months
        fact_row_count, _ = run_concurrently(
            self.warehouse.spark,
            lambda: update_facts(
                self.warehouse, fresh_months, *months, plan.orders_after
            ),
            lambda: self.warehouse.index_keys([*plan.append, *plan.rewritten]),
        )
        self._done_marker.touch()
        return fact_row_count

    def _append(self, name: str, plan: ChangePlan, resuming: bool) -> None:
        df = self.staged(name)
        if name == "order_line" and plan.lines_after is not None:
            df = make_ids_consecutive(df, "line_id", plan.lines_after)
        if resuming:
            self._publish_leftovers(name)
            existing_df = self.warehouse.read(name)
            if key := _ROW_KEYS.get(name):
                df = df.join(find_existing_keys(df, existing_df, key), key, "left_anti")
            else:
                df = df.exceptAll(existing_df)
        self.warehouse.append(name, df)

    def _publish_leftovers(self, name: str) -> None:
        """Run an empty append to publish any task output left by a killed job.

        Hadoop's output committer publishes that output along with the next job's files. Triggering it now
        makes those rows visible before the table is checked for existing rows or overwritten.
        """
        self.warehouse.append(name, empty_table(self.warehouse.spark, TABLES[name]))
