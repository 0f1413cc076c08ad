"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.rules import Month

_SECONDS_PER_DAY = 86_400


def fiscal_calendar(day: ColumnOrName) -> dict[str, Column]:
    """Return a date's fiscal year, quarter, month and ISO week as a ``withColumns`` mapping."""
    return {
        "fiscal_year": F.year(day),
        "fiscal_quarter": F.quarter(day),
        "fiscal_month": F.month(day),
        "week_of_year": iso_week(day),
    }


def iso_week(day: ColumnOrName) -> Column:
    return F.weekofyear(day).cast("smallint")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )


def in_months(months: Iterable[Month]) -> Column:
    """Build a filter on ``fiscal_year`` and ``fiscal_month`` that supports predicate pushdown."""
    predicates = [
        f"(fiscal_year = {year:d} AND fiscal_month = {month:d})"
        for year, month in months
    ]
    return F.expr(" OR ".join(predicates) or "false")
