"""Dealer and product master data keys used to validate incoming orders."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Masters:
    """Single-column lookup tables of valid keys.

    ``None`` disables the corresponding check, whereas an empty table treats every key as unknown.
    """

    tax_codes: DataFrame | None = None
    product_codes: DataFrame | None = None

    @classmethod
    def of(
        cls, dealer: DataFrame | None = None, product: DataFrame | None = None
    ) -> "Masters":
        """Build the lookups from the distinct, non-empty keys of the given master tables."""
        return cls(_keys(dealer, "tax_code"), _keys(product, "product_code"))


NO_MASTERS = Masters()


def read_master_keys(
    read_table: Callable[[str], DataFrame], *, optional: bool = False
) -> Masters:
    """Read the keys of both master tables using ``read_table``, e.g. ``Warehouse.read`` or ``Database.read``.

    Raises if a table can't be opened. With ``optional``, logs a warning and disables the checks instead.
    """
    try:
        return Masters.of(read_table("dealer"), read_table("product"))
    except (PySparkException, Py4JJavaError, OSError) as error:
        if not optional:
            raise
        log.warning(
            "The masters can't be read, so orders aren't checked against them: %s",
            error,
        )
        return NO_MASTERS


def _keys(master_df: DataFrame | None, key_col: str) -> DataFrame | None:
    return (
        None
        if master_df is None
        else master_df.select(key_col).filter(f"length({key_col}) > 0").distinct()
    )
