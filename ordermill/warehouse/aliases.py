"""Aliases that let later loads resolve merged dealers.

``dealer_alias`` has one row per merged record, with its retired code, its tax code and the code of the
surviving dealer. The mapping is kept flattened, so a single join resolves a merge chain of any length.
"""

from pyspark.sql import DataFrame

from ordermill.operators.joins import lookup_join
from ordermill.schemas import TABLES
from ordermill.warehouse.store import Warehouse

CURRENT = "CURRENT"
RETIRED = "RETIRED"


def merge_aliases(aliases: DataFrame, merged_dealers: DataFrame) -> DataFrame:
    """Add aliases for ``merged_dealers`` and remap their existing aliases to their ``survivor_code``."""
    survivor_lookup = merged_dealers.selectExpr(
        "customer_code AS survivor_code", "survivor_code AS heir"
    )
    remapped = lookup_join(aliases, survivor_lookup, "survivor_code").selectExpr(
        "customer_code", "tax_code", "nvl(heir, survivor_code) AS survivor_code"
    )
    return remapped.unionByName(merged_dealers.select(*TABLES["dealer_alias"]))


def build_dealer_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each known ``tax_code`` to the ``customer_code`` of an existing dealer.

    ``matched_by`` is CURRENT for a dealer's own tax code, and RETIRED for a tax code inherited through a
    merge that is not the current tax code of any dealer.
    """
    dealer = warehouse.read("dealer")
    retired_codes = (
        warehouse.read("dealer_alias")
        .filter("tax_code IS NOT NULL")
        .selectExpr(
            "tax_code", "survivor_code AS customer_code", f"'{RETIRED}' AS matched_by"
        )
        .distinct()
        .join(dealer.select("tax_code").distinct(), "tax_code", "left_anti")
    )
    current_codes = dealer.selectExpr(
        "tax_code", "customer_code", f"'{CURRENT}' AS matched_by"
    )
    return current_codes.unionByName(
        lookup_join(
            retired_codes, dealer.select("customer_code"), "customer_code", "left_semi"
        )
    )


def get_issued_customer_codes(warehouse: Warehouse) -> DataFrame:
    """Return the ``customer_code`` of every dealer, including those retired by a merge."""
    current_codes, retired_codes = (
        warehouse.read(name).select("customer_code")
        for name in ("dealer", "dealer_alias")
    )
    return current_codes.union(retired_codes)
